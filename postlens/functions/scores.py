"""Classifier responses: parse a JSON object of class scores and pick the winner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_DEFINED = "Not Defined"


# Standard JSON only: no NaN or Infinity tokens, no single-quoted strings.
JSON_SPACE = " \t\n\r"
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def wrapped_object(c: Column | str, schema) -> tuple[Column, Column]:
    """Parse a string that should be one JSON object; return ``(valid, parsed)``.

    Spark's JSON reader stops after the first complete value, so trailing text
    is caught by wrapping: inside ``[...]`` anything after the object except
    ``]`` breaks the array or adds an element, and inside ``{"x":...}`` a
    trailing ``]`` breaks the object or adds a key.  The array parse also
    yields the fields (``schema``), so a line is read twice, not three times.
    """
    col = F.col(c) if isinstance(c, str) else c
    arr = F.from_json(F.concat(F.lit("["), col, F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    first = F.try_element_at(arr, F.lit(1))
    one_key = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), col, F.lit("}")))) == 1
    valid = F.coalesce(F.ltrim(col, F.lit(JSON_SPACE)).startswith("{") & (F.size(arr) == 1) & first.isNotNull()
                       & one_key, F.lit(False))
    return valid, first


def is_json_object(c: Column | str) -> Column:
    """True when the string is exactly one complete, standard JSON object."""
    return wrapped_object(c, T.MapType(T.StringType(), T.StringType()))[0]


# One JSON object whose values are all numbers.  Quoted numbers differ from numbers only in the text itself, as a
# parser reads both as doubles.
_KEY = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|[+-]?INF|-?Infinity)"
_SPACE = r"[ \t\n\r]*+"
_PAIR = f"{_SPACE}{_KEY}{_SPACE}:{_SPACE}{_NUMBER}{_SPACE}"
NUMBERS_OBJECT = rf"\A{_SPACE}\{{(?:{_PAIR}(?:,{_PAIR})*+|{_SPACE})\}}{_SPACE}\z"


def parse_scores(c: Column | str) -> Column:
    """``map<string,double>`` from a JSON object of numbers, else NULL.

    ``NaN`` reads as NaN and ``{}`` as an empty map.  NULL, ``null``, broken or
    trailing text, non-objects and objects with a non-numeric value give NULL.
    Keys are kept exactly as written.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(NUMBERS_OBJECT), F.from_json(col, "map<string,double>", {"allowSingleQuotes": "false"}))


def top_class(scores: Column | str, default: str = NOT_DEFINED) -> Column:
    """The key with the highest score strictly above zero.

    NaN scores are ignored, equal top scores go to the smallest key by code
    point, and NULL, empty or non-positive scores give ``default``.
    """
    col = F.col(scores) if isinstance(scores, str) else scores
    positive = F.filter(F.map_entries(col),
                        lambda e: ~F.isnan(e["value"]) & (e["value"] > 0))
    best = F.array_min(F.transform(
        positive, lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("key"))))
    return F.coalesce(best["key"], F.lit(default))
