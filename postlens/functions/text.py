"""Text normalisation for matching and for text scorers.

All functions map a string Column to a string Column and keep NULL as NULL.
Spark's ``lower`` applies the locale-independent Unicode case mapping (a
dotted capital I becomes ``i`` plus a combining dot, a final sigma becomes
``ς``), which is the rule every matcher in this package uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"(?i)https?://[^\s\x0B\x85\p{Z}]+"  # up to any Unicode white space
TAG_SIGNS = "#@"
NOT_KEPT = r"[^A-Za-z0-9/]"
EDGE_WHITESPACE = " \t\r\n"


def lower_text(c: Column | str) -> Column:
    """Lower-case with locale-independent Unicode rules."""
    return F.lower(c)


def trim_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and newlines."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(EDGE_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Clean text for a scorer.

    Links become a space, ``#`` and ``@`` are dropped, every code point other
    than an ASCII letter, digit or ``/`` becomes a space, runs of spaces become
    one and the ends are trimmed.  ``'see https://ex.am/p1 now'`` gives
    ``'see now'``.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = F.regexp_replace(col, URL_PATTERN, " ")
    out = F.translate(out, TAG_SIGNS, "")
    out = F.regexp_replace(out, NOT_KEPT, " ")
    out = F.regexp_replace(out, " +", " ")
    return F.trim(out)


def clean_text_legacy(c: Column | str) -> Column:
    """The legacy cleaning for scorers, kept for comparable counts.

    ``#``/``@`` are dropped, other characters become spaces, then each
    non-overlapping pair of spaces is deleted left to right (so words can glue
    together) and the remaining spaces are escaped as ``%20``.  Links stay.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = F.translate(col, TAG_SIGNS, "")
    out = F.regexp_replace(out, NOT_KEPT, " ")
    out = F.regexp_replace(out, "  ", "")
    return F.regexp_replace(out, " ", "%20")


def word_tokens(c: Column | str) -> Column:
    """Lower-cased tokens: maximal runs of Unicode letters and digits.

    ``'#Kayak, DAWN-yoga'`` gives ``['kayak', 'dawn', 'yoga']``; NULL gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.lower(col), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: t != F.lit(""))
