"""Named SQL functions for the label dictionaries.

``register_label_functions`` creates session-scoped SQL functions such as
``activity_label(text)``.  They are SQL-bodied, so Spark inlines them into
the plan as native expressions: calling them from SQL costs the same as the
DataFrame labelling and never runs Python.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from postlens.functions.labels import Dictionary
from postlens.functions.substrings import found_ids_sql, index_json


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslash and quote escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_label_sql(text: str, d: Dictionary) -> str:
    """SQL text of the first-match label of ``lower(text)``, as ``functions.labels.first_label`` gives it."""
    found = found_ids_sql(f"lower({text})", sql_string(index_json(d.keywords)))
    default = "NULL" if d.default is None else sql_string(d.default)
    names = sql_string(json.dumps([label for label, _, _ in d.labels], ensure_ascii=False))
    return f"coalesce(get(from_json({names}, 'array<string>'), array_min({found})), {default})"


def register_label_functions(spark: SparkSession, dicts: dict[str, Dictionary],
                             suffix: str = "_label") -> dict[str, str]:
    """Register ``<taxonomy><suffix>(text STRING) RETURNS STRING`` per dictionary."""
    names = {}
    for key, d in dicts.items():
        name = f"{key}{suffix}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
                  f"RETURN {first_label_sql('text', d)}")
        names[key] = name
    return names
