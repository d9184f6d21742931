"""Tables that charts are drawn from: word weights, ordered series, exclusions.

These work on report-sized input (one row per country or label), so building
one ordered array per report is a single small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_weights(counts: DataFrame, count: str = "count") -> DataFrame:
    """Add ``size`` = 10 + floor(count / 100) and ``font_px`` = size - 10."""
    size = (F.lit(10) + F.floor(F.col(count) / F.lit(100))).cast("bigint")
    return counts.withColumn("size", size).withColumn("font_px", (F.col("size") - 10).cast("bigint"))


def chart_series(rows: DataFrame, name: str, y: str) -> DataFrame:
    """One row: ``categories`` (names) and ``series`` (JSON ``[{"name":..,"y":..}]``).

    Ordered by ``y`` descending, then name ascending with NULL last; a NULL
    name stays NULL in both outputs.
    """
    item = F.struct((-F.col(y)).alias("k1"), F.col(name).isNull().alias("k2"),
                    F.col(name).alias("k3"), F.col(y).alias("k4"))
    ordered = rows.agg(F.sort_array(F.collect_list(item)).alias("items"))
    return ordered.select(
        F.transform("items", lambda e: e["k3"]).alias("categories"),
        F.to_json(F.transform("items", lambda e: F.struct(e["k3"].alias("name"), e["k4"].alias("y"))),
                  {"ignoreNullFields": "false"}).alias("series"))


def exclude_keys(report: DataFrame, key: str, excluded: list[str],
                 tail_flag: str | None = "is_tail") -> DataFrame:
    """Drop head rows whose key is exactly in ``excluded``; keep tail and NULL-key rows."""
    keep = F.col(key).isNull() | ~F.col(key).isin(list(excluded))
    if tail_flag:
        keep = keep | F.col(tail_flag)
    return report.where(keep)
