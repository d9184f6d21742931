"""Grouped counts, long-tail roll-ups and top-k.

Counting uses ``groupBy().count()``, which Spark runs as a partial (map-side)
aggregate followed by a final one, so a hot key such as a NULL country or one
very active account is summed inside each task before the shuffle and never
lands in one task as raw rows.  Roll-ups and rankings then work on the small
per-group result only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAIL_LABEL = "others"


def count_by(df: DataFrame, key: Column | str, name: str = "key", count: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    col = F.col(key) if isinstance(key, str) else key
    return df.groupBy(col.alias(name)).agg(F.count(F.lit(1)).alias(count))


def total_rows(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rollup_tail(counts: DataFrame, key: str, threshold: int, count: str = "count",
                at_threshold: str = "tail", keep_empty_tail: bool = False,
                tail_label: str = TAIL_LABEL) -> DataFrame:
    """Keep groups above ``threshold`` and add the rest into one tail row.

    ``counts`` holds one row per group.  A group of exactly ``threshold`` rows
    joins the tail with ``at_threshold="tail"``; with ``"drop"`` it appears
    nowhere, as in the legacy report.  With ``keep_empty_tail`` the tail row is
    present even when no group is small, with a NULL count.  Output: key,
    count, is_tail.  A real group named like the tail stays a separate head row.
    """
    if at_threshold not in ("tail", "drop"):
        raise ValueError("at_threshold must be 'tail' or 'drop'")
    c = F.col(count)
    head = counts.where(c > threshold).select(
        F.col(key), c.cast("bigint").alias(count), F.lit(False).alias("is_tail"))
    small = c <= threshold if at_threshold == "tail" else c < threshold
    tail = counts.where(small)
    if keep_empty_tail:
        tail = tail.agg(F.sum(c).cast("bigint").alias(count))
    else:
        tail = tail.groupBy().agg(F.sum(c).cast("bigint").alias(count)).where(
            F.col(count).isNotNull())
    tail = tail.select(F.lit(tail_label).alias(key), F.col(count), F.lit(True).alias("is_tail"))
    return head.unionByName(tail)


def rollup_tail_by_regroup(counts: DataFrame, key: str, threshold: int,
                           count: str = "count", tail_label: str = TAIL_LABEL) -> DataFrame:
    """The same roll-up as ``rollup_tail`` (tail mode) as one regrouping.

    Each group is relabelled ``(is_tail, tail_label or key)`` and summed again;
    a single small aggregate over the per-group counts.
    """
    is_tail = F.col(count) <= threshold
    return (counts.groupBy(
                F.when(is_tail, F.lit(tail_label)).otherwise(F.col(key)).alias(key),
                is_tail.alias("is_tail"))
            .agg(F.sum(count).cast("bigint").alias(count))
            .select(key, count, "is_tail"))


def ranked(df: DataFrame, count: str, key: str) -> list[Column]:
    """Sort order: count descending, then key ascending by code point, NULL last."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, k: int, count: str, key: str, rank: str | None = None) -> DataFrame:
    """The ``k`` largest groups, ties broken by key.

    ``orderBy`` + ``limit`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``k`` and only those rows reach the final merge.  ``rank`` is
    numbered over the ``k`` kept rows only, so its window never sees more.
    """
    out = df.orderBy(*ranked(df, count, key)).limit(k)
    if rank:
        out = out.withColumn(rank, F.row_number().over(
            Window.orderBy(*ranked(df, count, key))).cast("int"))
    return out


def top_k_per_group(df: DataFrame, group: str, k: int, count: str, key: str,
                    rank: str = "rank") -> DataFrame:
    """The ``k`` largest rows within each group (ties broken by key).

    Meant for aggregated input (one row per group and key), so each window
    partition is small.
    """
    w = Window.partitionBy(group).orderBy(*ranked(df, count, key))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))


def sort_by_count(df: DataFrame, count: str, key: str) -> DataFrame:
    """Global order by count descending, then key (NULL last)."""
    return df.orderBy(*ranked(df, count, key))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
