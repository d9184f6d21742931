"""Partitioning helpers for CPU-heavy row work.

Substring matching costs text length times dictionary size per row, so it
wants every core busy.  A small or unsplittable file arrives as one or two
partitions; ``spread`` redistributes such narrow inputs round-robin over the
cluster's default parallelism before the matching.  Inputs that are already
wide (the normal case for a large archive) are left alone: a shuffle would
only add cost there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _has_exchange(df: DataFrame) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when ``df`` has fewer partitions than the cluster has cores.

    Only shuffle-free plans (scans, filters, projections) are inspected:
    counting their partitions plans the file splits and runs nothing.  A plan
    that already shuffles has as many partitions as the shuffle gives it.
    """
    if df.isStreaming or _has_exchange(df):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


# Broadcast sides are shipped whole to every executor; keep them well below
# executor memory.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, text_cols: list[str], max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and its text columns at most ``max_bytes``.

    One small aggregate job over the candidate side; the large side is not read.
    """
    from pyspark.sql import functions as F
    size = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in text_cols), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return stats["rows"] <= max_rows and (stats["bytes"] or 0) <= max_bytes
