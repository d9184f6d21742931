"""Stable shards for training data: jump consistent hashing of row keys.

A row's key alone decides its shard.  Starting in shard 0, the key's pseudo-random numbers say at which number of
shards the row would jump next, and to which shard; the last jump below the current number is its place.  No table
of ring positions is needed, and when a shard is appended, only the rows that jump into it move.

Everything is a native expression over the key; assigning shards moves no data.

Defined results: rows with equal keys share a shard, also when the key is NULL.  Text that is NULL or empty plays no
part.  An empty table stays empty.  Existing columns named ``shard``, ``grown_shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import materialize

KEY, STATE, ROW, PART = "_shard_key", "_shard_state", "_shard_row", "_shard_part"

# Jumps tried for every row.  A row makes about ln(shards) of them; the few rows that need more get more.
USUAL_JUMPS = 64

# Parts of all shards together when slots are numbered, which bounds the table of their sizes.
NUMBERING_PARTS = 1 << 16


def _jumps(state: Column, shards: int, most: int) -> Column:
    """Up to ``most`` further jumps from ``state`` (``at``: present shard, ``next``: shard of the next jump)."""
    def jump(s: Column, _: Column) -> Column:
        # 31 random bits of the key and its present shard, as a number above 0 and up to 1.
        part = (F.shiftrightunsigned(F.xxhash64(F.col(KEY), s["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.struct(s["next"].alias("at"), F.floor((s["next"] + 1) / part).alias("next"))
        return F.when(s["next"] < shards, further).otherwise(s)
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), state, jump)


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``grown_shard``, the shard if there were one more."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = min(shards, USUAL_JUMPS)
    out = rows.withColumn(KEY, F.xxhash64(*keys)).withColumn(STATE, _jumps(start, shards, usual))
    if usual < shards:
        out = out.withColumn(STATE, F.when(F.col(STATE)["next"] < shards, _jumps(F.col(STATE), shards, shards)).otherwise(F.col(STATE)))
    at, upcoming = F.col(STATE)["at"].cast("int"), F.col(STATE)["next"]
    return out.withColumns({"shard": at, "grown_shard": F.when(upcoming == shards, F.lit(shards)).otherwise(at)}).drop(KEY, STATE)


def number_slots(sharded: DataFrame, shards: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    A shard is numbered in many parts at once: rows are dealt to parts evenly, whatever their keys, and the sizes of
    the parts before it, a table of at most 65,536 rows, shift a part's own numbers.  Pass only the columns needed,
    as the rows are written and shuffled once.
    """
    fixed = materialize(sharded.withColumn(ROW, F.monotonically_increasing_id()), "shard-rows")
    parts = max(1, NUMBERING_PARTS // shards)
    dealt = fixed.withColumn(PART, F.pmod(F.xxhash64(ROW), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy("shard", PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("shard", PART, F.coalesce(before, F.lit(0)).alias("_shift"))
    own = F.row_number().over(Window.partitionBy("shard", PART).orderBy(ROW)) - 1
    numbered = dealt.withColumn("_own", own).join(F.broadcast(shifts), ["shard", PART])
    return numbered.withColumn("slot", F.col("_own") + F.col("_shift")).select(
        *[c for c in sharded.columns if c != "slot"], "slot")


def write_shards(rows: DataFrame, keys: Sequence[str], shards: int, path: str, files_per_shard: int = 1) -> str:
    """Write the rows to one folder per shard (``shard=<n>``) below ``path``, which must not exist yet.

    ``files_per_shard`` spreads the writing of a shard over that many tasks.
    """
    sharded = assign_shards(rows, keys, shards).drop("grown_shard")
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    sharded = sharded.withColumn(PART, salt)
    sharded.repartition(shards * files_per_shard, "shard", PART).drop(PART).write.partitionBy("shard").parquet(path)
    return path
