"""Jump consistent hashing against a plain loop, and its laws, on made-up keys."""

from collections import Counter

import xxhash
from pyspark.sql import functions as F

from postlens.llm.sharding import assign_shards, number_slots, write_shards

SCHEMA = "doc_id long, text string, shard string, slot string"


def signed(n):
    return n - (1 << 64) if n >> 63 else n


def xx(value, seed=42):
    return xxhash.xxh64((value & ((1 << 64) - 1)).to_bytes(8, "little"), seed=seed).intdigest()


def jump(doc_id, shards):
    key, at, upcoming = signed(xx(doc_id)), -1, 0
    while upcoming < shards:
        at = upcoming
        part = ((xx(at, xx(key)) >> 33) + 1) / (1 << 31)
        upcoming = int((at + 1) / part)
    return at


def made_up(spark, n=3000):
    """Distinct ids, a third of the rows with one id, NULL ids and texts, a long text, clashing column names."""
    rows = [(i, f"t{i}", "x", "y") for i in range(n)] + [(n, "same", "x", "y")] * (n // 2) + [(None, None, None, None)] * 5
    return spark.createDataFrame(rows + [(n + 1, "long " * 100_000, "x", "y")], SCHEMA).repartition(5)


def test_shards_equal_plain_loop(spark):
    ids = spark.range(400).withColumnRenamed("id", "doc_id")
    for shards in (1, 2, 16, 100, 1000):
        for r in assign_shards(ids, ["doc_id"], shards).collect():
            assert (r.shard, r.grown_shard) == (jump(r.doc_id, shards), jump(r.doc_id, shards + 1))


def test_growth_moves_rows_only_into_the_new_shard(spark):
    rows = assign_shards(spark.range(20_000), ["id"], 16).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert all(r.grown_shard == 16 for r in moved) and 0.8 < len(moved) / (20_000 / 17) < 1.2
    assert all(0.85 < n / (20_000 / 16) < 1.15 for n in Counter(r.shard for r in rows).values())


def test_slots_are_gapless(spark):
    docs = made_up(spark)
    got = number_slots(assign_shards(docs, ["doc_id"], 4), 4)
    assert got.columns == ["doc_id", "text", "shard", "grown_shard", "slot"]
    rows = got.select("doc_id", "shard", "slot").collect()
    assert len(rows) == docs.count()
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert number_slots(assign_shards(empty, ["doc_id"], 4), 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = made_up(spark, 500)
    path = write_shards(docs, ["doc_id"], 6, f"{tmp_path}/shards", files_per_shard=2)
    back = spark.read.parquet(path)
    assert back.count() == docs.count()
    assigned = assign_shards(docs, ["doc_id"], 6).groupBy("shard").agg(F.sum("doc_id").alias("ids")).collect()
    assert {r.shard: r.ids for r in assigned} == {r.shard: r.ids for r in back.groupBy("shard").agg(F.sum("doc_id").alias("ids")).collect()}
