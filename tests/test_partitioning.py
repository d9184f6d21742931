"""Narrow inputs are spread before heavy row work; wide or shuffled inputs are left alone."""

from pyspark.sql import functions as F

from postlens.operators.labelling import label_with_taxonomy, with_labels_array
from postlens.operators.partitioning import fits_broadcast, spread
from postlens.sources.tables import read_posts, read_taxonomy
from tests.helpers import bag


def test_spread_only_narrow_inputs(spark, small_dir):
    cores = spark.sparkContext.defaultParallelism
    narrow = read_posts(spark, small_dir).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    shuffled = read_posts(spark, small_dir).groupBy("lang").count()
    assert spread(shuffled) is shuffled


def test_fits_broadcast_counts_bytes(spark):
    df = spark.createDataFrame([("a" * 1000,), ("b",)], "t string")
    assert fits_broadcast(df, ["t"], max_rows=2, max_bytes=2000)
    assert not fits_broadcast(df, ["t"], max_rows=1, max_bytes=2000)
    assert not fits_broadcast(df, ["t"], max_rows=2, max_bytes=500)


def test_keywords_that_match_nothing_change_no_label(spark, small_dir):
    posts = read_posts(spark, small_dir).select("post_id", "captured_at", "text")
    taxonomy = read_taxonomy(spark, small_dir)
    padding = spark.range(6000).select(F.explode(F.array(*map(F.lit, ("activity", "mode", "risk")))).alias("taxonomy"), F.lit("Never").alias("label"),
                                       F.lit(0).alias("priority"), F.concat(F.lit("qqqq"), "id").alias("keyword"))
    names = {"activity": "activity", "mode": "mode", "risk": "risk"}
    short, long = (label_with_taxonomy(posts, "text", t, names) for t in (taxonomy, taxonomy.unionByName(padding)))
    assert bag(short.collect()) == bag(long.collect())
    short, long = (with_labels_array(posts, "text", t, "activity") for t in (taxonomy, taxonomy.unionByName(padding)))
    assert bag(short.collect()) == bag(long.collect())
    assert posts.where(F.col("text").isNull()).count() > 0
