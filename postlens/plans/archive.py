"""Archive upkeep and hashtag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.counts import top_k
from postlens.sources.tables import read_posts

TOP_HASHTAGS = 20

HASHTAG_COUNTS_SQL = """
SELECT tag AS hashtag, count(*) AS count FROM (SELECT unnest(hashtags) AS tag FROM posts)
WHERE tag IS NOT NULL GROUP BY 1 ORDER BY count DESC, hashtag LIMIT 20
"""


def hashtag_counts(spark: SparkSession, data_dir: str, k: int = TOP_HASHTAGS) -> DataFrame:
    """The ``k`` hashtags listed most often on archived posts (case kept, as listed).

    Each posts row counts every hashtag it lists; the count is a partial
    aggregate, so a tag pushed by one automated account is summed inside each
    task before the shuffle.
    """
    tags = (read_posts(spark, data_dir).select(F.explode("hashtags").alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, "count", "hashtag")


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post_id: the version captured last (re-deliveries collapsed).

    Later captures carry higher counters; the whole row of the latest capture
    is kept with ``max_by``, a partial aggregate, so repeated deliveries of a
    post are reduced inside each task before the shuffle.
    """
    posts = read_posts(spark, data_dir)
    cols = [c for c in posts.columns if c != "post_id"]
    latest = posts.groupBy("post_id").agg(
        F.max_by(F.struct(*cols), F.col("captured_at")).alias("v"),
        F.count(F.lit(1)).alias("deliveries"))
    return latest.select("post_id", "v.*", "deliveries")
