"""Who posts and how late posts reach the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.dates import utc_day
from postlens.operators.counts import share, top_k
from postlens.sources.tables import read_posts

TOP_ACCOUNTS = 20

# Capture delay classes: the upper bound of each class in seconds, in order.
LAG_CLASSES = [("under_1_minute", 60), ("under_1_hour", 3600), ("under_1_day", 86400)]
LAG_OVER = "1_day_or_more"

ACCOUNT_SHARE_SQL = """
WITH c AS (SELECT user_id, count(*) AS posts FROM posts GROUP BY 1)
SELECT user_id, posts, posts::DOUBLE / (SELECT count(*) FROM posts) AS share FROM c
ORDER BY posts DESC, user_id LIMIT 20
"""

CAPTURE_LAG_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
  CASE WHEN epoch(captured_at) - epoch(created_at) < 60 THEN 'under_1_minute'
       WHEN epoch(captured_at) - epoch(created_at) < 3600 THEN 'under_1_hour'
       WHEN epoch(captured_at) - epoch(created_at) < 86400 THEN 'under_1_day'
       ELSE '1_day_or_more' END AS lag_class,
  count(*) AS posts
FROM posts GROUP BY 1, 2
"""


def account_share(spark: SparkSession, data_dir: str, k: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``k`` accounts with the most archived rows and their share of all rows.

    An automated account can hold a large share of the archive and bend every
    count; this report shows how much.  Counting is a partial aggregate, so the
    hot account is summed inside each task before the shuffle.
    """
    posts = read_posts(spark, data_dir).select("user_id")
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    total = posts.agg(F.count(F.lit(1))).scalar()
    top = top_k(per_user, k, "posts", "user_id")
    return top.select("user_id", "posts", share(F.col("posts"), total).alias("share"))


def lag_class(created: str = "created_at", captured: str = "captured_at"):
    """Name of the capture-delay class of each row (``LAG_CLASSES``, else ``LAG_OVER``)."""
    seconds = F.unix_micros(F.col(captured)) / 1_000_000 - F.unix_micros(F.col(created)) / 1_000_000
    expr = None
    for name, bound in LAG_CLASSES:
        expr = (F.when(seconds < bound, F.lit(name)) if expr is None
                else expr.when(seconds < bound, F.lit(name)))
    return expr.otherwise(F.lit(LAG_OVER))


def capture_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows per creation day (UTC) and capture-delay class.

    Shows how late posts reach the archive, which sizes the watermark a
    streaming count needs before it can close a day.
    """
    posts = read_posts(spark, data_dir).select("created_at", "captured_at")
    return (posts.groupBy(utc_day(F.col("created_at")).alias("day"), lag_class().alias("lag_class"))
            .agg(F.count(F.lit(1)).alias("posts")))
