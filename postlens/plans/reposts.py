"""How posts spread through reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.chains import chain_ends
from postlens.session import write_scratch
from postlens.sources.tables import read_posts

# A loop's members reach each other; its smallest one is the end of the way for all that lead to it.
REPOST_CASCADES_SQL = """
WITH RECURSIVE l AS (SELECT post_id AS node, min(retweet_of) AS next FROM posts GROUP BY 1 HAVING next IS NOT NULL),
w AS (SELECT node, next AS far FROM l UNION SELECT w.node, l.next FROM w JOIN l ON l.node = w.far),
h AS (SELECT a.node FROM w a WHERE a.node = a.far AND a.node = (SELECT min(b.far) FROM w b WHERE b.node = a.node)),
k AS (SELECT * FROM l WHERE node NOT IN (SELECT node FROM h)),
s AS (SELECT node, next AS far, 1 AS steps FROM k UNION ALL SELECT s.node, k.next, steps + 1 FROM s JOIN k ON k.node = s.far),
e AS (SELECT node, far AS original_id, steps FROM s WHERE far NOT IN (SELECT node FROM k)),
p AS (SELECT original_id, count(DISTINCT user_id) AS people FROM e JOIN posts ON post_id = node GROUP BY 1)
SELECT original_id, count(*) AS reposts, count(*) FILTER (WHERE steps = 1) AS direct, any_value(people) AS people, CAST(max(steps) AS INTEGER) AS depth
FROM e JOIN p USING (original_id) GROUP BY 1
"""


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each original post was carried: its reposts, direct ones among them, the people behind them, and the longest way.

    Reposts of reposts count under the first post of the chain, archived or not.  Posts that repost each other in a circle
    count under the smallest id among them.
    """
    posts = read_posts(spark, data_dir).select("post_id", "user_id", "retweet_of")
    links = posts.groupBy(F.col("post_id").alias("node")).agg(F.min("retweet_of").alias("next")).where(F.col("next").isNotNull())
    ends = write_scratch(chain_ends(write_scratch(links, "reposts")), "cascades")
    accounts = posts.select(F.col("post_id").alias("node"), "user_id").distinct().join(ends, "node").select("end", "user_id").distinct()
    people = accounts.groupBy("end").agg(F.count(F.lit(1)).alias("people"))
    spread = ends.groupBy("end").agg(F.count(F.lit(1)).alias("reposts"), F.count_if(F.col("steps") == 1).alias("direct"),
                                     F.max("steps").cast("int").alias("depth"))
    return spread.join(people, "end").select(F.col("end").alias("original_id"), "reposts", "direct", "people", "depth")
