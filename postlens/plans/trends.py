"""Jobs that compare posts over time, between accounts and with the dictionaries themselves."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_day
from postlens.functions.labels import load_dictionary
from postlens.functions.text import URL_PATTERN, lower_text
from postlens.operators.counts import count_by, share
from postlens.operators.labelling import label_columns
from postlens.plans.common import country_col
from postlens.plans.labels import LOWER_TEXT_SQL, POST_MATCHES_SQL, labelled_posts
from postlens.session import write_scratch
from postlens.sources.tables import read_posts, read_table, read_taxonomy

TRENDING = 20
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

ACTIVITY_TREND_WEEKLY_SQL = POST_MATCHES_SQL.replace("post_id, text,", "post_id, created_at, text,") + """,
r AS (SELECT CAST(date_trunc('week', p.created_at AT TIME ZONE 'UTC') AS DATE) AS week, coalesce(f.label, 'Others') AS activity
      FROM p LEFT JOIN f ON f.rid = p.rid AND f.taxonomy = 'activity'),
w AS (SELECT CAST(unnest(generate_series(min(week)::TIMESTAMP, max(week)::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week FROM r),
g AS (SELECT w.week, a.activity, count(r.week) AS posts FROM w CROSS JOIN (SELECT DISTINCT activity FROM r) a
      LEFT JOIN r ON r.week = w.week AND r.activity = a.activity GROUP BY 1, 2),
s AS (SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY week), 0) AS share FROM g)
SELECT week, activity, posts, share, share - lag(share) OVER (PARTITION BY activity ORDER BY week) AS change FROM s
"""

TRENDING_HASHTAGS_SQL = """
WITH p AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, user_id, hashtags FROM posts),
t AS (SELECT day, user_id, lower(replace(unnest(hashtags), 'İ', 'i' || chr(775))) AS hashtag FROM p),
a AS (SELECT day, hashtag, count(DISTINCT user_id) AS accounts FROM t WHERE hashtag <> '' GROUP BY 1, 2),
r AS (SELECT a.*, a.accounts - coalesce(b.accounts, 0) AS rise FROM a LEFT JOIN a b ON b.hashtag = a.hashtag AND b.day = a.day - 1
      WHERE a.day > (SELECT min(day) FROM p))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, accounts DESC, hashtag) AS INTEGER) AS rank, hashtag, accounts, rise
FROM r WHERE rise > 0 QUALIFY rank <= 20
"""

ACCOUNT_ACTIVITY_COMPARISON_SQL = POST_MATCHES_SQL.replace("post_id, text,", "post_id, user_id, text,") + """,
c AS (SELECT user_id, label AS activity, count(*) AS posts FROM p JOIN f USING (rid) WHERE taxonomy = 'activity' GROUP BY 1, 2)
SELECT user_id, activity, posts, posts / sum(posts) OVER (PARTITION BY user_id) AS own_share,
       (sum(posts) OVER (PARTITION BY activity) - posts)
         / nullif(sum(posts) OVER () - sum(posts) OVER (PARTITION BY user_id), 0) AS others_share FROM c
"""

COUNTRY_COUNTS_MERGED_SQL = """
SELECT coalesce(a.country, p.place.country) AS country, count(*) AS count
FROM posts p LEFT JOIN country_aliases a ON a.spelling = p.place.country GROUP BY 1
"""

# A capital sigma at the end of a word becomes a final sigma, which DuckDB's lower() leaves out.
WITHOUT_LINKS_SQL = r"""regexp_replace(regexp_replace(text, '(?i)https?://[^\s\x0B\x85\p{Z}]+', ' ', 'g'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')"""

UNLABELLED_WORDS_SQL = POST_MATCHES_SQL + f""",
x AS (SELECT p.rid, f.rid IS NULL AS unlabelled,
             unnest(list_distinct(regexp_extract_all({LOWER_TEXT_SQL.replace('text', WITHOUT_LINKS_SQL)}, '{WORD}'))) AS word
      FROM p LEFT JOIN f ON f.rid = p.rid AND f.taxonomy = 'activity' WHERE text IS NOT NULL)
SELECT word, count(*) AS posts, count(*) FILTER (WHERE unlabelled) AS unlabelled FROM x GROUP BY 1 HAVING unlabelled > 0
"""


def activity_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity's share of every week's posts, and its change from the calendar week before.

    Weeks without posts and activities without posts in a week are filled in before weeks are compared, so a gap gives
    NULL instead of a comparison with some earlier week.
    """
    day = utc_day(F.col("created_at"))
    week = F.date_sub(day, F.weekday(day)).alias("week")
    posts = labelled_posts(spark, data_dir, columns=(week,), names=("activity",))
    counts = write_scratch(posts.groupBy("week", "activity").agg(F.count(F.lit(1)).alias("posts")), "weekly-activities")
    span = counts.agg(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAY")).alias("weeks"), F.collect_set("activity").alias("activities"))
    every = span.select(F.explode("weeks").alias("week"), "activities").select("week", F.explode("activities").alias("activity"))
    filled = every.join(counts, ["week", "activity"], "left").withColumn("posts", F.coalesce("posts", F.lit(0)))
    shares = filled.withColumn("share", share("posts", F.sum("posts").over(Window.partitionBy("week"))))
    before = F.lag("share").over(Window.partitionBy("activity").orderBy("week"))
    return shares.withColumn("change", F.col("share") - before)


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = TRENDING) -> DataFrame:
    """The ``k`` hashtags per day that gained the most accounts over the day before.

    An account counts once per tag and day, which is settled in each task before anything is shuffled.
    """
    posts = read_posts(spark, data_dir).select(utc_day(F.col("created_at")).alias("day"), "user_id", "hashtags")
    first = posts.agg(F.min("day")).first()[0]
    tags = posts.select("day", "user_id", F.explode("hashtags").alias("tag")).select("day", "user_id", lower_text("tag").alias("hashtag"))
    accounts = (tags.where(F.col("hashtag") != "").distinct().groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("accounts")))
    by_day = Window.partitionBy("hashtag").orderBy("day")
    day_before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("accounts").over(by_day))
    rising = (accounts.withColumn("rise", F.col("accounts") - F.coalesce(day_before, F.lit(0)))
              .where((F.col("rise") > 0) & (F.col("day") > F.lit(first))))
    order = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("accounts"), "hashtag")
    return (rising.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "accounts", "rise"))


def account_activity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's shares of its leisure posts per activity, next to those of all other accounts together.

    What the others posted is the total less the account's own posts, so accounts are never compared pair by pair.
    Posts without an activity are left out by their count of zero.  A filter on the label would run below the labelling
    and match every keyword against every post a second time.
    """
    activity = replace(load_dictionary(read_taxonomy(spark, data_dir), "activity"), default=None)
    posts = label_columns(read_posts(spark, data_dir).select("user_id", "text"), "text", {"activity": activity})
    per_activity = posts.groupBy("user_id", "activity").agg(F.count("activity").alias("posts"))
    counts = write_scratch(per_activity.where("posts > 0"), "account-activities")
    everyone = counts.groupBy("activity").agg(F.sum("posts").alias("_activity"))  # a row per label of the dictionary
    total = counts.agg(F.sum("posts")).first()[0]
    own = F.sum("posts").over(Window.partitionBy("user_id"))
    compared = counts.withColumn("_own", own).join(F.broadcast(everyone), "activity")
    others = share(F.col("_activity") - F.col("posts"), F.lit(total) - F.col("_own"))
    return compared.select("user_id", "activity", "posts", share("posts", "_own").alias("own_share"), others.alias("others_share"))


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spelling`` and the ``country`` it stands for, one row per spelling."""
    return read_table(spark, data_dir, "country_aliases").groupBy("spelling").agg(F.min("country").alias("country"))


def country_counts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country, with the spellings of the alias table counted under the country they stand for."""
    counts = count_by(read_posts(spark, data_dir), country_col(), "spelling")
    merged = counts.join(country_aliases(spark, data_dir), "spelling", "left").select(F.coalesce("country", "spelling").alias("country"), "count")
    return merged.groupBy("country").agg(F.sum("count").alias("count"))


def unlabelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of posts that no activity keyword matches, with the number of posts and of unlabelled posts that use them."""
    activity = replace(load_dictionary(read_taxonomy(spark, data_dir), "activity"), default=None)
    posts = read_posts(spark, data_dir).select("text").where(F.col("text").isNotNull())
    labelled = label_columns(posts, "text", {"activity": activity})
    words = F.array_distinct(F.regexp_extract_all(lower_text(F.regexp_replace("text", URL_PATTERN, " ")), F.lit(WORD), F.lit(0)))
    return (labelled.select(F.col("activity").isNull().alias("bare"), F.explode(words).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("posts"), F.count_if("bare").alias("unlabelled")).where("unlabelled > 0"))
