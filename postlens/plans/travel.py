"""Where people are: moves between countries, missing countries, and leisure on working days and weekends.

An automated account can hold a large part of the archive, so a person's posts are compared hour by hour; only the first
and last of each hour are then compared across hours.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.dates import utc_day
from postlens.functions.labels import load_dictionary
from postlens.operators.counts import share
from postlens.operators.labelling import label_columns
from postlens.plans.common import country_col
from postlens.plans.labels import POST_MATCHES_SQL
from postlens.plans.trends import country_aliases
from postlens.sources.tables import read_posts, read_taxonomy

MICROS_PER_HOUR = 3_600_000_000

TRAVEL_FLOWS_SQL = """
WITH p AS (SELECT user_id, created_at, post_id, coalesce(a.country, p.place.country) AS country
           FROM posts p LEFT JOIN country_aliases a ON a.spelling = p.place.country),
n AS (SELECT user_id, country AS destination, lag(country) OVER (PARTITION BY user_id ORDER BY created_at, post_id, country) AS origin
      FROM p WHERE country <> '')
SELECT origin, destination, count(*) AS trips, count(DISTINCT user_id) AS people FROM n WHERE origin <> destination GROUP BY 1, 2
"""

POST_COUNTRY_INFERRED_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, post_id, user_id, created_at, nullif(place.country, '') AS country FROM posts),
k AS (SELECT DISTINCT user_id, created_at, country FROM p WHERE country IS NOT NULL),
n AS (SELECT rid, min({'d': abs(epoch_us(p.created_at) - epoch_us(k.created_at)), 't': k.created_at, 'c': k.country}).c AS nearest
      FROM p JOIN k USING (user_id) WHERE p.country IS NULL GROUP BY 1)
SELECT post_id, coalesce(country, nearest) AS country, nearest IS NOT NULL AS inferred FROM p LEFT JOIN n USING (rid)
"""

WORK_LIFE_BALANCE_SQL = POST_MATCHES_SQL.replace("post_id, text,", "post_id, user_id, created_at, text,") + """,
r AS (SELECT coalesce(a.country, p.place.country) AS country, user_id, isodow(created_at AT TIME ZONE 'UTC') > 5 AS weekend,
             CAST(f.rid IS NOT NULL AS INTEGER) AS leisure
      FROM p LEFT JOIN f ON f.rid = p.rid AND f.taxonomy = 'activity' LEFT JOIN country_aliases a ON a.spelling = p.place.country),
u AS (SELECT country, user_id, avg(leisure) AS every, avg(leisure) FILTER (WHERE NOT weekend) AS weekday,
             avg(leisure) FILTER (WHERE weekend) AS weekend FROM r GROUP BY 1, 2)
SELECT country, count(*) AS people, avg(every) AS leisure_share, avg(weekday) AS weekday_share, avg(weekend) AS weekend_share FROM u GROUP BY 1
"""


def _hour() -> Column:
    return F.floor(F.unix_micros("created_at") / F.lit(MICROS_PER_HOUR))


def travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between countries: neighbouring posts of one person from different countries, and how many people made them.

    Posts without a country are left out before neighbours are compared; spellings of one country are merged.
    """
    posts = read_posts(spark, data_dir).select("user_id", "created_at", "post_id", country_col().alias("spelling"))
    posts = (posts.join(country_aliases(spark, data_dir), "spelling", "left").withColumn("country", F.coalesce("country", "spelling"))
             .where(F.col("country") != "").select("user_id", _hour().alias("hour"), F.struct("created_at", "post_id", "country").alias("stay")))
    before = F.lag("stay.country").over(Window.partitionBy("user_id", "hour").orderBy("stay"))
    inside = posts.select("user_id", before.alias("origin"), F.col("stay.country").alias("destination"))
    hours = posts.groupBy("user_id", "hour").agg(F.min("stay").alias("first"), F.max("stay").alias("last"))
    before = F.lag("last.country").over(Window.partitionBy("user_id").orderBy("hour"))
    between = hours.select("user_id", before.alias("origin"), F.col("first.country").alias("destination"))
    trips = inside.unionByName(between).where(F.col("origin") != F.col("destination"))
    return (trips.groupBy("origin", "destination", "user_id").agg(F.count(F.lit(1)).alias("trips"))
            .groupBy("origin", "destination").agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("people")))


def post_country_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's country; where it has none, that of the same person's post nearest in time, marked as ``inferred``.

    Of two equally near posts the earlier one counts, and of posts at the same moment the first country by code point.
    """
    posts = read_posts(spark, data_dir).select("post_id", "user_id", "created_at", _hour().alias("hour"),
                                               F.when(country_col() != "", country_col()).alias("own"))
    moment = F.min("own").over(Window.partitionBy("user_id", "hour", "created_at"))
    posts = posts.withColumn("seen", F.when(moment.isNotNull(), F.struct("created_at", moment.alias("country"))))
    within = Window.partitionBy("user_id", "hour")
    hours = posts.groupBy("user_id", "hour").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    across = Window.partitionBy("user_id").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", F.last("last", ignorenulls=True).over(across.orderBy("hour")).alias("earlier"),
                         F.last("first", ignorenulls=True).over(across.orderBy(F.desc("hour"))).alias("later"))
    # Both directions look back in their own order: a frame that reaches forward would be read again for every row.
    near = (posts.withColumn("before", F.last("seen", ignorenulls=True).over(within.orderBy("created_at")))
            .withColumn("after", F.last("seen", ignorenulls=True).over(within.orderBy(F.desc("created_at"))))
            .join(hours, ["user_id", "hour"])
            .withColumns({"before": F.coalesce("before", "earlier"), "after": F.coalesce("after", "later")}))
    now = F.unix_micros("created_at")
    later_is_nearer = F.unix_micros("after.created_at") - now < now - F.unix_micros("before.created_at")
    nearest = F.when(F.col("before").isNull() | later_is_nearer, F.col("after.country")).otherwise(F.col("before.country"))
    return near.select("post_id", F.coalesce("own", nearest).alias("country"), (F.col("own").isNull() & nearest.isNotNull()).alias("inferred"))


def work_life_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of leisure posts per country, over all days, working days and weekends (UTC); every person counts equally.

    Posts are counted per person and spelling inside each task, so a busy account costs a few rows in the shuffle.
    """
    activity = replace(load_dictionary(read_taxonomy(spark, data_dir), "activity"), default=None)
    posts = read_posts(spark, data_dir).select("user_id", "text", country_col().alias("spelling"),
                                               (F.weekday(utc_day(F.col("created_at"))) >= 5).alias("weekend"))
    posts = label_columns(posts, "text", {"activity": activity})
    counts = posts.groupBy("spelling", "user_id", "weekend").agg(F.count(F.lit(1)).alias("n"), F.count("activity").alias("leisure"))
    counts = counts.join(country_aliases(spark, data_dir), "spelling", "left").withColumn("country", F.coalesce("country", "spelling"))

    def part(days: Column) -> Column:
        return share(F.sum(F.when(days, F.col("leisure"))), F.sum(F.when(days, F.col("n"))))
    people = counts.groupBy("country", "user_id").agg(
        part(F.lit(True)).alias("every"), part(~F.col("weekend")).alias("weekday"), part(F.col("weekend")).alias("weekend"))
    return people.groupBy("country").agg(F.count(F.lit(1)).alias("people"), F.avg("every").alias("leisure_share"),
                                         F.avg("weekday").alias("weekday_share"), F.avg("weekend").alias("weekend_share"))
