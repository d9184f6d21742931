"""Country, language and archive-wide reports over the parsed post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators.counts import (
    count_by, rollup_tail, rollup_tail_by_regroup, top_k, total_rows,
)
from postlens.operators.reports import chart_series, exclude_keys
from postlens.plans.common import country_col, output_folder, write_mode
from postlens.sinks.reports import read_json_report, write_json_report
from postlens.sources.jsonl import query_posts
from postlens.sources.tables import read_posts, table_path

COUNTRY_THRESHOLD = 100
LANG_THRESHOLD = 1000

# Only the columns the country jobs read: the scan is pruned to these.
POSTS_COUNTRY_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
])

COUNTRY_REPORT_SCHEMA = "country STRING, count BIGINT, is_tail BOOLEAN"

COUNTRY_COUNTS_SQL = """
WITH c AS (SELECT place.country AS country, count(*) AS n FROM posts GROUP BY 1)
SELECT CASE WHEN n > 100 THEN country ELSE 'others' END AS country,
       CAST(sum(n) AS BIGINT) AS count, n <= 100 AS is_tail
FROM c GROUP BY 1, 3
"""

COUNTRY_LEGACY_SQL = """
WITH c AS (SELECT place.country AS country, count(*) AS n FROM posts GROUP BY 1)
SELECT country, CAST(n AS BIGINT) AS count, false AS is_tail FROM c WHERE n > 100
UNION ALL
SELECT 'others', CAST(sum(n) AS BIGINT), true FROM c WHERE n < 100
"""

COUNTRY_EXCLUDING_SQL = """
SELECT * FROM (""" + COUNTRY_COUNTS_SQL + """) r
WHERE is_tail OR country IS NULL OR country <> 'United States'
"""

TOP_COUNTRIES_SQL = """
SELECT country, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT place.country AS country, count(*) AS count,
         row_number() OVER (ORDER BY count(*) DESC, place.country ASC NULLS LAST) AS rank
  FROM posts GROUP BY 1) WHERE rank <= 10
"""

POST_COUNTRY_SQL = "SELECT post_id, place.country AS country FROM posts"

TOTAL_POSTS_SQL = "SELECT count(*) AS total FROM posts"

LANG_COUNTS_SQL = "SELECT lang, count(*) AS count FROM posts GROUP BY 1"

LANG_LONG_TAIL_SQL = """
WITH c AS (SELECT lang, count(*) AS n FROM posts GROUP BY 1)
SELECT CASE WHEN n > 1000 THEN lang ELSE 'others' END AS lang,
       CAST(sum(n) AS BIGINT) AS count, n <= 1000 AS is_tail
FROM c GROUP BY 1, 3
"""

GEO_FILTER_SQL = "SELECT post_id, coordinates, place FROM posts WHERE coordinates IS NOT NULL"

COUNTRY_CHART_SERIES_SQL = """
SELECT list(country ORDER BY count DESC, country ASC NULLS LAST) AS categories,
       CAST(to_json(list({'name': country, 'y': count} ORDER BY count DESC, country ASC NULLS LAST)) AS VARCHAR) AS series
FROM (""" + COUNTRY_COUNTS_SQL + """)
"""

JSON_ROUND_TRIP_SQL = "SELECT country, count FROM (" + COUNTRY_COUNTS_SQL + ")"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, data_dir)


def country_counts(posts: DataFrame, threshold: int = COUNTRY_THRESHOLD) -> DataFrame:
    """Posts per place country with groups of ``threshold`` or fewer rolled into 'others'."""
    counts = count_by(posts, country_col(), "country")
    return rollup_tail_by_regroup(counts, "country", threshold)


def country_counts_report(spark: SparkSession, data_dir: str, out: str | None = None,
                          threshold: int = COUNTRY_THRESHOLD) -> DataFrame:
    """The country report saved as one JSON Lines file (NULL country omitted from its line).

    The archive is read with an explicit two-column schema; only ``place.country``
    is decoded from Parquet.
    """
    posts = spark.read.schema(POSTS_COUNTRY_SCHEMA).parquet(table_path(data_dir, "posts"))
    path = output_folder(spark, "country_counts_report", out)
    write_json_report(country_counts(posts, threshold), path, mode=write_mode(out))
    return read_json_report(spark, path, COUNTRY_REPORT_SCHEMA)


def country_counts_legacy_rollup(spark: SparkSession, data_dir: str, out: str | None = None,
                                 threshold: int = COUNTRY_THRESHOLD) -> DataFrame:
    """The legacy roll-up: a group of exactly ``threshold`` is lost and the tail row always exists."""
    counts = count_by(_posts(spark, data_dir), country_col(), "country")
    report = rollup_tail(counts, "country", threshold, at_threshold="drop", keep_empty_tail=True)
    path = output_folder(spark, "country_counts_legacy_rollup", out)
    write_json_report(report, path, mode=write_mode(out))
    return read_json_report(spark, path, COUNTRY_REPORT_SCHEMA)


def country_counts_excluding(spark: SparkSession, data_dir: str,
                             excluded: tuple[str, ...] = ("United States",)) -> DataFrame:
    """The country report without the listed head countries (tail and NULL rows kept)."""
    return exclude_keys(country_counts(_posts(spark, data_dir)), "country", list(excluded))


def country_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country report as one ordered chart series and a list of categories."""
    return chart_series(country_counts(_posts(spark, data_dir)), "country", "count")


def json_report_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the country report as JSON Lines and read it back with a schema."""
    path = output_folder(spark, "json_report_round_trip", out)
    report = country_counts(_posts(spark, data_dir)).select("country", "count")
    write_json_report(report, path, mode=write_mode(out))
    return read_json_report(spark, path, "country STRING, count BIGINT")


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most posts, ranked 1..k (NULL can rank)."""
    counts = count_by(_posts(spark, data_dir), country_col(), "country")
    return top_k(counts, k, "count", "country", rank="rank")


def post_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id and its place country (NULL when place or country is NULL)."""
    return _posts(spark, data_dir).select("post_id", country_col().alias("country"))


def total_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of archived post rows."""
    return total_rows(_posts(spark, data_dir).select("post_id"), "total")


def lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language code, largest first."""
    counts = count_by(_posts(spark, data_dir), F.col("lang"), "lang")
    return counts.orderBy(F.col("count").desc(), F.col("lang").asc_nulls_last())


def lang_long_tail(spark: SparkSession, data_dir: str, threshold: int = LANG_THRESHOLD) -> DataFrame:
    """Posts per language with languages of ``threshold`` or fewer posts rolled up."""
    counts = count_by(_posts(spark, data_dir), F.col("lang"), "lang")
    return rollup_tail_by_regroup(counts, "lang", threshold)


def geo_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that carry a geolocation."""
    return (_posts(spark, data_dir).where(F.col("coordinates").isNotNull())
            .select("post_id", "coordinates", "place"))


DEFAULT_VIEW_SQL = """
SELECT place.country AS country, lang, count(*) AS posts
FROM tweets WHERE text IS NOT NULL GROUP BY place.country, lang
"""


def posts_sql_view(spark: SparkSession, data_dir: str, sql: str = DEFAULT_VIEW_SQL,
                   args: dict | None = None) -> DataFrame:
    """Run SQL over the archive registered as the view ``tweets``."""
    return query_posts(spark, _posts(spark, data_dir), sql, args=args)
