"""Listed-term reports: the contains join of post texts with a term file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.counts import top_k, top_k_per_group
from postlens.operators.terms import clean_terms, contains_join, term_counts
from postlens.plans.common import country_col, output_folder, write_mode
from postlens.sinks.reports import read_json_report, write_json_report
from postlens.sources.tables import read_posts, read_term_lines

TOP_TERMS = 20
TOP_TERMS_PER_COUNTRY = 5

# Terms as the reports use them: trimmed of edge white space, non-empty, distinct.
CLEAN_TERMS_SQL = """
SELECT value, CAST(min(line_no) AS INTEGER) AS first_line FROM (
  SELECT regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS value, line_no
  FROM term_lines) WHERE value <> '' GROUP BY value
"""

TOP_TERMS_SQL = """
WITH t AS (SELECT DISTINCT value FROM (""" + CLEAN_TERMS_SQL + """))
SELECT t.value, count(*) AS count FROM posts p JOIN t ON contains(p.text, t.value)
GROUP BY t.value ORDER BY count DESC, t.value LIMIT 20
"""

APPROX_TOP_TERMS_SQL = "SELECT value, count AS count_estimate FROM (" + TOP_TERMS_SQL + ")"

CONTAINS_JOIN_COUNTS_SQL = """
SELECT l.line_no, l.value, count(*) AS count
FROM posts p JOIN term_lines l ON contains(p.text, l.value)
GROUP BY l.line_no, l.value
"""

TERM_POST_MATCHES_SQL = """
WITH t AS (SELECT value FROM (""" + CLEAN_TERMS_SQL + """))
SELECT p.post_id, t.value AS term FROM posts p JOIN t ON contains(p.text, t.value)
"""

TOP_TERMS_BY_COUNTRY_SQL = """
WITH t AS (SELECT value FROM (""" + CLEAN_TERMS_SQL + """)),
c AS (SELECT p.place.country AS country, t.value AS term, count(*) AS count
      FROM posts p JOIN t ON contains(p.text, t.value) GROUP BY 1, 2)
SELECT country, CAST(rank AS INTEGER) AS rank, term, count FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY count DESC, term) AS rank FROM c)
WHERE rank <= 5
"""


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_terms(read_term_lines(spark, data_dir)).select(F.col("value").alias("term"))


def clean_term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed terms of the term file, with the first line yielding each."""
    return clean_terms(read_term_lines(spark, data_dir))


def top_term_counts(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` clean terms found in the most post texts (ties by term), unsaved."""
    counts = term_counts(read_posts(spark, data_dir), _terms(spark, data_dir))
    return top_k(counts.select(F.col("term").alias("value"), "count"), k, "count", "value")


def top_terms_report(spark: SparkSession, data_dir: str, out: str | None = None,
                     k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms found in the most post texts, saved as JSON Lines."""
    report = top_term_counts(spark, data_dir, k)
    path = output_folder(spark, "top_terms_report", out)
    write_json_report(report, path, order=[F.col("count").desc(), F.col("value")],
                      mode=write_mode(out))
    return read_json_report(spark, path, "value STRING, count BIGINT")


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent terms with their counts as estimates.

    The term list is bounded, so the per-term count is a partial aggregate
    over a fixed key set: exact counting costs one pass over the texts with no
    shuffle of posts, which is as cheap as any sketch and has no error.
    """
    return top_term_counts(spark, data_dir, k).select(
        "value", F.col("count").alias("count_estimate"))


def contains_join_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing each raw term line, lines used exactly as stored."""
    lines = read_term_lines(spark, data_dir).select("line_no", "value")
    counts = term_counts(read_posts(spark, data_dir), lines, term="value")
    return counts.select("line_no", "value", "count")


def term_post_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (post, term) pair where the post text contains the clean term."""
    posts = read_posts(spark, data_dir).select("post_id", "text").where(F.col("text").isNotNull())
    return contains_join(posts, _terms(spark, data_dir), "text", "term").select("post_id", "term")


def top_terms_by_country(spark: SparkSession, data_dir: str, k: int = TOP_TERMS_PER_COUNTRY) -> DataFrame:
    """The ``k`` terms found in the most post texts of each country."""
    posts = read_posts(spark, data_dir).select(country_col().alias("country"), "text")
    counts = term_counts(posts, _terms(spark, data_dir), keys=("country",))
    return (top_k_per_group(counts, "country", k, "count", "term")
            .select("country", "rank", "term", "count"))
