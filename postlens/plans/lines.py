"""Reports over raw archive lines: each line holding a text key counts as a post.

Lines are read unparsed; a line counts as a post when it holds the literal
``"text":``.  The whole line is lower-cased and keywords are used exactly as
stored, so a keyword with a capital never matches and keywords can match
JSON keys, names or URLs in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.labels import load_dictionary
from postlens.operators.labelling import (
    label_counts, label_with_taxonomy, mention_words, post_lines, with_label_combination, with_labels_array,
)
from postlens.operators.reports import chart_series, word_weights
from postlens.plans.common import by_count, output_folder, write_mode
from postlens.sinks.reports import read_csv_report, write_csv_report
from postlens.sources.tables import read_feed, read_taxonomy

REPORT_SCHEMA = "word STRING, count BIGINT"

LOWER_LINE_SQL = "lower(replace(value, 'İ', 'i' || chr(775)))"

LINE_MATCHES_SQL = f"""
WITH kw AS (SELECT DISTINCT taxonomy, label, min(priority) OVER (PARTITION BY taxonomy, label) AS prio,
                   keyword FROM taxonomy),
l AS (SELECT seq, {LOWER_LINE_SQL} AS t FROM feed WHERE contains(value, '"text":')),
m AS (SELECT DISTINCT l.seq, kw.taxonomy, kw.label, kw.prio FROM l JOIN kw ON contains(l.t, kw.keyword)),
f AS (SELECT seq, taxonomy, min({{'p': prio, 'l': label}}).l AS label FROM m GROUP BY 1, 2)
"""

RAW_LINE_LABELS_SQL = LINE_MATCHES_SQL + """
SELECT l.seq, coalesce(a.label, 'Others') AS activity, coalesce(o.label, 'Not_Defined') AS mode,
       coalesce(r.label, 'Not_Risky') AS risk
FROM l LEFT JOIN f a ON a.seq = l.seq AND a.taxonomy = 'activity'
       LEFT JOIN f o ON o.seq = l.seq AND o.taxonomy = 'mode'
       LEFT JOIN f r ON r.seq = l.seq AND r.taxonomy = 'risk'
"""


def _ranking_sql(taxonomy: str, default: str) -> str:
    return LINE_MATCHES_SQL + f"""
SELECT coalesce(f.label, '{default}') AS word, count(*) AS count
FROM l LEFT JOIN f ON f.seq = l.seq AND f.taxonomy = '{taxonomy}' GROUP BY 1
"""


ACTIVITY_RANKING_SQL = _ranking_sql("activity", "Others")
MODE_COUNTS_SQL = _ranking_sql("mode", "Not_Defined")
RISK_COUNTS_SQL = _ranking_sql("risk", "Not_Risky")

RISK_CHART_SERIES_SQL = f"""
SELECT list(word ORDER BY count DESC, word) AS categories,
       CAST(to_json(list({{'name': word, 'y': count}} ORDER BY count DESC, word)) AS VARCHAR) AS series
FROM ({RISK_COUNTS_SQL})
"""

ACTIVITY_WORD_WEIGHTS_SQL = f"""
SELECT word, count, CAST(10 + floor(count / 100) AS BIGINT) AS size,
       CAST(floor(count / 100) AS BIGINT) AS font_px FROM ({ACTIVITY_RANKING_SQL})
"""

ACTIVITY_MENTIONS_SQL = LINE_MATCHES_SQL + """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(label, ' ')) AS word FROM m WHERE taxonomy = 'activity'
  UNION ALL
  SELECT unnest(['NotCategorized', 'Others']) FROM l
  WHERE seq NOT IN (SELECT seq FROM m WHERE taxonomy = 'activity')
) WHERE word <> '' GROUP BY 1
"""

MODE_MENTIONS_SQL = LINE_MATCHES_SQL + """
SELECT label AS word, count(*) AS count FROM m WHERE taxonomy = 'mode' GROUP BY 1
"""

RISK_OVERLAP_SQL = LINE_MATCHES_SQL + """
SELECT coalesce(c.combination, 'Not_Risky') AS word, count(*) AS count FROM l LEFT JOIN (
  SELECT seq, string_agg(label, ' ' ORDER BY prio, label) AS combination FROM m
  WHERE taxonomy = 'risk' GROUP BY 1) c ON c.seq = l.seq GROUP BY 1
"""

POST_LINES_FILTER_SQL = """SELECT seq, value FROM feed WHERE contains(value, '"text":')"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_lines(read_feed(spark, data_dir).select("seq", "value"))


def _first_label_counts(spark: SparkSession, data_dir: str, taxonomy: str) -> DataFrame:
    labelled = label_with_taxonomy(_lines(spark, data_dir).select("value"), "value",
                                   read_taxonomy(spark, data_dir), {taxonomy: "word"},
                                   fold_keywords=False)
    return label_counts(labelled, "word")


def _save_csv(spark: SparkSession, report: DataFrame, name: str, out: str | None,
              ordered: bool = True) -> DataFrame:
    path = output_folder(spark, name, out)
    write_csv_report(report, path, order=by_count("count", "word") if ordered else None,
                     mode=write_mode(out))
    return read_csv_report(spark, path, REPORT_SCHEMA)


def post_lines_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines holding the literal text key."""
    return _lines(spark, data_dir)


def raw_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post line: activity, mode and risk labels (keywords as stored)."""
    names = {n: n for n in ("activity", "mode", "risk")}
    return label_with_taxonomy(_lines(spark, data_dir), "value", read_taxonomy(spark, data_dir),
                               names, fold_keywords=False).select("seq", "activity", "mode", "risk")


def activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines per first-matching activity (keywords as stored), unsaved."""
    return _first_label_counts(spark, data_dir, "activity")


def activity_ranking_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Post lines per first-matching activity, ranked and saved as CSV."""
    return _save_csv(spark, activity_ranking(spark, data_dir), "activity_ranking_report", out)


def mode_counts_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Post lines per first-matching recreation mode, saved as CSV."""
    return _save_csv(spark, _first_label_counts(spark, data_dir, "mode"), "mode_counts_report", out)


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines per first-matching risk label (keywords as stored), unsaved."""
    return _first_label_counts(spark, data_dir, "risk")


def risk_counts_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Post lines judged risky or not risky, saved as CSV."""
    return _save_csv(spark, risk_counts(spark, data_dir), "risk_counts_report", out)


def _line_labels(spark: SparkSession, data_dir: str, taxonomy: str) -> DataFrame:
    return with_labels_array(_lines(spark, data_dir).select("value"), "value",
                             read_taxonomy(spark, data_dir), taxonomy, fold_keywords=False)


def activity_mentions_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Multi-label activity word counts; unmatched lines count as NotCategorized and Others."""
    words = mention_words(_line_labels(spark, data_dir, "activity"))
    return _save_csv(spark, label_counts(words, "word"), "activity_mentions_report", out)


def mode_mentions_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines per mentioned recreation mode, with no default."""
    words = _line_labels(spark, data_dir, "mode").select(F.explode("labels").alias("word"))
    return _save_csv(spark, label_counts(words, "word"), "mode_mentions_report", out)


def risk_overlap_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines per risk combination: Not_Risky, Risky or 'Not_Risky Risky'."""
    risk = load_dictionary(read_taxonomy(spark, data_dir), "risk", fold_keywords=False)
    combos = with_label_combination(_lines(spark, data_dir).select("value"), "value", risk, out="word").select("word")
    return _save_csv(spark, label_counts(combos, "word"), "risk_overlap_report", out)


def activity_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud sizes of the activity ranking."""
    return word_weights(activity_ranking(spark, data_dir))


def risk_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk report as one ordered pie-chart series."""
    return chart_series(risk_counts(spark, data_dir), "word", "count")


def csv_report_round_trip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the activity ranking as CSV and read the saved rows back."""
    return _save_csv(spark, activity_ranking(spark, data_dir), "csv_report_round_trip", out)
