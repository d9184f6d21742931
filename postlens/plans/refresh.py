"""Jobs that replace earlier results at a fixed place: the refreshed post archive and the site's five reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.refresh import archived_posts, refresh_archive
from postlens.operators.site_reports import CSV_REPORTS, report_rows, site_counts
from postlens.operators.terms import clean_terms
from postlens.plans.common import by_count, output_folder
from postlens.plans.lines import REPORT_SCHEMA
from postlens.sinks.replace import new_folder, put_in_place
from postlens.sinks.reports import read_csv_report, read_json_report, write_csv_report, write_json_report
from postlens.sources.jsonl import read_lines
from postlens.sources.tables import read_feed, read_posts, read_taxonomy, read_term_lines

ARCHIVE_REFRESH_SQL = r"""
WITH lines AS (SELECT arrived_at, TRY_CAST(value AS JSON) AS j FROM feed WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT'),
versions AS (
  SELECT post_id, user_id, text, place.country AS country, coordinates.coordinates[1] AS lon,
         coordinates.coordinates[2] AS lat, captured_at AS seen_at FROM posts
  UNION ALL
  SELECT (j->>'$.id')::BIGINT, (j->>'$.user.id')::BIGINT, j->>'$.text', j->>'$.place.country',
         (j->>'$.coordinates.coordinates[0]')::DOUBLE, (j->>'$.coordinates.coordinates[1]')::DOUBLE, arrived_at
  FROM lines WHERE json_type(j, '$.text') = 'VARCHAR' AND (j->>'$.id') IS NOT NULL),
latest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY seen_at DESC, user_id DESC NULLS LAST, text DESC NULLS LAST, country DESC NULLS LAST,
                 lon DESC NULLS LAST, lat DESC NULLS LAST) = 1),
deleted AS (SELECT (j->>'$.delete.status.id')::BIGINT AS id FROM lines WHERE (j->>'$.delete.status.id') IS NOT NULL),
scrubbed AS (
  SELECT (j->>'$.scrub_geo.user_id')::BIGINT AS user_id, max((j->>'$.scrub_geo.up_to_status_id')::BIGINT) AS up_to
  FROM lines WHERE (j->>'$.scrub_geo.user_id') IS NOT NULL GROUP BY 1)
SELECT l.post_id, l.user_id, l.text, CASE WHEN l.post_id <= s.up_to THEN NULL ELSE l.country END AS country,
       CASE WHEN l.post_id <= s.up_to THEN NULL ELSE l.lon END AS lon,
       CASE WHEN l.post_id <= s.up_to THEN NULL ELSE l.lat END AS lat, l.seen_at AT TIME ZONE 'UTC' AS seen_at
FROM latest l LEFT JOIN scrubbed s USING (user_id) WHERE l.post_id NOT IN (SELECT id FROM deleted)
"""


def archive_refresh(spark: SparkSession, data_dir: str, out: str | None = None, earlier: str | None = None) -> DataFrame:
    """Refresh the post archive from the stored stream and put it in place of the table at ``out``.

    It starts from the parsed posts, or from an ``earlier`` refreshed archive, which may be the one at ``out``.
    """
    place = output_folder(spark, "archive_refresh", out)
    archive = spark.read.parquet(earlier) if earlier else archived_posts(read_posts(spark, data_dir))
    written = new_folder(place)
    refresh_archive(archive, read_feed(spark, data_dir)).write.parquet(written)
    put_in_place(spark, {place: written})
    return spark.read.parquet(place)


def site_reports_refresh(spark: SparkSession, data_dir: str, out: str | None = None, archive: str | None = None) -> DataFrame:
    """Rebuild the country, terms, activity, mode and risk reports from one archive and replace the earlier five.

    ``archive`` is a JSON Lines file or folder; by default the lines are those of the stored stream.  Each report has
    its own folder below ``out``.  All five are written before the first is replaced, so a failed run leaves the
    earlier reports as they were.  Returns their rows as report, name and count.
    """
    lines = read_lines(spark, archive) if archive else read_feed(spark, data_dir).select("value")
    terms = [r["value"] for r in clean_terms(read_term_lines(spark, data_dir)).select("value").collect()]
    counts = site_counts(lines, terms, read_taxonomy(spark, data_dir))
    base, written = output_folder(spark, "site_reports", out), {}
    for name, report in report_rows(counts).items():
        written[f"{base}/{name}"] = folder = new_folder(f"{base}/{name}")
        write, key = (write_csv_report, "word") if name in CSV_REPORTS else (write_json_report, report.columns[0])
        write(report, folder, order=by_count("count", key))
    put_in_place(spark, written)
    return reduce(DataFrame.unionByName, [_saved(spark, name, f"{base}/{name}") for name in report_rows(counts)])


def _saved(spark: SparkSession, name: str, path: str) -> DataFrame:
    if name in CSV_REPORTS:
        saved = read_csv_report(spark, path, REPORT_SCHEMA)
    else:
        saved = read_json_report(spark, path, f"{'country' if name == 'country' else 'value'} STRING, count BIGINT")
    return saved.select(F.lit(name).alias("report"), F.col(saved.columns[0]).alias("name"), "count")
