"""Streaming jobs over the line stream, run to the end of the available input.

Each job starts a checkpointed query with an ``availableNow`` trigger (it
processes what has arrived, in as many micro-batches as the source allows,
then stops) and returns its sink read back as a batch table.  Re-running with
the same output and checkpoint folders resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.classify import Scorer, fit_text_classifier, model_scorer, training_rows
from postlens.functions.scores import NOT_DEFINED, parse_scores, top_class
from postlens.functions.text import clean_text
from postlens.operators.track import phrase_table
from postlens.plans.common import output_folder
from postlens.sources.feed import parsed_status
from postlens.sources.tables import read_age_labels, read_taxonomy, read_track_phrases, table_path
from postlens.streaming.feed import (
    read_daily_counts, read_feed_stream, read_running_counts, run_until_capped, start_archive,
    start_capture, start_country_counts, start_daily_counts, start_taxonomy_counts,
)

SAMPLE_LIMIT = 100


def _folders(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    base = output_folder(spark, name, out)
    return f"{base}/data", f"{base}/_checkpoint"


def _capture(spark: SparkSession, data_dir: str, name: str, require_geo: bool,
             out: str | None, limit: int) -> DataFrame:
    data, checkpoint = _folders(spark, name, out)
    phrases = phrase_table(read_track_phrases(spark, data_dir))
    lines = read_feed_stream(spark, table_path(data_dir, "feed"))
    query = start_capture(lines, phrases, data, checkpoint, limit=limit, require_geo=require_geo)
    run_until_capped(spark, query, data, limit)
    return spark.read.text(data, lineSep="\n")  # a carriage return belongs to the line


def capture_filtered_sample(spark: SparkSession, data_dir: str, out: str | None = None,
                            limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Capture at most ``limit`` status lines matching the track list."""
    return _capture(spark, data_dir, "capture_filtered_sample", False, out, limit)


def capture_geo_sample(spark: SparkSession, data_dir: str, out: str | None = None,
                       limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Capture at most ``limit`` geolocated status lines matching the track list."""
    return _capture(spark, data_dir, "capture_geo_sample", True, out, limit)


def _label_counts(spark: SparkSession, data_dir: str, taxonomy: str, name: str,
                  out: str | None) -> DataFrame:
    data, checkpoint = _folders(spark, name, out)
    query = start_taxonomy_counts(read_feed_stream(spark, table_path(data_dir, "feed")),
                                  read_taxonomy(spark, data_dir), taxonomy, data, checkpoint)
    query.awaitTermination()
    return read_running_counts(spark, data)


def stream_activity_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running first-match activity counts over the line stream."""
    return _label_counts(spark, data_dir, "activity", "stream_activity_counts", out)


def stream_mode_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running first-match recreation mode counts over the line stream."""
    return _label_counts(spark, data_dir, "mode", "stream_mode_counts", out)


def stream_risk_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running risky versus not-risky counts over the line stream."""
    return _label_counts(spark, data_dir, "risk", "stream_risk_counts", out)


def stream_country_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running posts per place country over the status lines of the stream."""
    data, checkpoint = _folders(spark, "stream_country_counts", out)
    query = start_country_counts(read_feed_stream(spark, table_path(data_dir, "feed")), data,
                                 checkpoint)
    query.awaitTermination()
    return read_running_counts(spark, data, name="country")


def stream_daily_posts(spark: SparkSession, data_dir: str, out: str | None = None,
                       watermark: str = "2 days") -> DataFrame:
    """Running status counts per creation day over the line stream, late statuses dropped."""
    data, checkpoint = _folders(spark, "stream_daily_posts", out)
    query = start_daily_counts(read_feed_stream(spark, table_path(data_dir, "feed")), data,
                               checkpoint, watermark=watermark)
    query.awaitTermination()
    return read_daily_counts(spark, data)


def archive_feed_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive every status line of the stream, parsed and raw, into a Parquet table."""
    data, checkpoint = _folders(spark, "archive_feed_stream", out)
    query = start_archive(read_feed_stream(spark, table_path(data_dir, "feed")), data, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(data)


def age_band_sample_report(spark: SparkSession, data_dir: str, out: str | None = None,
                           limit: int = SAMPLE_LIMIT, scorer: Scorer | None = None) -> DataFrame:
    """Capture a fresh sample from the stream, score each text, count per band.

    ``scorer`` is any scorer of ``operators.classify``, by default the classifier fitted on the labelled texts.
    The sample is read only after the capture query has finished.  NULL or
    missing text is 'Not Defined' and is not scored.
    """
    sample = capture_filtered_sample(spark, data_dir, out=out, limit=limit)
    text = parsed_status(F.col("value"))["text"].cast("string")
    posts = sample.select(clean_text(text).alias("clean"))
    scorer = scorer or model_scorer(fit_text_classifier(training_rows(read_age_labels(spark, data_dir))))
    scored = scorer(posts.where(F.col("clean").isNotNull()), "clean", "response")
    bands = scored.select(top_class(parse_scores(F.col("response")), NOT_DEFINED).alias("ageGroup"))
    missing = posts.where(F.col("clean").isNull()).select(F.lit(NOT_DEFINED).alias("ageGroup"))
    return bands.unionByName(missing).groupBy("ageGroup").agg(F.count(F.lit(1)).alias("count"))
