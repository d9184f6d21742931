"""Age-band jobs: stored classifier responses, text cleaning and text models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.scores import NOT_DEFINED, parse_scores, top_class
from postlens.functions.text import clean_text, clean_text_legacy
from postlens.operators.age import (
    as_responses, band_per_post_row_counts, latest_band_per_post, latest_response, response_band, score_missing,
)
from postlens.operators.classify import (
    Scorer, fit_text_classifier, holdout_accuracy, load_model, model_scorer, predict_classes, save_model, training_rows,
)
from postlens.operators.labelling import label_with_taxonomy
from postlens.operators.partitioning import spread
from postlens.plans.common import output_folder, write_mode
from postlens.session import write_scratch
from postlens.sinks.replace import folder_exists
from postlens.sinks.reports import read_json_report, write_json_report
from postlens.sources.tables import read_age_labels, read_age_scores, read_posts, read_taxonomy

AGE_REPORT_SCHEMA = "ageGroup STRING, count BIGINT"
HOLDOUT_MODULUS = 5

CLEAN_POST_TEXT_SQL = """
SELECT post_id, trim(regexp_replace(regexp_replace(translate(
         regexp_replace(text, '(?i)https?://[^\\s\\x0B\\x85\\p{Z}]+', ' ', 'g'), '#@', ''),
         '[^A-Za-z0-9/]', ' ', 'g'), ' +', ' ', 'g')) AS clean
FROM posts
"""

CLEAN_POST_TEXT_LEGACY_SQL = """
SELECT post_id, replace(regexp_replace(regexp_replace(translate(text, '#@', ''),
         '[^A-Za-z0-9/]', ' ', 'g'), '  ', '', 'g'), ' ', '%20') AS clean
FROM posts
"""


def parse_age_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored response parsed into a band-to-score map (NULL when malformed)."""
    return read_age_scores(spark, data_dir).select(
        "response_id", "post_id", parse_scores(F.col("response")).alias("scores"))


def top_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning band of each stored response."""
    return read_age_scores(spark, data_dir).select(
        "response_id", "post_id", response_band().alias("age_band"))


def latest_age_band_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """One band per distinct post from its most recent response."""
    posts = read_posts(spark, data_dir).select("post_id", "text")
    return latest_band_per_post(posts, read_age_scores(spark, data_dir))


def age_band_counts_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Posts rows per band from the stored responses, saved as JSON Lines."""
    posts = read_posts(spark, data_dir).select("post_id", "text")
    report = band_per_post_row_counts(posts, read_age_scores(spark, data_dir))
    path = output_folder(spark, "age_band_counts_report", out)
    write_json_report(report, path, mode=write_mode(out))
    return read_json_report(spark, path, AGE_REPORT_SCHEMA)


def age_band_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (first-matching activity, latest age band).

    Each archive row is labelled where it is read, so only the short label,
    not the text, travels through the shuffle that gathers a post's rows; the
    latest row's label is kept.  Both per-post tables come out of aggregates
    partitioned by post_id, so joining them needs no further exchange.
    """
    posts = read_posts(spark, data_dir).select("post_id", "text", "captured_at")
    labelled = label_with_taxonomy(posts, "text", read_taxonomy(spark, data_dir), {"activity": "activity"})
    per_post = labelled.groupBy("post_id").agg(
        F.max_by("activity", "captured_at").alias("activity"),
        F.max(F.col("text").isNotNull()).alias("has_text"))
    latest = latest_response(read_age_scores(spark, data_dir))
    used = F.col("has_text") & F.col("response_id").isNotNull()
    band = F.when(used, response_band()).otherwise(F.lit(NOT_DEFINED))
    return (per_post.join(latest, "post_id", "left")
            .groupBy("activity", band.alias("age_band")).agg(F.count(F.lit(1)).alias("posts")))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text cleaned for a scorer."""
    return spread(read_posts(spark, data_dir).select("post_id", "text")).select(
        "post_id", clean_text(F.col("text")).alias("clean"))


def clean_post_text_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with the legacy cleaning (words glued, spaces escaped)."""
    return spread(read_posts(spark, data_dir).select("post_id", "text")).select(
        "post_id", clean_text_legacy(F.col("text")).alias("clean"))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_age_labels(spark, data_dir))


def _classifier(spark: SparkSession, data_dir: str, saved_model: str | None):
    """The model saved at ``saved_model``, or one fitted now on the labelled texts."""
    if saved_model:
        return load_model(saved_model)
    return fit_text_classifier(_training(spark, data_dir))


def age_classifier_predictions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the text classifier on the labelled texts, save it, and predict every post."""
    path = output_folder(spark, "age_classifier", model_path)
    save_model(fit_text_classifier(_training(spark, data_dir)), path, replace=model_path is None)
    model = load_model(path)
    posts = read_posts(spark, data_dir).select("post_id", "text")
    return predict_classes(model, posts, out="age_band").select("post_id", "age_band")


def age_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy: fit on sample_id % 5 != 0, test on the rest."""
    rows = _training(spark, data_dir)
    held = F.col("sample_id") % HOLDOUT_MODULUS == 0
    model = fit_text_classifier(rows.where(~held))
    return holdout_accuracy(model, rows.where(held))


def age_band_counts_model(spark: SparkSession, data_dir: str, out: str | None = None,
                          saved_model: str | None = None) -> DataFrame:
    """The age-band report from the classifier, saved as JSON Lines.

    ``saved_model`` reuses a model saved by ``age_classifier_predictions``, so
    the report and the per-post predictions come from one fit.
    """
    model = _classifier(spark, data_dir, saved_model)
    posts = read_posts(spark, data_dir).select("post_id", "text")
    report = (predict_classes(model, posts, out="ageGroup")
              .groupBy("ageGroup").agg(F.count(F.lit(1)).alias("count")))
    path = output_folder(spark, "age_band_counts_model", out)
    write_json_report(report, path, mode=write_mode(out))
    return read_json_report(spark, path, AGE_REPORT_SCHEMA)


def score_text_with_model(spark: SparkSession, data_dir: str, scorer: Scorer | None = None) -> DataFrame:
    """Raw class scores of each post's cleaned text from any scorer, by default the age classifier.

    Pass ``operators.classify.task_scorer(make_scorer)`` for a Python scorer, or ``model_scorer(model)`` for a saved
    classifier.  NULL text is not scored.
    """
    scorer = scorer or model_scorer(_classifier(spark, data_dir, None))
    posts = read_posts(spark, data_dir).select("post_id", clean_text(F.col("text")).alias("clean"))
    scored = scorer(posts.where(F.col("clean").isNotNull()), "clean", "response")
    return scored.select("post_id", "response", parse_scores(F.col("response")).alias("scores")).withColumn(
        "age_band", top_class("scores", NOT_DEFINED))


def age_score_backfill(spark: SparkSession, data_dir: str, scorer: Scorer | None = None, out: str | None = None) -> DataFrame:
    """Score every archived post that has text but no usable response yet, and store the new responses.

    ``out`` is a folder of responses added by earlier runs; they count as stored, and the new ones are appended to it.
    So a second run scores only posts that still have no band.
    """
    place, stored = output_folder(spark, "age_responses", out), read_age_scores(spark, data_dir)
    if out and folder_exists(spark, out):
        stored = stored.unionByName(spark.read.schema(stored.schema).parquet(out))
    scorer = scorer or model_scorer(_classifier(spark, data_dir, None))
    scored = write_scratch(score_missing(read_posts(spark, data_dir), stored, scorer), "backfilled-posts")
    as_responses(scored, stored).write.mode("append").parquet(place)
    return scored
