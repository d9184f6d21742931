"""Age bands from stored classifier responses.

The latest response per post is a ``max`` over ``(received_at, response_id,
response)`` structs: a partial aggregate, so a post scored many times is
reduced inside each task and no post's responses are gathered in one place.
The per-post tables are both partitioned by ``post_id`` after their
aggregates, so the join between them needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.scores import NOT_DEFINED, parse_scores, top_class
from postlens.functions.text import clean_text
from postlens.operators.classify import Scorer
from postlens.session import write_scratch


def latest_response(age_scores: DataFrame) -> DataFrame:
    """One row per post_id: its latest response (ties to the larger response_id)."""
    latest = F.max(F.struct("received_at", "response_id", "response")).alias("_latest")
    return (age_scores.groupBy("post_id").agg(latest)
            .select("post_id", F.col("_latest.response_id").alias("response_id"),
                    F.col("_latest.response").alias("response")))


def response_band(response: str = "response"):
    """Winning band of a raw response, 'Not Defined' when none scores above zero."""
    return top_class(parse_scores(F.col(response)), NOT_DEFINED)


def latest_band_per_post(posts: DataFrame, age_scores: DataFrame) -> DataFrame:
    """One row per distinct post_id: post_id, age_band, response_id.

    A post whose text is NULL on every row is 'Not Defined' without a
    response; responses for unknown posts are ignored.
    """
    per_post = posts.groupBy("post_id").agg(
        F.max(F.col("text").isNotNull()).alias("has_text"))
    joined = per_post.join(latest_response(age_scores), "post_id", "left")
    used = F.col("has_text") & F.col("response_id").isNotNull()
    return joined.select(
        "post_id",
        F.when(used, response_band()).otherwise(F.lit(NOT_DEFINED)).alias("age_band"),
        F.when(used, F.col("response_id")).alias("response_id"))


def band_per_post_row_counts(posts: DataFrame, age_scores: DataFrame) -> DataFrame:
    """Posts rows per band: NULL-text rows are 'Not Defined', others use the latest response."""
    per_post = posts.groupBy("post_id").agg(
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("text").isNotNull(), 1)).alias("text_rows"))
    joined = per_post.join(latest_response(age_scores), "post_id", "left")
    band = F.when(F.col("response_id").isNotNull(), response_band()).otherwise(F.lit(NOT_DEFINED))
    parts = joined.select(F.explode(F.array(
        F.struct(F.lit(NOT_DEFINED).alias("ageGroup"), F.col("null_rows").alias("n")),
        F.struct(band.alias("ageGroup"), F.col("text_rows").alias("n")))).alias("p"))
    return (parts.where(F.col("p.n") > 0)
            .groupBy(F.col("p.ageGroup").alias("ageGroup"))
            .agg(F.sum("p.n").cast("bigint").alias("count")))


def posts_without_band(posts: DataFrame, age_scores: DataFrame) -> DataFrame:
    """post_id and ``clean`` text of each post with text whose latest response, if any, names no band.

    The text is that of the post's latest row that has one.  Posts with a band are taken out before any text is
    shuffled.
    """
    banded = latest_response(age_scores).where(response_band() != NOT_DEFINED).select("post_id")
    latest = F.max(F.struct("captured_at", "text")).alias("_latest")
    return (posts.where(F.col("text").isNotNull()).select("post_id", "captured_at", "text").join(banded, "post_id", "left_anti")
            .groupBy("post_id").agg(latest).select("post_id", clean_text(F.col("_latest.text")).alias("clean")))


def score_missing(posts: DataFrame, age_scores: DataFrame, scorer: Scorer) -> DataFrame:
    """post_id, clean and response of every post that lacks a band, with each distinct text scored once.

    Accounts that post one text over and over cost one call.  The responses are stored before they are joined back, so
    no later step can repeat a call; only a task that fails or is lost makes its calls again.
    """
    missing = write_scratch(posts_without_band(posts, age_scores), "posts-without-band")
    scored = write_scratch(scorer(missing.select("clean").distinct(), "clean", "response"), "scored-texts")
    return missing.join(scored, "clean").select("post_id", "clean", "response")


def as_responses(scored: DataFrame, age_scores: DataFrame) -> DataFrame:
    """Newly scored posts as rows of the stored responses, with ids above all earlier ones."""
    last = age_scores.agg(F.max("response_id")).first()[0] or 0
    return scored.select((F.monotonically_increasing_id() + last + 1).alias("response_id"), "post_id",
                         F.current_timestamp().alias("received_at"), "response")
