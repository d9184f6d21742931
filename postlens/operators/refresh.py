"""Bring a post archive up to date from raw stream lines.

New statuses are added, each post keeps its latest version, and the stream's notices are applied: deletions remove
posts, location removals clear where an account's earlier posts were written.  All notices count, wherever they stand
in the stream, so the order in which lines arrived or are read does not matter, and refreshing twice changes nothing.

Versions of a post are reduced inside each task before they meet.  Notices are first reduced to one row per deleted
post and per account, so the joins that apply them never multiply posts; adaptive execution splits very busy accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import write_scratch
from postlens.sources.feed import STATUS_SCHEMA, with_status

ARCHIVE_COLUMNS = ["post_id", "user_id", "text", "country", "lon", "lat", "seen_at"]

_long = lambda name: T.StructField(name, T.LongType())
LINE_SCHEMA = T.StructType(STATUS_SCHEMA.fields + [
    T.StructField("delete", T.StructType([T.StructField("status", T.StructType([_long("id")]))])),
    T.StructField("scrub_geo", T.StructType([_long("user_id"), _long("up_to_status_id")])),
])


def archived_posts(posts: DataFrame) -> DataFrame:
    """Rows of the parsed post archive with the columns of a refreshed one."""
    point = F.col("coordinates.coordinates")
    return posts.select("post_id", "user_id", "text", F.col("place.country").alias("country"), F.get(point, F.lit(0)).alias("lon"),
                        F.get(point, F.lit(1)).alias("lat"), F.col("captured_at").alias("seen_at"))


def feed_events(feed: DataFrame) -> DataFrame:
    """Statuses and notices of the stream: the archive columns, ``deleted_id``, ``scrubbed_user`` and ``scrubbed_up_to``.

    Each line is parsed once; lines that are not one complete JSON object are left out.
    """
    line, point = F.col("_status"), F.col("_status.coordinates")
    is_status = F.col("_text").isNotNull() & line["id"].isNotNull()
    fields = {"post_id": line["id"], "user_id": line["user"]["id"], "text": F.col("_text"), "country": line["place"]["country"],
              "lon": F.try_variant_get(point, "$.coordinates[0]", "double"), "lat": F.try_variant_get(point, "$.coordinates[1]", "double"),
              "seen_at": F.col("arrived_at")}
    events = with_status(feed, schema=LINE_SCHEMA).where("_valid").select(
        *[F.when(is_status, column).alias(name) for name, column in fields.items()], line["delete"]["status"]["id"].alias("deleted_id"),
        line["scrub_geo"]["user_id"].alias("scrubbed_user"), line["scrub_geo"]["up_to_status_id"].alias("scrubbed_up_to"))
    return events.where(F.coalesce("post_id", "deleted_id", "scrubbed_user").isNotNull())


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per post_id: the whole row with the latest ``seen_at``; among equal times, the one that sorts last."""
    rest = ["seen_at", *[c for c in ARCHIVE_COLUMNS if c not in ("post_id", "seen_at")]]
    latest = posts.groupBy("post_id").agg(F.max(F.struct(*rest)).alias("_latest"))
    return latest.select("post_id", "_latest.*").select(ARCHIVE_COLUMNS)


def refresh_archive(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """The archive after the stream's lines: one row per post that still exists.

    ``archive`` has the columns of ``archived_posts`` or is an earlier result; ``feed`` has ``arrived_at`` and ``value``.
    """
    events = write_scratch(feed_events(feed), "feed-events")
    statuses = events.where(F.col("post_id").isNotNull())
    deleted = events.select(F.col("deleted_id").alias("post_id")).where(F.col("post_id").isNotNull()).distinct()
    scrubbed = (events.where(F.col("scrubbed_user").isNotNull()).groupBy(F.col("scrubbed_user").alias("user_id"))
                .agg(F.max("scrubbed_up_to").alias("_up_to")))
    kept = latest_versions(archive.select(ARCHIVE_COLUMNS).unionByName(statuses.select(ARCHIVE_COLUMNS))).join(deleted, "post_id", "left_anti")
    hidden = F.coalesce(F.col("post_id") <= F.col("_up_to"), F.lit(False))
    clear = {c: F.when(~hidden, F.col(c)) for c in ("country", "lon", "lat")}
    return kept.join(scrubbed, "user_id", "left").withColumns(clear).select(ARCHIVE_COLUMNS)
