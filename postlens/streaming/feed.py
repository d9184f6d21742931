"""Streaming capture, running counts and archiving of the line stream.

Every job keeps a checkpoint, so a stopped query restarts where it left off:
file sinks commit each micro-batch once through their metadata log, and
running counts keep their totals in the state store and write each batch's
changed totals to their own ``batch_id=<n>`` subfolder, which the readers
reduce to the newest value per key.  Counting state holds one row per label,
country or open day (days behind the watermark are dropped), so it stays
small however long the stream runs.  The capture cap uses Spark's streaming
``limit``, whose count is part of the checkpointed state; each partition
forwards at most ``limit`` rows, so only a handful of rows ever meet in the
single partition that enforces the cap.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.dates import utc_day
from postlens.functions.labels import Dictionary, load_dictionary
from postlens.operators.labelling import label_columns, post_lines
from postlens.operators.track import track_filter
from postlens.sinks.replace import folder_exists, new_folder, put_in_place
from postlens.sources.feed import FEED_SCHEMA, archive_rows, with_status


def source_glob(path: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The source lists folders or glob patterns; a path whose last segment looks
    like a file name (``feed.parquet``) becomes a one-file pattern.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if "." in last and not any(ch in last for ch in "*?[{"):
        last = f"{last[:-1]}[{last[-1]}]"
    return f"{head}/{last}" if head else last


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line stream from a folder (or a file) of Parquet with seq, arrived_at, value.

    New files in the folder are picked up as they arrive; with
    ``max_files_per_trigger`` each micro-batch takes at most that many files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob(path))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def qualifying_statuses(lines: DataFrame, phrases: DataFrame, require_geo: bool = False) -> DataFrame:
    """Status lines whose text matches the track list (and that carry a point if asked)."""
    s = with_status(lines).where(F.col("_text").isNotNull())
    if require_geo:
        s = s.where(F.col("_status.coordinates").isNotNull() &
                    ~F.coalesce(F.schema_of_variant("_status.coordinates") == "VOID", F.lit(False)))
    return track_filter(s, phrases, text="_text").select("value")


def start_capture(lines: DataFrame, phrases: DataFrame, out_path: str, checkpoint: str,
                  limit: int = 100, require_geo: bool = False, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Write at most ``limit`` matching status lines as text, one per line."""
    capped = qualifying_statuses(lines, phrases, require_geo).limit(limit)
    writer = (capped.writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(out_path)


def run_until_capped(spark: SparkSession, query: StreamingQuery, out_path: str, limit: int,
                     poll_seconds: float = 1.0, timeout_seconds: float | None = None) -> int:
    """Stop ``query`` once its sink holds ``limit`` lines (or it ends); return the count."""
    started = time.monotonic()
    while query.isActive:
        done = query.awaitTermination(poll_seconds)
        if done:
            break
        if _sink_rows(spark, out_path) >= limit:
            query.stop()
            break
        if timeout_seconds and time.monotonic() - started > timeout_seconds:
            query.stop()
            break
    if query.exception():
        raise query.exception()
    return _sink_rows(spark, out_path)


def _sink_rows(spark: SparkSession, out_path: str) -> int:
    return spark.read.text(out_path).count() if folder_exists(spark, out_path) else 0


# Micro-batches after which their folders are put together, so that reading totals stays quick for months.
COMPACT_EVERY = 500
COMPACTED = "batch_id=-1"


def _write_batch_updates(out_path: str, keys: list[str], value: str, compact_every: int):
    """A foreachBatch writer of each micro-batch's updated rows under ``batch_id=<n>``.

    A replayed batch rewrites only its own subfolder (made by this writer), so
    nothing is counted twice and no earlier output is removed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_updates(batch.sparkSession, out_path, keys, value)
        batch.repartition(1).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def compact_updates(spark: SparkSession, out_path: str, keys: list[str], value: str) -> None:
    """Replace all micro-batch folders by one with the newest value of each key.

    Run it between micro-batches or while the query is stopped.  The new folder counts as older than any batch, so
    batches that are replayed or still to come win over it.
    """
    if folder_exists(spark, out_path):
        written = new_folder(out_path)
        latest = spark.read.parquet(out_path).groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
        latest.repartition(1).write.parquet(f"{written}/{COMPACTED}")
        put_in_place(spark, {out_path: written})


def read_latest(spark: SparkSession, out_path: str, keys: list[str], value: str,
                empty_schema: str) -> DataFrame:
    """Each key's value from the newest micro-batch that updated it.

    Before the first batch has written anything the result is empty, with
    ``empty_schema``.
    """
    if not folder_exists(spark, out_path):
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(out_path).groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def start_running_counts(lines: DataFrame, key: Column, out_path: str, checkpoint: str,
                         name: str = "word", available_now: bool = True,
                         interval: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep running ``count`` per ``key``; read the totals with ``read_running_counts``.

    Update-mode batches carry the keys whose totals changed; the state store
    keeps one row per key across restarts.
    """
    counts = lines.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch_updates(out_path, [name], "count", compact_every)))
    return _trigger(writer, available_now, interval).start()


def read_running_counts(spark: SparkSession, out_path: str, name: str = "word") -> DataFrame:
    """Current totals written by ``start_running_counts``: one row per key."""
    return read_latest(spark, out_path, [name], "count",
                       f"{name} STRING, count BIGINT").select(name, "count")


def start_label_counts(lines: DataFrame, d: Dictionary, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running first-match label counts over the post lines of the stream."""
    labelled = label_columns(post_lines(lines), "value", {d.name: d}, names={d.name: "word"})
    return start_running_counts(labelled, F.col("word"), out_path, checkpoint, available_now=available_now)


def start_taxonomy_counts(lines: DataFrame, taxonomy: DataFrame, name: str, out_path: str,
                          checkpoint: str, fold_keywords: bool = False,
                          available_now: bool = True) -> StreamingQuery:
    """Running first-match label counts for one taxonomy of a dictionary table."""
    d = load_dictionary(taxonomy, name, fold_keywords=fold_keywords)
    return start_label_counts(lines, d, out_path, checkpoint, available_now=available_now)


def start_country_counts(lines: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running posts per place country over the status lines of the stream."""
    s = with_status(lines).where(F.col("_text").isNotNull())
    return start_running_counts(s, F.col("_status.place.country"), out_path, checkpoint,
                                name="country", available_now=available_now)


def start_archive(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Append every status line, parsed and raw, to a Parquet table."""
    writer = (archive_rows(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(out_path)


def start_daily_counts(lines: DataFrame, out_path: str, checkpoint: str, watermark: str = "2 days",
                       available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Running status counts per creation day (UTC) with an event-time watermark.

    A status created more than ``watermark`` before the latest creation time
    seen so far is too late and is not counted; state for days behind the
    watermark is dropped, so it stays a few rows.  Each micro-batch writes its
    updated days under ``batch_id=<n>`` (rewritten whole on a replay);
    ``read_daily_counts`` keeps each day's newest value.
    """
    statuses = archive_rows(lines).where(F.col("created_at").isNotNull())
    counts = (statuses.withWatermark("created_at", watermark)
              .groupBy(F.window("created_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("posts"))
              .select(utc_day(F.col("w.start")).alias("day"), "posts"))

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch_updates(out_path, ["day"], "posts", COMPACT_EVERY)))
    return _trigger(writer, available_now, interval).start()


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every day written by ``start_daily_counts``."""
    return read_latest(spark, out_path, ["day"], "posts", "day DATE, posts BIGINT")
