"""Batch jobs over the stored line stream and the track list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.track import phrase_hits, phrase_table, track_filter
from postlens.plans.common import output_folder, write_mode
from postlens.sources.feed import broken_lines, parse_feed_lines, status_lines
from postlens.sources.tables import read_feed, read_posts, read_track_phrases

TOKENS_SQL = "list_filter(regexp_split_to_array(lower(replace({c}, 'İ', 'i' || chr(775))), '[^\\p{{L}}\\p{{N}}]+'), lambda x: x <> '')"

PHRASES_SQL = f"""
SELECT DISTINCT {TOKENS_SQL.format(c='phrase')} AS toks FROM track_phrases
"""

TRACK_FILTER_SQL = f"""
WITH ph AS ({PHRASES_SQL}),
p AS (SELECT post_id, text, {TOKENS_SQL.format(c='text')} AS tt FROM posts WHERE text IS NOT NULL)
SELECT post_id, text FROM p WHERE EXISTS (
  SELECT 1 FROM ph WHERE len(ph.toks) > 0 AND list_has_all(p.tt, ph.toks))
"""

TRACK_PHRASE_HITS_SQL = f"""
WITH ph AS (SELECT DISTINCT array_to_string(toks, ' ') AS phrase, toks FROM ({PHRASES_SQL}) WHERE len(toks) > 0),
p AS (SELECT {TOKENS_SQL.format(c='text')} AS tt FROM posts WHERE text IS NOT NULL)
SELECT phrase, (SELECT count(*) FROM p WHERE list_has_all(p.tt, ph.toks)) AS posts FROM ph
"""


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields of every stored line, broken lines kept as corrupt records."""
    return parse_feed_lines(read_feed(spark, data_dir))


def broken_feed_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine lines that are not one complete JSON object into their own table."""
    path = output_folder(spark, "broken_feed_lines", out)
    broken_lines(read_feed(spark, data_dir)).write.mode(write_mode(out)).parquet(path)
    return spark.read.parquet(path)


def drop_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status lines only: notices, broken lines and null texts dropped."""
    return status_lines(read_feed(spark, data_dir))


def track_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts whose text matches a phrase of the track list."""
    phrases = phrase_table(read_track_phrases(spark, data_dir))
    posts = read_posts(spark, data_dir).select("post_id", "text")
    return track_filter(posts, phrases)


def track_phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts each distinct track phrase would let through."""
    phrases = phrase_table(read_track_phrases(spark, data_dir))
    return phrase_hits(read_posts(spark, data_dir).select("text"), phrases)
