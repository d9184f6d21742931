"""Parquet tables of a data folder: one ``<name>.parquet`` per table.

Readers return lazy DataFrames; callers select the columns they need so the
Parquet scan reads only those (column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the data folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed post archive: post_id, text, place, coordinates, lang, ..."""
    return read_table(spark, base_dir, "posts")


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of the live stream as stored: seq, arrived_at, value."""
    return read_table(spark, base_dir, "feed")


def read_age_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored classifier responses: response_id, post_id, received_at, response."""
    return read_table(spark, base_dir, "age_scores")


def read_age_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled texts for training: sample_id, text, lang, age_band."""
    return read_table(spark, base_dir, "age_labels")


def read_term_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A listed-term file, one row per line: line_no, value (untrimmed)."""
    return read_table(spark, base_dir, "term_lines")


def read_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword dictionaries: taxonomy, label, priority, keyword."""
    return read_table(spark, base_dir, "taxonomy")


def read_track_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream filter's track list: position, phrase."""
    return read_table(spark, base_dir, "track_phrases")


def taxonomy_table(spark: SparkSession, dictionaries: dict[str, list[tuple[str, list[str]]]]) -> DataFrame:
    """A ``(taxonomy, label, priority, keyword)`` table from dictionaries kept in code.

    Each dictionary is a list of ``(label, keywords)`` in priority order;
    priority 1 goes to the first label.
    """
    rows = [(name, label, i + 1, kw)
            for name, labels in dictionaries.items()
            for i, (label, keywords) in enumerate(labels)
            for kw in keywords]
    return spark.createDataFrame(rows, "taxonomy string, label string, priority int, keyword string")
