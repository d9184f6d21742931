"""Shared helpers for the named jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postlens.functions.labels import Dictionary, load_dictionary
from postlens.session import scratch_path
from postlens.sources.tables import read_taxonomy


def country_col() -> Column:
    """place.country; NULL when place or its country is NULL."""
    return F.col("place.country")


def output_folder(spark: SparkSession, name: str, out: str | None) -> str:
    """``out`` when given, else a fresh folder under the checkpoint root."""
    return out or scratch_path(spark, name)


def write_mode(out: str | None) -> str:
    """Replace only a folder this run created; a caller's folder must not exist yet."""
    return "overwrite" if out is None else "errorifexists"


def dictionary(spark: SparkSession, data_dir: str, name: str, fold_keywords: bool) -> Dictionary:
    """One taxonomy of the folder's dictionary table, compiled for labelling."""
    return load_dictionary(read_taxonomy(spark, data_dir), name, fold_keywords=fold_keywords)


def by_count(count: str, key: str) -> list[Column]:
    """Report order: count descending, then key (NULL last)."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]

