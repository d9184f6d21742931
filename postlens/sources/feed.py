"""Raw lines of the post stream: validation and parsing with an explicit schema.

A line is a status when it is exactly one complete JSON object with a string
field ``text``.  Control notices (deletions, geo scrubs, limits, warnings,
withheld notices) are objects without ``text`` and are ignored, not applied.
All functions work on batch tables and on streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.scores import is_json_object, wrapped_object
from postlens.operators.partitioning import spread

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Fields read from a status line.  ``text`` and ``coordinates`` are read as
# VARIANT so their JSON type can be checked (a string text, an object point).
STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.VariantType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("coordinates", T.VariantType()),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType())])))])),
])

# Status times are written like 'Sun Feb 01 01:01:58 +0000 2026'; the day name
# is dropped before parsing.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parsed_status(value: Column | str = "value") -> Column:
    """The line parsed with ``STATUS_SCHEMA`` (NULL fields where absent)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col, STATUS_SCHEMA)


def _string_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def with_status(df: DataFrame, value: str = "value", schema: T.StructType = STATUS_SCHEMA) -> DataFrame:
    """Add ``_valid`` (one JSON object), ``_status`` (parsed with ``schema``) and ``_text`` (string text).

    Narrow batch inputs are spread over the cluster first; parsing is the
    costly part of every line job.
    """
    valid, status = wrapped_object(F.col(value), schema)
    return (spread(df).withColumn("_parsed", F.struct(valid.alias("ok"), status.alias("status")))
            .withColumn("_valid", F.col("_parsed.ok"))
            .withColumn("_status", F.when(F.col("_valid"), F.col("_parsed.status")))
            .withColumn("_text", _string_field(F.col("_status.text")))
            .drop("_parsed"))


def status_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is one JSON object with a non-null string ``text``."""
    s = with_status(df, value)
    return s.where(F.col("_text").isNotNull()).drop("_valid", "_status", "_text")


def broken_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is not exactly one complete JSON object."""
    return df.where(~is_json_object(F.col(value)))


def created_at(c: Column) -> Column:
    """Parse the status time format as UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(CREATED_AT_FORMAT))


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Typed fields of every line, with unparsable lines kept in ``corrupt_record``."""
    s = with_status(feed)
    st = F.col("_status")
    coords = st["coordinates"]
    return s.select(
        "seq",
        st["id"].alias("post_id"),
        F.col("_text").alias("text"),
        st["user"]["id"].alias("user_id"),
        st["place"]["country"].alias("country"),
        st["lang"].alias("lang"),
        F.try_variant_get(coords, "$.coordinates[0]", "double").alias("lon"),
        F.try_variant_get(coords, "$.coordinates[1]", "double").alias("lat"),
        F.transform(st["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"),
        F.when(~F.col("_valid"), F.col("value")).alias("corrupt_record"),
    )


def archive_rows(feed: DataFrame) -> DataFrame:
    """Status lines as archive rows: parsed fields plus the raw line."""
    s = with_status(feed).where(F.col("_text").isNotNull())
    st = F.col("_status")
    has_geo = F.coalesce(F.schema_of_variant(st["coordinates"]).startswith("OBJECT"), F.lit(False))
    return s.select(
        "seq",
        st["id"].alias("post_id"),
        created_at(st["created_at"]).alias("created_at"),
        F.col("_text").alias("text"),
        st["user"]["id"].alias("user_id"),
        st["place"]["country"].alias("country"),
        st["lang"].alias("lang"),
        has_geo.alias("has_geo"),
        "value",
    )
