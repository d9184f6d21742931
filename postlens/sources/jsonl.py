"""Text sources: JSON Lines post archives, raw lines and term files.

The archive is read with an explicit schema by default, so no inference pass
runs over the data, and unparsable lines land in ``_corrupt_record`` instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE_TYPE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("place_type", T.StringType()),
])

COORDINATES_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

POSTS_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("place", PLACE_TYPE),
    T.StructField("coordinates", COORDINATES_TYPE),
    T.StructField("_corrupt_record", T.StringType()),
])

POSTS_VIEW = "tweets"


def read_posts_json(spark: SparkSession, path: str, schema: T.StructType | None = POSTS_JSON_SCHEMA,
                    infer: bool = False) -> DataFrame:
    """Read a JSON Lines archive, one post per line.

    With ``infer=True`` the schema is inferred (an extra pass over the data, as
    interactive users expect); otherwise ``schema`` is applied and broken lines
    are kept in ``_corrupt_record``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record")
    if not infer:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The archive as raw, unparsed lines: one ``value`` row per line."""
    return spark.read.text(path)


def read_term_file(spark: SparkSession, path: str) -> DataFrame:
    """A term file, one untrimmed ``value`` row per line."""
    return spark.read.text(path)


def query_posts(spark: SparkSession, posts: DataFrame, sql: str, view: str = POSTS_VIEW,
                args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over ``posts`` registered under ``view``.

    Named parameters (``:name`` in the text) are bound from ``args`` so values
    never need to be pasted into the SQL string.
    """
    posts.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or None)
