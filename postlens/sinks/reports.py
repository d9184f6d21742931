"""Small report tables written as one JSON Lines or CSV file, and read back.

Reports are aggregates (a row per country, label or term), so gathering them
into one partition for a single output file is cheap; the heavy work happens
before, in parallel.  ``mode`` is Spark's save mode: by default an existing
folder is an error; ``"overwrite"`` replaces it and is meant for folders the
calling job created itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_VALUE = r"\N"

# A text of backslashes and an N gets one more backslash when written, so none reads like NULL.
LIKE_NULL = r"^\\+N$"


def write_json_report(df: DataFrame, path: str, order: list[Column] | None = None,
                      mode: str = "errorifexists") -> str:
    """Write JSON Lines to ``path`` as one part file.  NULL fields are omitted from a line."""
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode(mode).json(path)
    return path


def read_json_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a JSON Lines report back with an explicit schema; omitted fields read as NULL."""
    return spark.read.schema(schema).json(path)


def write_csv_report(df: DataFrame, path: str, order: list[Column] | None = None,
                     mode: str = "errorifexists") -> str:
    """Write CSV with a header to ``path`` as one part file, every row included.

    Values are quoted, so edge spaces, line breaks and empty strings are kept; NULL is written as ``\\N``
    and the text ``\\N`` as ``\\\\N``.
    """
    out = df.withColumns({c: F.when(F.col(c).rlike(LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                          for c, kind in df.dtypes if kind == "string"}).repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (out.write.mode(mode)
     .option("header", True)
     .option("quoteAll", True)
     .option("nullValue", NULL_VALUE)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV report back with its header and an explicit schema."""
    saved = (spark.read.schema(schema)
             .option("header", True)
             .option("multiLine", True)
             .option("nullValue", NULL_VALUE)
             .option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False)
             .csv(path))
    return saved.withColumns({c: F.when(F.col(c).rlike(LIKE_NULL), F.substring(c, 2, 1 << 30)).otherwise(F.col(c))
                              for c, kind in saved.dtypes if kind == "string"})
