"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_path

# Names of columns that operators add for their own joins; input columns may
# have any other name.
ID, TEXT, DIGEST = "_llm_id", "_llm_text", "_llm_digest"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread of the written files, not
    a recomputation, and several readers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of each row under private names, other columns dropped."""
    return docs.select(F.col(id_col).alias(ID), F.col(text_col).alias(TEXT))


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the private key (id, text digest).

    Rows equal in both are copies of one document and always share a decision;
    rows that only share an id are judged apart.
    """
    return docs.withColumns({ID: F.col(id_col), DIGEST: F.xxhash64(F.col(text_col))})


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the private key; NULL ids match each other."""
    return left[ID].eqNullSafe(right[ID]) & (left[DIGEST] == right[DIGEST])
