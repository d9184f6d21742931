"""A corpus from raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next stage starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ID, materialize
from postlens.llm.decontaminate import remove_contaminated
from postlens.llm.line_dedup import remove_repeated_passages
from postlens.llm.near_duplicates import near_duplicate_groups
from postlens.llm.packing import pack_documents
from postlens.llm.quality import select_target_like
from postlens.llm.queries import tokenizer_json
from postlens.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; a NULL id matches NULL."""
    ids = kept.where("kept").select(F.col("doc_id").alias(ID)).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids[ID]), "left_semi")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like the good labelled ones."""
    return _only(docs, select_target_like(docs, read_table(spark, sf_dir, "labels")))


def repeated_passages_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents that had nothing else."""
    # The row number keeps Spark from moving the filter below the cutting, which would then run twice.
    cut = remove_repeated_passages(docs).withColumn("_row", F.monotonically_increasing_id())
    cut = cut.where((F.col("_row") >= 0) & ((F.col("removed_chars") == 0) | (F.trim("text") != ""))).withColumn(
        "n_chars", F.when(F.col("removed_chars") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _only(docs, near_duplicate_groups(docs))


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", repeated_passages_stage),
    ("near duplicates", near_duplicates_stage),
    ("benchmark decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
