"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (centroids, decontaminate, fingerprints, language_id, license_scan, line_dedup, manifest, near_duplicates,
                          packing, personal_data, quality, sharding, url_filter)
from postlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, by shingles of four words."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document against good labelled text, and whether it is drawn."""
    return quality.select_target_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, a quarter of them held out of training."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def _places(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_places(F.col("base_spans")), 256).alias("base_sha256"),
                        _places(F.concat("base_spans", "term_spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenised document in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())


def fingerprints_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, of an edited copy, and how alike they and the next document are."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the same or other numbers and names."""
    return decontaminate.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def licenses_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states or consists of."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"), license_scan.license_table(spark))


def url_verdicts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def manifest_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, and whether it notices that a third of them lost their capitals."""
    docs = read_table(spark, data_dir, "documents")
    altered = [F.translate("text", CAPITALS, CAPITALS.lower()) if name == "text" else F.col(name) for name in MANIFEST_FIELDS]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.row_digest(*altered))
    found = manifest.merkle_manifest(docs, MANIFEST_FIELDS, extra={"tampered": tampered})
    root = manifest.folded(F.coalesce("tampered", "leaf"), F.col("witness"))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def shards_of_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document by its id, and its shard if one more were added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.number_slots(sharding.assign_shards(docs, ["doc_id"], shards), shards)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def clusters_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids for every embedding vector."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings")).drop("centroid")
