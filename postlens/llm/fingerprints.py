"""SimHash fingerprints, and the search for all fingerprints within a Hamming radius.

Pairs of neighbouring words are the terms.  Each term's hash votes for or
against every bit with the term's weight, so texts that share most terms get
fingerprints that differ in few bits.  The search cuts fingerprints into more
blocks than the radius; two that differ in no more bits than that agree in one
block at least, so one table for each block finds them by equality.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize
from postlens.operators.partitioning import fits_broadcast

BITS = 128
WORD_CACHE = 500_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def simhash(text: str, words: _WordHashes) -> np.ndarray:
    """The 128-bit fingerprint of a text as 16 bytes; zeros for a text without words.

    A term that occurs n times weighs sqrt(n).
    """
    found = text.split()
    if not found:
        return np.zeros(BITS // 8, np.uint8)
    h = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    terms, counts = np.unique(h[:-1] * _A + h[1:] * _B if len(h) > 1 else h, return_counts=True)
    votes = np.zeros(BITS, np.float32)
    for at in range(0, len(terms), 4096):
        t = terms[at:at + 4096]
        t = (t ^ (t >> np.uint64(32))) * _B
        both = np.stack([t ^ (t >> np.uint64(29)), (t ^ (t >> np.uint64(31))) * _A], axis=1)
        bits = np.unpackbits(both.view(np.uint8), axis=1).astype(np.float32)
        weights = np.sqrt(counts[at:at + 4096]).astype(np.float32)
        votes += 2 * (weights @ bits) - weights.sum()
    return np.packbits(votes > 0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine of the angle that the differing bits stand for, from 0 (unrelated) to 1 (equal)."""
    return max(0.0, math.cos(math.pi * int(np.unpackbits(a ^ b).sum()) / BITS))


def _with_next_document(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of descending ids, each range followed by the first row of the next.

    ``_range`` and ``_tail`` (1 for the row that follows) with ``_order`` sort
    them; every partition holds whole ranges.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("_order"))
    shares = [i / parts for i in range(1, parts)]
    bounds = rows.agg(F.percentile_approx("_order", shares or [0.5], 10 * parts)).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))
    range_of = F.pandas_udf(lambda x: pd.Series(np.searchsorted(bounds, x.to_numpy(), side="left").astype(np.int32)), "int")
    heads = {r["r"]: r["m"] for r in rows.select("_order").groupBy(range_of("_order").alias("r")).agg(F.max("_order").alias("m")).collect()}
    filled = sorted(heads)  # at most as many as partitions
    above = {r: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}

    def places(order: pd.Series) -> pd.Series:
        ranges = np.searchsorted(bounds, order.to_numpy(), side="left")
        return pd.Series([[2 * r, 2 * above[r] + 1] if o == heads[r] else [2 * r] for r, o in zip(ranges.tolist(), order.tolist())])

    placed = rows.withColumn("_place", F.explode(F.pandas_udf(places, "array<int>")("_order")))
    return (placed.select("doc_id", "text", "_order", F.shiftright("_place", 1).alias("_range"), F.col("_place").bitwiseAND(F.lit(1)).alias("_tail"))
            .repartition(parts, "_range").sortWithinPartitions("_range", "_tail", F.desc("_order"), "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it.

    The edited text replaces the last third of the characters by as many from
    the start of the next document in descending doc_id; the first follows the
    last.  NULL texts count as empty, rows without doc_id come last, rows that
    share one are ordered by text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = _WordHashes(), None
        for batch in batches:
            out = []
            for doc_id, text, place, tail in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_range", "_tail"))):
                text = text or ""
                own = simhash(text, words)
                if held and held[3] == place:
                    last_id, last, last_print, _ = held
                    cut = len(last) // 3
                    edited = last[:len(last) - cut] + text[:cut]
                    print_ = simhash(edited, words)
                    out.append((last_id, len(last), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), last_print.tobytes().hex(),
                                print_.tobytes().hex(), likeness(last_print, print_), likeness(last_print, own)))
                held = None if tail else (doc_id, text, own, place)
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], names)

    return _with_next_document(docs).mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def within_radius(queries: DataFrame, base: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint`` of each query with ``found``, the rows of ``base`` that differ in at most ``radius`` bits.

    Both sides have a ``fingerprint`` of 32 hexadecimal digits.  Equal ones are
    compared once.  The radius may be 0 to 7.
    """
    blocks = next(n for n in (4, 8) if n > radius)
    digits = BITS // 4 // blocks
    keys = F.posexplode(F.array(*(F.substring("fingerprint", 1 + i * digits, digits) for i in range(blocks)))).alias("_block", "_key")
    number = lambda c, at: F.conv(F.substring(c, at, 16), 16, -10).cast("long")
    left = queries.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", keys)
    right = base.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_n")).select(F.col("fingerprint").alias("_other"), "_n", keys)
    if fits_broadcast(left, ["fingerprint"]):
        left = F.broadcast(left)
    pairs = right.join(left, ["_block", "_key"]).select("fingerprint", "_other", "_n").distinct()
    apart = sum(F.bit_count(number("fingerprint", at).bitwiseXOR(number("_other", at))) for at in (1, 17))
    return pairs.where(apart <= radius).groupBy("fingerprint").agg(F.sum("_n").alias("found"))


def fingerprint_documents(docs: DataFrame, every: int = 100, radius: int = 3) -> DataFrame:
    """``edited_fingerprints`` with ``similar``, the number of other documents within ``radius`` bits.

    The search runs for documents whose id is divisible by ``every``; others have NULL.
    """
    prints = materialize(edited_fingerprints(docs), "fingerprints")
    asked = F.col("doc_id") % every == 0
    found = within_radius(prints.where(asked), prints, radius).withColumnRenamed("fingerprint", "_asked")
    return (prints.join(found, asked & (F.col("fingerprint") == F.col("_asked")), "left")
            .withColumn("similar", F.col("found") - 1).drop("_asked", "found"))
