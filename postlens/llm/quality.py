"""Select the part of a corpus that reads like chosen target text.

Two generative models, one of the target and one of the whole corpus, count
hashed n-grams: how words begin, how they end, and whether a word repeats the
one before it.  The ratio of the two is a document's importance.  Gumbel noise
on the log weights turns taking the largest ones into sampling without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize

BUCKETS = 1 << 17       # of each kind of n-gram
TARGET_SAMPLE = 20_000  # labelled documents that the target model is fitted on, at most
PRIOR = 0.5             # n-grams that both models are assumed to have seen as often as expected
NOISE = -3.0            # log ratios above this are within chance for a single n-gram
CHANCE_REPEATS = 6.0    # log ratio that the repeated words of ordinary text reach by chance
REJECT = -5.0           # weights below this say that a document is not target text
TEMPERATURE = 0.25
WORD_CACHE = 500_000
REPEATS = 2 * BUCKETS   # place of the repeated words, followed by the others


class _WordGrams(dict):
    """Buckets of a word's first four and last three characters, packed into one number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        head = xxhash.xxh3_64_intdigest(word[:4]) % BUCKETS
        tail = xxhash.xxh3_64_intdigest(word[-3:]) % BUCKETS
        value = self[word] = (len(word) << 40) + (head << 20) + tail
        return value


def _grams(text: str | None, words: _WordGrams) -> tuple[np.ndarray, int]:
    """Bucket numbers of all word beginnings and ends, and the number of repeated words."""
    found = (text or "").split()
    packed = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
    mask = (1 << 20) - 1
    return np.concatenate([(packed >> 20) & mask, (packed & mask) + BUCKETS]), int((packed[1:] == packed[:-1]).sum())


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of every n-gram over all texts; the result has a fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _WordGrams(), np.zeros(REPEATS + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                grams, repeats = _grams(text.as_py(), words)
                np.add.at(counts, grams, 1)
                counts[REPEATS:] += repeats, max(len(grams) // 2 - 1, 0) - repeats
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["gram", "n"])

    counts = np.zeros(REPEATS + 2)
    for row in docs.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["gram"]] = row["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw frequency of each n-gram, pulled to 0 where counts are small."""
    out = np.zeros(REPEATS + 2)
    for part in (slice(0, BUCKETS), slice(BUCKETS, REPEATS), slice(REPEATS, REPEATS + 2)):
        expected = raw[part] * (target[part].sum() / max(raw[part].sum(), 1))
        out[part] = np.log((target[part] + PRIOR) / (expected + PRIOR))
    out[:REPEATS][out[:REPEATS] > NOISE] = 0
    return out


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``, at most 0: how much less likely the text is as target than as raw text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    keys = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ratios = _WordGrams(), shared.value
        for batch in batches:
            weights = []
            for text in batch.column("text"):
                grams, repeats = _grams(text.as_py(), words)
                others = max(len(grams) // 2 - 1, 0) - repeats
                weights.append(float(ratios[grams].sum() + min(
                    0.0, CHANCE_REPEATS + ratios[REPEATS] * repeats + ratios[REPEATS + 1] * others)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), pa.array(weights, pa.float64())], [*keys, "log_weight"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keys)
    return docs.mapInArrow(run, f"{schema}, log_weight double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, from counts of ever finer ranges; no row is sorted."""
    if k <= 0:
        return float("inf")
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            return low
        part = F.least(F.floor((F.col(column) - low) / step), F.lit(999)).cast("int").alias("part")
        rows = (values.where(F.col(column).between(low, high)).groupBy(part)
                .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for row in sorted(rows, key=lambda r: -r["part"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def select_target_like(docs: DataFrame, labels: DataFrame, target_sample: int = TARGET_SAMPLE, seed: int = 7) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``key`` and ``kept`` for every row of ``docs``.

    Target text are the documents that ``labels`` (doc_id, quality, toxic)
    marks as good and not toxic, at most about ``target_sample`` of them; the
    raw model counts all of ``docs``.  As many documents are drawn as have a
    weight of at least ``REJECT``; rows tied with the last one are drawn too.
    Empty and NULL texts weigh 0.  Without any target text all are kept.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    share = min(1.0, target_sample / max(good.count(), 1))
    good = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    target = gram_counts(docs.join(F.broadcast(good), "doc_id", "left_semi"))
    ratios = log_ratios(target, gram_counts(docs)) if target.any() else np.zeros(REPEATS + 2)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + 0.5) / 2**52
    weighed = materialize(importance(docs.select("doc_id", "text"), ratios)
                          .withColumn("key", F.col("log_weight") / TEMPERATURE - F.log(-F.log(uniform))), "importance")
    cut = kth_largest(weighed, "key", weighed.where(F.col("log_weight") >= REJECT).count())
    return weighed.withColumn("kept", F.col("key") >= cut)
