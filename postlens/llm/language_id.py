"""Language of a text by known words first, then by ever shorter character n-grams.

Words seen in training score by their log frequency in each language.  An
unseen word backs off: it is covered from the left by the longest known
n-grams, five characters at first and one at last, each step down at a cost.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize

TRAINING_DOCUMENTS = 8_000  # labelled documents that the model is fitted on, at most
VOCABULARY = 20_000         # words and n-grams kept of each language, at most
LONGEST_GRAM = 5
BACKOFF = 0.4               # factor for every character that an n-gram is shorter
UNKNOWN = "und"

NOT_LETTERS = r"[^\p{L}\p{M}]+"
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
WORD_CACHE = 300_000


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, rows: list[tuple[str, str, int, int]]):
        """``rows``: language, gram, its length (0 for a whole word) and its count."""
        self.languages = sorted({r[0] for r in rows})
        at = {lang: i for i, lang in enumerate(self.languages)}
        counts, totals = defaultdict(lambda: np.zeros(len(at))), defaultdict(lambda: np.ones(len(at)))
        for lang, gram, size, n in rows:
            counts[size, gram][at[lang]] += n
            totals[size][at[lang]] += n
        self.scores = {key: np.log((n + 0.5) / totals[key[0]]).astype(np.float32) for key, n in counts.items()}

    def score(self, word: str) -> np.ndarray:
        """Log score of one lower-case word in every language."""
        known = self.scores.get((0, word))
        if known is not None:
            return known
        padded, at, total, parts = f"^{word}$", 0, np.zeros(len(self.languages), np.float32), 0
        while at < len(padded):
            for size in range(min(LONGEST_GRAM, len(padded) - at), 0, -1):
                known = self.scores.get((size, padded[at:at + size]))
                if known is not None:
                    total = total + known + (LONGEST_GRAM - size) * np.log(BACKOFF)
                    parts += 1
                    break
            at += size
        return total / max(parts, 1)


class _WordScores(dict):
    """Row numbers of word scores; row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.n = model, 1
        self.table = np.zeros((WORD_CACHE + 1, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        core = EDGES.sub("", word)
        row = 0
        if core:
            row, self.n = self.n, self.n + 1
            self.table[row] = self.model.score(core)
        self[word] = row
        return row


def train(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Fit the model on ``text`` and ``lang`` of at most about ``max_documents`` rows; NULLs teach nothing."""
    known = docs.where("lang is not null and text is not null")
    share = min(1.0, max_documents / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = (known.select("lang", F.explode_outer(F.split(F.lower("text"), NOT_LETTERS)).alias("gram")).where("gram <> ''")
             .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")))
    words = materialize(words, "training-words")
    padded = F.concat(F.lit("^"), F.col("gram"), F.lit("$"))
    grams = words.select("lang", "n", padded.alias("word")).select("lang", "n", "word", F.explode(
        F.array(*map(F.lit, range(1, LONGEST_GRAM + 1)))).alias("size")).where(F.length("word") >= F.col("size"))
    grams = (grams.select("lang", "n", "size", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - F.col("size") + 1), lambda i: F.substring("word", i, F.col("size")))).alias("gram"))
        .groupBy("lang", "gram", "size").agg(F.sum("n").alias("n")))
    grams = materialize(grams, "training-grams")
    rows = []
    for table in (words.withColumn("size", F.lit(0)), grams):
        for lang in [r["lang"] for r in table.select("lang").distinct().collect()]:
            rows += table.where(F.col("lang") == lang).select("lang", "gram", "size", "n").orderBy(F.desc("n"), "gram").limit(vocabulary).collect()
    return LanguageModel([tuple(r) for r in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the probability of the language among the learned ones.  NULL
    texts, texts without a letter and all texts of an untrained model get
    ``und`` with score 0.  Ties go to the smaller code.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = _WordScores(model)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if not model.languages or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                found, total = text.lower().split(), 0
                for at in range(0, len(found), 50_000):
                    if len(words) > WORD_CACHE - 50_000:
                        words.clear()
                        words.n = 1
                    part = found[at:at + 50_000]
                    total = total + words.table[np.fromiter(map(words.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=np.float64)
                odds = np.exp(total - total.max())
                best = int(odds.argmax())
                langs.append(model.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every text's language with a model of three quarters of the labelled ones.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out of training
    (``held_out``), so the result measures itself against ``lang``.
    """
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
