"""The stream filter's track list: token phrases matched against post text.

A phrase matches a text when every one of its tokens is a token of the text,
in any order, after both are lower-cased (tokens are maximal runs of letters
and digits, so ``#kayak`` yields ``kayak``).  Phrases without tokens are
ignored and phrases with equal token lists are one phrase.

Each phrase is filed under its rarest word, and the words are dealt to the
slots of a constant array by their hash.  A text looks up its own words there
and compares only the phrases it finds, so 200,000 phrases cost a text no more
than a hundred.  Nothing is joined or shuffled, and streams work the same way.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.substrings import MAX_INDEX_BYTES
from postlens.functions.text import word_tokens
from postlens.operators.partitioning import spread

TOKENS = "_text_tokens"
SLOT_TYPE = "array<array<struct<id: int, word: string, others: array<string>>>>"


def phrase_table(track_phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """Distinct token lists of the phrases: ``tokens`` and ``phrase`` (joined by a space)."""
    toks = word_tokens(F.col(phrase))
    return (track_phrases.select(toks.alias("tokens"))
            .where(F.size("tokens") > 0)
            .select("tokens", F.array_join("tokens", " ").alias("phrase"))
            .dropDuplicates(["phrase"]))


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def _phrase_slots(phrases: list[list[str]], spark) -> tuple[Column, int]:
    """The phrases as a constant array of slots, each with the phrases whose rarest word falls there."""
    often = Counter(word for tokens in phrases for word in set(tokens))
    rarest = [min(set(tokens), key=lambda word: (often[word], -len(word), word)) for tokens in phrases]
    slots = 1 << max(4, len(phrases).bit_length())
    words = spark.createDataFrame([(word,) for word in sorted(set(rarest))], "word string")
    slot_of = {r["word"]: r["slot"] for r in words.select("word", _slot(F.col("word"), slots).alias("slot")).collect()}
    table: list[list[dict]] = [[] for _ in range(slots)]
    for i, (tokens, word) in enumerate(zip(phrases, rarest)):
        table[slot_of[word]].append({"id": i, "word": word, "others": sorted(set(tokens) - {word})})
    text = json.dumps(table, ensure_ascii=False)
    if len(text.encode()) > MAX_INDEX_BYTES:
        raise ValueError(f"the track list needs more than {MAX_INDEX_BYTES} bytes in every task")
    return F.from_json(F.lit(text), SLOT_TYPE), slots


def _matches(phrases: list[list[str]], spark) -> tuple[Column, Column]:
    """Whether the text's tokens match any phrase, and the numbers of all phrases they match."""
    table, slots = _phrase_slots(phrases, spark)
    near = lambda word: F.get(table, _slot(word, slots))
    fits = lambda word: lambda p: (p["word"] == word) & F.forall(p["others"], lambda other: F.array_contains(F.col(TOKENS), other))
    any_match = F.exists(TOKENS, lambda word: F.exists(near(word), fits(word)))
    matched = F.flatten(F.transform(TOKENS, lambda word: F.transform(F.filter(near(word), fits(word)), lambda p: p["id"])))
    return any_match, matched


def _tokenized(posts: DataFrame, text: str) -> DataFrame:
    return spread(posts.where(F.col(text).isNotNull())).withColumn(TOKENS, F.array_distinct(word_tokens(F.col(text))))


def track_filter(posts: DataFrame, phrases: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``posts`` whose text matches any phrase; NULL text never matches."""
    any_match, _ = _matches([r["tokens"] for r in phrases.select("tokens").collect()], posts.sparkSession)
    return _tokenized(posts, text).where(any_match).drop(TOKENS)


def phrase_hits(posts: DataFrame, phrases: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``posts`` matched by each phrase, zero included: phrase, posts."""
    listed = phrases.select("phrase", "tokens").collect()
    _, matched = _matches([r["tokens"] for r in listed], posts.sparkSession)
    hits = (_tokenized(posts.select(text), text).select(F.explode(matched).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("posts")))
    names = posts.sparkSession.createDataFrame([(i, r["phrase"]) for i, r in enumerate(listed)], "id int, phrase string")
    return names.join(hits, "id", "left").select("phrase", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
