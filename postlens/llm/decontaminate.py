"""Find benchmark questions in documents, re-parameterised ones included.

Texts become templates: numbers, units after numbers and names turn into typed
placeholders, and other words into lower case.  The benchmark tells names from
other words, so copies in capitals, title case or lower case have the same
template.  Windows of template words meet the benchmark's in a
hash join, so a question with other numbers or names is still found, and so is
one with words replaced, added or left out.  The values that fill the
placeholders must then correspond one to one, which tells a rewritten question
from an accidental run of common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.common import DIGEST, ID, materialize, same_row, with_row_key
from postlens.operators.partitioning import fits_broadcast

# Private-use characters stand for the placeholder types.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
SLOTS = f"{NUMBER}{NAME}{UNIT}"
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "hour", "minutes", "minute",
         "seconds", "second", "days", "day", "weeks", "years", "miles", "feet", "inches", "meters", "metres",
         "kilometers", "kilometres", "grams", "kilograms", "liters", "litres", "pounds", "dollars", "euros", "cents"]
SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"

WINDOW_WORDS = 8
MIN_COVERAGE = 0.5
# Words that may be added or left out between two runs of one copy.
MAX_DRIFT = 8


def raw_words(text: Column) -> Column:
    """Words and numbers of a text in order, with an empty word first or last where punctuation is; NULL for NULL."""
    return F.split(text, SEPARATORS, -1)


def benchmark_vocabulary(items: DataFrame) -> tuple[list[str], list[str]]:
    """Lower-case forms of the items' names and of their other words.

    A name is a word that the benchmark never has in lower case.  The lists grow with the benchmark's vocabulary, not
    with the documents.
    """
    words = items.select(F.explode("_raw").alias("w")).where("w <> ''").groupBy(F.lower("w").alias("low")).agg(
        F.min(F.col("w") != F.lower("w")).alias("is_name")).collect()
    return [r["low"] for r in words if r["is_name"]], [r["low"] for r in words if not r["is_name"]]


def template_words(words: Column, low: Column, names: list[str], others: list[str]) -> Column:
    """The words in lower case (``low``), with placeholders for numbers, names and units after numbers.

    Words that the benchmark does not have are names if they have a capital.
    """
    is_number = lambda w: w.between("0", "9\uffff")
    before = lambda i: F.coalesce(F.get(words, i - 1), F.lit(""))

    def template(w: Column, i: Column) -> Column:
        lowered = F.get(low, i)
        is_name = F.when(w == lowered, lowered.isin(names)).otherwise(~lowered.isin(others))
        return F.when(is_number(w), NUMBER).when(is_name, NAME).when(is_number(before(i)) & lowered.isin(UNITS), UNIT).otherwise(lowered)

    return F.transform(words, template)


def _windows(words: Column, size: int) -> Column:
    """Position and hash of every run of ``size`` hashed words; NULL for shorter arrays."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda i: F.struct(i.alias("at"), F.xxhash64(*(F.get(words, i + (k - 1)) for k in range(size))).alias("hash"))))


def _distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document row and a benchmark item whose template it holds.

    A pair is reported when a passage of the text has at least ``min_coverage``
    of the item's windows of ``window`` template words and the values in their
    placeholders correspond one to one to the item's.  A passage may have up to
    ``MAX_DRIFT`` words more or fewer than the item between its runs.  Items
    with fewer words are one window; texts and items that are NULL or have no
    word match nothing.  Returns the private row key, ``item_id``, ``coverage`` (0 to 1)
    and ``verbatim`` (no value differs), one row for each pair; repeated rows
    of ``docs`` count as one.
    """
    items = benchmark.select("item_id", raw_words(F.col("text")).alias("_raw"))
    names, others = benchmark_vocabulary(items)
    template = template_words(F.col("_raw"), F.col("_low"), names, others).alias("_words")
    lower_words = F.transform("_raw", F.lower).alias("_low")
    items = (items.select("*", lower_words).select("item_id", "_raw", template).where(F.exists("_words", lambda w: w != "")).distinct()
             .withColumns({"_size": F.least(F.size("_words"), F.lit(window)), "_item": F.xxhash64("item_id", "_raw")}))
    items = materialize(items, "benchmark-words")
    # At most ``window`` sizes: that of short items and the full one.
    sizes = sorted(r["_size"] for r in items.select("_size").distinct().collect()) or [window]
    nothing = F.array().cast("array<struct<at:int,hash:bigint>>")
    parts = [_windows(F.col("_hashes"), size) for size in sizes]
    of_item = F.coalesce(*(F.when(F.col("_size") == size, part) for size, part in zip(sizes, parts)))
    of_text = F.concat(*(F.coalesce(part, nothing) for part in parts)) if len(parts) > 1 else parts[0]
    hashes = F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes")
    table = (items.select("_item", "_size", "_words", hashes).select("_item", (F.size("_words") - F.col("_size") + 1).alias("_windows"),
                          F.explode_outer(of_item).alias("_w"))
             .select("_item", "_windows", F.col("_w.at").alias("_item_at"), F.col("_w.hash").alias("_hash")))
    if fits_broadcast(table, []):
        table = F.broadcast(table)

    keyed = with_row_key(docs).select(ID, DIGEST, F.col("text").alias("_text"))
    words = keyed.select(ID, DIGEST, raw_words(F.col("_text")).alias("_raw")).select(
        ID, DIGEST, "_raw", lower_words).select(ID, DIGEST, template).select(ID, DIGEST, hashes)
    met = (words.select(ID, DIGEST, F.explode_outer(of_text).alias("_w"))
           .select(ID, DIGEST, F.col("_w.at").alias("_at"), F.col("_w.hash").alias("_hash"))
           .join(table, "_hash"))
    # Windows of one copied run share the shift between the two positions; a word more or less starts the next run.
    runs = (met.groupBy(ID, DIGEST, "_item", (F.col("_at") - F.col("_item_at")).alias("_shift"))
            .agg(F.first("_windows").alias("_windows"), F.collect_set("_item_at").alias("_places")))
    nearby = Window.partitionBy(ID, DIGEST, "_item").orderBy("_shift").rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    runs = (runs.withColumn("_runs", F.collect_list(F.struct(F.size("_places").alias("n"), "_shift", "_places")).over(nearby))
            .withColumn("coverage", F.size(F.array_distinct(F.flatten("_runs._places"))) / F.col("_windows"))
            .where(F.col("coverage") >= min_coverage)
            .select(ID, DIGEST, "_item", "coverage", F.sort_array("_runs", asc=False).alias("_runs")).distinct())
    runs = materialize(runs, "benchmark-runs")

    # The values behind the placeholders; where runs overlap, the longest one tells the place in the text.
    found = runs.join(items, "_item").withColumnsRenamed({ID: "_run_id", DIGEST: "_run_digest"})
    texts = keyed.join(found, keyed[ID].eqNullSafe(F.col("_run_id")) & (keyed[DIGEST] == F.col("_run_digest")))
    texts = texts.withColumn("_doc_raw", raw_words(F.col("_text"))).drop("_text")
    shift = lambda p: F.get(F.filter("_runs", lambda r: F.exists(
        r["_places"], lambda at: p.between(at, at + F.col("_size") - 1))), F.lit(0))["_shift"]
    matched = F.filter(F.transform(
        F.sequence(F.lit(1), F.size("_words")),
        lambda p: F.struct(F.get("_words", p - 1).alias("word"), F.get("_raw", p - 1).alias("item"), shift(p).alias("shift"), p.alias("at"))),
        lambda x: x["shift"].isNotNull())
    is_slot = lambda x: F.lit(SLOTS).contains(x["word"])
    slots = F.transform(F.filter("_matched", is_slot), lambda x: F.struct(
        x["word"], F.lower(x["item"]).alias("item"), F.lower(F.get("_doc_raw", x["at"] + x["shift"] - 1)).alias("doc")))
    pairs = texts.withColumn("_matched", matched).select(
        ID, DIGEST, "item_id", "coverage", slots.alias("_slots"), F.exists("_matched", lambda x: ~is_slot(x)).alias("_literal"))
    verbatim = F.col("_slots.item") == F.col("_slots.doc")
    fits = (_distinct(F.col("_slots")) == _distinct(F.col("_slots.item"))) & (_distinct(F.col("_slots")) == _distinct(F.col("_slots.doc")))
    # Placeholders alone fit any row of numbers or names, so there the values must be the item's.
    fits &= F.col("_literal") | verbatim
    return (pairs.where(fits).groupBy(ID, DIGEST, "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max(verbatim).alias("verbatim")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``verbatim`` of every leaked item."""
    return find_benchmark_items(docs, benchmark).select(F.col(ID).alias("doc_id"), "item_id", "coverage", "verbatim")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns stay as they are."""
    leaked = materialize(find_benchmark_items(docs, benchmark).select(ID, DIGEST).distinct(), "leaked-rows")
    keyed = with_row_key(docs)
    return keyed.join(leaked, same_row(keyed, leaked), "left_anti").drop(ID, DIGEST)
