"""Remove passages that several documents repeat.

Texts are cut into lines, and lines at punctuation and between words, so that a
passage pasted into the middle of a line also has pieces of its own.  Chunks end
at the local minima of a rolling hash over the hashes of the pieces.  These
depend only on the words next to them, so text inserted before a passage does
not shift its chunks.  A chunk found in several documents stays in the one with
the smallest id.  Hashes propose repeated chunks; only equal bytes are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.common import DIGEST, ID, materialize, same_row, with_row_key

# A piece ends after a line break or punctuation and, where there was none for 24 characters, after every word.
PIECE_END = r"(?<=[.,;:!?\n])(?![.,;:!?\n])|(?<=[ \t])(?<=[^.,;:!?\n]{24})"
# The same rule as whole pieces, one match after the other, which is faster.  A piece after a space goes on without punctuation.
PIECE = r"\G(?:(?<![ \t])[^.,;:!?\n]{0,23}+)?+[^.,;:!?\n \t]*+(?:[ \t]|[.,;:!?\n]++)"
NEIGHBOURS = 3  # pieces on either side with larger rolling hashes make a boundary; chunks have at least as many pieces
# Repeated runs of fewer characters stay: headlines, greetings, notices.
MIN_RUN_CHARS = 100
# Ends a piece while texts are cut.  Texts that contain it are cut by ``PIECE_END``.
MARK = "\x1e"
# Chunks that more than this share of all chunks equal are joined by broadcast; there are at most 10,000 of them.
HOT_SHARE = 1e-4


def pieces(text: Column) -> Column:
    """The text's pieces as an array; joined, they are the text."""
    return F.when(text.contains(MARK), F.split(text, PIECE_END, -1)).otherwise(F.split(F.regexp_replace(text, PIECE, "$0" + MARK), MARK, -1))


def with_chunks(docs: DataFrame, text_col: str, out: str = "_chunks") -> DataFrame:
    """Add the text's content-defined chunks; joined, they are the text.  NULL gives NULL."""
    # The rolling hash covers a piece and the one before it.  Its local minima are spaced more evenly than its multiples.
    rolling = F.transform("_hashes", lambda h, i: h.bitwiseXOR(F.shiftright(F.coalesce(F.get("_hashes", i - 1), F.lit(0)), 1)))

    def is_minimum(i: Column) -> Column:
        # Nearest neighbours first: most pieces are ruled out by one or two comparisons.
        found = F
        for k in range(1, NEIGHBOURS + 1):
            for other in (i + k, i - k):
                found = found.when(F.get("_rolling", other) <= F.get("_rolling", i), False)
        return found.otherwise(True)

    last = F.size("_pieces") - 1
    ends = F.concat(F.array(F.lit(-1)), F.filter(F.sequence(F.lit(0), last), is_minimum), F.array(last))
    chunks = F.transform(F.sequence(F.lit(1), F.size("_ends") - 1), lambda k: F.array_join(F.slice(
        "_pieces", F.get("_ends", k - 1) + 2, F.get("_ends", k) - F.get("_ends", k - 1)), ""))
    # One step per projection, as later steps read the arrays many times.
    return (docs.withColumn("_pieces", pieces(F.col(text_col)))
            .withColumn("_hashes", F.transform("_pieces", lambda p: F.xxhash64(p)))
            .withColumn("_rolling", rolling)
            .withColumn("_ends", ends)
            .withColumn(out, F.when(F.col(text_col).isNotNull(), chunks))
            .drop("_pieces", "_hashes", "_rolling", "_ends"))


def repeated_runs(docs: DataFrame, min_run_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Runs of chunks that several documents hold, per row key.

    ``docs`` has the row key and ``_text``.  ``_runs`` is an array of (first and
    last chunk position, chunk hashes, repeat); ``repeat`` is false in the
    document that keeps the passage.
    """
    chunked = with_chunks(docs, "_text").select(ID, DIGEST, F.posexplode_outer("_chunks").alias("_at", "_chunk"))
    found = materialize(chunked.where(F.length("_chunk") > 0).select(
        ID, DIGEST, "_at", F.xxhash64("_chunk").alias("_hash"), F.length("_chunk").alias("_chars")), "chunks")
    # Counts are summed in each task before the shuffle, so a chunk that every document holds costs one row per task.
    shared = (found.groupBy("_hash").agg(F.min(ID).alias("_first"), F.max(ID).alias("_last"), F.count(F.lit(1)).alias("_n"),
                                         F.count(ID).alias("_ids"))
              .where((F.col("_first") != F.col("_last")) | ((F.col("_ids") > 0) & (F.col("_ids") < F.col("_n"))))
              .select("_hash", "_first", "_n"))
    shared = materialize(shared, "shared-chunks")
    # Holders of a very frequent chunk stay where they are instead of meeting in one task.
    frequent = F.col("_n") > found.count() * HOT_SHARE
    hot = F.broadcast(shared.where(frequent))
    rest = found.join(hot, "_hash", "left_anti").join(shared.where(~frequent), "_hash")
    held = found.join(hot, "_hash").unionByName(rest).withColumn("_repeat", F.coalesce(F.col(ID) > F.col("_first"), F.lit(True)))
    # Neighbouring positions differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy(ID, DIGEST, "_repeat").orderBy("_at"))
    runs = (held.select(ID, DIGEST, "_repeat", "_at", "_hash", "_chars").distinct()
            .withColumn("_island", F.col("_at") - rank)
            .groupBy(ID, DIGEST, "_repeat", "_island")
            .agg(F.min("_at").alias("first"), F.max("_at").alias("last"), F.sum("_chars").alias("_run_chars"),
                 F.sort_array(F.collect_list(F.struct("_at", "_hash"))).alias("_members"))
            .where(~F.col("_repeat") | (F.col("_run_chars") >= min_run_chars)))
    return runs.groupBy(ID, DIGEST).agg(F.sort_array(F.collect_list(F.struct(
        "first", "last", F.col("_members._hash").alias("hashes"), F.col("_repeat").alias("repeat")))).alias("_runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_run_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``, and ``removed_chars``.

    A passage is a run of chunks of at least ``min_run_chars`` characters that
    also stand in a document with a smaller id; NULL ids count as the largest.
    Repeats inside one document stay, and so do rows that repeat an id with the
    same text.  NULL and empty texts are returned as they are.
    """
    keyed = with_row_key(docs, id_col, text_col)
    runs = repeated_runs(keyed.select(ID, DIGEST, F.col(text_col).alias("_text")), min_run_chars)
    runs = materialize(runs, "repeated-runs").withColumnsRenamed({ID: "_run_id", DIGEST: "_run_digest"})
    marked = keyed.join(runs, keyed[ID].eqNullSafe(F.col("_run_id")) & (keyed[DIGEST] == F.col("_run_digest")), "left")
    # A text with runs is stored as its chunks, so that it is not cut again for the comparison and for the removal.
    marked = with_chunks(marked.drop(ID, DIGEST, "_run_id", "_run_digest").withColumn(
        "_cut_text", F.when(F.col("_runs").isNotNull(), F.col(text_col))), "_cut_text").drop("_cut_text")
    marked = materialize(marked.withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col))), "marked-documents")

    # Byte comparison: all chunks of one hash must be equal.  Of n chunks about n*n/2^65 hashes fail, none in practice.
    members = marked.select("_chunks", F.explode("_runs").alias("_run")).select(F.explode(F.arrays_zip(
        F.slice("_chunks", F.col("_run.first") + 1, F.col("_run.last") - F.col("_run.first") + 1).alias("chunk"),
        F.col("_run.hashes").alias("hash"))).alias("_m")).select("_m.*")
    unequal = [r["hash"] for r in members.distinct().groupBy("hash").count().where("count > 1").select("hash").collect()]

    cuts = F.filter("_runs", lambda r: r["repeat"])
    if unequal:
        cuts = F.filter(cuts, lambda r: ~F.arrays_overlap(r["hashes"], F.array(*map(F.lit, unequal))))
    # What stays lies between the end of one cut and the start of the next.
    after = lambda k: F.coalesce(F.get("_cuts", k - 1)["last"] + 1, F.lit(0))
    until = lambda k: F.coalesce(F.get("_cuts", k)["first"], F.size("_chunks"))
    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_cuts")), lambda k: F.slice(
        "_chunks", after(k) + 1, until(k) - after(k)))), "")
    out = (marked.withColumn("_cuts", cuts).withColumn(text_col, F.coalesce(text_col, F.array_join("_chunks", "")))
           .withColumn("_kept", F.when(F.size("_cuts") > 0, kept).otherwise(F.col(text_col))))
    return (out.withColumn("removed_chars", F.coalesce(F.length(text_col) - F.length("_kept"), F.lit(0)))
            .withColumn(text_col, F.col("_kept")).drop("_kept", "_cuts", "_chunks", "_runs"))
