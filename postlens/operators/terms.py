"""Listed terms: cleaning the term file and the substring (contains) join.

The contains join pairs each text with every listed term it contains as a
literal, case-sensitive substring.  For lists up to the broadcast limit Spark
broadcasts the terms and runs a ``BroadcastNestedLoopJoin``: the large post
side is never shuffled, and the pairs feed straight into a partial aggregate.
Texts and terms are compared as bytes there, which finds the same pairs as
comparing them as strings for less CPU.

Longer lists are joined through an index.  A term is filed under the rarest of
its pieces of up to four characters, counted over the texts themselves, so
common word beginnings attract no texts.  Of each text only its row number
and the pieces found in the index are shuffled; each candidate is then
confirmed with ``contains``.  The texts are written once and shuffled once,
however many terms there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import trim_whitespace
from postlens.operators.partitioning import MAX_BROADCAST_ROWS, fits_broadcast, spread
from postlens.session import write_scratch

PIECE = 4
MAX_FILED_PIECES = 4_000_000
ROW, TERM, TEXT_BYTES = "_contains_row", "_contains_term", "_contains_text_bytes"


def clean_terms(term_lines: DataFrame, value: str = "value", line_no: str | None = "line_no",
                out: str = "value") -> DataFrame:
    """Trim edge white space, drop empty results and keep each term once.

    Comparison is exact ('Sun' and 'sun' are two terms).  With a line number
    column, ``first_line`` is the smallest line that yields the term.
    """
    trimmed = trim_whitespace(F.col(value)).alias(out)
    if line_no is None:
        return term_lines.select(trimmed).where(F.col(out) != "").distinct()
    return (term_lines.select(trimmed, F.col(line_no))
            .where(F.col(out) != "")
            .groupBy(out).agg(F.min(line_no).cast("int").alias("first_line")))


def contains_join(left: DataFrame, right: DataFrame, text: str, term: str,
                  max_broadcast: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``left`` rows with ``right`` rows whose ``term`` occurs in ``text``.

    One output row per (left row, right row) pair, however often the term
    occurs.  NULL text matches nothing; an empty term matches every non-NULL
    text.  Column names of the two sides must not clash.
    """
    if fits_broadcast(right, [c for c, t in right.dtypes if t == "string"], max_rows=max_broadcast):
        texts = spread(left).withColumn(TEXT_BYTES, F.col(text).cast("binary"))
        return texts.join(F.broadcast(right), F.contains(F.col(TEXT_BYTES), F.col(term).cast("binary")), "inner").drop(TEXT_BYTES)
    return indexed_contains_join(left, right, text, term)


def _pieces(c: Column, lengths: list[int]) -> Column:
    """Distinct substrings of the given lengths."""
    of_length = lambda n: F.transform(F.sequence(F.lit(1), F.length(c) - n + 1), lambda i: F.substring(c, i, F.lit(n)))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(*[F.when(F.length(c) >= n, of_length(n)).otherwise(none) for n in lengths]))


def indexed_contains_join(left: DataFrame, right: DataFrame, text: str, term: str) -> DataFrame:
    """``contains_join`` for term lists of any length, through each term's rarest piece."""
    rows = write_scratch(left.where(F.col(text).isNotNull()).withColumn(ROW, F.monotonically_increasing_id()), "contains-texts")
    own_length = F.least(F.length(TERM), F.lit(PIECE))
    terms = right.select(F.col(term).alias(TERM)).where(F.col(TERM) != "").distinct()
    lengths = sorted(r[0] for r in terms.select(own_length).distinct().collect())  # 1 to PIECE at most
    if not lengths:
        return rows.join(right, F.col(term) == "").drop(ROW)
    of_term = F.explode(F.filter(_pieces(F.col(TERM), lengths), lambda piece: F.length(piece) == own_length))
    in_texts = rows.select(ROW, F.explode(_pieces(F.col(text), lengths)).alias("_piece"))
    often = in_texts.groupBy("_piece").agg(F.count(F.lit(1)).alias("_texts"))
    ranked = terms.select(TERM, of_term.alias("_piece")).join(often, "_piece", "left").groupBy(TERM).agg(
        F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("n"), "_piece")).alias("_best"))
    # A term with a piece that no text has cannot occur.
    rarest = write_scratch(ranked.where("_best.n > 0").select(TERM, F.col("_best._piece").alias("_piece")), "contains-index")
    filed = rarest.select("_piece").distinct()
    filed = F.broadcast(filed) if fits_broadcast(filed, ["_piece"], max_rows=MAX_FILED_PIECES) else filed
    candidates = in_texts.join(filed, "_piece", "left_semi").join(rarest, "_piece").select(ROW, TERM)
    found = rows.join(candidates, ROW).where(F.col(text).contains(F.col(TERM)))
    pairs = found.join(right, F.col(TERM) == F.col(term)).select(*left.columns, *right.columns)
    return pairs.unionByName(rows.join(right, F.col(term) == "").select(*left.columns, *right.columns))


def term_counts(posts: DataFrame, terms: DataFrame, text: str = "text", term: str = "term",
                keys: tuple[str, ...] = (), count: str = "count") -> DataFrame:
    """Posts rows per term (and per extra key columns) whose text contains it.

    Terms that match nothing give no row.  Only ``text`` and ``keys`` of the
    posts are read, so the Parquet scan is pruned to those columns.
    """
    slim = posts.select(F.col(text).alias("_text"), *keys).where(F.col("_text").isNotNull())
    pairs = contains_join(slim, terms, "_text", term)
    group = [*keys, *[c for c in terms.columns]]
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(count))
