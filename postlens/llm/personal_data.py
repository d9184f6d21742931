"""Find and generalise personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Other
words of a line can reveal such a value as surely as the value itself.  How
much a word tells is the pointwise mutual information of word and value over
all lines of the corpus, as a share of the information in the value; words
beyond a threshold are marked as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import DIGEST, ID, materialize, with_row_key
from postlens.operators.partitioning import fits_broadcast

KINDS = ["email", "ip", "card", "phone"]
# Runs are possessive and start where a run starts or the last match ended, so
# that long runs without a match take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that every match passes.
HINTS = {"email": "@", "ip": ".", "phone": "+"}

DISCLOSURE = 0.9       # share of a value's information that a word may not reach
MIN_LINES = 3          # different lines that must show word and value together
TERM = "term"
MAX_BROADCAST_TEXTS = 200_000
LINE_CHARS = 2000      # longer lines are cut between words before words and values are paired


def spans(text: Column, pattern: Column | str, kind: str) -> Column:
    """Leftmost matches as an array of (kind, start, end, value), in characters from 0."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.call_function("split", text, pattern, F.lit(-1))  # the text between the matches gives their places
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    start = lambda acc, x: acc["at"] + F.length(x["gap"])
    return F.aggregate(
        F.arrays_zip(values.alias("value"), gaps.alias("gap")), F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda acc, x: F.when(x["value"].isNull(), acc).otherwise(F.struct(
            (start(acc, x) + F.length(x["value"])).alias("at"),
            F.array_append(acc["found"], F.struct(F.lit(kind).alias("kind"), start(acc, x).alias("start"),
                                                  (start(acc, x) + F.length(x["value"])).alias("end"), x["value"].alias("value"))).alias("found"))),
        lambda acc: acc["found"])


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    def part(i):
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, i: acc + part(i)) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.length(F.ltrim(p, F.lit("0"))) == 0))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def with_base_spans(docs: DataFrame, text_col: str, out: str = "_base") -> DataFrame:
    """Add the pattern matches of all kinds that pass their checks, by kind and start; empty for NULL."""
    text = F.col(text_col)
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def found(kind: str) -> Column:
        likely = text.contains(HINTS[kind]) if kind in HINTS else F.lit(True)
        # The second test spares texts without a match the work on places.
        return F.when(likely & text.rlike(PATTERNS[kind]), F.filter(spans(text, PATTERNS[kind], kind), lambda s: _valid(s, kind)))
    return docs.withColumn(out, F.concat(*(F.coalesce(found(kind), nothing) for kind in KINDS)))


def _lines(text: str) -> Column:
    """The text's lines, long ones in parts."""
    parts = lambda line: F.regexp_extract_all(line, F.lit(rf"(?s).{{1,{LINE_CHARS}}}(?!\S)|\S+"), F.lit(0))
    return F.flatten(F.transform(F.split(text, "\n"), lambda line: F.when(F.length(line) > LINE_CHARS, parts(line)).otherwise(F.array(line))))


def _words_beside(line: Column, found: Column) -> Column:
    """The line's different words in lower case, without those that hold a found value or a part of one."""
    words = F.array_distinct(F.split(F.lower(generalise(line, found)), r"\s+"))
    return F.filter(words, lambda w: (w != "") & ~w.rlike("<(?:" + "|".join(KINDS) + ")>"))


def _lines_with(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` with ``_with_term``, the number of different ``lines`` (_id, _line) that hold each; terms in no line are left out."""
    if fits_broadcast(terms, ["term"]):
        terms = F.broadcast(terms)
    return (lines.select("_id", F.explode_outer(F.split(F.lower("_line"), r"\s+")).alias("term")).join(terms, "term").distinct()
            .groupBy("term", "_most").agg(F.count(F.lit(1)).alias("_with_term")))


def revealing_terms(docs: DataFrame, disclosure: float = DISCLOSURE, min_lines: int = MIN_LINES) -> DataFrame:
    """Words that give away a personal value: ``term`` and ``share`` of the value's information.

    ``docs`` has ``_text``.  Equal lines count once, so copies of a document
    are no evidence.  A word must stand beside the value, not inside it, in
    ``min_lines`` different lines; the share is PMI(word, value) / -log p(value).
    """
    lines = docs.select(F.explode_outer(_lines("_text")).alias("_line"))
    private = with_base_spans(lines.where(F.col("_line").rlike("[0-9@]")), "_line").where(F.size("_base") > 0)
    private = private.select(F.xxhash64("_line").alias("_id"), _words_beside(F.col("_line"), F.col("_base")).alias("_words"),
                             F.array_distinct("_base.value").alias("_values"))
    private = materialize(private.distinct(), "private-lines")
    n = max(lines.agg(F.approx_count_distinct("_line")).first()[0], 1)
    values = private.select("_id", F.explode("_values").alias("_value"))
    # A value that every line holds carries no information to give away.
    often = values.groupBy("_value").agg(F.count(F.lit(1)).alias("_with_value")).where(F.col("_with_value").between(min_lines, n - 1))
    pairs = (private.select("_id", F.explode("_words").alias("term")).join(values.join(often, "_value"), "_id")
             .groupBy("term", "_value").agg(F.count(F.lit(1)).alias("_together"), F.first("_with_value").alias("_with_value"))
             .where(F.col("_together") >= min_lines))
    pairs = materialize(pairs, "terms-with-values")
    # The most lines a word may stand in and still reach the threshold; rounding must not lose a word.
    most = F.col("_together") * F.pow(n / F.col("_with_value"), F.lit(1 - disclosure)) * 1.001
    terms = pairs.groupBy("term").agg(F.max(most).alias("_most"))
    # Common words exceed it in one sixteenth of the lines already, so only rare ones are counted in all.
    lines = lines.withColumn("_id", F.xxhash64("_line"))
    common = _lines_with(lines.where(F.pmod("_id", F.lit(16)) == 0), terms).where("_with_term > _most")
    rare = materialize(terms.join(common, "term", "left_anti"), "rare-terms")
    totals = _lines_with(lines, rare).select("term", "_with_term")
    told = F.log(F.col("_together") * n / (F.col("_with_term") * F.col("_with_value"))) / F.log(n / F.col("_with_value"))
    return (pairs.join(totals, "term").groupBy("term").agg(F.max(told).alias("share")).where(F.col("share") >= disclosure))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, min_lines: int = MIN_LINES) -> DataFrame:
    """Return ``docs`` with ``base_spans`` and ``term_spans``, arrays of (kind, start, end, value).

    Base spans are e-mail addresses, IP addresses with parts up to 255, card
    numbers of 16 to 19 digits that pass the Luhn check and phone numbers of 8
    to 15 digits; matches of one kind do not overlap.  Term spans are words
    that reveal a value (``revealing_terms``), wherever they stand.  Both are
    empty for NULL and empty texts; repeated rows are treated alike.
    """
    rows = with_row_key(docs)
    terms = materialize(revealing_terms(docs.select(F.col("text").alias("_text")), disclosure, min_lines), "revealing-terms")
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    out = with_base_spans(rows, "text", "base_spans")
    if terms.isEmpty():
        return out.withColumn("term_spans", nothing).drop(ID, DIGEST)
    if fits_broadcast(terms, ["term"]):
        terms = F.broadcast(terms)
    held = (rows.select(ID, DIGEST, F.explode_outer(F.split(F.lower("text"), r"\s+")).alias("term")).join(terms, "term")
            .groupBy(ID, DIGEST).agg(F.collect_set("term").alias("_terms")))
    held = materialize(held, "texts-with-terms").withColumnsRenamed({ID: "_term_id", DIGEST: "_term_digest"})
    # Few texts hold such a word; where they fit, the corpus itself is not shuffled.
    if fits_broadcast(held, [], max_rows=MAX_BROADCAST_TEXTS):
        held = F.broadcast(held)
    quoted = F.transform("_terms", lambda t: F.regexp_replace(t, r"([^\p{L}\p{N}\s])", r"\\$1"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)(?:"), F.array_join(quoted, "|"), F.lit(r")(?!\S)"))
    out = out.join(held, out[ID].eqNullSafe(F.col("_term_id")) & (out[DIGEST] == F.col("_term_digest")), "left")
    return (out.withColumn("term_spans", F.when(F.col("_terms").isNotNull(), spans(F.col("text"), pattern, TERM)).otherwise(nothing))
            .drop(ID, DIGEST, "_term_id", "_term_digest", "_terms"))


def generalise(text: Column, found: Column) -> Column:
    """The text with every found value replaced by its kind in angle brackets; spans that overlap an earlier one are skipped."""
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(s["end"].alias("at"), F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
