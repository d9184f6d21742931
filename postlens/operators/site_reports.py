"""The counts behind the site's five reports, from one pass over raw archive lines.

Every line is parsed, labelled and searched for the listed terms once.  It then counts under a handful of
``(report, name)`` pairs, which each task adds up before they are shuffled, so the pass costs the same for one report
as for five.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.substrings import constant_strings, found_ids, keyword_index
from postlens.operators.counts import rollup_tail_by_regroup, top_k
from postlens.operators.labelling import TEXT_KEY, label_with_taxonomy
from postlens.session import write_scratch
from postlens.sources.feed import with_status

CSV_REPORTS = ("activity", "mode", "risk")
COUNTRY_THRESHOLD, TOP_TERMS = 100, 20


def site_counts(lines: DataFrame, terms: list[str], taxonomy: DataFrame) -> DataFrame:
    """``report``, ``name`` and ``count`` before any ranking or roll-up, as a small stored table.

    Labels count for every line that holds a text key, matched with keywords as stored.  Countries and terms count
    for statuses; a status counts once for each distinct term it contains.
    """
    parsed = with_status(lines.select("value")).select(
        "value", F.col("_text").alias("text"), F.col("_status.place.country").alias("country"))
    labelled = label_with_taxonomy(parsed, "value", taxonomy, {name: name for name in CSV_REPORTS}, fold_keywords=False)
    entry = lambda report, name: F.struct(F.lit(report).alias("report"), name.alias("name"))
    found = found_ids(F.col("text"), keyword_index((term, i) for i, term in enumerate(terms)))
    in_text = F.transform(found, lambda i: entry("terms", F.get(constant_strings(terms), i)))
    none = F.array().cast("array<struct<report: string, name: string>>")
    entries = F.concat(
        F.when(F.col("value").contains(TEXT_KEY), F.array(*[entry(name, F.col(name)) for name in CSV_REPORTS])).otherwise(none),
        F.when(F.col("text").isNotNull(), F.array(entry("country", F.col("country")))).otherwise(none),
        F.coalesce(in_text, none))
    counts = labelled.select(F.explode(entries).alias("e")).groupBy("e.report", "e.name").agg(F.count(F.lit(1)).alias("count"))
    return write_scratch(counts, "site-counts")


def report_rows(counts: DataFrame) -> dict[str, DataFrame]:
    """The five reports by name: the country report rolled up, the terms cut to the most frequent, the labels whole."""
    of = lambda report: counts.where(F.col("report") == report).select("name", "count")
    country = rollup_tail_by_regroup(of("country").withColumnRenamed("name", "country"), "country", COUNTRY_THRESHOLD)
    reports = {"country": country.select("country", "count"),
               "terms": top_k(of("terms").withColumnRenamed("name", "value"), TOP_TERMS, "count", "value")}
    return reports | {name: of(name).withColumnRenamed("name", "word") for name in CSV_REPORTS}
