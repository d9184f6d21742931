"""Validation of keyword dictionaries before a labelling job uses them.

The dictionary is a small table; the checks are ordinary aggregates, and the
shadowing test pairs keywords through the same size-checked contains join
that matches terms against posts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.terms import contains_join

ISSUE_COLUMNS = ["taxonomy", "label", "keyword", "issue"]


def taxonomy_issues(taxonomy: DataFrame) -> DataFrame:
    """One row per problem: taxonomy, label, keyword, issue.

    Issues: ``duplicate_row``, ``upper_case``, ``edge_space``,
    ``empty_keyword``, ``shared_keyword`` (one row per label using a keyword
    that another label of the taxonomy also uses) and ``priority_conflict``
    (keyword NULL; a label with several priorities or sharing one with another
    label).
    """
    t = taxonomy.select("taxonomy", "label", "priority", "keyword")
    trimmed = F.regexp_replace("keyword", r"^\s+|\s+$", "")
    dup = (t.groupBy("taxonomy", "label", "priority", "keyword").count()
           .where(F.col("count") > 1)
           .select("taxonomy", "label", "keyword", F.lit("duplicate_row").alias("issue")))
    upper = t.where(F.col("keyword") != F.lower("keyword")).select(
        "taxonomy", "label", "keyword", F.lit("upper_case").alias("issue"))
    edge = t.where(F.col("keyword") != trimmed).select(
        "taxonomy", "label", "keyword", F.lit("edge_space").alias("issue"))
    empty = t.where(trimmed == "").select(
        "taxonomy", "label", "keyword", F.lit("empty_keyword").alias("issue"))
    pairs = t.select("taxonomy", "label", "keyword").distinct()
    shared_kw = (pairs.groupBy("taxonomy", "keyword").agg(F.count(F.lit(1)).alias("labels"))
                 .where(F.col("labels") > 1).drop("labels"))
    shared = pairs.join(shared_kw, ["taxonomy", "keyword"]).select(
        "taxonomy", "label", "keyword", F.lit("shared_keyword").alias("issue"))
    label_prio = t.select("taxonomy", "label", "priority").distinct()
    multi = (label_prio.groupBy("taxonomy", "label").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select("taxonomy", "label"))
    same_prio = (label_prio.groupBy("taxonomy", "priority").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1).drop("n"))
    sharing = label_prio.join(same_prio, ["taxonomy", "priority"]).select("taxonomy", "label")
    conflict = multi.unionByName(sharing).select(
        "taxonomy", "label", F.lit(None).cast("string").alias("keyword"),
        F.lit("priority_conflict").alias("issue"))
    parts = [dup, upper, edge, empty, shared, conflict]
    return reduce(DataFrame.unionByName, parts).distinct()


def dead_labels(taxonomy: DataFrame) -> DataFrame:
    """Labels that can never win a first match against lower-cased input.

    A keyword is usable when it equals its lower-cased form.  A usable keyword
    is shadowed when a label of the same taxonomy with a smaller priority has a
    keyword contained in it.  Output: taxonomy, label, priority, reason
    (``upper_case_only`` or ``shadowed``).
    """
    t = taxonomy.select("taxonomy", "label", "priority", "keyword").distinct()
    prio = t.groupBy("taxonomy", "label").agg(F.min("priority").alias("priority"))
    kws = (t.select("taxonomy", "label", "keyword")
           .join(prio, ["taxonomy", "label"])
           .withColumn("usable", F.col("keyword") == F.lower("keyword")))
    usable = kws.where("usable")
    shadows = kws.select(F.col("taxonomy").alias("s_taxonomy"), F.col("priority").alias("s_priority"),
                         F.col("keyword").alias("s_keyword"))
    shadowed = (contains_join(usable, shadows, "keyword", "s_keyword")
                .where((F.col("s_taxonomy") == F.col("taxonomy")) &
                       (F.col("s_priority") < F.col("priority")))
                .select("taxonomy", "label", "keyword").distinct()
                .withColumn("shadowed", F.lit(True)))
    status = (kws.join(shadowed, ["taxonomy", "label", "keyword"], "left")
              .withColumn("alive", F.col("usable") & F.col("shadowed").isNull()))
    per_label = status.groupBy("taxonomy", "label", "priority").agg(
        F.max("usable").alias("any_usable"), F.max("alive").alias("any_alive"))
    return (per_label.where(~F.col("any_alive"))
            .select("taxonomy", "label", F.col("priority").cast("int").alias("priority"),
                    F.when(~F.col("any_usable"), F.lit("upper_case_only"))
                    .otherwise(F.lit("shadowed")).alias("reason")))
