"""Keyword labelling of posts and raw lines.

``label_columns`` adds one first-match label per taxonomy as a native
expression (see ``functions.labels``); the input is lower-cased once and the
optimizer keeps that projection single.  Dictionaries of any length take the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.labels import (
    Dictionary, all_labels, any_keyword, first_label, label_combination, label_words, load_dictionary,
)
from postlens.functions.text import lower_text
from postlens.operators.partitioning import spread

TEXT_KEY = '"text":'
LOWERED = "_lowered_text"


def post_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw lines the line reports treat as posts: those holding ``"text":``.

    No parsing: cut lines, null texts and notices with a nested text key pass.
    """
    return lines.where(F.col(value).contains(TEXT_KEY))


def dictionaries(taxonomy: DataFrame, names=("activity", "mode", "risk"),
                 fold_keywords: bool = True) -> dict[str, Dictionary]:
    """Load and validate several taxonomies of one table."""
    return {n: load_dictionary(taxonomy, n, fold_keywords=fold_keywords) for n in names}


def with_lowered(df: DataFrame, text: str) -> DataFrame:
    """Spread narrow input and project the lower-cased text once as ``_lowered_text``.

    Every keyword test then reads that column; because it is referenced many
    times, the optimizer keeps the projection instead of inlining ``lower``
    into each test.
    """
    return spread(df).withColumn(LOWERED, lower_text(F.col(text)))


def label_columns(df: DataFrame, text: str, dicts: dict[str, Dictionary],
                  names: dict[str, str] | None = None) -> DataFrame:
    """Add one first-match label column per dictionary (named by ``names``)."""
    names = names or {k: k for k in dicts}
    out = with_lowered(df, text)
    return out.select(*df.columns, *[first_label(F.col(LOWERED), d).alias(names[key])
                                     for key, d in dicts.items()])


def with_all_labels(df: DataFrame, text: str, d: Dictionary, out: str = "labels") -> DataFrame:
    """Add the array of every matching label (priority order, each once)."""
    return with_lowered(df, text).select(*df.columns, all_labels(F.col(LOWERED), d).alias(out))


def with_label_combination(df: DataFrame, text: str, d: Dictionary,
                           out: str = "combination") -> DataFrame:
    """Add all matching labels joined by a space, or the default."""
    return with_lowered(df, text).select(
        *df.columns, label_combination(F.col(LOWERED), d).alias(out))


def with_any_keyword(df: DataFrame, text: str, keywords, out: str = "matched") -> DataFrame:
    """Add whether any keyword occurs in the lower-cased text (NULL text gives NULL)."""
    return with_lowered(df, text).select(*df.columns, any_keyword(F.col(LOWERED), keywords).alias(out))


def label_counts(labels: DataFrame, label: str = "word", count: str = "count") -> DataFrame:
    """Rows per label; labels without rows have no row."""
    return labels.groupBy(label).agg(F.count(F.lit(1)).alias(count))


def mention_words(labelled: DataFrame, labels: str = "labels",
                  unmatched=("NotCategorized", "Others"), out: str = "word") -> DataFrame:
    """One row per word of every label in the ``labels`` array of each row.

    Labels are split at single spaces (empty pieces dropped); rows with no
    label yield the ``unmatched`` words, or nothing when it is empty.
    """
    col = F.col(labels)
    fallback = F.array(*[F.lit(w) for w in unmatched]) if unmatched else F.array().cast(
        "array<string>")
    words = F.when(F.size(col) > 0, label_words(col)).otherwise(fallback)
    return labelled.select(F.explode(words).alias(out))


def with_labels_array(df: DataFrame, text: str, taxonomy: DataFrame, name: str,
                      out: str = "labels", fold_keywords: bool = True) -> DataFrame:
    """Add every matching label of one taxonomy, in priority order."""
    return with_all_labels(df, text, load_dictionary(taxonomy, name, fold_keywords=fold_keywords), out=out)


def label_with_taxonomy(df: DataFrame, text: str, taxonomy: DataFrame, names: dict[str, str],
                        fold_keywords: bool = True) -> DataFrame:
    """Add a first-match label column per taxonomy (``names``: taxonomy -> column)."""
    return label_columns(df, text, dictionaries(taxonomy, tuple(names), fold_keywords), names=names)
