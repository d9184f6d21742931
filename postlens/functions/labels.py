"""Keyword dictionaries turned into native Column expressions.

A dictionary maps labels to keywords; each label has a priority (1 wins
first).  A label matches a text when any of its keywords is a literal
substring of the (already lower-cased) text: there are no word boundaries, so
``spa`` matches ``space``.

Dictionaries are dimension tables kept by hand.  ``load_dictionary`` validates
one, collects it and turns it into an index (see ``functions.substrings``)
inside the labelling expression, so labelling a post is a narrow map with no
shuffle and no Python, with the same plan for a dictionary of any length.
"""

from __future__ import annotations

import warnings
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.substrings import constant_strings, contains_any, found_ids, keyword_index

# Default label of each built-in taxonomy when no keyword matches.
DEFAULT_LABELS = {"activity": "Others", "mode": "Not_Defined", "risk": "Not_Risky"}


@dataclass(frozen=True)
class Dictionary:
    """Labels in priority order, each with its keywords, plus the default."""

    name: str
    labels: tuple[tuple[str, int, tuple[str, ...]], ...]
    default: str | None

    @property
    def keywords(self) -> list[tuple[str, int]]:
        """Every keyword with the place of its label in priority order."""
        return [(keyword, place) for place, (_, _, keywords) in enumerate(self.labels) for keyword in keywords]

    @property
    def index(self) -> Column:
        return keyword_index(self.keywords)



def dictionary_issues(rows: list[tuple[str, int, str]]) -> list[tuple[str, str | None, str]]:
    """Problems of one taxonomy's ``(label, priority, keyword)`` rows as ``(label, keyword, issue)``.

    The issues are those that ``operators.taxonomy_checks.taxonomy_issues`` reports for a whole table.
    """
    labels_of, priorities, at_priority = defaultdict(set), defaultdict(set), defaultdict(set)
    for label, priority, keyword in rows:
        labels_of[keyword].add(label)
        priorities[label].add(priority)
        at_priority[priority].add(label)
    found = {(label, keyword, "duplicate_row") for (label, _, keyword), n in Counter(rows).items() if n > 1}
    for label, priority, keyword in rows:
        trimmed = keyword.strip(" \t\n\x0b\f\r")
        checks = {"upper_case": keyword != keyword.lower(), "edge_space": keyword != trimmed, "empty_keyword": not trimmed,
                  "shared_keyword": len(labels_of[keyword]) > 1}
        found |= {(label, keyword, issue) for issue, failed in checks.items() if failed}
        if len(priorities[label]) > 1 or len(at_priority[priority]) > 1:
            found.add((label, None, "priority_conflict"))
    return sorted(found, key=lambda issue: (issue[2], issue[0], issue[1] or ""))


def load_dictionary(taxonomy: DataFrame, name: str, default: str | None = None,
                    fold_keywords: bool = True, strict: bool = False) -> Dictionary:
    """Validate and collect one taxonomy of a ``(taxonomy, label, priority, keyword)`` table.

    ``fold_keywords`` lower-cases keywords with the same rule as the text
    (Spark's ``lower``); with ``False`` they are used exactly as stored, so a
    keyword with a capital never matches lower-cased input.  Keywords are never
    trimmed.  A label's priority is its smallest one; equal priorities are
    ordered by label.  Repeated rows are used once.

    Every problem found is named in one warning, or in an error when ``strict``.
    """
    rows = (taxonomy.where((F.col("taxonomy") == name) & F.col("keyword").isNotNull() & F.col("label").isNotNull())
            .select("label", "priority", "keyword", F.lower("keyword").alias("folded")).collect())
    _report_issues(name, dictionary_issues([(r["label"], r["priority"], r["keyword"]) for r in rows]), fold_keywords, strict)
    by_label: dict[str, tuple[int, set[str]]] = {}
    for r in rows:
        prio, kws = by_label.get(r["label"], (r["priority"], set()))
        kws.add(r["folded"] if fold_keywords else r["keyword"])
        by_label[r["label"]] = (min(prio, r["priority"]), kws)
    ordered = sorted(by_label.items(), key=lambda kv: (kv[1][0], kv[0]))
    labels = tuple((label, prio, tuple(sorted(kws))) for label, (prio, kws) in ordered)
    return Dictionary(name=name, labels=labels, default=DEFAULT_LABELS.get(name) if default is None else default)


ISSUE_MEANING = {
    "duplicate_row": "are entered twice", "edge_space": "have a space at an edge, which must match too",
    "empty_keyword": "are blank and match almost every text", "shared_keyword": "belong to several labels",
    "priority_conflict": "labels share a priority or have several", "upper_case": "with capitals never match lower-cased text",
}


def _report_issues(name: str, issues: list[tuple[str, str | None, str]], folded: bool, strict: bool) -> None:
    by_kind: dict[str, list[str]] = defaultdict(list)
    for label, keyword, issue in issues:
        if not (folded and issue == "upper_case"):
            by_kind[issue].append(label if keyword is None else keyword)
    if not by_kind:
        return
    text = f"taxonomy {name!r}: " + "; ".join(
        f"{len(found)} {ISSUE_MEANING[issue]} ({', '.join(found[:5])})" for issue, found in by_kind.items())
    if strict:
        raise ValueError(text)
    warnings.warn(text, stacklevel=3)


def any_keyword(text: Column, keywords) -> Column:
    """True when any keyword is a substring of ``text``; NULL text gives NULL."""
    return contains_any(text, keyword_index((keyword, 0) for keyword in keywords))


def _label_at(d: Dictionary, place: Column) -> Column:
    return F.get(constant_strings(label for label, _, _ in d.labels), place)


def first_label(text: Column, d: Dictionary, default: str | None = None) -> Column:
    """The matching label with the smallest priority, else the default."""
    found = _label_at(d, F.array_min(found_ids(text, d.index)))
    return F.coalesce(found, F.lit(d.default if default is None else default))


def all_labels(text: Column, d: Dictionary) -> Column:
    """Every matching label once, in priority order; an empty array when none."""
    places = F.coalesce(F.array_sort(F.array_distinct(found_ids(text, d.index))), F.array().cast("array<int>"))
    return F.transform(places, lambda place: _label_at(d, place))


def label_combination(text: Column, d: Dictionary, default: str | None = None) -> Column:
    """All matching labels joined by one space, or the default when none match."""
    fallback = F.lit(d.default if default is None else default)
    return F.coalesce(F.nullif(F.array_join(all_labels(text, d), " "), F.lit("")), fallback)


def label_words(labels: Column) -> Column:
    """Split each label at single spaces into words, dropping empty pieces."""
    words = F.flatten(F.transform(labels, lambda lab: F.split(lab, " ")))
    return F.filter(words, lambda w: w != F.lit(""))
