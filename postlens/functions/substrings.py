"""Search for many keywords in a text at once, as one native expression.

The keywords are a literal of the plan: an array sorted by their first three characters.  A text is tested for each
of these beginnings, and only for the keywords of those it contains, so 20,000 keywords cost a few thousand tests.
The expression has the same form for ten keywords and for a hundred thousand; it needs no join, shuffle or row ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_LENGTH = 3
INDEX_TYPE = "array<struct<piece: string, entries: array<struct<keyword: string, id: int>>>>"

# Every task holds the index; this bounds it far below an executor's memory.
MAX_INDEX_BYTES = 64 << 20


def index_json(keywords: Iterable[tuple[str, int]]) -> str:
    """The index of ``(keyword, id)`` pairs as JSON text."""
    by_piece: dict[str, list[dict]] = {}
    for keyword, number in sorted(set(keywords)):
        by_piece.setdefault(keyword[:PIECE_LENGTH], []).append({"keyword": keyword, "id": number})
    text = json.dumps([{"piece": piece, "entries": entries} for piece, entries in sorted(by_piece.items())], ensure_ascii=False)
    if len(text.encode()) > MAX_INDEX_BYTES:
        raise ValueError(f"the keywords need more than {MAX_INDEX_BYTES} bytes; join them as a table instead")
    return text


def keyword_index(keywords: Iterable[tuple[str, int]]) -> Column:
    """The index as a constant; the optimizer parses it once, not per row."""
    return F.from_json(F.lit(index_json(keywords)), INDEX_TYPE)


def constant_strings(values: Iterable[str]) -> Column:
    """A constant array of strings, also for very many."""
    return F.from_json(F.lit(json.dumps(list(values), ensure_ascii=False)), "array<string>")


def found_ids(text: Column, index: Column) -> Column:
    """Ids of the keywords that ``text`` contains, one per keyword; empty for NULL text.

    ``text`` is read for every test, so pass a column, not a costly expression.
    """
    near = F.filter(index, lambda group: F.contains(text, group["piece"]))
    return F.flatten(F.transform(near, lambda group: F.transform(
        F.filter(group["entries"], lambda entry: F.contains(text, entry["keyword"])), lambda entry: entry["id"])))


def contains_any(text: Column, index: Column) -> Column:
    """Whether ``text`` contains any keyword; NULL text gives NULL."""
    found = F.exists(index, lambda group: F.contains(text, group["piece"]) & F.exists(
        group["entries"], lambda entry: F.contains(text, entry["keyword"])))
    return F.when(text.isNotNull(), found)


def found_ids_sql(text: str, index: str) -> str:
    """``found_ids`` as SQL text; ``text`` is an SQL expression and ``index`` an SQL literal of ``index_json``."""
    return (f"get(transform(array({text}), t -> flatten(transform("
            f"filter(from_json({index}, '{INDEX_TYPE}'), g -> contains(t, g.piece)), "
            f"g -> transform(filter(g.entries, e -> contains(t, e.keyword)), e -> e.id)))), 0)")
