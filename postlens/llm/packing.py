"""Pack tokenised documents into sequences of a fixed length, best fit first.

Documents are cut only where they exceed a whole sequence.  Pieces of one
length are interchangeable, so the packing works on lengths: from the longest
to the shortest, each length is one bulk step in which all its pieces go to the
tightest gaps that hold them (the successors of the length among the sorted
gaps), ranks decide which piece takes which gap, and the gaps shrink before the
next step.  There are at most as many lengths as a sequence has tokens,
whatever the size of the corpus; pieces themselves never leave the tasks.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from postlens.llm.common import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Texts of these characters split into words as the tokenizer does it.
PLAIN_TEXT = re.compile(r"[\t\n\r -~¡-¬®-ÿ]*")
LETTERS, NUMBERS = r"a-zªµºß-öø-ÿ", r"0-9²³¹¼-¾"
WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")
WORD_CACHE = 600_000


class WordTokens(dict):
    """Token ids of texts as little-endian 32-bit values, each distinct word tokenised once."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The merges work on words whose bytes are written as printable characters.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {code: split(chr(code))[0][0] for code in range(0xA1, 0x100) if code != 0xAD}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        parts = WORD.findall(word)
        if len(parts) == 1:
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))], "<u4").tobytes()
        else:
            ids = b"".join([self[part] for part in parts])
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if "<|" in text or not PLAIN_TEXT.fullmatch(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    ``_part`` and ``_slot`` number the pieces of one length within a task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = WordTokens(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows, columns = [], ([], [], [], [], [])
            for row, text in enumerate(batch.column("text")):
                ids = words.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part_ids = ids[at:at + 4 * capacity]
                    length = len(part_ids) // 4
                    rows.append(row)
                    for column, value in zip(columns, (piece, at // 4, length, zlib.crc32(part_ids), seen[length])):
                        column.append(value)
                    seen[length] += 1
            piece, start, length, crc, slot = columns
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(np.full(len(rows), part, np.int32)),
                pa.array(slot, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32", "_part", "_slot"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, _part int, _slot long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: runs of (length, first rank, first sequence, pieces a sequence, offset).

    Piece r of a run lies in sequence ``first + r // pieces`` at ``offset + r % pieces * length``.
    """
    runs, gaps, ranges, opened = [], [], defaultdict(list), 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not ranges[gap]:
                insort(gaps, gap)
            ranges[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)  # the tightest gap that holds the piece
            if at < len(gaps):
                gap = gaps[at]
                first, n = ranges[gap].pop()
                if not ranges[gap]:
                    del gaps[at]
            else:
                gap, first = capacity, opened
                n = -(-left // (gap // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < n:  # one more sequence takes what is left
                runs.append((length, rank, first + full, left, capacity - gap))
                leave(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(gap, first + full, n - full)
    return runs


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece.

    ``tokenizer_json`` is the content of a tokenizer file.  Every document, an
    empty or NULL text included, ends with token 1; ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit values.  Each row of
    ``docs`` is packed, repeated ones too.
    """
    pieces = materialize(token_pieces(docs, tokenizer_json, capacity), "token-pieces")
    by_part = pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(best_fit(counts, capacity)) or np.zeros((0, 5)), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, first, each, offset = runs.T
        key = (length << 48) + first_rank
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(key, (own << 48) + rank, side="right") - 1
            r = rank - first_rank[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first[at] + r // each[at]), pa.array(offset[at] + r % each[at] * own)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.join(offsets, ["_part", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("_before") + F.col("_slot")).alias("_rank"))
            .mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
