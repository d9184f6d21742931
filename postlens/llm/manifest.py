"""Merkle manifest of a dataset: one digest for all rows, and for each row a witness that proves it belongs.

Rows are leaves of an eight-ary hash tree.  The leaves of a group ascend by id; as long as several nodes remain,
every eight consecutive ones become their digest (the last run may be shorter).  What remains is the group's
subroot, and the subroots, ordered by group, become the root in the same way.

The tree is built by appending.  A task appends up to 512 consecutive leaves to a block; a leaf's witness starts
empty and is extended whenever a subtree above the leaf is completed by its last sibling.  The digests of whole
blocks are then appended to blocks of their own, until one is left.  So no task ever holds more than a block, and each
round has a 512th of the rows of the one before.  On the way down, a block's own witness is sent once, ahead of its
nodes, and extends theirs; complete witnesses, which are long, are made where they are used and never shuffled.

Defined results: NULL fields are part of a leaf's digest and differ from empty ones; a NULL group comes first, a
NULL id before others.  Rows with equal ids are ordered by digest, and equal rows are leaves of their own.  An
empty table has an empty manifest.  Columns that are not named as fields are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.common import ID, materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

GROUP, POS, SIZE, LEAF, ROW, PART = "_mk_group", "_mk_pos", "_mk_size", "_mk_leaf", "_mk_row", "_mk_part"
NODE_SCHEMA = f"{GROUP} string, {POS} long, {SIZE} long, {LEAF} string"

# What a block's nodes inherit from above: the block's own witness, and the digests of its group and of the table.
SIBLINGS = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
INHERITED = T.StructType([T.StructField("witness", T.ArrayType(SIBLINGS)), T.StructField("subroot", T.StringType()),
                          T.StructField("root", T.StringType())])
WITNESS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order: ``-`` for NULL, else UTF-8 byte count, ``:`` and the value."""
    def encoded(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(encoded, fields)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to; any other leaf leads elsewhere."""
    return F.aggregate(witness, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all sibling digests of a witness, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda run: F.concat(run["before"], run["after"])), ""), 256)


class OpenBlock:
    """A subtree of ``height`` levels that nodes are appended to in order.

    ``witnesses`` holds a list for each appended node: the siblings before and after it in every run completed so far.
    """

    def __init__(self, height: int):
        self.runs: list[list[tuple[str, range]]] = [[] for _ in range(height)]
        self.witnesses: list[list[tuple[str, str]]] = []
        self.top: str | None = None

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        at = len(self.witnesses)
        self._add(0, digest, range(at - 1, at))

    def _add(self, level: int, digest: str, below: range) -> None:
        if level == len(self.runs):
            self.top = digest
            return
        self.runs[level].append((digest, below))
        if len(self.runs[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            siblings = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for leaf in below:
                self.witnesses[leaf].append(siblings)
        whole = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, whole, range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete the runs that are still open, lowest first, and return the block's digest."""
        for level in range(len(self.runs)):
            if self.runs[level]:
                self._complete(level)
        return self.top


def _height(nodes: int) -> int:
    """Levels a block adds: all of them, or as many as a sequence that fits in one block needs."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT ** levels < nodes:
        levels += 1
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after the other, from sorted rows."""
    rows, key = [], None
    for batch in batches:
        start = 0
        for i, at in enumerate(zip(batch[GROUP].to_pylist(), (pos // BLOCK for pos in batch[POS].to_pylist()))):
            if at != key:
                rows.append(batch.slice(start, i - start))
                if key:
                    yield pa.Table.from_batches(rows)
                rows, start, key = [], i, at
        rows.append(batch.slice(start))
    if key:
        yield pa.Table.from_batches(rows)


def _appended(nodes: pa.Table) -> OpenBlock:
    block = OpenBlock(_height(nodes[SIZE][0].as_py()))
    for digest in nodes[LEAF].to_pylist():
        block.append(digest)
    return block


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node per block: its digest, placed among the blocks of its group."""
    for nodes in _blocks(batches):
        group, pos, size = (nodes[c][0].as_py() for c in (GROUP, POS, SIZE))
        yield pa.RecordBatch.from_pydict({GROUP: [group], POS: [pos // BLOCK], SIZE: [-(-size // BLOCK)], LEAF: [_appended(nodes).close()]})


def _witnessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each block with complete witnesses; the first row of a block holds what they inherit."""
    for rows in _blocks(batches):
        above, subroot, root = (rows[c][0].as_py() for c in INHERITED.names)
        nodes = rows.slice(1).drop_columns(INHERITED.names)
        block = _appended(nodes)
        block.close()
        witnesses = [[{"before": before, "after": after} for before, after in own] + above for own in block.witnesses]
        n = len(witnesses)
        for name, column in zip(INHERITED.names, (pa.array(witnesses, WITNESS), pa.array([subroot] * n), pa.array([root] * n))):
            nodes = nodes.append_column(name, column)
        yield from nodes.to_batches()


def _dealt(nodes: DataFrame) -> DataFrame:
    """Each block's nodes in order in one task, after the row without a digest that they inherit from."""
    return nodes.repartition(GROUP, F.floor(F.col(POS) / BLOCK)).sortWithinPartitions(GROUP, POS, F.col(LEAF).asc_nulls_first())


def _grow(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add witness, subroot and root to every node; ``largest`` is the number of nodes in the longest group.

    A round leaves one node per block, and those are appended in the next round.  ``crown`` gives the last node of
    each group what it inherits.
    """
    tops = materialize(_dealt(nodes.select(GROUP, POS, SIZE, LEAF)).mapInArrow(_tops, NODE_SCHEMA), "manifest-blocks")
    above = crown(tops) if largest <= BLOCK else _grow(tops, -(-largest // BLOCK), crown)
    inherited = above.select(GROUP, (F.col(POS) * BLOCK).alias(POS), *INHERITED.names)
    rows = _dealt(nodes.unionByName(inherited, allowMissingColumns=True))
    return rows.mapInArrow(_witnessed, T.StructType(nodes.schema.fields + INHERITED.fields))


def _placed(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add each row's place in its group and the group's size; also return the largest size.

    The rows are range-sorted, so a group of any size is spread over many tasks.  A sorted task numbers its rows, and
    the counts of the tasks before it, one row per task and group, make those numbers places in the whole group.
    """
    ranged = leaves.repartitionByRange(GROUP, *order).sortWithinPartitions(GROUP, *order)
    ranged = materialize(ranged.withColumns({PART: F.spark_partition_id(), ROW: F.monotonically_increasing_id()}), "manifest-sorted")
    tasks = ranged.groupBy(GROUP, PART).agg(F.count(F.lit(1)).alias("_rows"), F.min(ROW).alias("_first"))
    group = Window.partitionBy(GROUP)
    before = F.sum("_rows").over(group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    tasks = materialize(tasks.select(F.col(GROUP).alias("_g"), F.col(PART).alias("_p"), (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                     F.sum("_rows").over(group).alias(SIZE)), "manifest-tasks")
    placed = ranged.join(tasks, (F.col(GROUP) == F.col("_g")) & (F.col(PART) == F.col("_p")))
    return placed.withColumn(POS, F.col(ROW) + F.col("_shift")).drop("_g", "_p", "_shift", ROW, PART), tasks.agg(F.max(SIZE)).first()[0] or 0


def merkle_manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: id, ``leaf``, ``witness``, ``subroot`` of its group and ``root`` of the table.

    ``fields`` are the columns a leaf commits to, in that order.  ``extra`` adds columns computed from the input row,
    in the same pass over it.  ``folded(leaf, witness)`` of an unchanged row equals ``root``.
    """
    extra = extra or {}
    group = F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0"))  # NULL first, then bytewise
    leaves = materialize(rows.select(F.col(id_col).alias(ID), group.alias(GROUP), row_digest(*map(F.col, fields)).alias(LEAF),
                                     F.monotonically_increasing_id().alias("_mk_copy"), *[c.alias(f"_mk_extra_{n}") for n, c in extra.items()]),
                         "manifest-leaves")
    placed, largest = _placed(leaves, [ID, LEAF, "_mk_copy"])

    def groups_crown(subroots: DataFrame) -> DataFrame:
        """The subroots, in the order of their groups, are the leaves of the tree that ends in the root."""
        ordered = subroots.select(F.lit("").alias(GROUP), F.col(GROUP).alias("_mk_of"), LEAF)
        ordered, groups = _placed(ordered, ["_mk_of"])
        grown = _grow(materialize(ordered, "manifest-subroots"), groups, lambda top: top.select(
            GROUP, POS, F.array().cast(INHERITED["witness"].dataType).alias("witness"), F.lit("").alias("subroot"), F.col(LEAF).alias("root")))
        return grown.select(F.col("_mk_of").alias(GROUP), F.lit(0).cast("long").alias(POS), "witness", F.col(LEAF).alias("subroot"), "root")

    return _grow(materialize(placed, "manifest-placed"), largest, groups_crown).select(
        F.col(ID).alias(id_col), F.col(LEAF).alias("leaf"), *INHERITED.names, *[F.col(f"_mk_extra_{n}").alias(n) for n in extra])
