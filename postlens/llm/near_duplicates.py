"""Groups of near-duplicate texts by an LSH forest of MinHash signatures.

Every text becomes its set of word shingles and a MinHash signature.  The
signature is read in 30 orders.  In each order, texts that share the longest
prefix are neighbours: two values are enough where few texts share them, and
where many do, the depth grows to four.  In a region of few texts each meets
each other one.  Regions that stay crowded hold texts that are alike on the
whole: copies of one original, each edited on its own, or letters from one form.

There each text first meets the most central one, which connects most copies.
Texts of a crowd that are still in different groups are then compared in full,
block by block in tasks of their own, so no link is lost however large the
crowd.  Pairs become links only after their full shingle sets are compared,
and links are followed to connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import materialize
from postlens.operators.partitioning import fits_broadcast

SHINGLE_WORDS = 5
MIN_PERCENT = 80

HASHES = 60             # values of a signature
ORDERS = HASHES // 2    # sets at 0.8 share no two-value prefix once in 10^13 cases, no four-value one once in 10^6
CROWD = 16              # texts of a region that all meet each other, at most
BLOCK = 192             # texts of a crowd in one block
# Signatures of sets at 0.8 agree in fewer values once in about 10^9 cases.
MIN_AGREEMENT = 0.43

WORD_CACHE = 500_000
MAX_BROADCAST_IDS = 500_000
_rng = np.random.default_rng(20)
PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _rng.integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


class _WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int, words: _WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words.

    A-Z count as a-z; words are separated by space and ``\\t`` to ``\\r``.  A text
    with fewer words is one run, one without words has the empty set.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII is lowered and split
    n = len(found)
    if not n:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, n)
    if n < size:
        return _mix(np.array([(hashes * PLACES[:n]).sum() + np.uint64(n)], np.uint64))
    runs = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        runs += hashes[k:n - size + 1 + k] * PLACES[k]
    return np.unique(_mix(runs))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the permutations of 32-bit values."""
    out = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):  # blocks that fit a processor's cache
        np.minimum(out, (values[at:at + 1024, None] * FACTORS + OFFSETS).min(axis=0), out=out)
    return out


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, NULL for empty ones) and ``signature``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py(), shingle_words, words)
                sizes.append(len(s))
                ids.append(xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_id long, signature binary")


def _values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(len(signatures), HASHES)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each set and order: the hashes of its prefixes of two and of four values."""
    first = np.arange(0, HASHES, 2)
    for batch in batches:
        if batch.num_rows:
            values = _values(batch.column("signature")).astype(np.uint64)
            both = lambda a, b: _mix((values[:, a % HASHES] << np.uint64(32)) + values[:, b % HASHES])
            shallow = _mix(both(first, first + 1) + PLACES[:ORDERS])
            deep = _mix(shallow + both(first + 14, first + 27))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.ravel().view(np.int64)) for x in (shallow, deep)] + [pa.array(np.repeat(batch.column("set_id").to_numpy(), ORDERS))],
                ["shallow", "deep", "set_id"])


def _likely(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures allow for a link, with ``likeness``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                like = (_values(batch.column("sig_a")) == _values(batch.column("sig_b"))).mean(axis=1, dtype=np.float32)
                n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
                keep = (like >= MIN_AGREEMENT) & (100 * np.minimum(n_a, n_b) >= min_percent * np.maximum(n_a, n_b))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(like)], ["a", "b", "likeness"]).filter(pa.array(keep))

    side = lambda c: sets.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"sig_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long, likeness float")


def _split(rows: DataFrame, region: str) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of sets that meet in small regions, and the rows of crowded ones with their size ``n``."""
    crowded = materialize(rows.groupBy(region).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD), "crowded-regions")
    if fits_broadcast(crowded, [], max_rows=MAX_BROADCAST_IDS):
        crowded = F.broadcast(crowded)
    pairs = (rows.join(crowded, region, "left_anti").groupBy(region).agg(F.collect_list("set_id").alias("all"))
             .where(F.size("all") > 1).select("all", F.posexplode("all").alias("at", "a"))
             .select("a", F.explode(F.slice("all", F.col("at") + 2, F.lit(CROWD))).alias("b")))
    return pairs, rows.join(crowded, region)


def _meetings(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of sets that meet, and among them those of a crowded region's sets with its most central one."""
    near, many = _split(sets.mapInArrow(_regions, "shallow long, deep long, set_id long"), "shallow")
    deeper, crowd = _split(materialize(many.select("deep", "set_id"), "deeper-regions"), "deep")
    crowd = materialize(crowd.groupBy("set_id").agg(F.collect_list("deep").alias("regions"), F.sum("n").alias("central")), "crowds")
    held = crowd.select("set_id", "central", F.explode("regions").alias("region"))
    centre = held.groupBy("region").agg(F.max(F.struct("central", "set_id")).alias("centre"))
    central = held.join(centre.select("region", F.col("centre.set_id").alias("b")), "region").select(F.col("set_id").alias("a"), "b")
    ordered = lambda pairs: pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    central = materialize(ordered(central), "central-meetings")
    return ordered(near.union(deeper).union(central)), central


def _shingle_sets(wanted: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted sets, each made again from one text that has it."""
    ids = materialize(sets.join(wanted, "set_id", "left_semi").select(F.col("first").alias("_holder")), "set-holders")
    if fits_broadcast(ids, [], max_rows=MAX_BROADCAST_IDS):
        ids = F.broadcast(ids)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            found = [shingle_set(t.as_py(), shingle_words, words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in found], pa.int64()),
                pa.array([s.tobytes() for s in found], pa.binary())], ["set_id", "shingles"])

    made = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_holder"]), "left_semi").select("text").mapInArrow(again, "set_id long, shingles binary")
    return materialize(made.dropDuplicates(["set_id"]), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b), with their other columns, whose full shingle sets are similar enough."""
    columns = pairs.columns

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= min_percent * (len(a) + len(b) - shared))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    table = _shingle_sets(wanted, docs, sets, shingle_words)
    return (pairs.join(table.withColumnsRenamed({"set_id": "a", "shingles": "set_a"}), "a")
            .join(table.withColumnsRenamed({"set_id": "b", "shingles": "set_b"}), "b")
            .mapInArrow(similar, pairs.schema))


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all the sets with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held_by[place] > 1  # other shingles are in no intersection
    _, place = np.unique(place[common], return_inverse=True)
    owner, out = owner[common], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        at = slice(*np.searchsorted(place, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[at], place[at] - start] = 1
        out += held @ held.T
    return out


def _joined_groups(rows: pa.Table, min_percent: int) -> pa.Table:
    """Links (a, b) between the roots of two blocks' groups, as few as connect them."""
    roots = rows["root"].to_pylist()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
    shared, sizes = shared_shingles(sets), np.array([len(s) for s in sets])
    similar = np.triu(100 * shared >= min_percent * (sizes[:, None] + sizes[None, :] - shared), 1)
    group = {root: root for root in roots}

    def top(root: int) -> int:
        while group[root] != root:
            group[root] = root = group[group[root]]
        return root

    links = []
    for i, j in np.argwhere(similar & (np.array(roots)[:, None] != np.array(roots)[None, :])).tolist():
        a, b = top(roots[i]), top(roots[j])
        if a != b:
            group[a] = b
            links.append((roots[i], roots[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _crowd_links(crowds: DataFrame, groups: DataFrame, sets: DataFrame, docs: DataFrame,
                 shingle_words: int, min_percent: int) -> DataFrame | None:
    """Links between the roots of a crowd's groups that similar sets join; None where each crowd is one group.

    Sets are dealt to blocks by size, as sets that differ by more than a quarter cannot be similar.  Every two blocks
    of neighbouring sizes are compared in one go, unless both belong to one group already.
    """
    group = groups.withColumnRenamed("node", "set_id")
    members = crowds.join(sets.select("set_id", "n_shingles"), "set_id").join(group, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    members = materialize(members, "crowd-members")
    parted = members.groupBy("crowd").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("crowd")
    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / min(min_percent, 99))) * (1 - 1e-9))
    open_sets = materialize(members.join(parted, "crowd").withColumn("step", step), "open-crowds")
    if open_sets.isEmpty():
        return None
    # Sets of a large group get blocks of their own, so that two blocks of one group need not meet.
    large = open_sets.groupBy("crowd", "root").agg(F.when(F.count(F.lit(1)) > BLOCK, F.col("root")).alias("large"))
    dealt = open_sets.join(large, ["crowd", "root"]).withColumn("large", F.coalesce("large", F.lit(0)))
    parts = dealt.groupBy("crowd", "step", "large").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    dealt = dealt.join(parts, ["crowd", "step", "large"]).withColumn("block", F.xxhash64("large", F.pmod(F.xxhash64("set_id"), "parts")))
    dealt = materialize(dealt.select("crowd", "step", "block", "set_id", "root"), "crowd-blocks")
    blocks = dealt.groupBy("crowd", "step", "block").agg(F.min("root").alias("x"), F.max("root").alias("y"))
    other = blocks.select("crowd", F.explode(F.array(F.col("step"), F.col("step") - 1)).alias("step"), F.col("step").alias("step_b"),
                          F.col("block").alias("block_b"), F.col("x").alias("x_b"), F.col("y").alias("y_b"))
    met = blocks.join(other, ["crowd", "step"]).where("(step_b > step or block_b >= block) and not (x = y and x_b = y_b and x = x_b)")
    met = materialize(met.select("crowd", "step", "block", "step_b", "block_b").withColumn("meeting", F.monotonically_increasing_id()), "crowd-meetings")
    ends = met.select("meeting", "crowd", "step", "block").union(met.select("meeting", "crowd", "step_b", "block_b")).distinct()
    shingles = _shingle_sets(dealt.select("set_id"), docs, sets, shingle_words)
    rows = ends.join(dealt, ["crowd", "step", "block"]).join(shingles, "set_id").select("meeting", "root", "shingles")
    return materialize(rows.groupBy("meeting").applyInArrow(lambda t: _joined_groups(t, min_percent), "a long, b long"), "crowd-links")


def connected(links: DataFrame, *graph: str) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the links (a, b).

    Links that differ in the columns ``graph`` belong to graphs of their own.

    Alternates two steps: link all larger neighbours of a node to its smallest
    one, then all smaller neighbours.  Both shrink paths, lose no connection and
    make no further links; the number of passes grows with the logarithm of the
    longest path.  It ends when every node is a root or has its root as only neighbour.
    """
    edges = links.where("a <> b").select(*graph, F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = edges.union(edges.select(*graph, "v", "u"))
        nodes = materialize(both.groupBy(*graph, "u").agg(F.min("v").alias("low"), F.max("v").alias("high")), "neighbours")
        least = nodes.select(*graph, F.col("u").alias("node"), F.least("u", "low").alias("root"))
        if nodes.where("low < u and low < high").isEmpty():
            return least
        large = edges.withColumnRenamed("v", "node").join(least, [*graph, "node"]).select(*graph, "u", F.col("root").alias("v"))
        small = large.join(large.groupBy(*graph, "u").agg(F.min("v").alias("m")), [*graph, "u"])
        moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = materialize(small.select(*graph, moved.alias("u"), F.col("m").alias("v")), "links")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after links (a, b) between their roots."""
    return connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two texts are linked when 100 * shared shingles >= ``min_percent`` * all
    shingles of both.  ``component_id`` is the smallest doc_id reachable over
    links, itself included, and ``kept`` marks the rows that carry it.  NULL
    texts and texts without words are linked with nothing.  Rows without a
    doc_id never stand for a group that has one; rows that repeat a doc_id each
    get the group of their own text.
    """
    sketch = materialize(sketches(docs, shingle_words), "sketches")
    sets = sketch.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    sets = materialize(sets, "distinct-sets")
    met, central = _meetings(sets)
    pairs = materialize(_likely(met, sets, min_percent), "meetings")
    # The most similar other text connects most groups.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.struct("likeness", "a", "b").alias("pair"))
    best = ends.groupBy("node").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()
    links = materialize(_confirmed(best, docs, sets, shingle_words, min_percent), "confirmed")
    # Crowds, the sets that meet over central ones, are followed in the same passes as groups, under ids of their own.
    found = connected(links.withColumn("crowds", F.lit(False)).union(central.withColumn("crowds", F.lit(True))), "crowds")
    groups, crowds = (found.where(F.col("crowds") == x).drop("crowds") for x in (False, True))
    # All other pairs matter only where they join two groups.
    root = lambda side: groups.withColumnsRenamed({"node": side, "root": f"root_{side}"})
    rest = (pairs.join(best, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
            .select("a", "b", F.coalesce("root_a", "a").alias("root_a"), F.coalesce("root_b", "b").alias("root_b")).where("root_a <> root_b"))
    more = materialize(_confirmed(materialize(rest, "open-meetings"), docs, sets, shingle_words, min_percent), "confirmed")
    if not more.isEmpty():
        groups = _merged(groups, more.select("root_a", "root_b"))
    if not central.isEmpty():
        crowds = crowds.withColumnsRenamed({"node": "set_id", "root": "crowd"})
        last = _crowd_links(crowds, groups, sets, docs, shingle_words, min_percent)
        if last is not None and not last.isEmpty():
            groups = _merged(groups, last)

    members = sets.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    members = materialize(members.select("set_id", "root", "first"), "members")
    label = members.groupBy("root").agg(F.min("first").alias("component_id"))
    label = members.join(label, "root").select("set_id", "component_id")
    out = sketch.select("doc_id", "n_shingles", "set_id").join(label, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
