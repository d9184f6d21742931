"""The Merkle manifest against a recursive reading of the same tree, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from postlens.llm.manifest import FANOUT, OpenBlock, folded, merkle_manifest, row_digest, witness_digest

FIELDS = ("doc_id", "lang", "text")
SCHEMA = "doc_id long, lang string, text string, root string, witness int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes):
    """Root of the nodes, and for each the sibling digests before and after it per level."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_under = [], []
        for start in range(0, len(nodes), FANOUT):
            run = nodes[start:start + FANOUT]
            for i in range(len(run)):
                for member in under[start + i]:
                    proofs[member].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha("".join(run)))
            above_under.append([m for u in under[start:start + FANOUT] for m in u])
        nodes, under = above, above_under
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots, inner = [], {}
    for g in order:
        members = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, proofs = climb([leaf(r) for r in members])
        subroots.append(subroot)
        inner[g] = [(r, p, subroot) for r, p in zip(members, proofs)]
    root, upper = climb(subroots)
    return sorted((str(r[0]), leaf(r), subroot, root, sha("".join(b + a for b, a in p + upper[k])))
                  for k, g in enumerate(order) for r, p, subroot in inner[g])


@pytest.fixture(scope="module")
def rows():
    """Groups of one row, of exactly one run or block, and of several blocks; NULLs, empty and long texts, repeated rows."""
    rng = random.Random(4)
    sizes = {"en": 1300, "de": 512, "fr": 8, "es": 1, "": 9, None: 65, "é": 513}
    ids = list(range(5000))
    rng.shuffle(ids)
    out = [(ids.pop(), g, f"Text {rng.random()} ü", "x", 1) for g, n in sizes.items() for _ in range(n)]
    out += [(7001, "en", None, None, None), (7002, "en", "", "x", 1), (None, "en", "No id", "x", 1), (7003, "en", "Long " * 50_000, "x", 1)]
    return out + [out[0]] * 20


def test_manifest_equals_recursive_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = merkle_manifest(docs, FIELDS, extra={"lowered": row_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))})
    assert got.columns == ["doc_id", "leaf", "witness", "subroot", "root", "lowered"]
    got = got.withColumns({"proof": witness_digest(F.col("witness")), "same": folded(F.col("leaf"), F.col("witness")),
                           "altered": folded(F.col("lowered"), F.col("witness"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)
    assert all(r.same == r.root for r in got)
    assert all((r.altered == r.root) == (r.lowered == r.leaf) for r in got)
    assert sum(r.altered != r.root for r in got) == sum(t is not None and t != t.lower() for _, _, t, *_ in rows)


def test_empty_table_and_single_row(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), FIELDS).count() == 0
    only = merkle_manifest(spark.createDataFrame([(1, None, None, "x", 2)], SCHEMA), FIELDS).first()
    assert only.leaf == only.subroot == only.root == sha("1:1--") and only.witness == []


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 100, 511, 512])
def test_witnesses_grow_with_the_block(leaves):
    block = OpenBlock(3)
    digests = [sha(str(i)) for i in range(leaves)]
    for i, digest in enumerate(digests):
        block.append(digest)
        assert all(len(block.witnesses[k]) >= 1 for k in range(i // FANOUT * FANOUT))  # completed runs have extended theirs
    top = block.close()
    for digest, witness in zip(digests, block.witnesses):
        for before, after in witness:
            digest = sha(before + digest + after)
        assert digest == top and len(witness) == 3
