"""Chains of reposts against a walk from link to link."""

import random

import pytest

from postlens.operators.chains import chain_ends


def walk(links):
    """Where each node's links end, one step at a time."""
    heads = set()
    for node in links:
        seen, at = [], node
        while at in links and at not in seen:
            seen.append(at)
            at = links[at]
        if at in links:
            heads.add(min(seen[seen.index(at):]))
    out = {}
    for node in links.keys() - heads:
        at, steps = links[node], 1
        while at in links and at not in heads:
            at, steps = links[at], steps + 1
        out[node] = (at, steps)
    return out


def ends(spark, links):
    df = spark.createDataFrame(list(links.items()), "node long, next long")
    rows = chain_ends(df).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: (r["end"], r["steps"]) for r in rows}


@pytest.mark.parametrize("links", [
    {},
    {1: 1},
    {5: 4, 4: 3, 3: 9},
    {1: 2, 2: 3, 3: 2, 9: 1},                # the way into the loop has a smaller id than the loop
    {i: i + 1 for i in range(37)},
    {**{i: i + 1 for i in range(40)}, 40: 30, **{i: i + 1 for i in range(100, 109)}},
], ids=["none", "itself", "chain", "loop behind a smaller id", "long chain", "long way into a loop"])
def test_ends_of_chains_and_loops(spark, links):
    assert ends(spark, links) == walk(links)


def test_random_links(spark):
    rng = random.Random(4)
    links = {i: rng.randrange(400) for i in rng.sample(range(400), 330)}
    assert ends(spark, links) == walk(links)
