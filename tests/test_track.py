"""Track lists of any length against a nested loop, on made-up words."""

import random

import pytest

from postlens.operators.track import phrase_hits, phrase_table, track_filter


@pytest.mark.parametrize("phrases", [1, 130, 200_000])
def test_track_list_equals_nested_loop(spark, phrases):
    rng = random.Random(phrases)
    word = lambda: f"w{min(rng.randrange(3000), rng.randrange(3000))}"
    listed = [" ".join(word() for _ in range(rng.choice((1, 2, 2, 3, 4)))) for _ in range(phrases)]
    if phrases > 1000:  # frequent single words would let every text pass
        listed = [p for p in listed if " " in p]
    listed += ["W1 #w2", "w2 W1 w1", "", "...", "new-york"]
    texts = [None, "", "!!", "New York", "York", "w2, (w1)"] + [" ".join(word() for _ in range(rng.randrange(12))) for _ in range(60)]
    table = phrase_table(spark.createDataFrame([(p,) for p in listed], "phrase string"))
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    distinct = {r.phrase: set(r.tokens) for r in table.collect()}
    words = {i: set("".join(c if c.isalnum() else " " for c in t.lower()).split()) for i, t in enumerate(texts) if t is not None}
    expected = {p: sum(tokens <= w for w in words.values()) for p, tokens in distinct.items()}
    passed = track_filter(posts, table)
    assert passed.columns == ["id", "text"] and "Join" not in passed._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in passed.collect()) == [i for i, w in words.items() if any(tokens <= w for tokens in distinct.values())]
    assert {r.phrase: r.posts for r in phrase_hits(posts, table).collect()} == expected
