"""Roll-ups, rankings, chart tables and the contains join."""

import random

import pytest

from postlens.operators.counts import rollup_tail, rollup_tail_by_regroup, top_k, top_k_per_group
from postlens.operators.reports import chart_series, exclude_keys, word_weights
from postlens.operators.terms import clean_terms, contains_join, indexed_contains_join


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "key string, count bigint")


def as_set(df):
    return {(r.key, r["count"], r.is_tail) for r in df.collect()}


@pytest.mark.parametrize("pairs, tail, drop", [
    ([("A", 101), ("B", 100), ("C", 99), ("D", 1)],
     {("A", 101, False), ("others", 200, True)}, {("A", 101, False), ("others", 100, True)}),
    ([("A", 101), (None, 150), ("C", 5)],
     {("A", 101, False), (None, 150, False), ("others", 5, True)},
     {("A", 101, False), (None, 150, False), ("others", 5, True)}),
    ([("A", 101), (None, 3)], {("A", 101, False), ("others", 3, True)},
     {("A", 101, False), ("others", 3, True)}),
])
def test_rollup_tail(spark, pairs, tail, drop):
    df = counts(spark, pairs)
    assert as_set(rollup_tail(df, "key", 100)) == tail
    assert as_set(rollup_tail_by_regroup(df, "key", 100)) == tail
    assert as_set(rollup_tail(df, "key", 100, at_threshold="drop")) == drop


def test_empty_tail(spark):
    df = counts(spark, [("A", 101)])
    assert as_set(rollup_tail(df, "key", 100)) == {("A", 101, False)}
    assert as_set(rollup_tail(df, "key", 100, at_threshold="drop", keep_empty_tail=True)) == {
        ("A", 101, False), ("others", None, True)}


def test_real_others_group_stays_apart(spark):
    df = counts(spark, [("others", 500), ("B", 2)])
    assert as_set(rollup_tail_by_regroup(df, "key", 100)) == {("others", 500, False), ("others", 2, True)}


def test_top_k_ties_by_key(spark):
    df = counts(spark, [("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)])
    got = [(r.key, r.rank) for r in top_k(df, 3, "count", "key", rank="rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", "t1", 3), ("x", "t2", 3), ("x", "t3", 1), ("y", "t1", 2)],
                               "g string, key string, count bigint")
    got = {(r.g, r.key, r.rank) for r in top_k_per_group(df, "g", 2, "count", "key").collect()}
    assert got == {("x", "t1", 1), ("x", "t2", 2), ("y", "t1", 1)}


def test_word_weights(spark):
    got = {r.key: (r.size, r.font_px) for r in word_weights(counts(spark, [("a", 4), ("b", 199), ("c", 36388)])).collect()}
    assert got == {"a": (10, 0), "b": (11, 1), "c": (373, 363)}


def test_chart_series(spark):
    df = counts(spark, [("b", 5), (None, 5), ("a", 5), ("c", 9)])
    row = chart_series(df, "key", "count").first()
    assert row.categories == ["c", "a", "b", None]
    assert row.series == ('[{"name":"c","y":9},{"name":"a","y":5},{"name":"b","y":5},'
                          '{"name":null,"y":5}]')


def test_exclude_keys(spark):
    df = spark.createDataFrame([("US", 9, False), (None, 7, False), ("others", 3, True), ("ES", 4, False)],
                               "country string, count bigint, is_tail boolean")
    got = {r.country for r in exclude_keys(df, "country", ["US"]).collect()}
    assert got == {None, "others", "ES"}


# Post texts made up for the tests.
POSTS = [(1, "Baking bread all day"), (2, "Kayak then hiking #River"), (3, "driving to the cliff"),
         (4, "Yoga at dawn"), (5, "hello"), (6, "rafting on the river"), (7, None)]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id bigint, text string")


def term_count(posts, terms_df):
    pairs = contains_join(posts, terms_df, "text", "value")
    return {r.line_no: r["count"] for r in pairs.groupBy("line_no").count().collect()}


def test_contains_join_semantics(spark, posts):
    terms = spark.createDataFrame([(1, "River"), (2, "ing"), (3, "a"), (4, "hello"), (5, "hello"),
                                   (6, ""), (7, "zzz")], "line_no int, value string")
    got = term_count(posts, terms)
    assert got == {1: 1, 2: 4, 3: 4, 4: 1, 5: 1, 6: 6}


def test_broadcast_terms_are_found_as_bytes(spark):
    texts = [None, "", "café 🌊", "café 🌊", "cafe\u0301", "日曜日", "a\x00b"]
    listed = [None, "", "é", "e", "e\u0301", "🌊", "曜日", "\x00", "é", "longer than any of the texts"]
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    terms = spark.createDataFrame(list(enumerate(listed)), "line_no int, value string")
    got = contains_join(posts, terms, "text", "value")
    assert got.columns == ["id", "text", "line_no", "value"]
    assert sorted((r.id, r.line_no) for r in got.collect()) == [
        (i, n) for i, text in enumerate(texts) if text is not None for n, term in enumerate(listed) if term is not None and term in text]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ByteArrayMethods.contains" in plan and "Contains(" not in plan


def test_indexed_join_equals_broadcast(spark, posts):
    terms = spark.createDataFrame([(1, "River"), (2, "ing"), (3, "a"), (4, "hello"), (5, "the c"),
                                   (6, ""), (7, "zzz"), (8, "riv")], "line_no int, value string")
    fast = contains_join(posts, terms, "text", "value")
    exact = indexed_contains_join(posts, terms, "text", "value")
    def key(df):
        return sorted((r.post_id, r.line_no) for r in df.collect())
    assert key(fast) == key(exact)


def test_long_term_lists_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", "a", "é" * 30] + ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(80))) for _ in range(150)]
    listed = ["", "", "é", "zz"] + ["".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 9))) for _ in range(5000)]
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    terms = spark.createDataFrame(list(enumerate(listed)), "line_no int, value string")
    got = contains_join(posts, terms, "text", "value", max_broadcast=100)
    assert got.columns == ["id", "text", "line_no", "value"]
    assert sorted((r.id, r.line_no) for r in got.collect()) == [
        (i, n) for i, text in enumerate(texts) if text is not None for n, term in enumerate(listed) if term in text]


def test_clean_terms(spark):
    lines = spark.createDataFrame([(1, " Sun "), (2, "sun"), (3, "\t"), (4, "Sun"), (5, ""), (6, "a b\r\n")],
                                  "line_no int, value string")
    got = {(r.value, r.first_line) for r in clean_terms(lines).collect()}
    assert got == {("Sun", 1), ("sun", 2), ("a b", 6)}
