"""Properties: totals are preserved and results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.labels import load_dictionary
from postlens.operators.counts import count_by, rollup_tail, rollup_tail_by_regroup
from postlens.operators.labelling import label_columns, label_counts
from postlens.operators.terms import contains_join
from postlens.sources.tables import read_posts, read_taxonomy, read_term_lines

KEYS = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "others", "", "é"]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(min_value=1, max_value=300)), min_size=1, max_size=8,
                unique_by=lambda t: t[0]),
       st.integers(min_value=0, max_value=200))
def test_rollup_preserves_total(spark, groups, threshold):
    df = spark.createDataFrame(groups, "key string, count bigint")
    total = sum(c for _, c in groups)
    for out in (rollup_tail(df, "key", threshold), rollup_tail_by_regroup(df, "key", threshold)):
        rows = out.collect()
        assert sum(r["count"] for r in rows) == total
        assert all(r["count"] > threshold for r in rows if not r.is_tail)
        assert sum(1 for r in rows if r.is_tail) <= 1


def test_labels_do_not_depend_on_partitioning(spark, small_dir):
    d = load_dictionary(read_taxonomy(spark, small_dir), "activity")
    posts = read_posts(spark, small_dir).select("post_id", "text")
    results = []
    for n in (1, 3, 7):
        labelled = label_columns(posts.repartition(n), "text", {"activity": d}, names={"activity": "word"})
        results.append(sorted(tuple(r) for r in label_counts(labelled, "word").collect()))
    assert results[0] == results[1] == results[2]
    assert sum(c for _, c in results[0]) == posts.count()


def test_country_counts_do_not_depend_on_partitioning(spark, small_dir):
    posts = read_posts(spark, small_dir)
    outs = [sorted((r.c or "", r.c is None, r["count"]) for r in
                   count_by(posts.repartition(n), F.col("place.country"), "c").collect())
            for n in (1, 5)]
    assert outs[0] == outs[1]


def test_contains_join_does_not_depend_on_partitioning(spark, small_dir):
    posts = read_posts(spark, small_dir).select("post_id", "text")
    terms = read_term_lines(spark, small_dir)
    outs = [sorted((r.post_id, r.line_no) for r in
                   contains_join(posts.repartition(n), terms, "text", "value").collect())
            for n in (1, 6)]
    assert outs[0] == outs[1]
