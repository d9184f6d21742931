"""Physical plan checks: pruned scans, pushed filters, no Python, no posts shuffle."""

from postlens.plans import countries, labels, lines, terms


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_scan_reads_only_place_country(spark, small_dir):
    p = plan(countries.country_counts(spark.read.parquet(f"{small_dir}/posts.parquet")))
    assert "ReadSchema: struct<place:struct<country:string>>" in p


def test_line_filter_reaches_scan(spark, small_dir):
    p = plan(lines.post_lines_filter(spark, small_dir))
    assert 'StringContains(value,"text":)' in p


def test_labelling_stays_in_the_jvm(spark, small_dir):
    for df in [labels.labelled_posts(spark, small_dir), lines.raw_line_labels(spark, small_dir),
               labels.label_posts_in_sql(spark, small_dir)]:
        p = plan(df)
        assert "Python" not in p
        assert "SortMergeJoin" not in p


def test_term_join_broadcasts_the_terms(spark, small_dir):
    p = plan(terms.top_term_counts(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in p
    assert "Python" not in p
