"""Comparison of accounts on odd posts."""

from postlens.plans import trends


def test_accounts_with_odd_posts_match_each_text_once(spark, tmp_path, monkeypatch):
    posts = [(1, "Yoga at dawn"), (1, "yoga"), (1, "a long swim"), (1, "hello"), (1, None), (2, "swim"), (3, "hello"), (4, None), (None, "yoga")]
    rows = [("activity", "Yoga", 1, "yoga"), ("activity", "Swimming", 2, "swim")]
    spark.createDataFrame(posts, "user_id bigint, text string").write.parquet(str(tmp_path / "posts.parquet"))
    spark.createDataFrame(rows, "taxonomy string, label string, priority int, keyword string").write.parquet(str(tmp_path / "taxonomy.parquet"))
    plans, write = [], trends.write_scratch

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(trends, "write_scratch", recorded)
    got = {(r.user_id, r.activity): (r.posts, r.own_share, r.others_share) for r in trends.account_activity_comparison(spark, str(tmp_path)).collect()}
    assert got == {(1, "Yoga"): (2, 2 / 3, 1 / 2), (1, "Swimming"): (1, 1 / 3, 1 / 2), (2, "Swimming"): (1, 1.0, 1 / 4), (None, "Yoga"): (1, 1.0, 2 / 4)}
    assert [plan.count("array_min(") for plan in plans] == [1]
