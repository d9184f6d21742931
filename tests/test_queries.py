"""Named jobs against DuckDB statements of what they return.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), when present.
"""

import os

import pytest

from postlens.plans import accounts, age, archive, countries, feed, labels, lines, oracles, reposts, terms, travel, trends
from tests.helpers import bag, same_as_sql

CASES = [
    (reposts.repost_cascades, reposts.REPOST_CASCADES_SQL),
    (travel.travel_flows, travel.TRAVEL_FLOWS_SQL),
    (travel.post_country_inferred, travel.POST_COUNTRY_INFERRED_SQL),
    (travel.work_life_balance, travel.WORK_LIFE_BALANCE_SQL),
    (countries.country_counts_report, countries.COUNTRY_COUNTS_SQL),
    (countries.country_counts_legacy_rollup, countries.COUNTRY_LEGACY_SQL),
    (countries.country_counts_excluding, countries.COUNTRY_EXCLUDING_SQL),
    (countries.json_report_round_trip, countries.JSON_ROUND_TRIP_SQL),
    (countries.top_countries, countries.TOP_COUNTRIES_SQL),
    (countries.country_chart_series, countries.COUNTRY_CHART_SERIES_SQL),
    (terms.approx_top_terms, terms.APPROX_TOP_TERMS_SQL),
    (labels.post_all_activities, labels.POST_ALL_ACTIVITIES_SQL),
    (labels.taxonomy_issue_list, labels.TAXONOMY_ISSUES_SQL),
    (labels.taxonomy_dead_labels, labels.DEAD_LABELS_SQL),
    (lines.risk_chart_series, lines.RISK_CHART_SERIES_SQL),
    (feed.parse_feed, oracles.PARSE_FEED_LINES_SQL),
    (countries.post_country, countries.POST_COUNTRY_SQL),
    (countries.total_posts, countries.TOTAL_POSTS_SQL),
    (countries.lang_counts, countries.LANG_COUNTS_SQL),
    (countries.lang_long_tail, countries.LANG_LONG_TAIL_SQL),
    (countries.geo_filter_posts, countries.GEO_FILTER_SQL),
    (archive.hashtag_counts, archive.HASHTAG_COUNTS_SQL),
    (accounts.account_share, accounts.ACCOUNT_SHARE_SQL),
    (accounts.capture_lag_report, accounts.CAPTURE_LAG_SQL),
    (terms.clean_term_list, terms.CLEAN_TERMS_SQL),
    (terms.top_terms_report, terms.TOP_TERMS_SQL),
    (terms.contains_join_term_counts, terms.CONTAINS_JOIN_COUNTS_SQL),
    (terms.term_post_matches, terms.TERM_POST_MATCHES_SQL),
    (terms.top_terms_by_country, terms.TOP_TERMS_BY_COUNTRY_SQL),
    (labels.post_labels, labels.POST_LABELS_SQL),
    (labels.label_posts_in_sql, labels.POST_LABELS_SQL),
    (labels.post_risk_combination, labels.POST_RISK_COMBINATION_SQL),
    (labels.leisure_posts, labels.LEISURE_POSTS_SQL),
    (labels.activity_label_words, labels.ACTIVITY_LABEL_WORDS_SQL),
    (labels.activity_by_country, labels.ACTIVITY_BY_COUNTRY_SQL),
    (labels.mode_by_activity, labels.MODE_BY_ACTIVITY_SQL),
    (labels.risk_by_country, labels.RISK_BY_COUNTRY_SQL),
    (labels.keyword_hit_counts, labels.KEYWORD_HIT_COUNTS_SQL),
    (labels.label_coverage, labels.LABEL_COVERAGE_SQL),
    (lines.post_lines_filter, lines.POST_LINES_FILTER_SQL),
    (lines.raw_line_labels, lines.RAW_LINE_LABELS_SQL),
    (lines.activity_ranking_report, lines.ACTIVITY_RANKING_SQL),
    (lines.csv_report_round_trip, lines.ACTIVITY_RANKING_SQL),
    (lines.mode_counts_report, lines.MODE_COUNTS_SQL),
    (lines.risk_counts_report, lines.RISK_COUNTS_SQL),
    (lines.activity_mentions_report, lines.ACTIVITY_MENTIONS_SQL),
    (lines.mode_mentions_report, lines.MODE_MENTIONS_SQL),
    (lines.risk_overlap_report, lines.RISK_OVERLAP_SQL),
    (lines.activity_word_weights, lines.ACTIVITY_WORD_WEIGHTS_SQL),
    (feed.drop_control_messages, oracles.DROP_CONTROL_MESSAGES_SQL),
    (feed.broken_feed_lines, oracles.BROKEN_FEED_LINES_SQL),
    (feed.track_filter_posts, feed.TRACK_FILTER_SQL),
    (feed.track_phrase_hits, feed.TRACK_PHRASE_HITS_SQL),
    (trends.activity_trend_weekly, trends.ACTIVITY_TREND_WEEKLY_SQL),
    (trends.trending_hashtags, trends.TRENDING_HASHTAGS_SQL),
    (trends.account_activity_comparison, trends.ACCOUNT_ACTIVITY_COMPARISON_SQL),
    (trends.country_counts_merged, trends.COUNTRY_COUNTS_MERGED_SQL),
    (trends.unlabelled_words, trends.UNLABELLED_WORDS_SQL),
    (age.clean_post_text, age.CLEAN_POST_TEXT_SQL),
    (age.clean_post_text_legacy, age.CLEAN_POST_TEXT_LEGACY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.exists(os.path.join(path, "posts.parquet")):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql):
    same_as_sql(job(spark, scale), duck(scale), sql)


def test_report_laws(spark, small_dir):
    total = countries.total_posts(spark, small_dir).first().total
    report = countries.country_counts_report(spark, small_dir).collect()
    assert sum(r["count"] for r in report) == total
    assert all(r["count"] > 100 for r in report if not r.is_tail)
    ranking = lines.activity_ranking_report(spark, small_dir).collect()
    assert sum(r["count"] for r in ranking) == lines.post_lines_filter(spark, small_dir).count()
    bands = age.age_band_counts_report(spark, small_dir).collect()
    assert sum(r["count"] for r in bands) == total


def test_chart_series_of_country_report(spark, small_dir):
    report = countries.country_counts_report(spark, small_dir).collect()
    ordered = sorted(report, key=lambda r: (-r["count"], r.country is None, r.country or ""))
    row = countries.country_chart_series(spark, small_dir).first()
    assert row.categories == [r.country for r in ordered]


def test_latest_post_versions(spark, duck, scale):
    got = archive.latest_post_versions(spark, scale)
    exp = duck(scale).sql(
        "SELECT post_id, max(captured_at) AS captured_at, count(*) AS deliveries FROM posts GROUP BY 1").fetchall()
    rows = got.select("post_id", "captured_at", "deliveries").collect()
    assert bag(rows) == bag(exp)
