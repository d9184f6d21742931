"""Classifier responses and raw stream lines."""

import datetime

import pytest

from postlens.functions.scores import is_json_object, parse_scores, top_class
from postlens.operators.age import band_per_post_row_counts, latest_band_per_post
from postlens.sources.feed import archive_rows, broken_lines, parse_feed_lines, status_lines


@pytest.mark.parametrize("response, band", [
    ('{"13-17":0.2,"18-25":0.7,"26-35":0.1}', "18-25"),
    ('{"26-35":0.5,"18-25":0.5}', "18-25"),
    ('{"13-17":0.0}', "Not Defined"),
    ("{}", "Not Defined"),
    ("oops", "Not Defined"),
    (None, "Not Defined"),
    ('{"13-17": NaN, "51-65": 0.1}', "51-65"),
    ('{"13-17":0.9} trailing', "Not Defined"),
    ('{"13-17":"0.9"}', "Not Defined"),
    ('<html>502 Bad Gateway</html>', "Not Defined"),
    ('{"13-17":0.3,', "Not Defined"),
    ('{": ": 0.5}', ": "),
    ('{": \\": \\"": 0.5, "x": -Infinity}', ': ": "'),
    ('{"a\\\\": "NaN"}', "Not Defined"),
    ('{"a\\\\": NaN, "b": 1E+2}', "b"),
    ('{"a": 01}', "Not Defined"),
    ('{"a": 1,}', "Not Defined"),
    ('{"a": [1]}', "Not Defined"),
    ('{"a": 0.5}}', "Not Defined"),
    ('{"' + "long \\n" * 8_000 + '": 0.5, "a": 0.6}', "a"),
])
def test_top_class(spark, response, band):
    df = spark.createDataFrame([(response,)], "r string")
    assert df.select(top_class(parse_scores("r")).alias("b")).first().b == band


def test_parse_scores(spark):
    df = spark.createDataFrame([('{ "b" : 2, "a":1e-3 }',), ("{}",), ("null",), ('{"a":null}',), ("[1]",)], "r string")
    got = [r.s for r in df.select(parse_scores("r").alias("s")).collect()]
    assert got[0] == {"b": 2.0, "a": 0.001}
    assert got[1] == {}
    assert got[2:] == [None, None, None]


def test_latest_band_per_post(spark):
    # Posts and responses made up for the test.
    t = datetime.datetime(2026, 3, 1)
    posts = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d")], "post_id bigint, text string")
    scores = spark.createDataFrame([
        (10, 1, t, '{"13-17":0.9}'), (11, 1, t + datetime.timedelta(days=1), '{"18-25":0.9}'),
        (12, 2, t, '{"13-17":0.9}'), (13, 3, t, '{"36-50":0.4}'), (14, 3, t, '{"51-65":0.4}'),
        (15, 99, t, '{"13-17":0.9}')], "response_id bigint, post_id bigint, received_at timestamp, response string")
    got = {r.post_id: (r.age_band, r.response_id) for r in latest_band_per_post(posts, scores).collect()}
    assert got == {1: ("18-25", 11), 2: ("Not Defined", None), 3: ("51-65", 14), 4: ("Not Defined", None)}
    counts = {r.ageGroup: r["count"] for r in band_per_post_row_counts(posts, scores).collect()}
    assert counts == {"18-25": 2, "Not Defined": 2, "51-65": 1}


# Stream lines made up for the tests.
FEED = [
    (1, '{"id":5,"text":"hi","user":{"id":7},"place":{"country":"Peru"},"coordinates":{"type":"Point","coordinates":[-70.5,-12.1]},"created_at":"Sun Feb 01 01:01:58 +0000 2026","lang":"en","entities":{"hashtags":[{"text":"a"},{"text":"b"}]}}'),
    (2, '{"delete":{"status":{"id":5}}}'),
    (3, '{"id":6,"text":null}'),
    (4, '{"id":7,"text":"cut'),
    (5, ''),
    (6, '{"id":8,"text":"x"} junk'),
    (7, '[{"id":9,"text":"y"}]'),
    (8, '{"id":10,"text":"caf\\u00e9","coordinates":null,"created_at":"bad"}'),
    (9, '{"id":11,"text":"r","retweeted_status":{"text":"inner"}}'),
]


@pytest.fixture(scope="module")
def feed(spark):
    t = datetime.datetime(2026, 2, 1)
    return spark.createDataFrame([(s, t, v) for s, v in FEED], "seq bigint, arrived_at timestamp, value string")


def test_line_validity(feed):
    assert sorted(r.seq for r in status_lines(feed).collect()) == [1, 8, 9]
    assert sorted(r.seq for r in broken_lines(feed).collect()) == [4, 5, 6, 7]
    valid = {r.seq: r.ok for r in feed.select("seq", is_json_object("value").alias("ok")).collect()}
    assert valid[2] and valid[3] and not valid[6]


def test_parse_feed_lines(feed):
    rows = {r.seq: r for r in parse_feed_lines(feed).collect()}
    r1 = rows[1]
    assert (r1.post_id, r1.text, r1.user_id, r1.country, r1.lang, r1.lon, r1.lat, r1.hashtags) == (
        5, "hi", 7, "Peru", "en", -70.5, -12.1, ["a", "b"])
    assert r1.corrupt_record is None
    assert rows[2].post_id is None and rows[2].corrupt_record is None
    assert rows[4].corrupt_record == FEED[3][1] and rows[4].post_id is None
    assert rows[6].corrupt_record == FEED[5][1]
    assert rows[8].text == "café"
    assert rows[9].text == "r"


def test_archive_rows(feed):
    rows = {r.seq: r for r in archive_rows(feed).collect()}
    assert set(rows) == {1, 8, 9}
    assert rows[1].created_at == datetime.datetime(2026, 2, 1, 1, 1, 58)
    assert rows[1].has_geo is True and rows[8].has_geo is False
    assert rows[8].created_at is None
    assert rows[1].value == FEED[0][1]


def test_json_white_space_and_quoted_numbers(spark):
    # Made-up lines.
    lines = ['\n\t{"a":0.5}', "{'a':0.5}", '{"a":"NaN"}', '{"a":NaN}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_scores("v")).collect()]
    assert got[0] == {"a": 0.5} and got[1] is None and got[2] is None and got[3]["a"] != got[3]["a"]
    assert df.where("i = 0").select(is_json_object("v")).first()[0]
