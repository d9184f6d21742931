"""The refreshed archive and the replaced reports."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators.refresh import ARCHIVE_COLUMNS, refresh_archive
from postlens.plans import countries, lines, refresh
from postlens.sinks.replace import new_folder, put_in_place
from postlens.sources.tables import read_feed
from tests.helpers import bag, same_as_sql

DAY = datetime.datetime(2026, 3, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def status(post_id, user, text, country="Peru", point=(1.5, 2.5), **more):
    """A made-up stream line."""
    coordinates = point and {"type": "Point", "coordinates": list(point)}
    return json.dumps({"id": post_id, "user": {"id": user}, "text": text, "place": {"country": country}, "coordinates": coordinates, **more})


def test_notices_apply_wherever_they_stand(spark):
    archive = spark.createDataFrame([
        (1, 7, "old", "Peru", 1.0, 2.0, DAY), (1, 7, "older", "Chile", 1.0, 2.0, DAY - datetime.timedelta(1)),
        (2, 7, "to delete", "Peru", 1.0, 2.0, DAY), (3, 8, None, "Peru", None, None, DAY), (9, None, "no account", "Peru", 1.0, 2.0, DAY)],
        "post_id long, user_id long, text string, country string, lon double, lat double, seen_at timestamp")
    lines_ = [json.dumps({"scrub_geo": {"user_id": 7, "up_to_status_id": 4}}), json.dumps({"delete": {"status": {"id": 2}}}),
              status(4, 7, "hidden"), status(5, 7, "shown"), status(2, 7, "deleted before it arrives"), status(1, 7, "new"),
              status(6, 8, None), '{"id": 10, "text": "cut', status(None, 8, "no id"),
              status(11, 8, "repost", retweeted_status={"id": 12, "text": "nested"}), json.dumps({"delete": {"status": {"id": 99}}}),
              json.dumps({"limit": {"track": 3}}), ""]
    feed = spark.createDataFrame([(DAY + datetime.timedelta(hours=i + 1), v) for i, v in enumerate(lines_ + lines_[:3])], "arrived_at timestamp, value string")
    got = refresh_archive(archive, feed)
    assert got.columns == ARCHIVE_COLUMNS
    rows = {r.post_id: (r.text, r.country, r.lon, r.lat) for r in got.collect()}
    assert rows == {1: ("new", None, None, None), 3: (None, "Peru", None, None), 4: ("hidden", None, None, None),
                    5: ("shown", "Peru", 1.5, 2.5), 9: ("no account", "Peru", 1.0, 2.0), 11: ("repost", "Peru", 1.5, 2.5)}
    again = refresh_archive(got, feed.orderBy(F.desc("arrived_at")))
    assert bag(again.collect()) == bag(got.collect())
    nothing = spark.createDataFrame([], feed.schema)
    assert bag(refresh_archive(got, nothing).collect()) == bag(got.collect())


def test_refreshed_archive_equals_sql_and_replaces_the_earlier(spark, duck, scale, fresh_dir):
    place = f"{fresh_dir}/archive"
    first = same_as_sql(refresh.archive_refresh(spark, scale, out=place), duck(scale), refresh.ARCHIVE_REFRESH_SQL)
    again = refresh.archive_refresh(spark, scale, out=place, earlier=place)
    assert bag(again.collect()) == bag(first)
    assert bag(spark.read.parquet(place).collect()) == bag(first)
    assert len(os.listdir(f"{fresh_dir}/_replaced")) == 1


def test_site_reports_equal_the_single_reports(spark, scale, fresh_dir):
    rows = refresh.site_reports_refresh(spark, scale, out=f"{fresh_dir}/site").collect()
    single = {"activity": lines.activity_ranking_report, "mode": lines.mode_counts_report, "risk": lines.risk_counts_report}
    for name, job in single.items():
        assert bag([(r.name, r["count"]) for r in rows if r.report == name]) == bag(job(spark, scale).collect())
    assert len({sum(r["count"] for r in rows if r.report == name) for name in single}) == 1
    statuses = refresh_statuses(spark, scale)
    expected = countries.country_counts(statuses.select(F.struct("country").alias("place"))).select("country", "count")
    assert bag([(r.name, r["count"]) for r in rows if r.report == "country"]) == bag(expected.collect())
    texts = [r.text for r in statuses.collect()]
    terms = {r.value.strip(" \t\r\n") for r in spark.read.parquet(f"{scale}/term_lines.parquet").collect()} - {""}
    found = sorted(((-sum(t in text for text in texts), t) for t in terms), key=lambda x: (x[0], x[1].encode()))
    assert [(r.name, r["count"]) for r in rows if r.report == "terms"] == [(t, -n) for n, t in found[:20] if n]


def refresh_statuses(spark, scale):
    from postlens.sources.feed import with_status
    parsed = with_status(read_feed(spark, scale)).where(F.col("_text").isNotNull())
    return parsed.select(F.col("_text").alias("text"), F.col("_status.place.country").alias("country"))


def test_reports_from_json_lines_replace_the_earlier_five(spark, small_dir, fresh_dir):
    out, archive = f"{fresh_dir}/site", f"{fresh_dir}/archive.jsonl"
    before = refresh.site_reports_refresh(spark, small_dir, out=out).collect()
    with open(archive, "w", encoding="utf-8") as f:
        f.write("\n".join([status(i, 1, "swim and #fun" if i % 2 else "nothing", country=None if i % 3 else "Peru") for i in range(450)]))
    after = refresh.site_reports_refresh(spark, small_dir, out=out, archive=archive).collect()
    assert sum(r["count"] for r in after if r.report == "mode") == 450
    assert {(r.name, r["count"]) for r in after if r.report == "country"} == {(None, 300), ("Peru", 150)}
    assert bag(before) != bag(after)
    csv = [name for name in os.listdir(f"{out}/activity") if name.endswith(".csv")]
    assert len(csv) == 1 and open(f"{out}/activity/{csv[0]}").readline().replace('"', "").strip() == "word,count"
    assert len(os.listdir(f"{out}/_replaced")) == 5


def test_a_failed_replacement_keeps_every_earlier_result(spark, fresh_dir):
    places = [f"{fresh_dir}/{name}" for name in "abc"]
    for place in places:
        spark.range(1).write.parquet(place)
    written = {place: new_folder(place) for place in places}
    for folder in list(written.values())[:2]:
        spark.range(5).write.parquet(folder)
    with pytest.raises(Exception):
        put_in_place(spark, written)
    assert [spark.read.parquet(place).count() for place in places] == [1, 1, 1]
