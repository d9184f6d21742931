"""Streaming jobs: final state equals the batch result, restarts neither lose nor repeat."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.functions.labels import load_dictionary
from postlens.plans.oracles import ARCHIVE_FEED_STREAM_SQL, STREAM_DAILY_POSTS_SQL
from postlens.operators.labelling import label_columns, label_counts, post_lines
from postlens.operators.track import phrase_table, track_filter
from postlens.sources.feed import status_lines, with_status
from postlens.sources.tables import read_feed, read_taxonomy, read_track_phrases
from postlens.streaming.feed import (
    compact_updates, read_daily_counts, read_feed_stream, read_running_counts, run_until_capped, start_archive,
    start_capture, start_country_counts, start_daily_counts, start_label_counts,
    start_running_counts, start_taxonomy_counts,
)

from tests.helpers import same_as_sql

CHUNKS = 6


@pytest.fixture(scope="module")
def chunks(small_dir, tmp_path_factory):
    """The stored feed cut into files in arrival order, as a live source would deliver it."""
    table = pq.read_table(os.path.join(small_dir, "feed.parquet")).sort_by("seq")
    folder = tmp_path_factory.mktemp("feed_chunks")
    size = -(-table.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = folder / f"chunk_{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def deliver(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_label_counts_survive_restart(spark, small_dir, chunks, fresh_dir):
    d = load_dictionary(read_taxonomy(spark, small_dir), "activity", fold_keywords=False)
    src, out, ckpt = f"{fresh_dir}/src", f"{fresh_dir}/out", f"{fresh_dir}/ckpt"
    deliver(chunks[:3], src)
    run(start_label_counts(read_feed_stream(spark, src, max_files_per_trigger=1), d, out, ckpt))
    deliver(chunks, src)
    run(start_label_counts(read_feed_stream(spark, src, max_files_per_trigger=2), d, out, ckpt))
    streamed = {(r.word, r["count"]) for r in read_running_counts(spark, out).collect()}
    lines = post_lines(read_feed(spark, small_dir))
    batch = label_counts(label_columns(lines, "value", {"activity": d}, names={"activity": "word"}), "word")
    assert streamed == {(r.word, r["count"]) for r in batch.collect()}


def test_totals_survive_compaction_and_restart(spark, small_dir, chunks, fresh_dir):
    src, out, ckpt = f"{fresh_dir}/src", f"{fresh_dir}/out", f"{fresh_dir}/ckpt"
    totals = lambda: {(r.word, r["count"]) for r in read_running_counts(spark, out).collect()}
    start = lambda: start_running_counts(read_feed_stream(spark, src, 1), F.substring("value", 3, 6), out, ckpt, compact_every=2)
    deliver(chunks[:4], src)
    run(start())
    assert sorted(os.listdir(out)) == ["batch_id=-1", "batch_id=2", "batch_id=3"]
    before = totals()
    compact_updates(spark, out, ["word"], "count")
    assert totals() == before and os.listdir(out) == ["batch_id=-1"]
    deliver(chunks, src)
    run(start())
    exact = read_feed(spark, small_dir).groupBy(F.substring("value", 3, 6).alias("word")).count()
    assert totals() == {(r.word, r["count"]) for r in exact.collect()}


def test_country_counts_stream(spark, small_dir, chunks, fresh_dir):
    src = f"{fresh_dir}/src"
    deliver(chunks, src)
    run(start_country_counts(read_feed_stream(spark, src, 1), f"{fresh_dir}/out", f"{fresh_dir}/ckpt"))
    streamed = {(r.country, r["count"]) for r in
                read_running_counts(spark, f"{fresh_dir}/out", name="country").collect()}
    batch = (with_status(read_feed(spark, small_dir)).where(F.col("_text").isNotNull())
             .groupBy(F.col("_status.place.country").alias("country")).count())
    assert streamed == {(r.country, r["count"]) for r in batch.collect()}


@pytest.mark.parametrize("limit, geo", [(5, False), (400, False), (3, True)])
def test_capture_cap_and_restart(spark, small_dir, chunks, fresh_dir, limit, geo):
    phrases = phrase_table(read_track_phrases(spark, small_dir))
    src, out, ckpt = f"{fresh_dir}/src", f"{fresh_dir}/out", f"{fresh_dir}/ckpt"
    deliver(chunks[:2], src)
    q = start_capture(read_feed_stream(spark, src, 1), phrases, out, ckpt, limit=limit, require_geo=geo)
    run_until_capped(spark, q, out, limit)
    deliver(chunks, src)
    q = start_capture(read_feed_stream(spark, src, 1), phrases, out, ckpt, limit=limit, require_geo=geo)
    n = run_until_capped(spark, q, out, limit)
    captured = [r.value for r in spark.read.text(out).collect()]
    statuses = with_status(read_feed(spark, small_dir)).where(F.col("_text").isNotNull())
    if geo:
        statuses = statuses.where(F.col("_status.coordinates").isNotNull()
                                  & (F.schema_of_variant("_status.coordinates") != "VOID"))
    qualifying = track_filter(statuses, phrases, text="_text").select("value")
    allowed = {r.value for r in qualifying.collect()}
    assert n == len(captured) == min(limit, qualifying.count())
    assert set(captured) <= allowed


def test_archive_exactly_once(spark, duck, small_dir, chunks, fresh_dir):
    src, out, ckpt = f"{fresh_dir}/src", f"{fresh_dir}/out", f"{fresh_dir}/ckpt"
    deliver(chunks[:4], src)
    run(start_archive(read_feed_stream(spark, src, 1), out, ckpt))
    deliver(chunks, src)
    run(start_archive(read_feed_stream(spark, src, 1), out, ckpt))
    archived = spark.read.parquet(out)
    expected = status_lines(read_feed(spark, small_dir))
    assert archived.count() == expected.count() == archived.select("seq").distinct().count()
    assert {r.seq for r in archived.select("seq").collect()} == {r.seq for r in expected.select("seq").collect()}
    same_as_sql(archived, duck(small_dir), ARCHIVE_FEED_STREAM_SQL)


def test_daily_counts_with_watermark(spark, duck, small_dir, chunks, fresh_dir):
    exact = {(r[0], r[1]) for r in duck(small_dir).sql(STREAM_DAILY_POSTS_SQL).fetchall()}
    for watermark, name in [("3650 days", "wide"), ("1 hour", "tight")]:
        src, out, ckpt = f"{fresh_dir}/{name}/src", f"{fresh_dir}/{name}/out", f"{fresh_dir}/{name}/ckpt"
        deliver(chunks[:3], src)
        run(start_daily_counts(read_feed_stream(spark, src, 1), out, ckpt, watermark=watermark))
        deliver(chunks, src)
        run(start_daily_counts(read_feed_stream(spark, src, 1), out, ckpt, watermark=watermark))
        got = {(r.day, r.posts) for r in read_daily_counts(spark, out).collect()}
        if name == "wide":
            assert got == exact
        else:
            per_day = dict(exact)
            assert all(n <= per_day[d] for d, n in got)
            assert sum(n for _, n in got) <= sum(per_day.values())


def test_totals_before_any_batch_are_empty(spark, fresh_dir):
    assert read_running_counts(spark, f"{fresh_dir}/never_written").collect() == []
    assert read_daily_counts(spark, f"{fresh_dir}/never_written").columns == ["day", "posts"]


def test_label_counts_of_a_taxonomy_survive_restart(spark, small_dir, chunks, fresh_dir):
    taxonomy = read_taxonomy(spark, small_dir)
    src, out, ckpt = f"{fresh_dir}/src", f"{fresh_dir}/out", f"{fresh_dir}/ckpt"
    deliver(chunks[:2], src)
    run(start_taxonomy_counts(read_feed_stream(spark, src, 1), taxonomy, "activity", out, ckpt))
    deliver(chunks, src)
    run(start_taxonomy_counts(read_feed_stream(spark, src, 2), taxonomy, "activity", out, ckpt))
    streamed = {(r.word, r["count"]) for r in read_running_counts(spark, out).collect()}
    d = load_dictionary(taxonomy, "activity", fold_keywords=False)
    lines = post_lines(read_feed(spark, small_dir))
    batch = label_counts(label_columns(lines, "value", {"activity": d}, names={"activity": "word"}), "word")
    assert streamed == {(r.word, r["count"]) for r in batch.collect()}
