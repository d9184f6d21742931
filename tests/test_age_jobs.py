"""Age-band jobs against a brute-force Python reading of the same tables."""

import json
import math
import os

import pandas as pd
import pytest

from postlens.plans import age

NOT_DEFINED = "Not Defined"


def brute_band(response):
    if response is None:
        return NOT_DEFINED
    try:
        obj = json.loads(response)
    except ValueError:
        return NOT_DEFINED
    if not isinstance(obj, dict):
        return NOT_DEFINED
    if any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in obj.values()):
        return NOT_DEFINED
    best = None
    for k, v in obj.items():
        if math.isnan(v) or v <= 0:
            continue
        if best is None or v > best[0] or (v == best[0] and k < best[1]):
            best = (v, k)
    return best[1] if best else NOT_DEFINED


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "age_scores.parquet")):
        pytest.skip("no tables")
    return path


def test_top_age_band(spark, folder):
    scores = pd.read_parquet(os.path.join(folder, "age_scores.parquet"))
    expected = {r.response_id: brute_band(r.response) for r in scores.itertuples()}
    got = {r.response_id: r.age_band for r in age.top_age_band(spark, folder).collect()}
    assert got == expected


def latest_bands(folder):
    posts = pd.read_parquet(os.path.join(folder, "posts.parquet"), columns=["post_id", "text", "captured_at"])
    scores = pd.read_parquet(os.path.join(folder, "age_scores.parquet"))
    latest = (scores.sort_values(["received_at", "response_id"])
              .groupby("post_id").tail(1).set_index("post_id"))
    has_text = posts.groupby("post_id")["text"].apply(lambda s: s.notna().any())
    out = {}
    for pid, ok in has_text.items():
        if ok and pid in latest.index:
            out[pid] = (brute_band(latest.loc[pid, "response"]), int(latest.loc[pid, "response_id"]))
        else:
            out[pid] = (NOT_DEFINED, None)
    return posts, out


def test_latest_age_band_per_post(spark, folder):
    _, expected = latest_bands(folder)
    got = {r.post_id: (r.age_band, r.response_id) for r in age.latest_age_band_per_post(spark, folder).collect()}
    assert got == expected


def test_age_band_by_activity(spark, folder):
    from postlens.plans.labels import labelled_posts
    _, bands = latest_bands(folder)
    rows = labelled_posts(spark, folder, columns=("post_id", "captured_at"), names=("activity",))
    posts = pd.DataFrame([(r.post_id, r.captured_at, r.activity) for r in rows.collect()],
                         columns=["post_id", "captured_at", "activity"])
    latest = posts[posts.captured_at == posts.groupby("post_id").captured_at.transform("max")]
    # Rows tied at the latest capture time may differ in text; either label is
    # then a right answer, so such posts are only counted, not compared.
    choices = latest.groupby("post_id").activity.agg(lambda s: sorted(set(s)))
    counts, ambiguous = {}, 0
    for pid, acts in choices.items():
        if len(acts) > 1:
            ambiguous += 1
            continue
        key = (acts[0], bands[pid][0])
        counts[key] = counts.get(key, 0) + 1
    got = {(r.activity, r.age_band): r.posts for r in age.age_band_by_activity(spark, folder).collect()}
    assert sum(got.values()) == len(choices)
    assert sum(abs(got.get(k, 0) - counts.get(k, 0)) for k in set(got) | set(counts)) <= ambiguous
    if ambiguous == 0:
        assert got == counts


def brute_scores(response):
    if response is None:
        return None
    try:
        obj = json.loads(response)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in obj.values()):
        return None
    return {k: float(v) for k, v in obj.items()}


def same_scores(a, b):
    if a is None or b is None:
        return a is b
    return a.keys() == b.keys() and all(
        (math.isnan(a[k]) and math.isnan(b[k])) or a[k] == b[k] for k in a)


def test_parse_age_scores(spark, folder):
    scores = pd.read_parquet(os.path.join(folder, "age_scores.parquet"))
    expected = {r.response_id: brute_scores(r.response) for r in scores.itertuples()}
    got = {r.response_id: r.scores for r in age.parse_age_scores(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(same_scores(got[k], expected[k]) for k in got)


def test_age_band_counts_report(spark, folder):
    posts, bands = latest_bands(folder)
    counts = {}
    for pid, text in zip(posts.post_id, posts.text):
        band = NOT_DEFINED if text is None else bands[pid][0]
        counts[band] = counts.get(band, 0) + 1
    got = {r.ageGroup: r["count"] for r in age.age_band_counts_report(spark, folder).collect()}
    assert got == counts


def test_age_band_counts_model_laws(spark, small_dir):
    posts = pd.read_parquet(os.path.join(small_dir, "posts.parquet"), columns=["text"])
    got = {r.ageGroup: r["count"] for r in age.age_band_counts_model(spark, small_dir).collect()}
    assert sum(got.values()) == len(posts)
    assert got.get(NOT_DEFINED, 0) == posts.text.isna().sum()
    assert set(got) - {NOT_DEFINED} <= {"13-17", "18-25", "26-35", "36-50", "51-65", "65-100"}
