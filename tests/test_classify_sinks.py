"""Text classifiers, per-task scorers and report round trips."""

import datetime
import json
import os

from pyspark.sql import functions as F

from postlens.functions.scores import parse_scores, top_class
from postlens.functions.text import clean_text
from postlens.operators.classify import (
    AGE_BANDS, fit_text_classifier, load_model, model_scorer, predict_classes, save_model, task_scorer, training_rows,
)
from postlens.plans import age
from postlens.sinks.reports import read_csv_report, read_json_report, write_csv_report, write_json_report
from postlens.sources.tables import read_age_labels, read_posts
from tests.helpers import bag


def test_holdout_accuracy(spark, medium_dir):
    row = age.age_classifier_holdout(spark, medium_dir).first()
    rows = training_rows(read_age_labels(spark, medium_dir)).where(F.col("sample_id") % 5 == 0)
    majority = rows.groupBy("label").count().agg(F.max("count")).first()[0] / rows.count()
    assert row.holdout_rows == rows.count()
    assert row.accuracy >= 0.7 and row.accuracy > majority


def test_training_rows_are_clean(spark, small_dir):
    rows = training_rows(read_age_labels(spark, small_dir))
    assert {r.label for r in rows.select("label").distinct().collect()} <= set(AGE_BANDS)
    assert rows.count() == rows.distinct().count()
    assert rows.where(F.col("text").isNull()).count() == 0


def test_saved_model_repeats_predictions(spark, small_dir, fresh_dir):
    model = fit_text_classifier(training_rows(read_age_labels(spark, small_dir)))
    save_model(model, f"{fresh_dir}/model")
    # Texts made up for the test; two are equal and one is missing.
    df = spark.createDataFrame([(1, "school exam tomorrow"), (2, "school exam tomorrow"),
                                (3, "grandchildren visit"), (4, None)], "id int, text string")
    first = {r.id: r.band for r in predict_classes(model, df, out="band").collect()}
    again = {r.id: r.band for r in predict_classes(load_model(f"{fresh_dir}/model"), df, out="band").collect()}
    assert first == again
    assert first[1] == first[2] and first[4] == "Not Defined"
    assert {first[1], first[3]} <= set(AGE_BANDS)


def counting_scorer(log_dir):
    """A made-up scorer: the band depends on the text's length; every call leaves its texts in a file of its own."""
    def make_scorer():
        import json as js
        import uuid

        def score(texts):
            with open(f"{log_dir}/{uuid.uuid4().hex}", "w") as f:
                f.write("\n".join(texts))
            return texts.map(lambda t: js.dumps({AGE_BANDS[len(t) % 6]: 0.0 if t == "no band" else 0.75}))
        return score
    return task_scorer(make_scorer)


def scored_texts(log_dir):
    return [line for name in os.listdir(log_dir) for line in open(f"{log_dir}/{name}").read().split("\n")]


def test_any_scorer_can_be_supplied(spark, small_dir, tmp_path):
    rows = age.score_text_with_model(spark, small_dir, scorer=counting_scorer(tmp_path))
    assert "ArrowEvalPython" in rows._jdf.queryExecution().executedPlan().toString()
    for r in rows.limit(50).collect():
        assert r.scores == json.loads(r.response) and r.age_band in r.scores


def test_backfill_scores_each_text_once_and_only_where_needed(spark, tmp_path):
    from postlens.operators.age import as_responses, score_missing
    at = lambda h: datetime.datetime(2026, 3, 1, h)
    # Posts made up for the test: repeats, equal texts after cleaning, a later version, missing texts.
    posts = spark.createDataFrame([
        (1, at(1), "hello"), (1, at(2), "hello again"), (1, at(3), None), (2, at(1), "#hello again"), (3, at(1), "has a band"),
        (4, at(1), "no band"), (5, at(1), None), (6, at(1), "??"), (7, at(1), "bad response"), (1, at(2), "hello again")],
        "post_id long, captured_at timestamp, text string")
    stored = spark.createDataFrame([
        (1, 3, at(4), '{"13-17": 0.5}'), (2, 7, at(4), '{"13-17": 0.5}'), (9, 7, at(5), "<html>")],
        "response_id long, post_id long, received_at timestamp, response string")
    (tmp_path / "first").mkdir()
    first = score_missing(posts, stored, counting_scorer(tmp_path / "first"))
    assert {(r.post_id, r.clean) for r in first.collect()} == {
        (1, "hello again"), (2, "hello again"), (4, "no band"), (6, ""), (7, "bad response")}
    assert sorted(scored_texts(tmp_path / "first")) == ["", "bad response", "hello again", "no band"]
    added = as_responses(first, stored)
    assert added.where("response_id <= 9").count() == 0
    (tmp_path / "second").mkdir()
    second = score_missing(posts, stored.unionByName(added), counting_scorer(tmp_path / "second"))
    assert [(r.post_id, r.clean) for r in second.collect()] == [(4, "no band")]
    assert scored_texts(tmp_path / "second") == ["no band"]


def test_backfill_job_stores_its_responses(spark, small_dir, fresh_dir):
    out = f"{fresh_dir}/responses"
    first = age.age_score_backfill(spark, small_dir, out=out).collect()
    latest = {r.post_id: r.age_band for r in age.latest_age_band_per_post(spark, small_dir).collect()}
    with_text = {r.post_id for r in spark.read.parquet(f"{small_dir}/posts.parquet").where("text IS NOT NULL").collect()}
    assert {r.post_id for r in first} == {i for i in with_text if latest[i] == "Not Defined"} and len(first) == len({r.post_id for r in first})
    assert len({(r.clean, r.response) for r in first}) == len({r.clean for r in first})
    assert all(list(json.loads(r.response)) == list(AGE_BANDS) for r in first)
    assert age.age_score_backfill(spark, small_dir, out=out).count() == 0
    assert spark.read.parquet(out).count() == len(first)


def test_json_report_round_trip_keeps_null_key(spark, fresh_dir):
    df = spark.createDataFrame([("Chile", 5), (None, 7), (" lead", 1)], "country string, count bigint")
    write_json_report(df, f"{fresh_dir}/r")
    text = spark.read.text(f"{fresh_dir}/r").collect()
    assert any(line.value == '{"count":7}' for line in text)
    back = read_json_report(spark, f"{fresh_dir}/r", "country STRING, count BIGINT")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_report_round_trip_keeps_spaces(spark, fresh_dir):
    # Words made up for the test: edge spaces, a comma and a quote.
    df = spark.createDataFrame([(" Spa Day", 3), ("Risky ", 2), ('a,"b"', 1)], "word string, count bigint")
    write_csv_report(df, f"{fresh_dir}/c", order=[F.col("count").desc()])
    back = read_csv_report(spark, f"{fresh_dir}/c", "word STRING, count BIGINT").collect()
    assert [tuple(r) for r in back] == [(" Spa Day", 3), ("Risky ", 2), ('a,"b"', 1)]


def test_jobs_never_replace_a_callers_folder(spark, small_dir, fresh_dir):
    from pyspark.errors import AnalysisException

    from postlens.plans import countries
    out = f"{fresh_dir}/report"
    first = countries.country_counts_report(spark, small_dir, out=out).collect()
    assert first
    try:
        countries.country_counts_report(spark, small_dir, out=out)
        raised = False
    except AnalysisException:
        raised = True
    assert raised
    kept = spark.read.schema("country STRING, count BIGINT, is_tail BOOLEAN").json(out).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(map(tuple, first), key=str)


def test_model_scorer_agrees_with_predictions(spark, small_dir):
    model = fit_text_classifier(training_rows(read_age_labels(spark, small_dir)))
    posts = read_posts(spark, small_dir).select("post_id", clean_text(F.col("text")).alias("clean"))
    bands = predict_classes(model, posts, text="clean", out="band")
    scored = model_scorer(model)(posts, "clean", "response").select("post_id", "clean", top_class(parse_scores("response")).alias("band"))
    assert bag(bands.collect()) == bag(scored.collect())


def test_reports_reuse_a_saved_model(spark, small_dir, fresh_dir):
    model_path = f"{fresh_dir}/model"
    preds = age.age_classifier_predictions(spark, small_dir, model_path=model_path)
    expected = {}
    for r in preds.collect():
        expected[r.age_band] = expected.get(r.age_band, 0) + 1
    report = age.age_band_counts_model(spark, small_dir, saved_model=model_path)
    assert {r.ageGroup: r["count"] for r in report.collect()} == expected


def test_csv_report_keeps_every_character(spark, fresh_dir):
    from postlens.sinks.reports import read_csv_report, write_csv_report
    values = ["a\nb", "c\rd", "", None, ' "x", ', "\\", "\\N", "\\\\N", "N", "''"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "word string, count long")
    path = write_csv_report(df, f"{fresh_dir}/report")
    assert {r["count"]: r["word"] for r in read_csv_report(spark, path, df.schema).collect()} == dict(enumerate(values))
