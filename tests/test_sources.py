"""Text sources: JSON Lines archives, term files, SQL over the archive, named scorers."""

import json

from pyspark.sql import functions as F

from postlens.operators.classify import register_scorer
from postlens.plans.countries import country_counts, posts_sql_view
from postlens.sources.jsonl import read_posts_json, read_term_file
from postlens.sources.tables import read_posts


def test_json_lines_archive_reads_like_the_table(spark, small_dir, fresh_dir):
    posts = read_posts(spark, small_dir).select(
        F.col("post_id").alias("id"), "text", "lang", "place", "coordinates")
    posts.write.json(f"{fresh_dir}/archive")
    # A cut line and a control notice, made up for the test.
    with open(f"{fresh_dir}/archive/extra.json", "w") as fh:
        fh.write('{"delete":{"status":{"id":1}}}\n{"id":9,"text":"cut\n')
    archive = read_posts_json(spark, f"{fresh_dir}/archive").cache()
    assert archive.where(F.col("_corrupt_record").isNotNull()).count() == 1
    rows = archive.where(F.col("id").isNotNull())
    assert rows.count() == posts.count()
    got = {(r.country, r["count"]) for r in country_counts(rows, 20).collect()}
    exp = {(r.country, r["count"]) for r in country_counts(read_posts(spark, small_dir), 20).collect()}
    assert got == exp
    inferred = read_posts_json(spark, f"{fresh_dir}/archive", infer=True)
    assert "place" in inferred.columns


def test_term_file_keeps_lines_untrimmed(spark, fresh_dir):
    # A term file made up for the test.
    with open(f"{fresh_dir}/terms.txt", "w") as fh:
        fh.write(" sun \n\nSun\nsun\n")
    assert [r.value for r in read_term_file(spark, f"{fresh_dir}/terms.txt").collect()] == [" sun ", "", "Sun", "sun"]


def test_sql_over_the_archive_view(spark, small_dir):
    sql = "SELECT count(*) AS n FROM tweets WHERE lang = :lang"
    got = posts_sql_view(spark, small_dir, sql, args={"lang": "en"}).first().n
    assert got == read_posts(spark, small_dir).where("lang = 'en'").count()


def test_registered_scorer_from_sql(spark):
    register_scorer(spark, "length_scores_of", lambda: lambda texts: texts.map(lambda t: json.dumps({"long": len(t) / 100})))
    # A text made up for the test.
    out = spark.sql("SELECT length_scores_of('going to the beach with friends') AS s").first().s
    assert json.loads(out) == {"long": 0.31}
