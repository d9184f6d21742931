"""Keyword labelling of archived posts and the dictionary checks behind it.

Post text and keywords are both lower-cased here (keywords folded), so case
does not matter; the raw-line reports in ``plans.lines`` keep keywords as
stored instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.labels import Dictionary, label_words
from postlens.functions.text import lower_text
from postlens.functions.sql import register_label_functions
from postlens.operators.counts import share
from postlens.operators.labelling import (
    dictionaries, label_with_taxonomy, with_any_keyword, with_label_combination, with_labels_array,
)
from postlens.operators.partitioning import spread
from postlens.operators.taxonomy_checks import dead_labels, taxonomy_issues
from postlens.operators.terms import contains_join
from postlens.plans.common import country_col, output_folder, write_mode
from postlens.sources.tables import read_posts, read_taxonomy

# DuckDB lower-cases a dotted capital I to a plain i; Spark (and the Unicode
# full case mapping) gives i plus a combining dot above.  The oracles below
# apply that mapping first so both engines lower-case text the same way.
LOWER_TEXT_SQL = "lower(replace(text, 'İ', 'i' || chr(775)))"

KEYWORDS_SQL = """
SELECT DISTINCT taxonomy, label, min(priority) OVER (PARTITION BY taxonomy, label) AS prio,
       lower(keyword) AS keyword FROM taxonomy
"""

POST_MATCHES_SQL = f"""
WITH kw AS ({KEYWORDS_SQL}),
p AS (SELECT row_number() OVER () AS rid, post_id, text, place, {LOWER_TEXT_SQL} AS t FROM posts),
m AS (SELECT DISTINCT p.rid, kw.taxonomy, kw.label, kw.prio FROM p JOIN kw ON contains(p.t, kw.keyword)),
f AS (SELECT rid, taxonomy, min({{'p': prio, 'l': label}}).l AS label FROM m GROUP BY 1, 2)
"""

POST_LABELS_SQL = POST_MATCHES_SQL + """
SELECT p.post_id, coalesce(a.label, 'Others') AS activity, coalesce(o.label, 'Not_Defined') AS mode,
       coalesce(r.label, 'Not_Risky') AS risk
FROM p LEFT JOIN f a ON a.rid = p.rid AND a.taxonomy = 'activity'
       LEFT JOIN f o ON o.rid = p.rid AND o.taxonomy = 'mode'
       LEFT JOIN f r ON r.rid = p.rid AND r.taxonomy = 'risk'
"""

POST_ALL_ACTIVITIES_SQL = POST_MATCHES_SQL + """
SELECT p.post_id, coalesce(l.labels, []::VARCHAR[]) AS labels FROM p LEFT JOIN (
  SELECT rid, list(label ORDER BY prio, label) AS labels FROM m WHERE taxonomy = 'activity' GROUP BY 1
) l ON l.rid = p.rid
"""

TAXONOMY_ISSUES_SQL = """
WITH t AS (SELECT taxonomy, label, priority, keyword FROM taxonomy),
trimmed AS (SELECT *, regexp_replace(keyword, '^\\s+|\\s+$', '', 'g') AS tk FROM t),
pairs AS (SELECT DISTINCT taxonomy, label, keyword FROM t),
lp AS (SELECT DISTINCT taxonomy, label, priority FROM t)
SELECT DISTINCT * FROM (
  SELECT taxonomy, label, keyword, 'duplicate_row' AS issue FROM t
  GROUP BY taxonomy, label, priority, keyword HAVING count(*) > 1
  UNION ALL SELECT taxonomy, label, keyword, 'upper_case' FROM t WHERE keyword <> lower(keyword)
  UNION ALL SELECT taxonomy, label, keyword, 'edge_space' FROM trimmed WHERE keyword <> tk
  UNION ALL SELECT taxonomy, label, keyword, 'empty_keyword' FROM trimmed WHERE tk = ''
  UNION ALL SELECT p.taxonomy, p.label, p.keyword, 'shared_keyword' FROM pairs p
    WHERE (SELECT count(*) FROM pairs q WHERE q.taxonomy = p.taxonomy AND q.keyword = p.keyword) > 1
  UNION ALL SELECT taxonomy, label, NULL, 'priority_conflict' FROM lp
    GROUP BY taxonomy, label HAVING count(*) > 1
  UNION ALL SELECT a.taxonomy, a.label, NULL, 'priority_conflict' FROM lp a JOIN lp b
    ON a.taxonomy = b.taxonomy AND a.priority = b.priority AND a.label <> b.label
)
"""

DEAD_LABELS_SQL = """
WITH lp AS (SELECT taxonomy, label, min(priority) AS priority FROM taxonomy GROUP BY 1, 2),
k AS (SELECT DISTINCT t.taxonomy, t.label, lp.priority, t.keyword, t.keyword = lower(t.keyword) AS usable
      FROM taxonomy t JOIN lp USING (taxonomy, label)),
alive AS (SELECT * FROM k WHERE usable AND NOT EXISTS (
  SELECT 1 FROM k s WHERE s.taxonomy = k.taxonomy AND s.priority < k.priority AND contains(k.keyword, s.keyword)))
SELECT taxonomy, label, CAST(priority AS INTEGER) AS priority,
       CASE WHEN bool_or(usable) THEN 'shadowed' ELSE 'upper_case_only' END AS reason
FROM k GROUP BY taxonomy, label, priority
HAVING NOT EXISTS (SELECT 1 FROM alive a WHERE a.taxonomy = k.taxonomy AND a.label = k.label)
"""

ACTIVITY_BY_COUNTRY_SQL = POST_MATCHES_SQL + """
SELECT p.place.country AS country, coalesce(a.label, 'Others') AS activity, count(*) AS count
FROM p LEFT JOIN f a ON a.rid = p.rid AND a.taxonomy = 'activity' GROUP BY 1, 2
"""

MODE_BY_ACTIVITY_SQL = POST_MATCHES_SQL + """
SELECT coalesce(a.label, 'Others') AS activity, coalesce(o.label, 'Not_Defined') AS mode, count(*) AS count
FROM p LEFT JOIN f a ON a.rid = p.rid AND a.taxonomy = 'activity'
       LEFT JOIN f o ON o.rid = p.rid AND o.taxonomy = 'mode' GROUP BY 1, 2
"""

RISK_BY_COUNTRY_SQL = POST_MATCHES_SQL + """
SELECT p.place.country AS country, count(*) AS posts,
       count(*) FILTER (WHERE r.label = 'Risky') AS risky,
       (count(*) FILTER (WHERE r.label = 'Risky'))::DOUBLE / count(*) AS risky_share
FROM p LEFT JOIN f r ON r.rid = p.rid AND r.taxonomy = 'risk' GROUP BY 1
"""

POST_RISK_COMBINATION_SQL = POST_MATCHES_SQL + """
SELECT p.post_id, coalesce(c.combination, 'Not_Risky') AS combination FROM p LEFT JOIN (
  SELECT rid, string_agg(label, ' ' ORDER BY prio, label) AS combination FROM m
  WHERE taxonomy = 'risk' GROUP BY 1) c ON c.rid = p.rid
"""

ACTIVITY_LABEL_WORDS_SQL = POST_MATCHES_SQL + """
SELECT p.post_id, m.label, w.word FROM p JOIN m ON m.rid = p.rid AND m.taxonomy = 'activity',
  LATERAL (SELECT unnest(string_split(m.label, ' ')) AS word) w WHERE w.word <> ''
"""

LEISURE_POSTS_SQL = f"""
SELECT post_id, text FROM posts p WHERE EXISTS (
  SELECT 1 FROM taxonomy k WHERE k.taxonomy = 'activity'
  AND contains({LOWER_TEXT_SQL.replace('text', 'p.text')}, lower(k.keyword)))
"""

KEYWORD_HIT_COUNTS_SQL = f"""
WITH k AS (SELECT DISTINCT taxonomy, label, keyword FROM taxonomy),
p AS (SELECT {LOWER_TEXT_SQL} AS t FROM posts)
SELECT k.taxonomy, k.label, k.keyword,
       (SELECT count(*) FROM p WHERE contains(p.t, lower(k.keyword))) AS posts
FROM k
"""

LABEL_COVERAGE_SQL = POST_MATCHES_SQL + """
SELECT x.taxonomy, n.posts, coalesce(c.matched, 0) AS matched,
       (n.posts - coalesce(c.matched, 0))::DOUBLE / n.posts AS unmatched_share
FROM (SELECT DISTINCT taxonomy FROM taxonomy) x
CROSS JOIN (SELECT count(*) AS posts FROM posts) n
LEFT JOIN (SELECT taxonomy, count(*) AS matched FROM f GROUP BY 1) c ON c.taxonomy = x.taxonomy
"""


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, data_dir)


def _dicts(spark: SparkSession, data_dir: str, names=("activity", "mode", "risk")) -> dict[str, Dictionary]:
    return dictionaries(read_taxonomy(spark, data_dir), names, fold_keywords=True)


def labelled_posts(spark: SparkSession, data_dir: str, columns=("post_id",),
                   names=("activity", "mode", "risk")) -> DataFrame:
    """Posts with one first-match label column per taxonomy (keywords folded)."""
    posts = _posts(spark, data_dir).select(*columns, "text")
    return label_with_taxonomy(posts, "text", read_taxonomy(spark, data_dir), {n: n for n in names})


def post_labels(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One activity, mode and risk label per post, saved as a Parquet table."""
    path = output_folder(spark, "post_labels", out)
    labelled_posts(spark, data_dir).select("post_id", "activity", "mode", "risk") \
        .write.mode(write_mode(out)).parquet(path)
    return spark.read.parquet(path)


def _taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_taxonomy(spark, data_dir)


def post_all_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity each post mentions, in priority order."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    return with_labels_array(posts, "text", _taxonomy(spark, data_dir), "activity").select(
        "post_id", "labels")


def post_risk_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: Not_Risky, Risky or both ('Not_Risky Risky')."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    risk = _dicts(spark, data_dir, ("risk",))["risk"]
    return with_label_combination(posts, "text", risk).select("post_id", "combination")


def leisure_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning any activity keyword (any keyword means some label matches)."""
    posts = _posts(spark, data_dir).select("post_id", "text")
    keywords = [keyword for keyword, _ in _dicts(spark, data_dir, ("activity",))["activity"].keywords]
    return with_any_keyword(posts, "text", keywords).where("matched").select("post_id", "text")


def activity_label_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the words of each of its activity labels, one row each.

    Posts without a label have no words, so the second ``explode`` drops them.  A plain ``explode`` of the labels would
    add a filter on them below the labelling, which matches every keyword against every post a second time.
    """
    posts = _posts(spark, data_dir).select("post_id", "text")
    per_label = with_labels_array(posts, "text", _taxonomy(spark, data_dir), "activity").select(
        "post_id", F.explode_outer("labels").alias("label"))
    return per_label.select("post_id", "label",
                            F.explode(label_words(F.array(F.col("label")))).alias("word"))


def activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (place country, first-matching activity)."""
    posts = labelled_posts(spark, data_dir, columns=(country_col().alias("country"),), names=("activity",))
    return posts.groupBy("country", "activity").agg(F.count(F.lit(1)).alias("count"))


def mode_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (activity, mode) pair."""
    posts = labelled_posts(spark, data_dir, columns=(), names=("activity", "mode"))
    return posts.groupBy("activity", "mode").agg(F.count(F.lit(1)).alias("count"))


def risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, risky posts and the risky share per place country."""
    posts = labelled_posts(spark, data_dir, columns=(country_col().alias("country"),), names=("risk",))
    agg = posts.groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("risk") == "Risky", 1)).alias("risky"))
    return agg.withColumn("risky_share", share("risky", "posts"))


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matched by each dictionary keyword (zero included)."""
    taxonomy = read_taxonomy(spark, data_dir)
    keys = taxonomy.select("taxonomy", "label", "keyword").distinct()
    kw = keys.select(F.col("taxonomy").alias("k_taxonomy"), F.col("label").alias("k_label"),
                     F.col("keyword").alias("k_keyword"), F.lower("keyword").alias("k_lower"))
    texts = spread(_posts(spark, data_dir).select("text").where(F.col("text").isNotNull())) \
        .select(lower_text(F.col("text")).alias("t"))
    hits = (contains_join(texts, kw, "t", "k_lower")
            .groupBy("k_taxonomy", "k_label", "k_keyword").agg(F.count(F.lit(1)).alias("posts")))
    cond = [keys.taxonomy == hits.k_taxonomy, keys.label == hits.k_label,
            keys.keyword == hits.k_keyword]
    return keys.join(hits, cond, "left").select(
        "taxonomy", "label", "keyword", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxonomy: posts, posts with a match, and the share left at the default."""
    taxonomy = _taxonomy(spark, data_dir)
    names = sorted(r["taxonomy"] for r in taxonomy.select("taxonomy").distinct().collect())
    labelled = _posts(spark, data_dir).select("text")
    for i, name in enumerate(names):
        labelled = with_labels_array(labelled, "text", taxonomy, name, out=f"l{i}")
    aggs = [F.count(F.lit(1)).alias("posts")] + [
        F.count(F.when(F.size(f"l{i}") > 0, 1)).alias(f"m{i}") for i in range(len(names))]
    totals = labelled.agg(*aggs)
    rows = [totals.select(F.lit(n).alias("taxonomy"), "posts", F.col(f"m{i}").alias("matched"))
            for i, n in enumerate(names)]
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("unmatched_share", share(F.col("posts") - F.col("matched"), "posts"))


def label_posts_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post labels computed in SQL through registered named functions."""
    names = register_label_functions(spark, _dicts(spark, data_dir))
    spread(_posts(spark, data_dir).select("post_id", "text")).createOrReplaceTempView("labelled_posts_source")
    return spark.sql(
        f"SELECT post_id, {names['activity']}(text) AS activity, {names['mode']}(text) AS mode, "
        f"{names['risk']}(text) AS risk FROM labelled_posts_source")


def taxonomy_issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem found in the keyword dictionaries."""
    return taxonomy_issues(read_taxonomy(spark, data_dir))


def taxonomy_dead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that can never win a first match against lower-cased input."""
    return dead_labels(read_taxonomy(spark, data_dir))
