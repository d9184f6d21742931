"""Keyword labelling against a brute-force reading of the same dictionary."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions.labels import any_keyword, dictionary_issues, load_dictionary
from postlens.functions.sql import register_label_functions
from postlens.operators.labelling import (
    label_columns, mention_words, post_lines, with_all_labels, with_label_combination,
)
from postlens.operators.taxonomy_checks import dead_labels, taxonomy_issues
from postlens.plans.labels import activity_label_words

# A small dictionary made up for the tests, with the usual slips: a keyword
# with a capital, a keyword shared by two labels, a shadowed label, a trailing
# space and one row entered twice.
TAXONOMY = [
    ("activity", "Water", 1, "raft"), ("activity", "Water", 1, "swim"),
    ("activity", "Cooking", 2, "bak"), ("activity", "Cooking", 2, "cook"),
    ("activity", "Yoga", 3, "Yoga"),
    ("activity", "Party", 4, "fun"), ("activity", "Theme Park", 5, "fun"),
    ("activity", "rafting", 6, "rafting"), ("activity", "Relax Spa", 7, "spa"),
    ("activity", "Relax Spa", 7, "spa"),
    ("mode", "Water", 1, "kayak"), ("mode", "Water", 1, "paddle "), ("mode", "Land", 2, "driv"),
    ("risk", "Not_Risky", 1, "driving"), ("risk", "Not_Risky", 1, "bak"),
    ("risk", "Risky", 2, "driving"), ("risk", "Risky", 2, "raft"),
]

# Raw archive lines made up for the tests; line 8 is a control notice and
# line 9 is cut short on purpose.
LINES = [
    (1, '{"id":1,"text":"Baking bread all day","place":{"country":"Chile"}}'),
    (2, '{"id":2,"text":"Kayak then rafting #River","place":{"country":"Chile"}}'),
    (3, '{"id":3,"text":"driving to the cliff","place":null}'),
    (4, '{"id":4,"text":"Yoga at dawn","place":{"country":"Kenya"}}'),
    (5, '{"id":5,"text":"hello","place":{"country":"Spain"}}'),
    (6, '{"id":6,"text":"so much fun","place":{"country":"Peru"}}'),
    (7, '{"id":7,"text":null}'),
    (8, '{"delete":{"status":{"id":1}}}'),
    (9, '{"id":9,"text":"paddle  on the River Riv'),
]


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "taxonomy string, label string, priority int, keyword string")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "seq bigint, value string")


def brute_first(text, entries, default, fold):
    if text is None:
        return default
    low = text.lower()
    best = None
    for label, prio, kw in entries:
        k = kw.lower() if fold else kw
        if k in low and (best is None or (prio, label) < best):
            best = (prio, label)
    return best[1] if best else default


def entries_of(name):
    return [(label, prio, kw) for t, label, prio, kw in TAXONOMY if t == name]


def test_raw_line_labels(spark, taxonomy, lines):
    dicts = {n: load_dictionary(taxonomy, n, fold_keywords=False) for n in ("activity", "mode", "risk")}
    out = label_columns(post_lines(lines), "value", dicts).orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 2, 3, 4, 5, 6, 7, 9]
    got = {r.seq: (r.activity, r.mode, r.risk) for r in out}
    assert got[1] == ("Cooking", "Not_Defined", "Not_Risky")
    assert got[2] == ("Water", "Water", "Risky")
    assert got[3] == ("Others", "Land", "Not_Risky")
    assert got[4] == ("Others", "Not_Defined", "Not_Risky")     # 'Yoga' has a capital
    assert got[5] == ("Relax Spa", "Not_Defined", "Not_Risky")   # 'spa' inside the raw 'Spain'
    assert got[6] == ("Party", "Not_Defined", "Not_Risky")      # shared keyword: priority
    assert got[7] == ("Others", "Not_Defined", "Not_Risky")     # null text passes the line filter
    assert got[9] == ("Others", "Water", "Not_Risky")           # broken JSON, trailing-space keyword


def test_folded_keywords_match_capitals(spark, taxonomy, lines):
    d = load_dictionary(taxonomy, "activity", fold_keywords=True)
    out = {r.seq: r.activity for r in label_columns(post_lines(lines), "value", {"activity": d}).collect()}
    assert out[4] == "Yoga"


def test_all_labels_and_combination(spark, taxonomy, lines):
    act = load_dictionary(taxonomy, "activity", fold_keywords=False)
    risk = load_dictionary(taxonomy, "risk", fold_keywords=False)
    labels = {r.seq: r.labels for r in with_all_labels(lines, "value", act).collect()}
    assert labels[2] == ["Water", "rafting"]
    assert labels[6] == ["Party", "Theme Park"]
    assert labels[7] == []
    combos = {r.seq: r.combination for r in with_label_combination(lines, "value", risk).collect()}
    assert combos[3] == "Not_Risky Risky"
    assert combos[2] == "Risky"
    assert combos[5] == "Not_Risky"


def test_mention_words(spark, taxonomy, lines):
    act = load_dictionary(taxonomy, "activity", fold_keywords=False)
    labelled = with_all_labels(post_lines(lines).where("seq in (2, 6, 7)"), "value", act)
    words = sorted(r.word for r in mention_words(labelled).collect())
    assert words == sorted(["Water", "rafting", "NotCategorized", "Others", "Party", "Theme", "Park"])


def test_sql_functions_equal_dataframe_labels(spark, taxonomy, lines):
    dicts = {n: load_dictionary(taxonomy, n) for n in ("activity", "mode", "risk")}
    names = register_label_functions(spark, dicts)
    lines.createOrReplaceTempView("test_lines")
    sql = spark.sql(f"SELECT seq, {names['activity']}(value) AS activity, {names['mode']}(value) AS mode, "
                    f"{names['risk']}(value) AS risk FROM test_lines")
    frame = label_columns(lines, "value", dicts).select("seq", "activity", "mode", "risk")
    assert sorted(sql.collect()) == sorted(frame.collect())
    plan = sql._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_label_words_of_odd_posts_match_each_text_once(spark, taxonomy, tmp_path):
    posts = [(1, "So much FUN"), (1, "So much FUN"), (2, None), (3, ""), (4, "nothing listed"), (None, "a spa")]
    spark.createDataFrame(posts, "post_id bigint, text string").write.parquet(str(tmp_path / "posts.parquet"))
    taxonomy.write.parquet(str(tmp_path / "taxonomy.parquet"))
    words = activity_label_words(spark, str(tmp_path))
    fun = [(1, "Party", "Party"), (1, "Theme Park", "Theme"), (1, "Theme Park", "Park")]
    assert sorted(map(tuple, words.collect()), key=str) == sorted(fun * 2 + [(None, "Relax Spa", "Relax"), (None, "Relax Spa", "Spa")], key=str)
    assert words._jdf.queryExecution().executedPlan().toString().count("array_distinct(") == 1


WORDS = st.sampled_from(["raft", "rafting", "swim", "bake", "cook", "fun", "yoga", "YOGA", "spa",
                         "kayak", "driving", "x", " ", "Sp", "A"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=6).map("".join)), min_size=1, max_size=12))
def test_first_label_matches_brute_force(spark, taxonomy, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    d = load_dictionary(taxonomy, "activity", fold_keywords=True)
    out = label_columns(df, "t", {"activity": d})
    out = with_all_labels(out, "t", d).orderBy("id").collect()
    for r in out:
        assert r.activity == brute_first(r.t, entries_of("activity"), "Others", True)
        if r.labels:
            assert r.labels[0] == r.activity
    assert len(out) == len(texts)


def test_taxonomy_checks(spark, taxonomy):
    issues = {(r.taxonomy, r.label, r.keyword, r.issue) for r in taxonomy_issues(taxonomy).collect()}
    assert ("activity", "Relax Spa", "spa", "duplicate_row") in issues
    assert ("activity", "Yoga", "Yoga", "upper_case") in issues
    assert ("mode", "Water", "paddle ", "edge_space") in issues
    assert ("activity", "Party", "fun", "shared_keyword") in issues
    assert ("activity", "Theme Park", "fun", "shared_keyword") in issues
    assert ("risk", "Risky", "driving", "shared_keyword") in issues
    dead = {(r.taxonomy, r.label): r.reason for r in dead_labels(taxonomy).collect()}
    assert dead == {("activity", "Yoga"): "upper_case_only", ("activity", "rafting"): "shadowed",
                    ("activity", "Theme Park"): "shadowed"}


def made_up_dictionary(spark, keywords, rng):
    """Keywords of 2 to 7 letters, many of them parts of others, dealt to 300 labels with shared priorities."""
    rows = [("activity", f"label {n % 300}", n % 40, "".join(rng.choice("abcde") for _ in range(rng.randint(4, 9)))) for n in range(keywords)]
    return rows, spark.createDataFrame(rows, "taxonomy string, label string, priority int, keyword string")


@pytest.mark.filterwarnings("ignore:taxonomy")
@pytest.mark.parametrize("keywords", [10, 1000, 5000, 20_000])
def test_dictionaries_of_any_size_label_like_brute_force(spark, keywords):
    rng = random.Random(keywords)
    rows, table = made_up_dictionary(spark, keywords, rng)
    texts = [None, "", "é" * 50] + ["".join(rng.choice("abcdeXY ") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    d = load_dictionary(table, "activity")
    posts = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = with_all_labels(label_columns(posts, "t", {"activity": d}), "t", d)
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    priority = {}
    for _, label, prio, _ in rows:
        priority[label] = min(prio, priority.get(label, prio))
    for r in got.collect():
        found = {(priority[label], label) for _, label, _, keyword in rows if r.t is not None and keyword in r.t.lower()}
        assert r.labels == [label for _, label in sorted(found)]
        assert r.activity == (min(found)[1] if found else "Others")


def test_sql_functions_take_long_dictionaries(spark):
    _, table = made_up_dictionary(spark, 8000, random.Random(1))
    with pytest.warns(UserWarning):
        d = load_dictionary(table, "activity")
    register_label_functions(spark, {"long": d})
    posts = spark.createDataFrame([("xx ABCDE abbacd",), ("zzz",), (None,)], "t string")
    posts.createOrReplaceTempView("long_posts")
    assert spark.sql("SELECT t, long_label(t) AS activity FROM long_posts").collect() == label_columns(posts, "t", {"activity": d}).collect()


def test_validation_names_the_issues_of_the_table_check(spark, taxonomy):
    for name in ("activity", "mode", "risk"):
        rows = [(label, prio, kw) for t, label, prio, kw in TAXONOMY if t == name]
        table = taxonomy_issues(taxonomy.where(F.col("taxonomy") == name)).collect()
        assert set(dictionary_issues(rows)) == {(r.label, r.keyword, r.issue) for r in table}
    with pytest.raises(ValueError, match="entered twice"):
        load_dictionary(taxonomy, "activity", strict=True)


def test_loading_warns_about_dead_keywords(spark, taxonomy):
    with pytest.warns(UserWarning, match="capitals never match"):
        load_dictionary(taxonomy, "activity", fold_keywords=False)


def test_long_keyword_lists_do_not_overflow(spark):
    keywords = [f"keyword{i}x" for i in range(1000)]
    df = spark.createDataFrame([("has keyword999x",), ("none",)], "text string")
    hit = df.select(any_keyword(F.col("text"), keywords).alias("hit"))
    assert [r["hit"] for r in hit.collect()] == [True, False]
