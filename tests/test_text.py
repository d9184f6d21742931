import pytest
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, clean_text_legacy, lower_text, word_tokens


@pytest.fixture(scope="module")
def texts(spark):
    # Post texts made up for the tests.
    rows = [("Hi, there #sun @bo",), ("a - b",), ("see https://ex.am/p1 now",), ("see https://ex.am/p1\u3000now\u00a0and HTTP://x.y\u2028then",), ("café 24/7",),
            (None,), ("HTTPS://X.Y/z tail",), ("  edges\tand\nlines  ",), ("a    b",)]
    return spark.createDataFrame(rows, "t string")


def test_clean_text_examples(texts):
    got = {r.t: r.c for r in texts.select("t", clean_text("t").alias("c")).collect()}
    assert got["Hi, there #sun @bo"] == "Hi there sun bo"
    assert got["a - b"] == "a b"
    assert got["see https://ex.am/p1 now"] == "see now"
    assert got["see https://ex.am/p1\u3000now\u00a0and HTTP://x.y\u2028then"] == "see now and then"
    assert got["café 24/7"] == "caf 24/7"
    assert got["HTTPS://X.Y/z tail"] == "tail"
    assert got["  edges\tand\nlines  "] == "edges and lines"
    assert got[None] is None


def test_clean_text_law(texts):
    for r in texts.select(clean_text("t").alias("c")).collect():
        if r.c is not None:
            assert all(ch.isascii() and (ch.isalnum() or ch in "/ ") for ch in r.c)
            assert "  " not in r.c and r.c == r.c.strip()


def test_clean_text_legacy_examples(texts):
    got = {r.t: r.c for r in texts.select("t", clean_text_legacy("t").alias("c")).collect()}
    assert got["Hi, there #sun @bo"] == "Hithere%20sun%20bo"
    assert got["a - b"] == "a%20b"
    assert got["café 24/7"] == "caf24/7"
    assert got["see https://ex.am/p1 now"] == "see%20https%20//ex%20am/p1%20now"
    assert got["a    b"] == "ab"
    assert got[None] is None


def test_lower_is_locale_independent(spark):
    df = spark.createDataFrame([("SKİ",), ("ΟΔΟΣ",)], "t string")
    got = [r.l for r in df.select(lower_text(F.col("t")).alias("l")).collect()]
    assert got == ["ski̇", "οδος"]


def test_word_tokens(spark):
    df = spark.createDataFrame([("#Kayak, DAWN-yoga 5k!",), ("",), (None,)], "t string")
    got = [r.k for r in df.select(word_tokens("t").alias("k")).collect()]
    assert got == [["kayak", "dawn", "yoga", "5k"], [], None]
