"""Column helpers: JVM-style splitting, strict dates, numbers, trimming, Hangul nouns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hypemeter.functions.text import (
    decimal_number,
    double_text,
    java_split,
    plain_integer,
    strict_day,
    strip_leading_space,
)
from hypemeter.operators.tokens import tag_words, tokenize


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_java_split(spark):
    cases = {
        "a§§b§§c§§": ["a", "b", "c"],
        "a§§§": ["a", "§"],
        "a§§§§b": ["a", "", "b"],
        "§§a": ["", "a"],
        "§§": [],
        "": [""],
        "a§§★§★§§b§§★§★§§c": ["a", "★§★", "b", "★§★", "c"],
    }
    for text, expected in cases.items():
        assert _one(spark, text, lambda c: java_split(c, "§§")) == expected, text
    assert _one(spark, '"a,x",b,c', lambda c: java_split(c, ",")) == ['"a', 'x"', "b", "c"]
    assert _one(spark, "a.b.c", lambda c: java_split(c, ".")) == ["a", "b", "c"]


def test_strict_day(spark):
    assert _one(spark, "2018-02-18", strict_day) == dt.date(2018, 2, 18)
    for bad in [" 2018-02-18", "2018-2-18", "2018/02/18", "2018-02-18\r", "2018-02-30", "", "x"]:
        assert _one(spark, bad, strict_day) is None, repr(bad)


def test_numbers(spark):
    assert _one(spark, "0.5 ", decimal_number) == 0.5
    assert _one(spark, " 2", decimal_number) == 2.0
    for bad in ["0,5", "high", "", "NEW", "-", "1e"]:
        assert _one(spark, bad, decimal_number) is None, bad
    assert _one(spark, "-12", plain_integer) == -12
    for bad in ["1.0", " 1", "x", ""]:
        assert _one(spark, bad, plain_integer) is None, bad
    df = spark.createDataFrame([(3,), (10_000_000,), (12_345_678,)], "n long")
    assert [r[0] for r in df.select(double_text(F.col("n"))).collect()] == ["3.0", "1.0E7", "1.2345678E7"]


def test_strip_leading_space(spark):
    assert _one(spark, "\t a ", strip_leading_space) == "a "
    # an ideographic space is not ASCII white space and stays
    assert _one(spark, "　a", strip_leading_space) == "　a"


def test_hangul_nouns(spark):
    # made-up text and dictionary for the test
    posts = spark.createDataFrame(
        [("news", dt.date(2024, 1, 1), "오버워치를 젤다의 롤은 ", "롤러코스터 에서 abcÀé 12ㅋㅋ")],
        "feed string, day date, title string, body string",
    )
    dictionary = spark.createDataFrame(
        [("오버", 1, 1.0), ("오버워치", 2, 1.0), ("젤다", 3, 1.0), ("롤", 4, 1.0), ("", 5, 1.0)],
        "term string, entity_id long, weight double",
    )
    rows = tokenize(posts, dictionary).collect()
    assert sorted((r["term"], r["pos"]) for r in rows) == sorted(
        [("오버워치", "Noun"), ("젤다", "Noun"), ("롤", "Noun"), ("롤러코스터", "Noun"), ("abcÀé", "Alpha")]
    )


def test_tag_words(spark):
    # made-up post text and dictionary for the test
    posts = spark.createDataFrame(
        [("news", "s", dt.date(2024, 1, 1), "오버워치를 봤다 ㅋㅋㅋ ", "Over 3.5점!! https://x.test/a 롤에서")],
        "feed string, source string, day date, title string, body string",
    )
    dictionary = spark.createDataFrame(
        [("오버워치", 1, 1.0), ("롤", 2, 1.0)], "term string, entity_id long, weight double"
    )
    got = sorted((r["position"], r["pos"], r["word"]) for r in tag_words(posts, dictionary).collect())
    assert got == sorted(
        [
            (0, "Noun", "오버워치"), (0, "Josa", "를"), (1, "Noun", "봤다"),
            (2, "KoreanParticle", "ㅋㅋㅋ"), (3, "Alpha", "Over"), (4, "Number", "3.5"),
            (5, "Noun", "점"), (6, "Punctuation", "!!"), (7, "URL", "https://x.test/a"),
            (8, "Noun", "롤"), (8, "Josa", "에서"),
        ]
    )
