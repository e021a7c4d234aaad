"""Keyword effects against scoring anew without the keyword."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from hypemeter.operators import scoring, tokens

DICTIONARY = "term string, entity_id long, weight double"


def _total(spark, merged, dictionary, entity_id, days) -> float:
    hits = scoring.dictionary_hits(merged, spark.createDataFrame(dictionary, DICTIONARY), small=True)
    scores = scoring.mention_score(hits).where((F.col("entity_id") == entity_id) & F.col("day").isin(days))
    return scores.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]


def test_term_sets_hold_one_row_per_post(spark):
    # made-up posts: a repeated one, two forms of one noun, one without terms
    rows = [(1, "Zelda zelda 젤다는 ", "젤다"), (1, "Zelda zelda 젤다는 ", "젤다"), (2, "12", None), (3, None, "성에서 A")]
    posts = spark.createDataFrame(rows, "post long, title string, body string")
    dictionary = spark.createDataFrame([("젤다", 3, 1.0)], DICTIONARY)
    for small in (True, False):
        once, sets = tokens.term_sets(posts, dictionary, small=small)
        assert sorted(r.post for r in once.collect()) == [1, 2, 3]
        assert sorted((r.post, sorted(r.terms)) for r in sets.collect()) == [(1, ["zelda", "젤다"]), (3, ["a", "성"])]


def test_term_sets_are_the_tokenized_terms(spark):
    # made-up Hangul runs: nouns that end like a particle, forms of them, and runs of particles only
    rng = random.Random(5)
    syllables = ["사", "과", "나", "이", "으로", "에서", "는", "을", "A", "é", " ", " "]
    rows = [(i, "".join(rng.choices(syllables, k=12)), rng.choice([None, "", "사과를 나이 이"])) for i in range(200)]
    posts = spark.createDataFrame(rows, "post long, title string, body string")
    terms = ["사과", "나이", "이", "사으로", "나", "A", "", None]
    dictionary = spark.createDataFrame([(t, 1, 1.0) for t in terms], DICTIONARY)
    expected = {}
    for r in tokens.tokenize(posts, dictionary, keep=("post",), small=True).collect():
        expected.setdefault(r.post, set()).add(r.term.lower())
    for small in (True, False):
        _, sets = tokens.term_sets(posts, dictionary, small=small)
        found = sets.collect()
        assert {r.post: set(r.terms) for r in found} == expected
        assert all(len(r.terms) == len(set(r.terms)) for r in found)


def test_term_sets_group_only_runs_that_were_looked_up(spark):
    posts = spark.createDataFrame([(1, "사과", "zelda")], "post long, title string, body string")
    dictionary = spark.createDataFrame([("사과", 3, 1.0)], DICTIONARY)
    _, sets = tokens.term_sets(posts, dictionary, small=True)
    grouped = sets._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [post")[1]
    assert "Join" in grouped and grouped.split("Join ")[1].startswith("Inner")


def test_counted_terms_are_shuffled_once_and_equal_the_tokenized_ones(spark):
    # made-up posts: repeated, null and empty ones, null days, and forms of one noun
    rows = [("news", "1", "사과 사과는 나이를 Zelda", None), ("news", "1", "사과 사과는 나이를 Zelda", None)]
    rows += [("news", None, "이 zelda", "사과"), ("board", "2", None, None), (None, "2", "", "은 나이 Zelda")]
    posts = spark.createDataFrame(rows, "feed string, day string, title string, body string")
    dictionary = spark.createDataFrame([("사과", 3, 1.0), ("사과", 4, 0.5), ("나이", 3, 1.0), (None, 5, 1.0)], DICTIONARY)
    keys = ["feed", "day", "term", "pos"]
    expected = Counter(tuple(r[k] for k in keys) for r in tokens.tokenize(posts, dictionary, small=True).collect())
    for small, runs_first, shuffles in ((True, False, 1), (False, False, 2), (True, True, 2)):
        counts = tokens.count_terms(posts, dictionary, small=small, runs_first=runs_first)
        assert counts._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(feed") == shuffles
        found = counts.collect()
        assert len(found) == len(expected) and {tuple(r[k] for k in keys): r.n for r in found} == expected
