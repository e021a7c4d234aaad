"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from hypemeter import jobs
from hypemeter.model import AttentionModel


def test_distinct_terms_within_5_percent(spark, sf001):
    m = AttentionModel.from_folder(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in m.tokens.groupBy("feed", "day").agg(F.countDistinct("term")).collect()}
    got = jobs.approx_distinct_terms_per_day(spark, sf001).collect()
    posts = {(r[0], r[1]) for r in m.dated_posts.select("feed", "day").distinct().collect()}
    assert {(r["feed"], r["day"]) for r in got} == posts
    for r in got:
        want = exact.get((r["feed"], r["day"]), 0)
        assert abs(r["distinct_terms"] - want) <= 0.05 * want


def test_top_terms_bounds(spark, sf001):
    m = AttentionModel.from_folder(spark, sf001)
    counts = defaultdict(dict)
    for r in m.tokens.groupBy("day", F.lower("term").alias("t")).count().collect():
        counts[r["day"]][r["t"]] = r["count"]
    got = defaultdict(dict)
    for r in jobs.approx_top_terms_per_day(spark, sf001).collect():
        got[r["day"]][r["term"]] = r["est_n"]
    assert set(got) == set(counts)
    for day, exact in counts.items():
        ranked = sorted(exact.values(), reverse=True)
        c = ranked[min(19, len(ranked) - 1)]
        rows = got[day]
        assert len(rows) <= 20
        for term, n in exact.items():
            if n >= 1.05 * c:
                assert term in rows
        for term, est in rows.items():
            assert exact[term] >= 0.95 * c
            assert abs(est - exact[term]) <= 0.01 * exact[term]


def test_quantiles_rank_error(spark, sf001):
    scores = defaultdict(list)
    for r in jobs.entity_daily_score(spark, sf001).collect():
        scores[r["day"]].append(r["score"])
    for r in jobs.approx_score_quantiles(spark, sf001).collect():
        values = sorted(scores[r["day"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        allowed = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= allowed
