"""Queries without reference SQL: exact round trips and brute-force checks."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from hypemeter import jobs
from hypemeter.operators.tokens import normalize_text


def test_term_count_lines_read_back(spark, sf001):
    lines = jobs.term_counts_text_export(spark, sf001).collect()
    counts = jobs.news_term_counts(spark, sf001).select(F.lit("news").alias("feed"), "*")
    for feed in ("forum", "board"):
        counts = counts.unionByName(
            getattr(jobs, f"{feed}_term_counts")(spark, sf001).select(F.lit(feed).alias("feed"), "*")
        )
    parsed = []
    for r in lines:
        term, _, n = r["line"].rpartition(", ")
        assert re.fullmatch(r"\d+\.\d+(E\d+)?", n), n
        parsed.append((r["feed"], r["day"], term, int(float(n))))
    assert sorted(parsed) == sorted(map(tuple, counts.collect()))


def test_score_lines_read_back(spark, sf001):
    lines = jobs.score_text_export(spark, sf001).collect()
    scores = {(r[0], r[1], r[2]): r[3] for r in jobs.entity_daily_score(spark, sf001).collect()}
    assert len(lines) == len(scores)
    for r in lines:
        entity_id, name, score, day = r["line"].split("\t")
        assert day == r["day"].isoformat()
        assert "." in score or "E" in score
        want = scores[(r["day"], int(entity_id), name)]
        assert abs(float(score) - want) <= 1e-9 * max(1.0, abs(want))


def test_weak_tier_representative_is_a_tier_term(spark, sf001):
    hits = defaultdict(set)
    for r in jobs.dictionary_hits(spark, sf001).collect():
        hits[(r["day"], r["entity_id"], r["weight"])].add(r["term"])
    first = sorted(map(tuple, jobs.weak_tier_representative(spark, sf001).collect()))
    tiers = sorted(map(tuple, jobs.corroborated_weak_tiers(spark, sf001).collect()))
    assert [t[:3] for t in first] == [t[:3] for t in tiers]
    for day, entity, weight, term in first:
        assert term in hits[(day, entity, weight)]
    again = sorted(map(tuple, jobs.weak_tier_representative(spark, sf001).collect()))
    assert first == again


def test_normalization_is_idempotent(spark, sf001):
    posts = jobs.normalize_posts(spark, sf001)
    twice = posts.select("body", normalize_text(F.col("body")).alias("again"))
    assert twice.where(F.col("body") != F.col("again")).count() == 0
    assert posts.where(F.col("body").rlike("([ㄱ-ㆎ])\\1{2,}")).count() == 0
    assert posts.count() == jobs.feed_posts(spark, sf001).where("day IS NOT NULL").count()
