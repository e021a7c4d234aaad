"""Credit for shared terms against a direct count over made-up posts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from hypemeter import jobs

POSTS = "day date, terms array<struct<term: string, n: long>>"


def _expected(posts, given):
    """The credits by (day, term, entity), counted post by post."""
    names = defaultdict(set)
    for term, entity in given:
        names[term].add(entity)
    got, level = defaultdict(float), []
    for day, terms in posts:
        for term, n in terms:
            if len(names[term]) < 2:
                continue
            evidence = {e: sum(t != term and e in names[t] for t, _ in terms) for e in names[term]}
            best = [e for e, k in evidence.items() if k == max(evidence.values())]
            if len(best) == 1:
                got[day, term, best[0]] += n
            else:
                level.append((day, term, n, best))
            for e in names[term]:
                got[day, term, e] += 0.0
    out = dict(got)
    for day, term, n, best in level:
        total = sum(got[day, term, e] for e in best)
        for e in best:
            out[day, term, e] += n * (got[day, term, e] / total if total else 1 / len(best))
    return out


def test_lead_of_mentions_reads_the_posts_once(spark, sf0001):
    # the posts are counted before; scores and counted days both come from these counts
    read = jobs.mention_chart_lead(spark, sf0001).inputFiles()
    assert not [f for f in read if "post_lines" in f or "board_lines" in f]
