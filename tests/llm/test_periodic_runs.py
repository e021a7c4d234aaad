"""Runs of repeated words against trying every start and period."""

from __future__ import annotations

import numpy as np
import pytest

from hypemeter.llm.periodic_runs import collapse_runs, repeated_words, word_runs


def all_runs(words: list, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // least_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least_length, least_repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize(("least_length", "least_repeats"), [(6, 4), (2, 2), (7, 3)])
def test_equals_direct_search(least_length, least_repeats):
    rng = np.random.default_rng(7)
    texts = [[], [1], [1] * 5, [1] * 6, [1, 2] * 4, [2] + [1, 2, 3] * 30 + [4], [1] * 700]
    for _ in range(400):
        piece = rng.integers(0, rng.integers(2, 5), rng.integers(1, 9)).tolist()
        noise = rng.integers(0, 3, rng.integers(0, 12)).tolist()
        texts.append(noise + piece * int(rng.integers(1, 9)) + noise[::-1] + piece * int(rng.integers(1, 6)))
    counts = np.array([len(t) for t in texts])
    runs = word_runs(np.array([w for t in texts for w in t]), counts, least_length, least_repeats)
    dropped = np.split(repeated_words(runs, counts), np.cumsum(counts)[:-1])
    for i, text in enumerate(texts):
        wanted = all_runs(text, least_length, least_repeats)
        assert [tuple(r) for r in runs[runs[:, 0] == i, 1:].tolist()] == wanted
        gone = {w for s, n, q in wanted for w in range(s + q, s + n)}
        assert set(np.flatnonzero(dropped[i]).tolist()) == gone


def test_table(spark):
    texts = [None, "", " \n", "a b", "x " * 9, "Go on\tgo on go on go on go on stop", "once once", "y " * 200_000]
    docs = spark.createDataFrame([(i % 6, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.text: r for r in collapse_runs(docs).collect()}
    assert found["x " * 9].collapsed == "x"
    assert [tuple(r) for r in found["x " * 9].runs] == [(0, 9, 1)]
    assert found[texts[5]].collapsed == "Go on go stop"
    assert [tuple(r) for r in found[texts[5]].runs] == [(1, 9, 2)]
    assert found["y " * 200_000].collapsed == "y"
    assert all(found[t].runs == [] and found[t].collapsed == " ".join((t or "").split()) for t in (*texts[:4], texts[6]))
    assert collapse_runs(docs.limit(0)).count() == 0
