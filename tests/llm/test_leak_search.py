"""The leak search against comparing every document with every benchmark text, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hypemeter.llm import decontamination


def _padded(texts, numbers):
    rows = np.zeros((len(texts), max(map(len, texts))), dtype=np.int64)
    for row, words in zip(rows, texts, strict=True):
        row[: len(words)] = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    return rows


def _leaks(spark, docs, items):
    docs = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    return decontamination.benchmark_leaks(docs, items).collect()


def test_many_benchmark_texts(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(5_000)]
    often = [1 / (i + 5) for i in range(5_000)]
    items = [rng.choices(vocabulary, often, k=rng.randrange(16, 60)) for _ in range(1_500)]
    docs = []
    for i, item in enumerate(items[:400]):
        inner = [w if i % 2 or rng.random() > 0.2 else rng.choice(vocabulary) for w in item]
        docs.append(rng.choices(vocabulary, often, k=rng.randrange(20)) + inner + rng.choices(vocabulary, often, k=20))
    numbers = {}
    texts, wanted = _padded(docs, numbers), _padded(items, numbers)
    expected = set()
    for i in range(len(items)):
        n = len(items[i])
        common = decontamination.common_in_order(texts, np.repeat(wanted[i : i + 1, :n], len(texts), axis=0))
        end = decontamination.common_in_order(texts, np.repeat(wanted[i : i + 1, n - min(n // 2, 8) : n], len(texts), axis=0))
        leak = (common >= 0.7 * n) | ((common >= 0.5 * n) & (end == min(n // 2, 8)))
        expected |= {(int(d), i) for d in np.flatnonzero(leak)}
    assert len(expected) > 350
    found = _leaks(spark, docs, items)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(0 < r.cosine < 1.001 for r in found)


@pytest.mark.parametrize("others", [0, 60])
def test_widespread_passage(spark, others):
    passage = [f"shared{i}" for i in range(12)]
    docs = [[f"a{i}x{k}" for k in range(40)] + passage + [f"b{i}x{k}" for k in range(40)] for i in range(30)]
    docs += [[f"c{i}x{k}" for k in range(60)] for i in range(others)]
    assert {(r.doc_id, r.item_id) for r in _leaks(spark, docs, [passage])} == {(i, 0) for i in range(30)}
