"""Bucket boundaries against trying all of them, and complete batches."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from hypemeter.llm.length_buckets import best_boundaries, count_tokens, pack_batches
from hypemeter.llm.words import read_definition


def test_boundaries_are_optimal():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(rng.choice(200, 9, replace=False))
        rows = rng.integers(1, 50, 9)
        wanted = min(
            sum(n * (next(e for e in (*ends, lengths[-1]) if e >= x) - x) for x, n in zip(lengths, rows))
            for ends in combinations(lengths[:-1], 3)
        )
        ends = best_boundaries(lengths, rows, lengths * rows, 4)
        assert len(ends) == 4 and ends[-1] == lengths[-1]
        assert sum(n * (next(e for e in ends if e >= x) - x) for x, n in zip(lengths, rows)) == wanted


def test_batches_hold_every_row_within_budget(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i) % 900, int(n), "x") for i, n in enumerate(rng.lognormal(4, 1.5, 1000))]
    rows += [(2000, None, "x"), (2001, 10_000_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, slice string")
    found = pack_batches(docs, buckets=5, batch_tokens=2_000).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((a, b or 0) for a, b, _ in rows)
    batches = defaultdict(int)
    for r in found:
        assert r.n_tokens <= r.padded_tokens
        batches[r.padded_tokens, r.batch] += 1
    assert len({p for p, _ in batches}) == 5
    assert all(n == 1 or n * padded <= 2_000 for (padded, _), n in batches.items())
    # only the last batch of a bucket may have room left
    for (padded, batch), n in batches.items():
        if (padded, batch + 1) in batches:
            assert n == max(1, 2_000 // max(1, padded))


def test_token_counts_and_empty_table(spark):
    texts = [None, "", "Some words, and more.", "<|endoftext|> x", "a b " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_str(read_definition(None))
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert found == {i: 1 + len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert pack_batches(count_tokens(docs.limit(0))).count() == 0
