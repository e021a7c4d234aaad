"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hypemeter.llm import jaccard_join
from hypemeter.llm.jaccard_join import similar_documents


def _expected(rows, size, percent):
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        last = max(1, len(words) - size + 1)
        sets.append({tuple(words[i : i + size]) for i in range(last)} if words else set())
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((rows[i][0], len(sets[i]), least[find(i)]) for i in range(len(rows)))


def _rows(size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(60)]
    common = rng.choices(vocabulary, k=30)
    texts = [None, "", " \n", "One", "one", "one two", "ONE two", "É x", "é x"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 120])) + rng.choice([[], common])
        for _ in range(rng.choice([1, 2, 9])):
            near = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    rows = [(1000 - i, text) for i, text in enumerate(texts)] + [(5, "Twice here"), (5, "Twice here")]
    rows += [(6, "one id with two texts a b c d"), (6, " ".join(vocabulary)), (7, " ".join(vocabulary))]
    return rows


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, size, percent):
    rows = _rows(size)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, region string")
    found = similar_documents(docs.repartition(4), size, percent).collect()
    assert sorted(map(tuple, found)) == _expected(rows, size, percent)


def test_pivots_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_largest_whole", lambda members, most: 2)
    docs = spark.createDataFrame(_rows(4), "doc_id long, text string")
    found = similar_documents(docs.repartition(4), 4, 85).collect()
    assert sorted(map(tuple, found)) == _expected(_rows(4), 4, 85)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_far_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    # made-up copies of one text, each with other words changed: too far apart to be linked
    rng = random.Random(3)
    base = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 81):
        changed = set(rng.sample(range(300), 9))
        rows.append((i, " ".join(f"new{i}x{k}" if k in changed else w for k, w in enumerate(base))))
    compared = []
    stored = jaccard_join.stored

    def counted(df, name):
        made = stored(df, name)
        if name == "near-pairs":
            compared.append(made.count())
        return made

    monkeypatch.setattr(jaccard_join, "stored", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_documents(docs.repartition(4), 4, 85).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 4, 85)
    assert sum(compared) < len(rows) * (len(rows) - 1) // 2


def test_sets_of_far_copies_are_not_moved(spark, monkeypatch):
    # made-up copies of one text, each with other words changed: sketches tell that none are linked
    rng = random.Random(4)
    rows = []
    for i in range(40):
        changed = set(rng.sample(range(300), 15))
        rows.append((i, " ".join(f"new{i}x{k}" if k in changed else f"w{k}" for k in range(300))))
    measured = []
    measure = jaccard_join._measure

    def counted(pairs, sets, percent):
        measured.append(pairs.count())
        return measure(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "_measure", counted)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 4, 85)
    assert sum(measured) < len(rows) // 4


def test_sketches_are_never_farther_apart_than_sets():
    rng = np.random.default_rng(5)
    shingles = np.unique(rng.integers(0, 1 << 63, 700).astype(np.uint64))
    for n, start in ((260, 0), (250, 20), (300, 0), (31, 3)):
        a, b = shingles[:n], shingles[start : n + 10]
        with np.errstate(over="ignore"):
            x, y = (jaccard_join._sketches(s, np.array([len(s)]))[0].as_py() for s in (a, b))
        while len(x) != len(y):
            longer = max(x, y, key=len)
            half = [p ^ q for p, q in zip(longer[: len(longer) // 2], longer[len(longer) // 2 :], strict=True)]
            x, y = (half if s is longer else s for s in (x, y))
        apart = sum(((p ^ q) & (2**64 - 1)).bit_count() for p, q in zip(x, y, strict=True))
        assert 0 < apart <= len(np.setxor1d(a, b))


def test_large_regions_are_compared_whole_only_when_that_is_little_work(spark):
    members = spark.range(60).selectExpr("id % 2 AS region", "id AS set_id")  # 2 * 30 * 29 / 2 pairs
    assert jaccard_join._largest_whole(members, most=869) == jaccard_join.FEW_SETS
    assert jaccard_join._largest_whole(members, most=870) == 30
