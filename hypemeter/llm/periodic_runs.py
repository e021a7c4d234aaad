"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  Two positions i < j whose suffixes share their first v words show a
run with period j - i when no position between them shares as much.  So the
suffixes of a text are united into classes by falling length of the shared
part, each class keeps its positions in order, and every pair of positions
that become neighbours in a class while their distance is small against the
shared length seeds a run.  Each run is seeded exactly once at its first word.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hypemeter.llm.words import lists_of, slices, split_words, starts

LEAST_LENGTH = 6
LEAST_REPEATS = 4
SLICE_BYTES = 3 << 20
RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


def _texts_with_repeats(codes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The numbers of the texts that hold some ``width`` words in a row twice.

    Compares hashes, so a text may be named without need, but none is missed.
    """
    places = len(codes) - width + 1
    if places < 2:
        return np.empty(0, dtype=np.int64)
    mixed = text[:places].astype(np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : k + places].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    whole = text[:places] == text[width - 1 :]
    mixed, owner = mixed[whole], text[:places][whole]
    order = np.argsort(mixed)
    return np.unique(owner[order[1:]][mixed[order[1:]] == mixed[order[:-1]]])


def _suffix_order(codes: np.ndarray, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each shares with the one before it.

    The order is refined by prefix doubling: suffixes equal in their first
    2^k words are told apart by the 2^k words after those.
    """
    n = len(codes)
    key = text * (codes.max() + 1) + codes
    order = np.argsort(key, kind="stable")
    place = np.arange(n)

    def group_starts(*keys: np.ndarray) -> np.ndarray:
        new = np.ones(len(keys[0]), dtype=bool)
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        return new

    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(group_starts(key[order]), place, 0))
    levels = [rank]
    while True:
        step = 1 << (len(levels) - 1)
        sizes = np.bincount(rank, minlength=n)
        open_slots = np.flatnonzero(sizes[rank[order]] > 1)
        if not len(open_slots):
            break
        members = order[open_slots]
        after = np.where(members + step < end[members], rank[np.minimum(members + step, n - 1)], -1)
        sort = np.lexsort((after, rank[members]))
        members, after = members[sort], after[sort]
        order[open_slots] = members
        new = group_starts(rank[members], after)
        rank = rank.copy()
        rank[members] = np.maximum.accumulate(np.where(new, open_slots, 0))
        levels.append(rank)

    left, right = order[:-1], order[1:]
    shared = np.zeros(n - 1, dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = (a < end[left]) & (b < end[right])
        shared += (inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])).astype(np.int64) << k
    return order, np.concatenate([[0], shared])


def _unite(order: np.ndarray, shared: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(i, distance, shared words) of neighbours whose distance is small against what they share.

    Classes are unbroken stretches of the suffix order, so each is found by
    its two ends.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    other_end, members, seeds = {}, {}, []
    position = order.tolist()
    for right, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        left = right - 1
        begin, end = other_end.pop(left, left), other_end.pop(right, right)
        large = members.pop(begin, None) or [position[left]]
        small = members.pop(right, None) or [position[right]]
        if len(large) < len(small):
            large, small = small, large
        reach = common // (repeats - 1)
        at, before = 0, -1
        for number, p in enumerate(small):
            at = bisect(large, p, at)
            if at and large[at - 1] != before and p - large[at - 1] <= reach:
                seeds.append((large[at - 1], p - large[at - 1], common))
            large.insert(at, p)
            if at + 1 < len(large):
                follower = large[at + 1]
                if follower - p <= reach and (number + 1 == len(small) or small[number + 1] > follower):
                    seeds.append((p, follower - p, common))
            before = p
        members[begin], other_end[begin], other_end[end] = large, end, begin
    return seeds


def word_runs(
    codes: np.ndarray, counts: np.ndarray, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS
) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``codes`` are the words of all texts as numbers, ``counts`` the words per
    text.  A run is at least ``least_length`` words and ``least_repeats``
    periods long.
    """
    # what two suffixes at distance q must share, at the easiest q
    least = min(max(least_length - q, (least_repeats - 1) * q) for q in range(1, least_length + 1))
    text = np.repeat(np.arange(len(counts)), counts)
    chosen = np.isin(text, _texts_with_repeats(codes, text, least))
    if not chosen.any():
        return np.empty((0, 4), dtype=np.int64)
    codes, text = codes[chosen].astype(np.int64), text[chosen]
    first = np.searchsorted(text, text)
    order, shared = _suffix_order(codes, text, np.searchsorted(text, text, side="right"))
    seeds = np.array(_unite(order, shared, least, least_repeats), dtype=np.int64).reshape(-1, 3)
    at, period, common = seeds.T
    # a run that its left neighbour extends is seeded further left
    opening = (at == first[at]) | (codes[at - 1] != codes[at - 1 + period])
    opening &= common + period >= np.maximum(least_length, least_repeats * period)
    at, period, common = at[opening], period[opening], common[opening]
    runs = np.stack([text[at], at - first[at], common + period, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """True for each word that some run holds after its first period."""
    begin = starts(counts)
    change = np.zeros(begin[-1] + 1, dtype=np.int64)
    text, start, length, period = runs.T
    np.add.at(change, begin[text] + start + period, 1)
    np.add.at(change, begin[text] + start + length, -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS
) -> DataFrame:
    """``docs`` with ``runs``, the runs of its ``text``, and ``collapsed``, the text without repeats.

    Words are whatever white space (ASCII) separates, compared exactly and
    numbered from 0.  ``runs`` is ordered by start and period.  ``collapsed``
    keeps the first period of every run and joins the kept words by one space.
    A null or empty text has no runs and collapses to the empty text.  Columns
    of these names are replaced, all others kept; so are repeated rows.
    """
    made = [StructField("runs", ArrayType(RUN, False), False), StructField("collapsed", StringType(), False)]
    kept = docs.drop("runs", "collapsed").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*kept.schema.fields, *made])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = split_words(part.column("text"), lower=False)
            runs = word_runs(words.codes, words.counts, least_length, least_repeats)
            per_text = np.bincount(runs[:, 0], minlength=part.num_rows)
            fields = [pa.field(f.name, pa.int64(), nullable=False) for f in RUN]
            found = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], fields=fields)
            single = ~repeated_words(runs, words.counts)
            text = np.repeat(np.arange(part.num_rows), words.counts)[single]
            left = words.distinct.take(pa.array(words.codes[single]))
            lists = lists_of(left, np.bincount(text, minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, lists_of(found, per_text), pc.binary_join(lists, " ")], names=schema.names
            )

    return kept.mapInArrow(collapse, schema)
