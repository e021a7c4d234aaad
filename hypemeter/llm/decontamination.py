"""Documents that repeat benchmark passages, also reworded ones.

Benchmark texts and documents are compared as overlapping passages in a
latent space: TF-IDF vectors projected on the singular directions of the
benchmark passages.  A document passage that holds enough of a benchmark
passage there is a candidate; it counts as a leak when it holds enough of the
benchmark's words in order (longest common subsequence), or fewer of them
together with the benchmark's answer, its last sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.llm.words import slices, split_words, starts

WINDOW, STEP = 32, 16
LONGEST_PASSAGE = 64
FEWEST_WORDS = 6
TERMS = 1 << 17
SHARE_HELD = 0.2
WORDS_IN_ORDER, WORDS_WITH_ANSWER = 0.7, 0.5
PASSAGES_AT_ONCE, PASSAGES_PER_SPACE = 4_096, 256
WINDOWS_AT_ONCE = 2_048
PUNCTUATION = ".,;:!?()[]\"'*#$%&"


class Passage(NamedTuple):
    item_id: int
    words: np.ndarray  # word hashes
    answer: int  # how many of the last words are the answer


class Index(NamedTuple):
    passages: list[Passage]
    vocabulary: np.ndarray  # hashes of the passages' words, ascending
    basis: np.ndarray  # latent vector of each vocabulary word, times its weight, and a row of zeros
    latent: np.ndarray  # latent vector of each passage over its squared length
    lengths: np.ndarray  # length of each passage's TF-IDF vector


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word without outer punctuation, words per text)."""
    words = split_words(texts)
    bare = pc.ascii_trim(words.distinct, characters=PUNCTUATION).to_numpy(zero_copy_only=False)
    hashed = pd.util.hash_array(bare, categorize=False).astype(np.uint64)
    return hashed[words.codes], words.counts


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed term over all documents.

    It stays above 0 for terms in all documents, which a widespread passage may consist of.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(TERMS, dtype=np.int64), 0
        for part in slices(batches, "text"):
            words, counts = _hashed_words(part.column("text"))
            row = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
            held = np.unique(row * TERMS + (words % np.uint64(TERMS)).astype(np.int64))
            total += np.bincount(held % TERMS, minlength=TERMS)
            documents += len(counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(total[used], documents))], names=["term", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most TERMS + 1 rows
    frequency = np.zeros(TERMS)
    real = found["term"] >= 0
    frequency[found["term"][real]] = found["n"][real]
    documents = max(1, int(found["n"][~real].sum()))
    return np.log(1 + documents / (frequency + 1)).astype(np.float32)


def _passages(rows) -> Iterator[Passage]:
    for row in rows:
        text = row.text or ""
        words, _ = _hashed_words(pa.array([text]))
        sentences = [s for s in text.replace("\n", ". ").split(". ") if s.strip()]
        answer = min(len(sentences[-1].split()), len(words) // 2, 8) if sentences else 0
        # equal parts, none longer than LONGEST_PASSAGE
        parts = np.array_split(words, max(1, -(-len(words) // LONGEST_PASSAGE)))
        for n, part in enumerate(parts):
            if len(part) >= FEWEST_WORDS:
                yield Passage(row.item_id, part, answer if n == len(parts) - 1 else 0)


def _weighed(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[(words % np.uint64(TERMS)).astype(np.int64)]


def build_index(passages: list[Passage], weights: np.ndarray) -> Index:
    """The latent space of some passages: all singular directions of their TF-IDF vectors.

    With fewer directions than passages, products with a passage would lose a
    part that grows with the number of passages.
    """
    words, counts = np.concatenate([p.words for p in passages]), np.array([len(p.words) for p in passages])
    vocabulary, term = np.unique(words, return_inverse=True)
    vectors = np.zeros((len(passages), len(vocabulary)))
    np.add.at(vectors, (np.repeat(np.arange(len(passages)), counts), term), _weighed(words, weights))
    basis = np.linalg.svd(vectors, full_matrices=False)[2].T
    lengths = np.linalg.norm(vectors, axis=1)
    return Index(
        passages,
        vocabulary,
        np.pad(basis * _weighed(vocabulary, weights)[:, None], ((0, 1), (0, 0))).astype(np.float32, order="C"),
        (vectors @ basis / lengths[:, None] ** 2).astype(np.float32),
        lengths,
    )


def _candidates(words: np.ndarray, counts: np.ndarray, index: Index) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first word, passage, share of the passage held) of windows that hold enough of a passage.

    A window begins at every ``STEP``-th word of a text.  The share is the
    product of both vectors over that of the passage with itself, so words
    around the passage do not lower it.  At most three windows side by side
    cover a passage, so one of them holds a third of an exact copy.
    """
    steps = -(-counts // STEP)
    base, begin = starts(steps), starts(counts)
    text = np.repeat(np.arange(len(counts)), steps)
    first = begin[text] + STEP * (np.arange(base[-1]) - base[text])
    goes_on = np.append(text[1:] == text[:-1], False)
    ends = begin[text + 1]
    term = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
    # words outside the vocabulary take the row of zeros at its end
    term[index.vocabulary[term] != words] = len(index.vocabulary)
    for a in range(0, len(first), WINDOWS_AT_ONCE):
        b = min(a + WINDOWS_AT_ONCE, len(first))
        vectors = np.zeros((b + 1 - a, index.basis.shape[1]), dtype=np.float32)
        for k in range(STEP):
            at = first[a : b + 1] + k
            own = np.where(at < ends[a : b + 1], term[np.minimum(at, len(term) - 1)], len(index.vocabulary))
            vectors[: len(own)] += index.basis[own]
        vectors = vectors[:-1] + vectors[1:] * goes_on[a:b, None]
        held = vectors @ index.latent.T
        window, passage = np.nonzero(held >= SHARE_HELD)
        yield text[a + window], first[a + window], passage, held[window, passage]


def common_in_order(regions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Longest common subsequence of each row of ``regions`` with that of ``wanted``; 0 is padding."""
    best = np.zeros((len(regions), regions.shape[1] + 1), dtype=np.int16)
    for k in range(wanted.shape[1]):
        equal = (regions == wanted[:, k : k + 1]) & (wanted[:, k : k + 1] != 0)
        best[:, 1:] = np.maximum(best[:, 1:], best[:, :-1] + equal)
        np.maximum.accumulate(best, axis=1, out=best)
    return best[:, -1]


def _padded(words: np.ndarray, begin: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    index = begin[:, None] + np.arange(width)
    return np.where(index < end[:, None], words[np.minimum(index, len(words) - 1)], 0)


def _norms(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Lengths of the TF-IDF vectors of rows of words; 0 is padding."""
    weight = np.where(windows != 0, _weighed(windows, weights), 0)
    same = windows[:, :, None] == windows[:, None, :]
    return np.sqrt(np.einsum("ni,nij,nj->n", weight, same, weight))


def _matches(words: np.ndarray, counts: np.ndarray, index: Index, weights: np.ndarray):
    """(text, passage, cosine, share of words in order) of every leak found."""
    ends = starts(counts)
    found = []
    lengths = np.array([len(p.words) for p in index.passages])
    wanted = _padded(
        np.concatenate([p.words for p in index.passages]), starts(lengths)[:-1], starts(lengths)[1:], lengths.max()
    )
    answers = np.array([p.answer for p in index.passages])
    for text, at, passage, held in _candidates(words, counts, index):
        for a in range(0, len(at), 4_096):
            part = slice(a, a + 4_096)
            p, n = passage[part], lengths[passage[part]]
            begin = np.maximum(ends[text[part]], at[part] - n)
            end = np.minimum(ends[text[part] + 1], at[part] + WINDOW + n)
            region = _padded(words, begin, end, WINDOW + 2 * LONGEST_PASSAGE)
            share = common_in_order(region, wanted[p]) / n
            unsure = np.flatnonzero((share >= WORDS_WITH_ANSWER) & (share < WORDS_IN_ORDER) & (answers[p] > 0))
            leak = share >= WORDS_IN_ORDER
            if len(unsure):
                q = p[unsure]
                answer = np.where(
                    np.arange(wanted.shape[1]) >= (lengths[q] - answers[q])[:, None], wanted[q], 0
                )
                leak[unsure] = common_in_order(region[unsure], answer) == answers[q]
            window = _padded(words, at[part][leak], ends[text[part][leak] + 1], WINDOW)
            cosine = held[part][leak] * index.lengths[p[leak]] / _norms(window, weights)
            found.append((text[part][leak], p[leak], cosine, share[leak]))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0)] * 4


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, words_in_order) for each benchmark text that a document repeats.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  The benchmark is taken in blocks, each of which is
    compared with all documents.  Benchmark texts of fewer than
    ``FEWEST_WORDS`` words say too little to be matched; null and empty texts
    match nothing.  Repeated rows count once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    passages = _passages(items.where("text IS NOT NULL").toLocalIterator())
    schema = "doc_id long, item_id long, cosine double, words_in_order double"
    found = docs.sparkSession.createDataFrame([], schema)
    weights = None
    while block := list(islice(passages, PASSAGES_AT_ONCE)):
        weights = term_weights(docs) if weights is None else weights
        spaces = [
            build_index(block[a : a + PASSAGES_PER_SPACE], weights) for a in range(0, len(block), PASSAGES_PER_SPACE)
        ]
        shared = docs.sparkSession.sparkContext.broadcast((spaces, weights))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            spaces, weights = shared.value
            for part in slices(batches, "text"):
                words, counts = _hashed_words(part.column("text"))
                for index in spaces if len(words) else []:
                    text, passage, cosine, share = _matches(words, counts, index, weights)
                    ids = np.array([p.item_id for p in index.passages])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(text.astype(np.int64))),
                            pa.array(ids[passage.astype(np.int64)]),
                            pa.array(cosine.astype(np.float64)),
                            pa.array(share.astype(np.float64)),
                        ],
                        names=["doc_id", "item_id", "cosine", "words_in_order"],
                    )

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("words_in_order").alias("words_in_order")
    )
