"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike when they share letter triples in the same order, each
gap between the letters lowering the share: ``idiot``, ``idxiot`` and
``i.d.i.o.t`` stay close.  Machine features are the kernel values against a
few landmark words (Nystroem approximation).  Since the decision is linear in
the landmarks, and each landmark in its triples, a trained machine folds into
one weight per triple, and scoring costs the same for any number of landmarks.

Labels belong to documents while an insult sits in one sentence, so a
document counts as its worst word.  The words that stand for each label are
found by how unevenly they occur under the two labels; clean words that the
first machine takes for insults are added as counterexamples for the second.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.llm.words import slices, split_words, starts

GAPS = (1, 2, 3)
DECAY = 0.5
STRETCH, STEP = 24, 12
WORDS_AT_ONCE = 32_768
SLICE_BYTES = 4 << 20
# a word tells the labels apart beyond chance from this log-likelihood ratio on
SURPRISE = 20.0
# digits and signs written in place of letters
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _letter_table() -> np.ndarray:
    """Letter numbers by code point: a-z are 1-26, without accents; other letters 27; the rest 0."""
    table = np.zeros(0x250, dtype=np.uint8)
    for point in range(len(table)):
        char = LOOKALIKES.get(chr(point), chr(point)).lower()
        base = unicodedata.normalize("NFD", char)[0]
        if "a" <= base <= "z":
            table[point] = ord(base) - 96
        elif base.isalpha():
            table[point] = 27
    return table


LETTERS = _letter_table()


class ToxicityModel(NamedTuple):
    """Weight of each letter triple, offset, and the logistic curve from margin to score."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters of each stretch of a word, their number, the word); other characters drop out."""
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    letters = np.where(points < len(LETTERS), LETTERS[np.minimum(points, len(LETTERS) - 1)], 27)
    owner = np.repeat(np.arange(len(words)), lengths)[letters > 0]
    letters = letters[letters > 0].astype(np.int32)
    sizes = np.bincount(owner, minlength=len(words))
    parts = np.maximum(1, -(-(sizes - STRETCH) // STEP) + 1)
    word = np.repeat(np.arange(len(words)), parts)
    skip = (np.arange(len(word)) - np.repeat(starts(parts)[:-1], parts)) * STEP
    size = np.minimum(STRETCH, sizes[word] - skip)
    index = (starts(sizes)[:-1][word] + skip)[:, None] + np.arange(STRETCH)
    padded = np.append(letters, np.zeros(1, np.int32))
    return padded[np.minimum(index, len(letters))], size, word


def _triples(letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(triple numbers, their weight or 0 outside the word) for each start and pair of gaps."""
    width = int(sizes.max(initial=0))
    for first in GAPS:
        for second in GAPS:
            weight = DECAY ** (first + second - 2)
            for i in range(width - first - second):
                j, k = i + first, i + first + second
                number = (letters[:, i] << 10) | (letters[:, j] << 5) | letters[:, k]
                yield number, np.where(k < sizes, weight, 0.0)


def _norms() -> np.ndarray:
    """Kernel length of a word by its number of letters, its triples taken as distinct."""
    sizes = np.arange(STRETCH + 1)
    total = np.zeros(STRETCH + 1)
    for first in GAPS:
        for second in GAPS:
            total += np.maximum(0, sizes - first - second) * DECAY ** (2 * (first + second - 2))
    return np.sqrt(np.maximum(total, 1.0))


NORMS = _norms()


def word_margins(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The folded machine's value of each word, without the offset."""
    out = np.full(len(words), -np.inf)
    # long words last, so that the words of one step need about the same room
    order = np.argsort(pc.binary_length(words).to_numpy(zero_copy_only=False), kind="stable")
    for start in range(0, len(order), WORDS_AT_ONCE):
        own = order[start : start + WORDS_AT_ONCE]
        letters, sizes, word = _letters(words.take(pa.array(own)))
        value = np.zeros(len(sizes))
        for number, weight in _triples(letters, sizes):
            value += weights[number] * weight
        np.maximum.at(out, own[word], value / NORMS[sizes])
    return out


def _spelled_out(words: pa.Array, counts: np.ndarray, codes: np.ndarray):
    """Runs of three or more single letters, joined: (text numbers, words)."""
    single = (pc.utf8_length(words).to_numpy(zero_copy_only=False) == 1)[codes]
    row = np.repeat(np.arange(len(counts)), counts)
    change = np.flatnonzero(np.diff(np.concatenate([[0], single * (row + 1), [0]])))
    begins = change[:-1][single[change[:-1]]] if len(change) else change
    ends = change[np.searchsorted(change, begins, side="right")] if len(begins) else begins
    long = ends - begins >= 3
    texts = ["".join(words.take(pa.array(codes[a:b])).to_pylist()) for a, b in zip(begins[long], ends[long], strict=True)]
    return row[begins[long]], pa.array(texts, pa.string())


def text_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Each text's highest word margin; 0 (no likeness to anything learned) without words."""
    words = split_words(texts)
    out = np.full(len(texts), -np.inf)
    values = word_margins(words.distinct, weights)[words.codes]
    full = words.counts > 0
    if full.any():
        out[full] = np.maximum.reduceat(values, starts(words.counts)[:-1][full])
    rows, spelled = _spelled_out(words.distinct, words.counts, words.codes)
    np.maximum.at(out, rows, word_margins(spelled, weights))
    return np.where(full, out, 0.0)


def _kernel_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Triple numbers and normalized weights of each word's first stretch."""
    letters, sizes, word = _letters(words)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    letters, sizes = letters[first], sizes[first]
    pairs = list(_triples(letters, sizes)) or [(np.zeros(len(sizes), np.int32), np.zeros(len(sizes)))]
    return np.stack([n for n, _ in pairs], axis=1), np.stack([w for _, w in pairs], axis=1) / NORMS[sizes][:, None]


def _train(
    insults: dict[str, int], clean: list[str], landmarks: int, penalty: float = 1e-6
) -> tuple[np.ndarray, float]:
    """A linear machine (squared hinge loss) on Nystroem features, folded into triple weights.

    Insults weigh as often as they occur, clean words equally.
    """
    words = [*insults, *clean]
    labels = np.repeat([1.0, -1.0], [len(insults), len(clean)])
    balance = np.concatenate([np.sqrt(list(insults.values())), np.ones(len(clean))])
    # texts hold thousands of clean words for each insult, so mistaking one costs more
    for side, share in ((labels > 0, 0.1), (labels < 0, 0.9)):
        balance[side] *= share / max(1.0, balance[side].sum())
    numbers, shares = _kernel_vectors(pa.array(words, pa.string()))

    def dense(i: int) -> np.ndarray:
        return np.bincount(numbers[i], weights=shares[i], minlength=1 << 15)

    # landmarks: each next word is the one least like those already taken
    table, likeness, pick = [], np.full(len(words), -np.inf), int(np.argmax(labels))
    for _ in range(min(landmarks, len(words))):
        table.append(dense(pick))
        likeness = np.maximum(likeness, (table[-1][numbers] * shares).sum(axis=1))
        pick = int(np.argmin(np.where(labels > 0, likeness, likeness + 0.2)))
    table = np.array(table)
    values, vectors = np.linalg.eigh(table @ table.T)
    good = values > 1e-6 * values.max()
    basis = (vectors[:, good] / np.sqrt(values[good])).T @ table
    features = np.stack([(row[numbers] * shares).sum(axis=1) for row in basis], axis=1)
    features = np.column_stack([features, np.ones(len(words))])
    ridge = penalty * np.eye(features.shape[1])
    ridge[-1, -1] = 1e-9
    solution = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps; the loss is piecewise quadratic
        active = labels * (features @ solution) < 1
        weighted = features[active] * balance[active, None]
        updated = np.linalg.solve(weighted.T @ features[active] + ridge, weighted.T @ labels[active])
        if np.allclose(updated, solution, atol=1e-9):
            break
        solution = updated
    return solution[:-1] @ basis, float(solution[-1])


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that turns margins into scores, classes weighing the same."""
    x = np.column_stack([margins, np.ones(len(margins))])
    balance = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum()))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve(
            (x * (balance * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2),
            x.T @ (balance * (p - labels)) + 1e-4 * (curve - [1.0, 0.0]),
        )
        curve = curve - step
        if abs(step).max() < 1e-8:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


NEUTRAL = ToxicityModel(np.zeros(1 << 15), 0.0, 1.0, -5.0)


def _sample(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """The texts of at most ``max_documents`` documents per label, chosen by a hash of their ids.

    Only ids are put in order; texts are fetched for the chosen ones alone.
    """
    known = docs.select("doc_id").join(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    first, second = (
        known.where(F.col("toxic") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        for label in (0, 1)
    )
    chosen = F.broadcast(first.unionByName(second))  # at most 2 * max_documents ids
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("text", "toxic")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 3_000, max_words: int = 1_500, landmarks: int = 512
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic 0/1).

    At most ``max_documents`` documents per label are used, chosen by a hash,
    and at most ``max_words`` words stand for each label.  Rows without text
    or label are ignored.  When one label is missing or no word tells the two
    apart, every document scores low.
    """
    sample = _sample(docs, labels, max_documents).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with a hash of the word before it, for the labels it occurs under."""
        for part in slices(batches, "text", SLICE_BYTES):
            words = split_words(part.column("text"))
            if not len(words.codes):
                continue
            before = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False)).view(np.int64)
            before = np.concatenate([[0], before[words.codes[:-1]]])
            before[starts(words.counts)[:-1][words.counts > 0]] = 0
            toxic = np.repeat(part.column("toxic").to_numpy(), words.counts) == 1
            bare = pc.ascii_trim(words.distinct, characters=".,;:!?()\"'")
            pairs = pd.DataFrame({"word": words.codes, "before": before, "toxic": toxic, "clean": ~toxic})
            pairs = pairs.groupby(["word", "before"], as_index=False).max()
            yield pa.RecordBatch.from_arrays(
                [bare.take(pa.array(pairs["word"])), *(pa.array(pairs[c].astype("int64")) for c in ("before", "toxic", "clean"))],
                names=["word", "before", "toxic", "clean"],
            )

    def likeliest(weights: np.ndarray):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word"), pa.array(word_margins(batch.column("word"), weights))],
                    names=["word", "margin"],
                )

        return keep

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_margins(part.column("text"), weights)), part.column("toxic")],
                names=["margin", "toxic"],
            )

    counted = None
    try:
        counted = (
            # copies of a document repeat their contexts too, so each context counts once
            sample.mapInArrow(count, "word string, before long, toxic long, clean long")
            .groupBy("word", "before")
            .agg(F.max("toxic").alias("toxic"), F.max("clean").alias("clean"))
            .groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .persist()
        )
        toxic, clean = counted.agg(F.sum("toxic"), F.sum("clean")).first()
        if not toxic or not clean:
            return NEUTRAL
        # log-likelihood ratio of a word's split over the labels against that of all words
        share, used = toxic / (toxic + clean), F.col("toxic") + F.col("clean")
        part = [(F.col("toxic"), share), (F.col("clean"), 1 - share)]
        ratio = sum(F.when(n > 0, 2 * n * F.log(n / (used * expected))).otherwise(0.0) for n, expected in part)
        rated = counted.withColumn("surprise", F.when(F.col("toxic") > used * share, ratio).otherwise(-ratio))
        typical = (F.col("surprise") > SURPRISE) & (F.col("toxic") > 4 * share * F.col("clean"))
        insults = {
            r.word: r.toxic
            for r in rated.where(typical).orderBy(F.desc("surprise"), "word").limit(max_words).collect()
        }
        if not insults:
            return NEUTRAL
        plain = rated.where((F.col("surprise") < SURPRISE) & (F.col("clean") > 0)).select("word", "clean")
        clean = [r.word for r in plain.orderBy(F.desc("clean"), "word").limit(max_words).collect()]
        weights, offset = _train(insults, clean, landmarks)
        for _ in range(4):
            mistaken = (
                plain.select("word")
                .mapInArrow(likeliest(weights), "word string, margin double")
                .orderBy(F.desc("margin"), "word")
                .limit(max_words)
            )
            clean = list(dict.fromkeys([*clean, *(r.word for r in mistaken.collect())]))
            weights, offset = _train(insults, clean, landmarks)
        found = sample.mapInArrow(margins, "margin double, toxic int").toPandas()
        slope, shift = _logistic(found["margin"].to_numpy() + offset, found["toxic"].to_numpy() == 1)
        return ToxicityModel(weights, offset, slope, shift)
    finally:
        sample.unpersist()
        if counted is not None:
            counted.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) from the column ``text``, other columns kept.

    A column of that name is replaced.  Null and empty texts score as texts
    without any likeness to an insult; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per letter triple

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        model = shared.value
        column = pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])
        margins = [text_margins(x.column(0), model.weights) for x in slices(iter([column]), "text", SLICE_BYTES)]
        value = model.slope * (np.concatenate(margins or [np.empty(0)]) + model.offset) + model.shift
        return pa.array(1 / (1 + np.exp(-np.clip(value, -50, 50))))

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string")))
