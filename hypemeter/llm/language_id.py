"""Language identification by piece probabilities, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word's probability is the sum over all ways to cut it into pieces (the
forward algorithm), so no single segmentation has to be chosen.  The
probabilities are learned by expectation maximization on a bounded sample of
labelled documents.

Words are read lower-cased, without outer punctuation and with a word-start
mark; longer ones in stretches of ``STRETCH`` characters.  A single character
outside the vocabulary has the small probability ``UNKNOWN``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypemeter.llm.words import row_sums, slices, split_words, starts

STRETCH = 24
LONGEST_PIECE = 10
UNKNOWN = 1e-7
UNDETERMINED = "und"
WORDS_AT_ONCE = 16_384
OUTER_PUNCTUATION = ".,;:!?()[]{}<>\"'*#$%&|/\\=+-_~`^"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Vocabulary pieces as sorted hashes per length, and each one's row in the probabilities."""

    hashes: list[np.ndarray]
    rows: list[np.ndarray]
    count: int


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray  # one row per piece, one column per language


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = "".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype="<u4"), pc.utf8_length(texts).to_numpy(zero_copy_only=False)


def read_pieces(path: str | None = None) -> Pieces:
    """The pieces of a public SentencePiece model (default: piece_bpe_32k.model in TOKENIZER_DIR)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i)}
    kept = sorted(t for t in texts if t == t.lower() and len(t) <= LONGEST_PIECE)
    points, lengths = _code_points(pa.array(kept))
    offsets = starts(lengths)
    hashes, rows = [], []
    with np.errstate(over="ignore"):
        for size in range(1, LONGEST_PIECE + 1):
            own = np.flatnonzero(lengths == size)
            value = np.zeros(len(own), dtype=np.uint64)
            for k in range(size):
                value = (value + points[offsets[own] + k] + np.uint64(1)) * MULTIPLIER
            order = np.argsort(value)
            hashes.append(value[order])
            rows.append(own[order])
    return Pieces(hashes, rows, len(kept))


def _stretches(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points padded to equal width, lengths, word of each stretch)."""
    points, lengths = _code_points(pc.binary_join_element_wise("▁", words, ""))
    parts = np.maximum(1, -(-lengths // STRETCH))
    word = np.repeat(np.arange(len(lengths)), parts)
    number = np.arange(len(word)) - np.repeat(starts(parts)[:-1], parts)
    begin = starts(lengths)[:-1][word] + number * STRETCH
    size = np.minimum(STRETCH, lengths[word] - number * STRETCH)
    index = np.minimum(begin[:, None] + np.arange(size.max(initial=1)), max(0, len(points) - 1))
    return points[index].astype(np.uint64), size, word


def _piece_rows(points: np.ndarray, sizes: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    """For each piece length, the vocabulary row of the piece starting at each position, or -1."""
    found, value = [], np.zeros_like(points)
    width = points.shape[1]
    for k in range(min(LONGEST_PIECE, width)):
        value = (value[:, : width - k] + points[:, k:] + np.uint64(1)) * MULTIPLIER
        rows = np.full(value.shape, -1, dtype=np.int64)
        inside = np.arange(width - k) + k < sizes[:, None]
        hashes = pieces.hashes[k]
        if len(hashes):
            wanted = value[inside]
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            rows[inside] = np.where(hashes[at] == wanted, pieces.rows[k][at], -1)
        found.append(rows)
    return found


def _forward(found: list[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of each prefix, by stretch, prefix length and language."""
    count, width = found[0].shape
    alpha = np.zeros((count, width + 1, probabilities.shape[1]))
    alpha[:, 0] = 1.0
    for end in range(1, width + 1):
        for k in range(min(len(found), end)):
            rows = found[k][:, end - k - 1]
            if k == 0:
                p = probabilities[rows]
                p[rows < 0] = UNKNOWN
                alpha[:, end] += alpha[:, end - 1] * p
            elif len(hit := np.flatnonzero(rows >= 0)):
                alpha[hit, end] += alpha[hit, end - k - 1] * probabilities[rows[hit]]
    return alpha


def _by_length(sizes: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(sizes, kind="stable")
    for start in range(0, len(order), WORDS_AT_ONCE):
        yield order[start : start + WORDS_AT_ONCE]


def word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language."""
    if not len(words):
        return np.zeros((0, len(model.languages)))
    points, sizes, word = _stretches(words)
    scores = np.zeros((len(words), len(model.languages)))
    with np.errstate(over="ignore"):
        for own in _by_length(sizes):
            width = int(sizes[own].max())
            found = _piece_rows(points[own, :width], sizes[own], model.pieces)
            alpha = _forward(found, model.probabilities)
            np.add.at(scores, word[own], np.log(alpha[np.arange(len(own)), sizes[own]]))
    return scores


def _expected_counts(words: pa.Array, weights: np.ndarray, pieces: Pieces, p: np.ndarray) -> np.ndarray:
    """How often each piece is used over all segmentations of the words, given ``p``."""
    points, sizes, word = _stretches(words)
    total = np.zeros(pieces.count)
    with np.errstate(over="ignore"):
        for own in _by_length(sizes):
            width = int(sizes[own].max())
            found = _piece_rows(points[own, :width], sizes[own], pieces)
            alpha = _forward(found, p[:, None])[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[np.arange(len(own)), sizes[own]] = 1.0
            scale = weights[word[own]] / alpha[np.arange(len(own)), sizes[own]]
            for begin in range(width - 1, -1, -1):
                for k in range(min(len(found), width - begin)):
                    rows = found[k][:, begin]
                    factor = np.where(rows >= 0, p[rows], UNKNOWN if k == 0 else 0.0)
                    through = factor * beta[:, begin + k + 1]
                    beta[:, begin] += through
                    hit = rows >= 0
                    used = (alpha[:, begin] * through * scale)[hit]
                    total += np.bincount(rows[hit], weights=used, minlength=pieces.count)
    return total


def _clean_words(texts: pa.Array):
    words = split_words(texts)
    bare = pc.utf8_lower(pc.ascii_trim(words.distinct, characters=OUTER_PUNCTUATION)).dictionary_encode()
    return words.counts, bare.indices.to_numpy(zero_copy_only=False)[words.codes], bare.dictionary


def fit_languages(
    labelled: DataFrame,
    pieces: Pieces,
    max_documents: int = 1_500,
    rounds: int = 3,
) -> LanguageModel:
    """Learn piece probabilities from ``labelled`` (doc_id, text, lang).

    At most ``max_documents`` documents per language are used, chosen by a
    hash of their id.  Rows without text or language are ignored.
    """
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"))
    sample = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("text", "lang", F.row_number().over(place).alias("place"))
        .where(F.col("place") <= max_documents)
        .select("text", F.col("lang").cast("string"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, codes, distinct = _clean_words(part.column("text"))
            langs = np.repeat(np.array(part.column("lang").to_pylist(), dtype=object), counts)
            for lang in set(langs.tolist()):
                used = np.bincount(codes[langs == lang], minlength=len(distinct))
                own = np.flatnonzero(used)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own)), distinct.take(pa.array(own)), pa.array(used[own])],
                    names=["lang", "word", "n"],
                )

    words = (
        sample.mapInArrow(count, "lang string, word string, n long")
        .where("word != ''")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    try:
        languages = sorted(r.lang for r in words.select("lang").distinct().collect())
        p = np.full((pieces.count, len(languages)), 1 / pieces.count)
        for _ in range(rounds if languages else 0):

            def expect(batches: Iterator[pa.RecordBatch], p=p) -> Iterator[pa.RecordBatch]:
                total = np.zeros_like(p)
                for batch in batches:
                    for column, lang in enumerate(languages):
                        own = batch.filter(pc.equal(batch.column("lang"), lang))
                        if own.num_rows:
                            weights = own.column("n").to_numpy().astype(float)
                            total[:, column] += _expected_counts(
                                own.column("word"), weights, pieces, np.ascontiguousarray(p[:, column])
                            )
                rows, columns = np.nonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), pa.array(columns), pa.array(total[rows, columns])],
                    names=["piece", "language", "n"],
                )

            used = (
                words.mapInArrow(expect, "piece long, language long, n double")
                .groupBy("piece", "language")
                .agg(F.sum("n").alias("n"))
                .toPandas()  # at most pieces x languages rows
            )
            counts = np.full(p.shape, 0.01)
            counts[used["piece"], used["language"]] += used["n"]
            p = counts / counts.sum(axis=0)
    finally:
        words.unpersist()
    return LanguageModel(languages, pieces, p)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document; score is the share of the posterior.

    A text that is null or has no letter, and any text under a model without
    languages, gives ``und`` with score 0.  Repeated rows get a result each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by vocabulary x languages

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for part in slices(batches, "text"):
            texts = part.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            known = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
            best = np.full(len(texts), len(model.languages))
            share = np.zeros(len(texts))
            if known.any():
                counts, codes, distinct = _clean_words(texts)
                total = row_sums(word_scores(distinct, model)[codes], counts)
                top = total.argmax(axis=1)
                odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                best = np.where(known, top, best)
                share = np.where(known, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(share)],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )
