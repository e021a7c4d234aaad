"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

A merge joins two neighbouring symbols only if the result is in the
vocabulary.  So wherever two neighbouring bytes stand side by side in no
vocabulary token, no merge can ever reach across, and the text may be cut
there for certain.  The pieces between such cuts (white space comes first: it
is in no token) are encoded on their own, each distinct one once, and their
ids are put together again.

The result equals encoding each text in one call of the tokenizers library,
without the special tokens that it can add at the ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from hypemeter.llm.words import lists_of, ragged_take, read_definition, slices, split_words, starts

SLICE_BYTES = 4 << 20
PORTION_WORDS = 20_000


# words of Latin letters, then any marks but the apostrophe, which can open a token run
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!-&(-/:-@\\[-`{-~]*$"


def _byte_characters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies.

    Visible characters of Latin-1 stand for themselves, the other bytes for
    the characters from U+0100 on.
    """
    codes = np.arange(256, dtype="<u4")
    hidden = (codes < 33) | ((codes > 126) & (codes < 161)) | (codes == 173)
    codes[hidden] = 256 + np.arange(hidden.sum())
    return codes


def _characters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")


class BytePairs:
    """Encodes and decodes Arrow columns of text with one tokenizer definition.

    For vocabularies that drop white space before merging.  Up to ``keep``
    distinct words are remembered with their ids.
    """

    def __init__(self, definition: str, keep: int = 250_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.rules = Tokenizer.from_str(definition)
        if any("Ġ" in piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str("a b")):
            raise ValueError("this vocabulary keeps white space inside its tokens")
        split = self.rules.pre_tokenizer.pre_tokenize_str("ab.,é!")
        self.plain_rules = [at for _, at in split] == [(0, 2), (2, 4), (4, 5), (5, 6)]
        self.bytes = _byte_characters()
        suffix = spec["model"]["end_of_word_suffix"] or ""
        # encoders of bare pieces: at the end of a word, and before a cut inside one
        bare = {"normalizer": None, "post_processor": None, "added_tokens": []}
        bare["pre_tokenizer"] = {"type": "WhitespaceSplit"}
        self.closing, self.inner = (
            Tokenizer.from_str(json.dumps(spec | bare | {"model": spec["model"] | {"end_of_word_suffix": end}}))
            for end in (suffix or None, None)
        )
        self.reserved = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.reserved_text = re.compile("(" + "|".join(map(re.escape, self.reserved)) + ")") if self.reserved else None

        vocabulary = spec["model"]["vocab"] | self.reserved
        names = [""] * (max(vocabulary.values()) + 1)
        for name, number in vocabulary.items():
            names[number] = name
        self.names = pa.array(names, pa.string())
        stems = [n.removesuffix(suffix) if suffix else n for n in names]
        self.stem_lengths = np.array([len(s) for s in stems])
        self.joined = self._neighbours(stems)
        self.keep = keep
        self._forget()

    @staticmethod
    def _neighbours(stems: list[str]) -> np.ndarray:
        """``[a, b]`` is true when the bytes a and b stand side by side in some token."""
        codes = _characters([s + "\0" for s in stems])
        # every byte has a character below this bound, see the byte-level alphabet
        table = np.zeros((512, 512), dtype=bool)
        codes = np.where(codes < 512, codes, 0)
        table[codes[:-1], codes[1:]] = True
        table[0] = table[:, 0] = False
        return table

    # -- distinct words ------------------------------------------------------
    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, dtype=np.uint32)
        self.offsets = np.zeros(1, dtype=np.int64)

    def _encode_fragments(self, fragments: pa.Array, encoder) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per fragment), each distinct fragment encoded once."""
        column = fragments.dictionary_encode()
        distinct = column.dictionary
        groups = np.minimum(np.arange(0, len(distinct) + 500, 500), len(distinct))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(groups, pa.int32()), distinct), " ")
        coded = encoder.encode_batch_fast(joined.to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in coded])
        # a fragment's ids end where their characters add up to its length
        ends = np.cumsum(pc.utf8_length(distinct).to_numpy(zero_copy_only=False), dtype=np.int64)
        offsets = np.concatenate([[0], 1 + np.searchsorted(np.cumsum(self.stem_lengths[ids]), ends)])
        picks = column.indices.to_numpy(zero_copy_only=False)
        return ragged_take(ids, offsets, picks), np.diff(offsets)[picks]

    def _encode_runs(self, codes: np.ndarray, ends: np.ndarray, word: np.ndarray, words: int):
        """(ids, ids per word) of token runs: byte characters, where each run ends, and its word."""
        closing = np.zeros(len(codes), dtype=bool)
        closing[ends - 1] = True
        cut = np.append(~self.joined[codes[:-1], codes[1:]], True)
        stops = np.flatnonzero(cut | closing) + 1
        last = closing[stops - 1]
        data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        offsets = starts(1 + (codes > 127))[np.concatenate([[0], stops])].astype(np.int32)
        fragments = pa.StringArray.from_buffers(len(stops), pa.py_buffer(offsets), pa.py_buffer(data))

        ids, counts = [], np.zeros(len(stops), dtype=np.int64)
        for mask, encoder in ((last, self.closing), (~last, self.inner)):
            if mask.any():
                made, counts[mask] = self._encode_fragments(fragments.filter(pa.array(mask)), encoder)
                ids.append(made)
        # back into text order: the closing fragments' ids come first in ``ids``
        order = np.concatenate([np.flatnonzero(last), np.flatnonzero(~last)])
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        owner = word[np.searchsorted(ends, stops)]
        per_word = np.bincount(owner, weights=counts, minlength=words).astype(np.int64)
        return ragged_take(np.concatenate(ids), starts(counts[order]), place), per_word

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of words like ``PLAIN_WORD``: letters and marks are runs of their own."""
        lower = pc.utf8_lower(words)
        sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False)
        data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(lower)], lower), "")[0].as_buffer(), np.uint8)
        letter = (data > 127) | ((data > 96) & (data < 123))
        closing = np.append(letter[:-1] != letter[1:], True)
        closing[np.cumsum(sizes) - 1] = True
        ends = np.flatnonzero(closing) + 1
        return self._encode_runs(
            self.bytes[data], ends, np.searchsorted(np.cumsum(sizes), ends), len(words)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of any words without reserved strings, by the tokenizer's own rules."""
        texts = words.to_pylist()
        normalize = self.rules.normalizer.normalize_str if self.rules.normalizer else str
        plain = normalize("\0".join(texts)).split("\0")
        if len(plain) != len(texts):
            plain = [normalize(w) for w in texts]
        found = self.rules.pre_tokenizer.pre_tokenize_str("\n".join(plain))
        if not found:
            return np.empty(0, dtype=np.uint32), np.zeros(len(words), dtype=np.int64)
        runs = [run for run, _ in found]
        first = np.array([at for _, (at, _) in found])
        word = np.searchsorted(np.cumsum([len(w) + 1 for w in plain]), first, side="right")
        return self._encode_runs(_characters(runs), np.cumsum([len(r) for r in runs]), word, len(words))

    def _encode_reserved(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of words that hold reserved strings, which are ids of their own."""
        ids, counts = [], []
        for word in words.to_pylist():
            parts = [
                np.array([self.reserved[p]], dtype=np.uint32) if p in self.reserved else self._encode_words(pa.array([p]))[0]
                for p in self.reserved_text.split(word)
                if p
            ]
            ids += parts
            counts.append(sum(map(len, parts)))
        return np.concatenate(ids), np.array(counts, dtype=np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode and remember new words, a bounded portion at a time."""
        special = np.zeros(len(words), dtype=bool)
        for text in self.reserved:
            special |= pc.match_substring(words, text).to_numpy(zero_copy_only=False)
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False) & self.plain_rules
        kinds = (
            (plain & ~special, self._encode_plain),
            (~plain & ~special, self._encode_words),
            (special, self._encode_reserved),
        )
        names, ids, counts = [self.words], [self.ids], [np.diff(self.offsets)]
        for mask, encode in kinds:
            chosen = words.filter(pa.array(mask))
            for i in range(0, len(chosen), PORTION_WORDS):
                part = chosen.slice(i, PORTION_WORDS)
                made = encode(part)
                names.append(part)
                ids.append(made[0])
                counts.append(made[1])
        self.words, self.ids, self.offsets = pa.concat_arrays(names), np.concatenate(ids), starts(np.concatenate(counts))

    def _numbers_of(self, distinct: pa.Array) -> np.ndarray:
        """Each word's place among the remembered ones; new words are encoded first."""
        known = pc.index_in(distinct, value_set=self.words)
        if known.null_count:
            if len(self.words) + known.null_count > self.keep and len(self.words):
                self._forget()
                known = pc.index_in(distinct, value_set=self.words)
            self._learn(distinct.filter(pc.is_null(known)))
            known = pc.index_in(distinct, value_set=self.words)
        return known.to_numpy(zero_copy_only=False).astype(np.int64)

    # -- whole texts ---------------------------------------------------------
    def _word_numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(place of every word among the remembered ones, words per text)."""
        words = split_words(texts, lower=False)
        return self._numbers_of(words.distinct)[words.codes], words.counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids per text."""
        numbers, words = self._word_numbers(texts)
        done = np.concatenate([[0], np.cumsum(np.diff(self.offsets)[numbers])])
        return np.diff(done[starts(words)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids per text)."""
        numbers, words = self._word_numbers(texts)
        done = np.concatenate([[0], np.cumsum(np.diff(self.offsets)[numbers])])
        return ragged_take(self.ids, self.offsets, numbers), np.diff(done[starts(words)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The tokens' own spelling, ``</w>`` included, with a space between two tokens."""
        tokens = self.names.take(pa.array(ids))
        return pc.binary_join(lists_of(tokens, counts), " ")


_LOADED: dict[str, BytePairs] = {}


def byte_pairs(definition: str) -> BytePairs:
    """The encoder of a definition, kept for all tasks of one Python worker."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = BytePairs(definition)
    return _LOADED[definition]


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of its ``text``, and with ``decoded`` if asked for.

    A null or empty text has no ids and decodes to the empty text.  Columns of
    the same names are replaced; all others, repeated rows included, are kept.
    """
    definition = read_definition(tokenizer_file)
    made = [StructField("ids", ArrayType(IntegerType(), False), False)]
    made += [StructField("decoded", StringType(), False)] * decode
    kept = docs.drop("ids", "decoded").withColumn("text", F.col("text").cast("string"))
    schema = StructType([*kept.schema.fields, *made])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition)
        for part in slices(batches, "text", SLICE_BYTES):
            ids, counts = pairs.encode(part.column("text"))
            columns = [*part.columns, lists_of(pa.array(ids.astype(np.int32)), counts)]
            columns += [pairs.decode(ids, counts)] if decode else []
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(encode, schema)
