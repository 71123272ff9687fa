"""Vectorised tokenisation, sentence splitting and substring hashing with NumPy."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A task uses about 50 bytes of memory per character in a chunk. Longer texts are never split.
CHUNK_CHARACTERS = 2**20

SPACE, MARK, STOP, DIGIT, LETTER = range(5)
SENTENCE_STOPS = ".!?…。！？؟।"
HASH_BASE = 0x9E3779B97F4A7C15


def apply_text_udf(func: Callable[[list[str]], Sequence], return_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF, with one result per text.

    Nulls are passed as empty strings, and invalid UTF-8 as replacement characters. Texts are
    chunked by similar length, which suits functions that process a whole chunk in lockstep.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        order = pc.sort_indices(pc.binary_length(texts))
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in chunk_texts(texts.take(order))
        ]
        return (
            pa.chunked_array(results, arrow_type)
            .combine_chunks()
            .take(pc.sort_indices(order))
        )

    return apply(make_valid_utf8("text"))


def chunk_texts(texts: Iterable[pa.StringScalar]) -> Iterator[list[str]]:
    """Yield consecutive texts in chunks of about ``CHUNK_CHARACTERS``, never splitting a text."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1]) + 1
        if size >= CHUNK_CHARACTERS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_sorted_indices(sorted_hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query hash in ``sorted_hashes``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_hashes, queries, side="right") - 1
    return (
        np.where(sorted_hashes[indices] == queries, indices, -1)
        if len(sorted_hashes)
        else indices
    )


class Tokens:
    """A batch of texts tokenised into alphanumeric runs and runs of punctuation or symbols.

    The texts are concatenated, with their offsets in ``text_start``. Each token has a ``text``
    index, a ``kind``, and ``start`` and ``end`` offsets in code points.
    """

    def __init__(self, texts: Sequence[str], fold_case: bool = True):
        self.text_start = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._points = np.frombuffer(
            ("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
        )
        kind_table, value_table = _build_char_tables(self._points, fold_case)
        self._kinds = kind_table[self._points]

        char_groups = (self._kinds + 1) // 2
        boundaries = np.flatnonzero(np.diff(char_groups, prepend=np.uint8(SPACE)) != 0)
        token_runs = np.flatnonzero(char_groups[boundaries])
        self.start = boundaries[token_runs]
        self.end = boundaries[token_runs + 1]
        self.kind = np.maximum.reduceat(self._kinds, self.start)
        token_counts = np.diff(np.searchsorted(self.start, self.text_start))
        self.text = np.repeat(np.arange(len(texts)), token_counts)

        # Prefix sums of a polynomial hash, modulo 2**64, give any substring's hash in two lookups.
        terms = value_table[self._points] * _powers(HASH_BASE, len(self._points))
        self._sums = np.cumulative_sum(terms, include_initial=True)
        self._unshift = _powers(pow(HASH_BASE, -1, 2**64), len(self._points))

    def hashes(self, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        """Return position-independent 64-bit substring hashes. Each salt gives unrelated hashes."""
        mixed = (self._sums[end] - self._sums[start]) * self._unshift[
            start
        ] + np.uint64(salt << 32)
        # SplitMix64 finaliser.
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
        return mixed ^ (mixed >> 31)

    def spellings(
        self, token_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a term id per selected token, and start and end offsets per distinct term."""
        term_ids, uniques = pd.factorize(
            self.hashes(self.start[token_indices], self.end[token_indices])
        )
        representatives = np.empty(len(uniques), np.int64)
        representatives[term_ids] = token_indices
        return term_ids, self.start[representatives], self.end[representatives]

    def sentence_bounds(self) -> np.ndarray:
        """Return the index of each sentence's first token, followed by the total token count.

        Sentences end at a newline or terminator; ASCII terminators must be followed by whitespace.
        """
        ends = self.end[self.kind == STOP]
        ends = ends[(self._kinds[ends] == SPACE) | (self._points[ends - 1] > 127)]
        breaks = np.concatenate([[0], ends, np.flatnonzero(self._points == ord("\n"))])
        return np.flatnonzero(np.bincount(np.searchsorted(self.start, breaks)))


def _build_char_tables(
    code_points: np.ndarray, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each observed code point to its kind and hash input value."""
    counts = np.bincount(code_points)
    kind_table = np.zeros(len(counts), np.uint8)
    value_table = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts):
        character = chr(code_point)
        kind_table[code_point] = _classify_char(character)
        value_table[code_point] = 1 + ord(
            character.lower()[0] if fold_case else character
        )
    return kind_table, value_table


def _classify_char(character: str) -> int:
    if character.isalpha():
        return LETTER
    if unicodedata.category(character)[0] in "MN":
        return DIGIT
    if character.isspace():
        return SPACE
    return STOP if character in SENTENCE_STOPS else MARK


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
