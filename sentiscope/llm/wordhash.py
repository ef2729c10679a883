"""Hashes of the words and word n-grams of whole texts, computed for many texts at once with numpy.

Texts come as Arrow string columns, whose UTF-8 bytes lie one after the other. Words are found and hashed by
passes over those bytes, so no Python object is made for a word. A hash has 64 bits and depends only on the
bytes of its word, so equal words agree in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in runs of about so many bytes, to keep the work arrays small; a longer text goes alone.
RUN_BYTES = 1 << 20

_LETTERS = slice(ord("A"), ord("Z") + 1)


def word_class(separators: bytes) -> np.ndarray:
    """Which of the 256 byte values belong to words, given those (ASCII) that separate words."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = word_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of digits, letters and all characters outside ASCII.
ALPHANUMERIC = word_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_RANDOM = np.random.Generator(np.random.PCG64(20260302))
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[_LETTERS] = _BYTE_VALUES[ord("a") : ord("z") + 1]  # upper and lower case ASCII letters are the same
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n - 1, modulo 2**64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, RUN_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if len(known) <= 4 * RUN_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts, in order: text i has words first[i] to first[i + 1] - 1."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each place on, and whether they all lie in the text of that place."""
        size = len(self.hashes)
        total = np.zeros(size, dtype=np.uint64)
        for j in range(min(n, size)):
            total[: size - j] += self.hashes[j:] * _WORD_FACTORS[j]
        left = np.repeat(self.first[1:], self.counts) - np.arange(size)
        return mix(total + np.uint64(n)), left >= n


def runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: number of the first text, the bytes, and where each text begins (and the last ends).

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words_of(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """The words of one run of texts; kind says which bytes belong to words."""
    if not len(data):
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[begins]) * _power(_INVERSE, len(data))[begins]
    return Words(mix(hashes), np.searchsorted(begins, offsets))


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text, ascending, and where each text's shingles begin.

    A text of fewer words, but at least one, has its whole sequence as its only shingle.
    """
    if not len(words.hashes):
        return words.hashes, np.zeros(len(words.first), dtype=np.int64)
    hashes, whole = words.ngrams(n)
    text = words.text_of_word()
    for size in range(1, n):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            places = words.first[short]
            hashes[places] = words.ngrams(size)[0][places]
            whole[places] = True
    hashes, text = hashes[whole], text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(words.first)))
