"""Words of whole Arrow batches as parallel numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words can
be cut, lower-cased (A-Z only) and hashed on the raw bytes, a batch at a time.
Two words, lines or word sequences are taken as equal when their 64-bit hashes
are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[ord("A"):ord("Z") + 1] = _AS_IS[ord("a"):ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others stay different."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that :func:`mix` has spread."""
    values = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    for shift, factor in ((27, 0x94D049BB133111EB), (30, 0xBF58476D1CE4E5B9)):
        values = values * np.uint64(pow(factor, -1, 1 << 64))
        values = values ^ (values >> np.uint64(shift)) ^ (values >> np.uint64(2 * shift))
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray      # all bytes of the texts
    offsets: np.ndarray   # where each text begins in data, and the end
    start: np.ndarray     # where each word begins in data
    end: np.ndarray
    first: np.ndarray
    _sums: np.ndarray
    _inverse: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each byte span."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.start, self.end)

    def bytes_where(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[self.offsets])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Cut texts into words; a null text has none."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    start = np.flatnonzero(inside & (breaks | ~before))
    end = np.flatnonzero(before & (breaks | ~inside))
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length()) + 1
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _AS_IS)[data] * power[:len(data)], out=sums[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), sums, inverse)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text makes a range of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if held and held + length > size:
            yield begin, row
            begin, held = row, 0
        held += length
    if begin < len(texts):
        yield begin, len(texts)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, by the position of the first."""
    count = max(0, len(hashes) - length + 1)
    found = np.zeros(count, np.uint64)
    for k in range(length):
        found = found * np.uint64(_BASE) + hashes[k:k + count]
    return mix(found)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and the text each belongs to, texts in order.

    A text with fewer words than ``length`` has its whole sequence as one
    shingle; a text without words has none.
    """
    hashes, counts, owner = words.hashes(), words.counts, words.text
    last = np.repeat(words.first[1:], counts)
    at = np.flatnonzero(last - np.arange(len(hashes)) >= length)
    values, texts = sequences(hashes, length)[at] if len(at) else np.zeros(0, np.uint64), owner[at]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [sequences(hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0] for i in short]
        values = np.concatenate([values, mix(np.array(whole, np.uint64) + counts[short].astype(np.uint64))])
        texts = np.concatenate([texts, short])
    order = np.argsort(mix(values + texts.astype(np.uint64) * np.uint64(_BASE)))
    new = np.ones(len(values), bool)
    new[1:] = (values[order[1:]] != values[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])
    keep = np.sort(order[new])
    values, texts = values[keep], texts[keep]
    if len(short):
        order = np.argsort(texts, kind="stable")
        values, texts = values[order], texts[order]
    return values, texts
