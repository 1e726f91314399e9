"""Words, lines and shingles of whole Arrow batches of texts, as numpy arrays.

A batch's texts lie behind one another in a single byte buffer, so splitting and hashing
run over the buffer instead of text by text. A word is a run of bytes other than space and
the ASCII controls 9 to 13. Hashes are 64-bit and the same on every machine. Batches are cut
into slices that fit the processor's cache, which also bounds the memory of a task; a longer
text is a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
LONG_WORD = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (wrapping multiplications and shifts)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _ODD)], dtype=np.uint64)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_POWERS = _powers(LONG_WORD)


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch: bytes and their limits."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many of ``marks`` (one flag for each byte) each text holds."""
        total = np.r_[0, np.cumsum(marks, dtype=np.int64)]
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def starts_char(self) -> np.ndarray:
        """Flags of the bytes that begin a code point."""
        return (self.data & 0xC0) != 0x80


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, a null as an empty text, in slices."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, limits, content = column.buffers()
    offsets = np.frombuffer(limits, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        own = offsets[first:last + 1]
        yield Texts(first, data[own[0]:own[-1]], own - own[0])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    usual = np.flatnonzero((lengths <= LONG_WORD) & (lengths > 0))
    total = np.r_[0, np.cumsum(lengths[usual])]
    at = 0
    while at < len(usual):
        to = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_BYTES, "right")) - 1)
        own = usual[at:to]
        begin = total[at:to] - total[at]
        place = np.arange(total[to] - total[at]) - np.repeat(begin, lengths[own])
        values = _BYTE[data[place + np.repeat(starts[own], lengths[own])]] * _POWERS[place]
        out[own] = mix(np.add.reduceat(values, begin) ^ lengths[own].astype(np.uint64))
        at = to
    return out


@dataclass
class Words:
    """Words of a slice in order: text number, byte span and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(texts: Texts) -> Words:
    inside = ~_SPACE[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    limits = texts.offsets
    edge = limits[:-1][limits[:-1] < limits[1:]]
    begins[edge] = inside[edge]
    edge = limits[1:][limits[:-1] < limits[1:]] - 1
    ends[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(limits, start, "right") - 1
    return Words(text, start, end, span_hashes(texts.data, start, end))


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every line (texts split at line feeds)."""
    cuts = np.flatnonzero(texts.data == 10)
    start = np.r_[texts.offsets[:-1], cuts + 1]
    end = np.r_[texts.offsets[1:], cuts]
    text = np.r_[np.arange(len(texts)), np.searchsorted(texts.offsets, cuts, "right") - 1]
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.sort(end)
    return text, start, end


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every run of ``size`` words of one text.

    A text with fewer words has one run, of all its words.
    """
    n = len(found.text)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    index = np.arange(n)
    opens = np.r_[True, found.text[1:] != found.text[:-1]]
    full = np.zeros(n, bool)
    full[:max(0, n - size + 1)] = found.text[size - 1:] == found.text[:max(0, n - size + 1)]
    first = index[full | opens]
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = np.minimum(first + k, n - 1)
        own = (first + k < n) & (found.text[at] == found.text[first])
        value = value * _ODD + np.where(own, found.hash[at] | np.uint64(1), np.uint64(0))
    return first, mix(value)


def by_text(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One sortable key of a text number (24 bits) and a hash (its upper 40 bits)."""
    return (text.astype(np.uint64) << np.uint64(40)) | (value >> np.uint64(24))
