"""Whole-batch word splitting and hashing for Arrow text columns.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``. All of
those are single bytes in UTF-8, so a batch is split and hashed on its bytes with
a handful of numpy passes instead of a Python loop over words. A word's 64-bit
hash depends only on its own bytes; equal hashes are taken as equal words (the
chance that any two of a hundred million distinct words collide is under 1 in 3,000).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20250301)
#: One random 64-bit value for each byte; the blanks that separate words count as nothing.
LINE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
WORD_VALUES = np.where(BLANK, np.uint64(0), LINE_VALUES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
FOLDED_VALUES = WORD_VALUES[LOWER]
LINE_VALUES = np.where(np.arange(256) == 0x0A, np.uint64(0), LINE_VALUES)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = 1 << 20


class Words(NamedTuple):
    """Words of a block of texts: byte spans, hashes and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about ``max_bytes``; a longer text is a block by itself.

    Yields the first row of the block, its bytes, and the byte offsets of its texts.
    Missing texts count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _powers(longest: int) -> np.ndarray:
    powers = np.full(longest, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = WORD_VALUES) -> np.ndarray:
    """Hash the byte spans ``data[starts[i]:ends[i]]``; bytes between spans must have the value 0."""
    hashes = np.empty(len(starts), np.uint64)
    if not len(starts):
        return hashes
    powers = _powers(int((np.append(starts[1:], ends[-1]) - starts).max()))
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _SEGMENT, "right")))
        begin, end = starts[low], ends[high - 1]
        at = starts[low:high] - begin
        place = np.arange(end - begin) - np.repeat(at, np.diff(at, append=end - begin))
        hashes[low:high] = np.add.reduceat(values[data[begin:end]] * powers[place], at)
        low = high
    return mix(hashes + (ends - starts).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes; a run also ends where its text ends."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    begin, end = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begin], last[end] = inside[begin], inside[end]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of a block from ``text_blocks``; ``lower`` hashes A-Z as a-z."""
    starts, ends = spans(~BLANK[data], offsets)
    hashes = hash_spans(data, starts, ends, FOLDED_VALUES if lower else WORD_VALUES)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` neighbouring words, in order."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + count]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return mix(total)


class Known:
    """Numbers hashes in the order in which they were first seen, across many blocks."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of some hashes have no number yet."""
        if not len(self):
            return np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        return self.hashes[at] != hashes

    def add(self, hashes: np.ndarray) -> None:
        hashes = np.concatenate((self.hashes, hashes))
        order = np.argsort(hashes, kind="stable")
        self.rows = np.concatenate((self.rows, np.arange(len(self), len(hashes))))[order]
        self.hashes = hashes[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of hashes that all have one."""
        return self.rows[np.searchsorted(self.hashes, hashes)]
