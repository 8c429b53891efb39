"""Periodic runs of words: stretches of a text that repeat themselves, such as a sentence in a loop.

A run is a stretch of consecutive words in which words ``period`` apart are equal, for the smallest
such period. It covers its period at least twice, has at least ``LEAST_WORDS`` words, and no
neighbouring word extends it.

Runs are found by splitting at rare words. Each word of a run occurs in it twice or more, so a word
that occurs only once in a segment lies in no run there and splits it. That is repeated on the parts
until none changes. What survives is scanned for lags at which its words recur: short lags one by
one, and longer ones where a block of words recurs, followed in both directions. The work grows
nearly in proportion to the words, also in a text that is one word repeated.

Texts that are missing or without words have no runs. Every text is judged by its own words, so
repeated rows and other columns don't matter. Hashes of 64 bits stand for words and stretches of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.words import mix, split_words, text_blocks

LEAST_WORDS = 12
#: Lags up to this one are scanned one by one.
SHORT_LAGS = 15
_BASE = 0x9E3779B97F4A7C15
_KEY = np.uint64(0xD1342543DE82EF95)


def _recurring(hashes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Which hashes occur at least twice in their segment."""
    keys = mix(hashes + segment.astype(np.uint64) * _KEY)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    often = np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    return often


def split_at_rare_words(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and the segment that each belongs to."""
    place, segment = np.arange(len(hashes)), owners
    settled: list[np.ndarray] = [place[:0]]
    while len(place):
        often = _recurring(hashes[place], segment)
        whole = np.bincount(segment, ~often) == 0
        settled.append(place[whole[segment]])
        left = often & ~whole[segment]
        place, segment = place[left], segment[left]
        segment = np.cumsum(np.diff(place, prepend=-1) + np.diff(segment, prepend=0) > 1)
        long = np.bincount(segment)[segment] >= LEAST_WORDS if len(place) else segment
        place, segment = place[long], segment[long]
    place = np.sort(np.concatenate(settled))
    apart = (np.diff(place, prepend=-2) > 1) | (np.diff(owners[place], prepend=-1) != 0)
    return place, np.cumsum(apart) - 1


class _Stretches:
    """Hashes of all stretches of a sequence, to tell in one step whether two are equal."""

    def __init__(self, hashes: np.ndarray):
        powers, inverses = (np.full(len(hashes) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        powers[0] = inverses[0] = 1
        powers, self.inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers[:-1], dtype=np.uint64)))

    def at(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]

    def equal_words(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from two places on, or before them, are equal; ``most`` limits each count."""
        count = np.zeros(len(left), np.int64)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            try_ = np.minimum(count + step, most)
            moved = try_ if back else 0
            count = np.where(self.at(left - moved, try_) == self.at(right - moved, try_), try_, count)
        return count


def _short_lags(words: np.ndarray, segment: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, min(SHORT_LAGS, len(words) - 1) + 1):
        same = (words[lag:] == words[:-lag]) & (segment[lag:] == segment[:-lag])
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False)).reshape(-1, 2)
        runs = np.column_stack([edges[:, 0], edges[:, 1] + lag, np.full(len(edges), lag)])
        yield runs[runs[:, 1] - runs[:, 0] >= max(LEAST_WORDS, 2 * lag)]


def _long_lags(words: np.ndarray, segment: np.ndarray, found: np.ndarray) -> Iterator[np.ndarray]:
    """Runs with periods from ``SHORT_LAGS + 1`` on; their words equal those a lag later over at least that lag."""
    sizes = np.bincount(segment, minlength=1)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    stretches = _Stretches(words)
    # The run that a word is known to lie in, to follow none of its multiples.
    inside, periods = np.full(len(words), -1), found[:, 2]
    for number, (start, end, _) in enumerate(found):
        inside[start:end] = number
    lag, at = SHORT_LAGS + 1, np.arange(len(words))
    while 2 * lag <= sizes.max(initial=0):
        block = lag // 2
        at = at[(sizes[segment[at]] >= 2 * lag) & (at + block <= ends[segment[at]])]
        at = at[_recurring(stretches.at(at, block), segment[at])]
        keys = mix(stretches.at(at, block) + segment[at].astype(np.uint64) * _KEY)
        order = np.argsort(keys, kind="stable")
        group = np.zeros(len(at), np.int64)
        group[order] = np.cumsum(np.diff(keys[order], prepend=keys[order][:1]) != 0)
        # Each block at a multiple of its size, with its copies from one lag to less than two lags later.
        listed = (group * (len(words) + 2 * lag) + at)[order]
        anchor = np.flatnonzero(at % block == 0)
        first, last = (np.searchsorted(listed, (group * (len(words) + 2 * lag) + at)[anchor] + far) for far in (lag, 2 * lag))
        copies = last - first
        left = np.repeat(at[anchor], copies)
        right = at[order[np.arange(copies.sum()) + np.repeat(first - np.cumsum(copies) + copies, copies)]]
        known = (inside[left] >= 0) & (inside[left] == inside[right]) & (inside[left + block - 1] == inside[right + block - 1])
        if len(periods):
            known &= (inside[left] == inside[left + block - 1]) & (periods[inside[left]] <= block)
        left, right = left[~known], right[~known]
        of = segment[left]
        start = left - stretches.equal_words(left, right, left - begins[of], back=True)
        end = right + stretches.equal_words(left, right, ends[of] - right)
        runs = np.column_stack([start, end, right - left])
        runs = np.unique(runs[runs[:, 1] - runs[:, 0] >= 2 * runs[:, 2]], axis=0)
        for number, (start, end, _) in enumerate(runs, len(periods)):
            inside[start:end] = number
        periods = np.concatenate([periods, runs[:, 2]])
        yield runs
        lag *= 2


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period, in that order, of all runs in some texts' words."""
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place, segment = split_at_rare_words(hashes, owners)
    words = hashes[place]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_short_lags(words, segment)])
    runs = np.concatenate([runs, *_long_lags(words, segment, runs)])
    # A multiple of a period gives the same stretch.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    start = place[runs[:, 0]]
    found = np.column_stack([owners[start], start - offsets[owners[start]], runs[:, 1] - runs[:, 0], runs[:, 2]])
    return found[np.lexsort(found.T[[3, 1, 0]])]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``repeats``: the ``runs`` of each text, and the ``collapsed`` text without their repeats.

    ``runs`` lists ``start`` (a word number), ``length`` and ``period`` by start, then period. The
    collapsed text has the words that no run contains after its first period, joined by one space.
    An input column named ``repeats`` is an error.
    """
    if "repeats" in docs.columns:
        raise ValueError("the input has a column named repeats")

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def repeats(texts: pa.Array) -> pa.Array:
        runs, ends, collapsed = [np.zeros((0, 3), np.int64)], [0], []
        for _, data, offsets in text_blocks(texts):
            words = split_words(data, offsets)
            found = find_runs(words.hashes, words.offsets)
            cuts = np.searchsorted(found[:, 0], np.arange(len(offsets)))
            runs.append(found[:, 1:])
            ends.extend(ends[-1] + cuts[1:])
            raw = data.tobytes()
            collapsed += [_collapsed(raw[offsets[i] : offsets[i + 1]], found[cuts[i] : cuts[i + 1], 1:]) for i in range(len(offsets) - 1)]
        listed = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T], fields=list(_RUN))
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed)
        return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn("repeats", repeats.asNondeterministic()(F.col(text)))
