"""Token ids of whole texts, at the cost of tokenizing each distinct piece of text once.

For tokenizers that drop white space and never join letters, digits and punctuation, such
as the lower-casing word-piece vocabulary used for packing. A text is cut into units that
such a tokenizer treats apart; a worker remembers the ids of the units that it has met. The
names of control tokens inside a text are ordinary text and never give control ids.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from pricetrail.llm.words import BLANK, FOLDED_VALUES, LOWER, Known, hash_spans, text_blocks
from pricetrail.llm.workers import remembered

# Kinds of bytes. No unit ends between two bytes of which one is OTHER: letters with accents
# and other signs share those bytes, and an apostrophe can belong to a shortened word.
_OTHER, _LETTER, _DIGIT, _MARK = 0, 1, 2, 3
_KIND = np.zeros(256, np.int8)
_KIND[0x21:0x7F] = _MARK
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[ord("A") : ord("Z") + 1] = _KIND[ord("a") : ord("z") + 1] = _LETTER
_KIND[ord("'")] = _OTHER
_CHUNK = 32


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kind, blank = _KIND[data], BLANK[data]
    first = ~blank
    same = (kind[1:] == kind[:-1]) & (kind[1:] != _DIGIT) | (kind[1:] == _OTHER) | (kind[:-1] == _OTHER)
    first[1:] &= blank[:-1] | ~same
    begin = offsets[:-1][np.diff(offsets) > 0]
    first[begin] = ~blank[begin]
    starts = np.flatnonzero(first)
    # A unit ends at the next one, or before the blanks in between.
    blanks = np.concatenate(([0], np.cumsum(blank)))
    until = np.append(starts[1:], len(data))[: len(starts)]
    return starts, until - (blanks[until] - blanks[starts])


class UnitTokenizer:
    """Encodes text blocks; ``max_known`` bounds the number of remembered units."""

    def __init__(self, definition: str, max_known: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.max_known = max_known
        self.forget()

    def forget(self) -> None:
        self.known = Known()
        self.begin = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each has.

        Neighbours are encoded together, parted by spaces, and told apart by their last
        pieces. Where a unit turns out to be several words, its chunk is encoded one by one.
        """
        chunks = [units[i : i + _CHUNK] for i in range(0, len(units), _CHUNK)]
        ids, counts = [], []
        for chunk, found in zip(chunks, self.tokenizer.encode_batch([" ".join(c) for c in chunks], add_special_tokens=False), strict=True):
            together = np.array(found.ids, np.uint32)
            last = np.flatnonzero(self.ends_word[together])
            if len(last) == len(chunk) and all(unit.isalpha() or len(unit) == 1 or unit.isascii() and "'" not in unit for unit in chunk):
                ids.append(together)
                counts.append(np.diff(last, prepend=-1))
            else:
                single = [x.ids for x in self.tokenizer.encode_batch(chunk, add_special_tokens=False)]
                ids += [np.array(x, np.uint32) for x in single]
                counts.append(np.array([len(x) for x in single]))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        ids, counts = self._encode(units)
        self.known.add(hashes)
        self.begin = np.concatenate((self.begin, np.cumsum(counts) - counts + len(self.ids)))
        self.count = np.concatenate((self.count, counts))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts in a row, and the offset of each text's ids."""
        starts, ends = _units(data, offsets)
        distinct, first, which = np.unique(hash_spans(data, starts, ends, FOLDED_VALUES), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.max_known:
            self.forget()
        new = self.known.missing(distinct)
        if new.any():
            folded = LOWER[data].tobytes()
            self._learn(distinct[new], [folded[starts[i] : ends[i]].decode() for i in first[new]])
        at = self.known.find(distinct)
        count = self.count[at][which]
        until = np.cumsum(count)
        ids = self.ids[np.repeat(self.begin[at][which] - (until - count), count) + np.arange(until[-1] if len(until) else 0)]
        return ids, np.concatenate(([0], until))[np.searchsorted(starts, offsets)]


@remembered
def unit_tokenizer(definition: str) -> UnitTokenizer:
    """One tokenizer for each worker process, so that what it remembers serves later tasks."""
    return UnitTokenizer(definition)


def document_tokens(column: pa.Array, definition: str, end_id: int | None = None):
    """Yield the ids of one text after another, each followed by ``end_id`` if that is given."""
    tokenizer = unit_tokenizer(definition)
    for _, data, offsets in text_blocks(column):
        ids, at = tokenizer.encode(data, offsets)
        if end_id is not None:
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
        for begin, end in zip(at[:-1], at[1:], strict=True):
            yield ids[begin:end]
