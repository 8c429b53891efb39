"""Spelling variants: words that differ by one character, grouped under the most frequent form.

Words are compared through bit-sliced indexes. For every position and letter, a row of bits says which
words of a block have that letter there. Going through a word letter by letter, two rows of bits are
kept up: the words equal so far, and those that differ by one replaced or one additional letter, which
are looked up one position further on. Each step handles 64 words at once.

Two words one character apart share the first half of the shorter one or the rest of it. So words meet
only in groups with the same half, and Spark deals the groups out. A group of more than ``block`` words
is split into blocks, and each block is compared with each other one. No pairs are listed between tasks:
every word brings along how many near words it met and the most frequent of them.

A word is a run of letters from A to Z and from À to ÿ, with A to Z in lower case. Missing and empty
texts have none. Repeated rows count as often as they occur. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.graph import staged
from pricetrail.session import new_work_dir

LETTERS = "A-Za-zÀ-ÿ"
#: Small groups are compared together, up to so many words at a time.
_TOGETHER = 2048


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least_letters},}})"), 1)).alias("word"))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    return words.select(lower).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class _Slices:
    """Bits of a block of words for every position and letter; past its end a word has the letter 0."""

    def __init__(self, letters: np.ndarray):
        size = -(-len(letters) // 64) * 64
        kinds = np.arange(letters.max() + 1)
        self.bits = np.zeros((letters.shape[1], len(kinds), size // 64), np.uint64)
        for position, column in enumerate(letters.T):
            has = np.zeros((len(kinds), size), bool)
            has[:, : len(column)] = column == kinds[:, None]
            self.bits[position] = np.packbits(has, axis=1, bitorder="little").view(np.uint64)

    def near(self, asked: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """Pairs of an asked word and a word of the block with one letter replaced or added.

        ``asked`` has one column less than the block. Where ``halves`` is positive, words with the
        same beginning of that length are left out.
        """
        equal = np.full((len(asked), self.bits.shape[2]), ~np.uint64(0))
        replaced, added, same_half = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
        for position, letter in enumerate(asked.T):
            here, next_ = self.bits[position][letter], self.bits[position + 1][letter]
            replaced = (replaced & here) | (equal & ~here)
            added = (added | equal) & next_
            equal = equal & here
            ends = halves == position + 1
            same_half[ends] = equal[ends]
        found = (replaced | added) & ~equal & ~same_half
        some = np.flatnonzero(found.any(axis=1))
        row, word = np.nonzero(np.unpackbits(found[some].view(np.uint8), axis=1, bitorder="little"))
        return np.column_stack([some[row], word])


def _letters(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Letters of each word as numbers from 1, with at least two zeros behind."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    table = np.zeros((len(words), int(lengths.max()) + 2), np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.unique(codes, return_inverse=True)[1] + 1
    return table


def _met(words: np.ndarray, counts: np.ndarray, group: np.ndarray, asks: np.ndarray, listed: np.ndarray, behind: np.ndarray) -> pa.RecordBatch:
    """For words of some groups: how many near words each one met there, and the most frequent of these."""
    lengths = np.array([len(word) for word in words])
    letters = _letters(words, lengths)
    asked, block = np.flatnonzero(asks), np.flatnonzero(listed)
    pairs = np.zeros((0, 2), np.int64)
    if len(asked) and len(block):
        pairs = _Slices(letters[block]).near(letters[asked, :-1], (lengths // 2 * behind)[asked])
    left, right = asked[pairs[:, 0]], block[pairs[:, 1]]
    # Words as long as the asked one ask too, so both find the pair.
    within = group[left] == group[right]
    left, right = left[within], right[within]
    longer = lengths[right] > lengths[left]
    left, right = np.concatenate([left, right[longer]]), np.concatenate([right, left[longer]])
    order = np.lexsort((words[right], -counts[right], left))
    left, right = left[order], right[order]
    own, first, met = np.unique(left, return_index=True, return_counts=True)
    best = right[first]
    return pa.record_batch([pa.array(words[own], pa.string()), pa.array(met), pa.array(counts[best]), pa.array(words[best], pa.string())],
                           ["word", "n_near", "near_n", "near"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = batch["words"]
        sizes = held.value_lengths().to_numpy()
        fields = {name: held.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("word", "n", "asks", "listed", "behind")}
        groups, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            begin = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + _TOGETHER, "right")))
            part = slice(begin, ends[last - 1])
            yield _met(fields["word"][part], fields["n"][part], groups[part], *(fields[name][part] for name in ("asks", "listed", "behind")))
            first = last


def near_words(counted: DataFrame, block: int) -> DataFrame:
    """``word``, ``n_near``, and of its most frequent near word ``form_n`` and ``form``; words without one have no row."""
    length = F.char_length("word")
    halves = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        for behind, part in ((False, F.left("word", half)), (True, F.right("word", size - half))):
            halves.append(F.struct(size.alias("size"), part.alias("half"), F.lit(behind).alias("behind"), (length == size).alias("asks")))
    spark, folder = counted.sparkSession, new_work_dir(counted.sparkSession, "near-words")
    entries = counted.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    group = ["size", "half", "behind"]
    large = staged(spark, entries.groupBy(group).count().where(F.col("count") > block), f"{folder}/large")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / block).cast("int")
    entries = entries.join(large, group, "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.concat(
        F.transform(others, lambda i: F.struct(F.col("own").alias("row"), i.alias("column"), F.col("asks").alias("asks"), (i == F.col("own")).alias("listed"))),
        F.transform(F.filter(others, lambda i: i != F.col("own")),
                    lambda i: F.struct(i.alias("row"), F.col("own").alias("column"), F.lit(False).alias("asks"), F.lit(True).alias("listed"))))
    placed = entries.select("word", "n", *group, F.explode(cells).alias("cell")).where("cell.asks or cell.listed")
    member = F.struct("word", "n", "cell.asks", "cell.listed", "behind")
    together = placed.groupBy(*group, "cell.row", "cell.column").agg(F.collect_list(member).alias("words")).where(F.size("words") > 1)
    met = together.select("words").mapInArrow(_compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("form_n"), F.col("best.near").alias("form"))


def _roots(spark, forms: DataFrame) -> DataFrame:
    """``word`` and the last form that forms lead to; each round follows twice as many."""
    folder, turn = new_work_dir(spark, "roots"), 0
    reached = staged(spark, forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        turn += 1
        reached = staged(spark, reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{folder}/{turn}")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3, times: int = 2,
                      block: int = 8192) -> DataFrame:
    """Words of all texts, each with its ``form``, the ``root`` that forms lead to, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent near word, the first by code points among equals, if it occurs at
    least ``times`` times as often as the word; else it is null.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "variants")
    counted = staged(spark, word_counts(docs, text, least_letters, least_count), f"{folder}/counted")
    near = counted.join(near_words(counted, block), "word", "left")
    often = F.col("form_n") >= times * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("form")).alias("form"),
                       F.when(often, F.col("form_n")).alias("form_n"))
    near = staged(spark, near, f"{folder}/near")
    rooted = near.join(_roots(spark, near.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
