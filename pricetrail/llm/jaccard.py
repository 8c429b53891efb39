"""Documents whose word n-grams have a high Jaccard similarity, by a size-aware heavy-light join.

Texts with equal n-gram sets form a class and are compared once. All sets are sorted by one
order, rare n-grams first. Two sets that are similar enough share an n-gram among the first
few of each, and two n-grams if a little more of them is taken:

* small sets are entered under every pair of n-grams from their beginning,
* large sets are entered in one inverted list for each n-gram of their beginning.

Small sets profit because a pair is shared by far fewer sets, and large ones would have too
many pairs; the boundary is the size up to which enumerating pairs costs no more than reading
lists of the length found in the data. Sets close to the boundary are entered both ways.

Only classes in different components are compared further: every list first links its sets to
one of them, and what that leaves apart is then compared in full. A parity bitmap of each set
gives an upper bound for the overlap, so that nearly all pairs that reach the exact check are
links. It has at least one bit for each n-gram, else long texts would all look alike. No pair is
lost, and none within a large group of near copies needs to be listed.

Texts with fewer words than an n-gram are one n-gram as a whole; missing texts and those
without words have an empty set and link with nothing. Repeated rows are in one class. Hashes
of 64 bits stand for n-grams, and of 32 bits in the exact check, where two different ones of
a pair can be taken for equal with a chance of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pricetrail.llm.choices import repeat_rows
from pricetrail.llm.graph import components, discard, staged
from pricetrail.llm.words import mix, split_words, text_blocks, windows
from pricetrail.llm.workers import release, tidy
from pricetrail.session import new_work_dir

#: So many of the most frequent n-grams are sorted last; all others count as rare. Any number gives the same links.
MAX_FREQUENT = 200_000
FREQUENT = 24
#: Bits of the bitmap of a small set; larger ones have the next power of two above their size.
_LEAST_BITS = 256
_PLACES = 1 << 25
_COUNTED_TOGETHER = 4_000_000
#: Texts whose sets are handed back together. A batch has ten times as many, and their keys take more memory than the texts.
_TEXTS_AT_ONCE = 1_000
DESCRIBED = "doc_id long, size long, high long, low long, bitmap array<long>, keys array<long>"


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Hashed n-grams of one text after another, with repeats."""
    for _, data, offsets in text_blocks(texts):
        found = split_words(data, offsets, lower=True)
        grams = windows(found.hashes, words)
        for begin, end in zip(found.offsets[:-1], found.offsets[1:], strict=True):
            if end - begin >= words:
                yield grams[begin : end - words + 1]
            else:
                yield windows(found.hashes[begin:end], end - begin) if end > begin else grams[:0]


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same texts in smaller batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(first, _TEXTS_AT_ONCE)


def _repeated(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur more than once, in order, and how often they do. Sorts in place, to need little more memory."""
    grams.sort()
    again = np.concatenate(([False], grams[1:] == grams[:-1], [False]))
    first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    return grams[first], last - first + 1


def frequent_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """The most frequent n-grams, rarest first, and how many other sets hold an n-gram of an average list.

    Lists are those of the other n-grams, which come first in their sets. The mean is taken over their entries.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            together = np.concatenate([np.zeros(0, np.uint64), *held])
            held.clear()
            grams, counts = _repeated(together)
            # The row without an n-gram has the number of all.
            return pa.record_batch([
                pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(grams.view(np.int64))]), pa.array(np.append(size, counts), pa.int64()),
            ], ["gram", "n"])

        for batch in batches:
            for grams in _sets(batch["text"], words):
                held.append(np.unique(grams))
                size += len(held[-1])
                if size > _COUNTED_TOGETHER:
                    yield counted()
                    size = 0
        yield counted()

    counts = docs.select("text").mapInArrow(tidy(count), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    folder = new_work_dir(docs.sparkSession, "frequent")
    counts = staged(docs.sparkSession, counts, f"{folder}/counts")
    n, gram = F.col("n"), F.col("gram").isNotNull()
    total, often, others = counts.agg(
        F.sum(F.when(~gram, n)), F.sum(F.when(gram & (n >= FREQUENT), n)), F.sum(F.when(gram & (n < FREQUENT), n * (n - 1))),
    ).first()
    top = counts.where(f"gram is not null and n >= {FREQUENT}").orderBy(F.desc("n"), "gram").limit(MAX_FREQUENT).toPandas()
    discard(f"{folder}/counts")
    return top["gram"].to_numpy(np.int64).view(np.uint64)[::-1].copy(), (others or 0) / max((total or 0) - (often or 0), 1)


def needed(size: int, percent: int) -> int:
    """The least overlap that a set of this size has with any similar one."""
    return -(-size * percent // 100)


def boundary(percent: int, shared: float) -> int:
    """The largest size for which pairs cost no more than lists that hold ``shared`` further sets on average."""
    size = 1
    while True:
        start = size + 1 - needed(size + 1, percent) + 1
        if start * (start + 1) / 2 > start * (1 + shared) and start > 2:
            return size
        size += 1


def _keys(tokens: np.ndarray, percent: int, small: int) -> np.ndarray:
    size = len(tokens)
    start = size - needed(size, percent)
    keys = []
    if size <= small:
        pairs = np.array([*combinations(tokens[: start + 2], 2)], np.uint64).reshape(-1, 2)
        keys.append(mix(pairs[:, 0] * np.uint64(3) + mix(pairs[:, 1])))
    if size * 100 > small * percent:
        keys.append(mix(tokens[: start + 1]))
    return np.concatenate(keys)


def _with_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    frequent, shared = frequent_grams(docs, words)
    small = boundary(percent, shared)
    order = np.argsort(frequent)
    known, rank = frequent[order], order.astype(np.uint64)
    last = np.uint64(1 << 63)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            rows: list[list] = [[] for _ in range(5)]
            for grams in _sets(batch["text"], words):
                tokens = grams >> np.uint64(1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    tokens = np.where(known[at] == grams, last + rank[at], tokens)
                tokens = np.unique(tokens)
                mixed = mix(tokens + np.uint64(1))
                places = max(_LEAST_BITS, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else _LEAST_BITS
                bits = np.bincount((mixed & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
                rows[0].append(len(tokens))
                rows[1].append(int(mixed.sum(dtype=np.uint64).view(np.int64)))
                rows[2].append(int(np.bitwise_xor.reduce(mix(mixed), initial=np.uint64(0)).view(np.int64)))
                rows[3].append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                rows[4].append(_keys(tokens, percent, small).view(np.int64) if len(tokens) else np.zeros(0, np.int64))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.record_batch([batch["doc_id"], *(pa.array(r, k) for r, k in zip(rows, kinds, strict=True))],
                                  ["doc_id", "size", "high", "low", "bitmap", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tidy(describe), DESCRIBED)


def _place() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(_PLACES))


def _marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of some ids, to leave out most other documents early."""
    words = ids.select(_place().alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    marked = np.zeros(_PLACES // 64, np.int64)
    marked[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marked.view(np.uint64)


def _with_tokens(docs: DataFrame, words: int, ids: DataFrame) -> DataFrame:
    """``id`` and ``tokens``, the whole set in a form for exact comparison, of the documents in ``ids``."""
    marked = _marked(ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            place = batch["place"].to_numpy()
            wanted = (marked[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
            batch = batch.filter(pa.array(wanted))
            sets = [mix(np.unique(grams)).astype(np.uint32).tobytes() for grams in _sets(batch["text"], words)]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], ["id", "tokens"])

    placed = docs.select(F.col("doc_id").cast("long").alias("id"), "text").withColumn("place", _place())
    return placed.mapInArrow(tidy(tokenize), "id long, tokens binary").join(ids, "id", "left_semi").dropDuplicates(["id"])


def _bits_apart(left: Column, right: Column) -> Column:
    """In how many bits two bitmaps differ; one twice as long is folded first."""
    size = F.least(F.size(left), F.size(right))

    def folded(bitmap: Column) -> Column:
        halves = F.zip_with(F.slice(bitmap, F.lit(1), size), F.slice(bitmap, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bitmap) > size, halves).otherwise(bitmap)

    apart = F.zip_with(folded(left), folded(right), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda total, n: total + n)


def _may_link(percent: int) -> Column:
    """True unless sizes or bitmaps rule out that ``a`` and ``b`` are similar."""
    both = F.col("a_size") + F.col("b_size")
    alike = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    return alike & F.when(alike, (both - _bits_apart(F.col("a_bitmap"), F.col("b_bitmap"))) * (100 + percent) >= 2 * percent * both)


@F.arrow_udf(LongType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    common = pa.array([
        len(np.intersect1d(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)))
        for a, b in zip(left, right, strict=True)
    ], pa.int64())
    release()
    return common


def _side(rows: DataFrame, side: str, *names: str) -> DataFrame:
    return rows.select(*(F.col(name).alias(side if name == "id" else f"{side}_{name}") for name in ("id", *names)))


def _linked(spark: SparkSession, pairs: DataFrame, docs: DataFrame, words: int, bounds: DataFrame, percent: int, path: str) -> DataFrame:
    """Of candidate pairs ``a``, ``b``, those that are similar by their whole sets."""
    pairs = staged(spark, pairs, f"{path}-candidates")
    ids = staged(spark, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{path}-ids")
    sets = _with_tokens(docs, words, ids).join(bounds.select("id", "size"), "id")
    sets = staged(spark, sets, f"{path}-sets")
    checked = pairs.join(_side(sets, "a", "size", "tokens"), "a").join(_side(sets, "b", "size", "tokens"), "b")
    common = _overlap.asNondeterministic()("a_tokens", "b_tokens")
    checked = checked.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("both"), common.alias("common"))
    links = staged(spark, checked.where(f"100 * common >= {percent} * (both - common)").select("a", "b"), path)
    discard(f"{path}-candidates", f"{path}-ids", f"{path}-sets")
    return links


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every row.

    Rows link when 100 times the size of the intersection is at least ``percent``, from 50 on, times that of the union.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    folder = new_work_dir(spark, "jaccard")

    def stage(rows: DataFrame, name: str) -> DataFrame:
        return staged(spark, rows, f"{folder}/{name}")

    def drop(*names: str) -> None:
        discard(*(f"{folder}/{name}" for name in names))

    described = stage(_with_keys(docs, words, percent), "described")
    same = ["size", "high", "low"]
    sizes = stage(described.select("doc_id", *same), "sizes")
    classes = stage(sizes.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")

    # Copies have the keys of their class, which stands in every list once, with its smallest id.
    entries = described.where("doc_id is not null").withColumnRenamed("doc_id", "id").join(classes.select("id"), "id", "left_semi")
    # Dealt by key once, for counting and for reading the lists.
    entries = entries.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    lists = stage(entries.join(shared.select("key", "pivot"), "key").distinct(), "lists")
    described_once = described.withColumnRenamed("doc_id", "id").select("id", "size", "bitmap")
    bounds = stage(described_once.join(lists.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "bounds")
    drop("described")

    # First each list's sets with one of them, then those that are still in different components.
    stars = lists.select(F.col("pivot").alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    bounded = stars.join(_side(bounds, "a", "size", "bitmap"), "a").join(_side(bounds, "b", "size", "bitmap"), "b").where(_may_link(percent))
    links = _linked(spark, bounded.select("a", "b"), docs, words, bounds, percent, f"{folder}/star-links")
    found = components(spark, links)

    placed = stage(lists.join(found, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("part")), "placed")
    drop("lists")
    largest = placed.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "part"))["part"].alias("largest"), F.count("*").alias("parts")).where("parts > 1").drop("parts")
    largest = stage(largest, "largest")
    apart = stage(placed.join(largest, "key").join(bounds, "id"), "apart")
    drop("placed", "largest")
    left = _side(apart.where("part != largest"), "a", "key", "part", "size", "bitmap")
    right = _side(apart, "b", "key", "part", "largest", "size", "bitmap")
    across = left.join(
        right, (F.col("a_key") == F.col("b_key")) & (F.col("a_part") != F.col("b_part"))
        & ((F.col("b_part") == F.col("b_largest")) | (F.col("a") < F.col("b"))) & _may_link(percent))
    more = _linked(spark, across.select("a", "b").distinct(), docs, words, bounds, percent, f"{folder}/more-links")
    found = components(spark, links.union(more))

    joined = classes.join(found, F.col("id") == F.col("node"), "left").select(
        *(F.col(name).alias(f"class_{name}") for name in same), F.coalesce("component", "id").alias("component_id"))
    alike = [F.col(name) == F.col(f"class_{name}") for name in same]
    groups = stage(sizes.join(joined, alike[0] & alike[1] & alike[2], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    drop("sizes", "classes", "bounds", "apart", "star-links", "more-links")
    return groups


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-equal documents by their four-word n-grams."""
    return similar_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest id of every group of similar documents.

    Rows of one id are one document, of which one row stays; rows without an id all stay.
    """
    stays = F.when(F.col("doc_id") != F.col("component_id"), 0).otherwise(1)
    times = similar_documents(spark, docs, words, percent).groupBy("doc_id").agg(
        F.min(stays).alias("times"), (F.col("doc_id").isNotNull() & (F.count("*") > 1)).alias("repeated"))
    times = staged(spark, times, f"{new_work_dir(spark, 'kept')}/times")
    kept = repeat_rows(docs, times.select("doc_id", F.when(F.col("repeated"), 0).otherwise(F.col("times")).alias("times")))
    repeated = times.where("repeated and times > 0").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.unionAll(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
