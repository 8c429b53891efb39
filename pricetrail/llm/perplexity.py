"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Tasks count words and pairs of neighbours over all training texts, and send the counts to
shards of the hash range, a few arrays at a time. Each shard is stored in the shared folder as
sorted arrays, which the workers that score texts map into memory, so that no process holds
the model and its size may grow with the corpus.

Letters A-Z are lower-cased. A text is its words and one end mark; a missing text is only the
mark. Words are told apart by 64-bit hashes, neighbours in the pair counts by 32 bits each; a
pair that never occurred passes for one that did about once in a million look-ups.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.storage import mapped, save
from pricetrail.llm.words import mix, split_words, text_blocks
from pricetrail.session import new_work_dir

END, BEGIN = np.uint64(0x5BF0363503A1C3E5), np.uint64(0xA0761D6478BD642F)
_COUNTED_TOGETHER = 2_000_000
_LOW = np.uint64(0xFFFFFFFF)
_PARTS = "shard long, kind string, keys binary, counts binary"
_WORD_COLUMNS = {"hash": "u8", "count": "u8", "before": "u4", "after1": "u4", "after2": "u4", "after3": "u4"}
_PAIR_COLUMNS = {"key": "u4", "check": "u1", "count": "u1", "many": "u4", "many_count": "u8"}


class Model(NamedTuple):
    """Where the arrays are, and what the formulas need of the whole corpus."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_left: float


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token hashes with end marks, and each text's first token, block by block."""
    for first, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True)
        yield first, np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(offsets))


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's left neighbour, and both in one number."""
    before = np.concatenate(([BEGIN], tokens[:-1]))
    before[offsets[:-1]] = BEGIN
    return before, (before & ~_LOW) | (tokens >> np.uint64(32))


def _shard(places: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal stretches of the range of 32-bit places."""
    return (places * np.uint64(shards)) >> np.uint64(32)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their total counts, in 64 bits: a common word outgrows 32."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.uint64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["shard", "kind", "keys", "counts"])


def _parts(kind: str, places: np.ndarray, shards: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Cut arrays by the shard of their places."""
    shard = _shard(places, shards)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    keys, counts = keys[order], counts[order].astype(np.uint32)
    return [(s, kind, keys[a:b].tobytes(), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[int | None, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """All arrays that came to this shard, by kind."""
    shard, held = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            shard = row["shard"]
            keys = held.setdefault(row["kind"], ([], []))
            keys[0].append(np.frombuffer(row["keys"], np.uint32 if row["kind"].startswith("next") else np.uint64))
            keys[1].append(np.frombuffer(row["counts"], np.uint64 if row["kind"] == "totals" else np.uint32))
    return shard, {kind: (np.concatenate(k), np.concatenate(c)) for kind, (k, c) in held.items()}


def _count(shards: int):
    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, word_counts = np.unique(np.concatenate([np.array([BEGIN]), *(t for t, _ in held)]), return_counts=True)
        word_counts[words == BEGIN] -= 1
        pairs, pair_counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p for _, p in held)]), return_counts=True)
        return _batch(_parts("words", words >> np.uint64(32), shards, words, word_counts)
                      + _parts("pairs", mix(pairs) >> np.uint64(32), shards, pairs, pair_counts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, tokens, offsets in _tokens(batch["text"]):
                held.append((tokens, _pairs(tokens, offsets)[1]))
                size += len(tokens)
                if size >= _COUNTED_TOGETHER:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    return count


def _store_pairs(folder: str, shards: int):
    """Store one shard's pairs; pass on its words, and how many pairs begin and end with each word."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = _gathered(batches)
        if shard is None:
            return
        rows = []
        words, counts = _summed(*held.get("words", (np.zeros(0, np.uint64), np.zeros(0, np.uint32))))
        rows.append((shard, "totals", words.tobytes(), counts.tobytes()))
        pairs, counts = _summed(*held.get("pairs", (np.zeros(0, np.uint64), np.zeros(0, np.uint32))))
        left, right = pairs >> np.uint64(32), pairs & _LOW
        for kind, own in (("next1", counts == 1), ("next2", counts == 2), ("next3", counts > 2)):
            ids, n = np.unique(left[own], return_counts=True)
            rows += _parts(kind, ids, shards, ids.astype(np.uint32), n)
        ids, n = np.unique(right, return_counts=True)
        rows += _parts("next0", ids, shards, ids.astype(np.uint32), n)
        rows.append((shard, "often", b"", np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].astype(np.uint32).tobytes()))
        hashes = mix(pairs)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        many = np.flatnonzero(counts > 254)
        columns = {"key": _inside(hashes, shards), "check": hashes & np.uint64(0xFF), "count": np.minimum(counts, 255), "many": many, "many_count": counts[many]}
        for name, kind in _PAIR_COLUMNS.items():
            save(f"{folder}/pairs-{shard}-{name}", columns[name].astype(kind))
        yield _batch(rows)

    return store


def _inside(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where in its shard's stretch a hash lies, as a 32-bit number that keeps the order."""
    high = (hashes >> np.uint64(32)) * np.uint64(shards) & _LOW
    return (high + (((hashes & _LOW) * np.uint64(shards)) >> np.uint64(32))) & _LOW


def _store_words(folder: str):
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = _gathered(batches)
        if shard is None:
            return
        often = held.pop("often", (None, np.zeros(0, np.uint32)))[1].reshape(-1, 4).sum(axis=0)
        words, counts = _summed(*held.get("totals", (np.zeros(0, np.uint64), np.zeros(0, np.uint64))))
        columns = {"hash": words, "count": counts}
        for kind, name in (("next0", "before"), ("next1", "after1"), ("next2", "after2"), ("next3", "after3")):
            ids, n = _summed(*held.get(kind, (np.zeros(0, np.uint32), np.zeros(0, np.uint32))))
            columns[name] = np.zeros(len(words), np.uint64)
            if len(ids):
                at = np.minimum(np.searchsorted(ids, words >> np.uint64(32)), len(ids) - 1)
                columns[name] = np.where(ids[at] == words >> np.uint64(32), n[at], 0)
        for name, kind in _WORD_COLUMNS.items():
            save(f"{folder}/words-{shard}-{name}", columns[name].astype(kind))
        before = columns["before"]
        sums = [counts.sum(), (counts > 0).sum(), before.sum(), *np.bincount(np.minimum(before, 5).astype(np.int64), minlength=6)[1:5], (before > 2).sum(), *often]
        yield pa.record_batch([pa.array([[int(x) for x in sums]], pa.list_(pa.int64()))], ["sums"])

    return store


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of one, two, and three or more, by how many of each there are."""
    if not all((n1, n2, n3, n4)):
        return 0.5, 1.0, 1.5
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))


def train(spark: SparkSession, docs: DataFrame) -> Model:
    """Count all texts and store the model in the shared folder."""
    folder = new_work_dir(spark, "pairs")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = docs.select("text").mapInArrow(_count(shards), _PARTS).repartitionById(shards, F.col("shard").cast("int"))
    parts = parts.mapInArrow(_store_pairs(folder, shards), _PARTS).repartitionById(shards, F.col("shard").cast("int"))
    parts.mapInArrow(_store_words(folder), "sums array<long>").write.parquet(f"{folder}/sums")
    rows = spark.read.parquet(f"{folder}/sums").collect()
    tokens, words, pairs, m1, m2, m3, m4, more, *often = np.sum([row.sums for row in rows] or [[0] * 12], axis=0).tolist()
    word_discounts = _discounts(m1, m2, m3, m4)
    left = (word_discounts[0] * m1 + word_discounts[1] * m2 + word_discounts[2] * more) / max(pairs, 1)
    return Model(folder, shards, tokens, words, pairs, _discounts(*often), word_discounts, left if pairs else 1.0)


class _Tables:
    """The mapped arrays; queries come sorted, so each shard is searched once per block."""

    def __init__(self, model: Model):
        self.model = model

    @functools.cache
    def column(self, table: str, shard: int, name: str) -> np.ndarray:
        return mapped(f"{self.model.folder}/{table}-{shard}-{name}", (_WORD_COLUMNS if table == "words" else _PAIR_COLUMNS)[name])

    def _by_shard(self, hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        edges = np.searchsorted(_shard(hashes >> np.uint64(32), self.model.shards), np.arange(self.model.shards + 1))
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                yield shard, slice(a, b)

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Count, and pairs that end or begin with each word: a row of ``_WORD_COLUMNS`` without the hash."""
        found = np.zeros((len(_WORD_COLUMNS) - 1, len(hashes)))
        for shard, own in self._by_shard(hashes):
            known = self.column("words", shard, "hash")
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                hit = known[at] == hashes[own]
                for row, name in enumerate([*_WORD_COLUMNS][1:]):
                    found[row, own] = np.where(hit, self.column("words", shard, name)[at], 0)
        return found

    def pairs(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes))
        for shard, own in self._by_shard(hashes):
            known = self.column("pairs", shard, "key")
            if len(known):
                keys = _inside(hashes[own], self.model.shards).astype(np.uint32)
                at = _entries(known, self.column("pairs", shard, "check"), keys, (hashes[own] & np.uint64(0xFF)).astype(np.uint8))
                hit = at >= 0
                counts = self.column("pairs", shard, "count")[at].astype(float)
                if (many := counts == 255).any():
                    counts[many] = self.column("pairs", shard, "many_count")[np.searchsorted(self.column("pairs", shard, "many"), at[many])]
                found[own] = np.where(hit, counts, 0)
        return found


def _entries(known: np.ndarray, known_checks: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Where each key lies with its check byte, or -1; entries of one key are neighbours, and all are looked at."""
    found = np.full(len(keys), -1)
    open_, at = np.arange(len(keys)), np.searchsorted(known, keys)
    while len(open_):
        same = at < len(known)
        same[same] = known[at[same]] == keys[open_[same]]
        open_, at = open_[same], at[same]
        hit = known_checks[at] == checks[open_]
        found[open_[hit]] = at[hit]
        open_, at = open_[~hit], at[~hit] + 1
    return found


@functools.lru_cache(maxsize=1)
def _tables(model: Model) -> _Tables:
    return _Tables(model)


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]


def _scored(tokens: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every token: its count, base score and log10 probability."""
    tables = _tables(model)
    before, pairs = _pairs(tokens, offsets)
    words, which = np.unique(np.concatenate((tokens, [BEGIN, END])), return_inverse=True)
    count, ends, once, twice, more = tables.words(words)
    base = np.log10((count + 1) / (model.tokens + model.words + 1))
    lower = _discount(ends, model.word_discounts) / max(model.pairs, 1) + model.word_left / (model.words + 1)
    begin, end = which[-2:]
    count_before = count.copy()
    count_before[begin] = count[end]  # as many texts begin as end
    d1, d2, d3 = model.pair_discounts
    left = d1 * once + d2 * twice + d3 * more
    here = which[:-2]
    previous = np.concatenate(([begin], here[:-1]))
    previous[offsets[:-1]] = begin
    hashes, place = np.unique(mix(pairs), return_inverse=True)
    seen = _discount(tables.pairs(hashes), model.pair_discounts)[place]
    total = count_before[previous]
    score = np.where(total > 0, (seen + left[previous] * lower[here]) / np.maximum(total, 1), lower[here])
    return count[here], base[here], np.log10(score)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add one struct column ``fit``: ``n_tokens``, ``n_known``, ``base_score`` (single words, add-one) and ``score``."""
    names = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def fit(texts: pa.Array) -> pa.Array:
        found = np.zeros((4, len(texts)))
        for first, tokens, offsets in _tokens(texts):
            counts, base, scores = _scored(tokens, offsets, model)
            own = slice(first, first + len(offsets) - 1)
            found[0, own] = np.diff(offsets)
            for row, values in enumerate((counts > 0, base, scores), 1):
                found[row, own] = np.add.reduceat(values.astype(float), offsets[:-1])
        return pa.StructArray.from_arrays([pa.array(x.astype(t.to_pandas_dtype())) for x, t in zip(found, names.values(), strict=True)], [*names])

    return docs.withColumn("fit", fit.asNondeterministic()(F.col(text)))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a seventh of them, by a checksum of the id, is not learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(spark, docs.where(~held_out))
    return score(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "fit.n_tokens", "fit.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "fit.base_score", "fit.score")
