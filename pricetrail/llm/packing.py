"""Packing documents into training sequences of one length by multiway differencing.

A document longer than a sequence is cut into full ones; what is left of it, or a shorter
document as a whole, joins a pool. Pools of a fixed number of sequences are split by
Karmarkar-Karp differencing: every piece starts as a partition of its own, and the two most
uneven partitions are merged again and again, the fullest part of one with the emptiest of the
other. Parts that nearly fill a sequence become one; the pieces of the others wait for the next
documents. If too few parts do, the longest pieces are halved, and once all are short, the pool
is split into more parts until each fits.

Each Spark task packs its own documents as they stream by and holds one pool at a time, so
there is no shuffle. Its last pieces are cut into sequences whose lengths are powers of two,
which need no padding.

A missing or empty text is only its end mark. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.tokens import document_tokens, unit_tokenizer
from pricetrail.llm.workers import tidy

LENGTH = 4096
POOL = 64
#: How full the sequences of a pool are meant to be; the rest is room for uneven parts.
FILL = 0.995
#: A part that fills less of a sequence waits for more documents.
LEAST_FULL = 0.985
#: With a smaller share of a pool in such parts, pieces are halved, down to this share of a sequence.
LEAST_PLACED = 0.25
SHORTEST_HALVED = 1 / 8
#: A task's last pieces are cut as they stand once they fill fewer sequences.
LAST = 16
#: Pieces that fill less of a sequence are bundled, so that a pool of many short texts is split as fast.
BUNDLE = 1 / 64
END_ID = 2
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def differencing(sizes: list[int], parts: int) -> list[list[int]]:
    """Split items into ``parts`` lists of near-equal total size; returns item numbers."""
    heap = []
    for item, size in enumerate(sizes):
        heap.append((-size, item, [0] * (parts - 1) + [size], [()] * (parts - 1) + [(item,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, key, sums, held = heapq.heappop(heap)
        _, _, others, given = heapq.heappop(heap)
        merged = sorted(
            ((a + b, (x, y) if x and y else x or y) for a, b, x, y in zip(sums, reversed(others), held, reversed(given), strict=True)),
            key=lambda part: part[0],
        )
        least = merged[0][0]
        heapq.heappush(heap, (least - merged[-1][0], key, [s - least for s, _ in merged], [x for _, x in merged]))
    return [_items(part) for part in heap[0][3]] if heap else []


def _items(nested: tuple) -> list[int]:
    found, todo = [], [nested]
    while todo:
        part = todo.pop()
        if isinstance(part, int):
            found.append(part)
        else:
            todo.extend(part)
    return found


def _take(pool: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
    """Split a pool after so many tokens, cutting the piece that lies there."""
    taken = []
    for number, piece in enumerate(pool):
        if tokens <= len(piece.ids):
            head, tail = piece.cut(tokens)
            rest = [tail] if len(tail.ids) else []
            return [*taken, *([head] if tokens else [])], rest + pool[number + 1 :]
        taken.append(piece)
        tokens -= len(piece.ids)
    return taken, []


def _chop(pool: list[Piece], size: int) -> list[Piece]:
    return [p._replace(start=p.start + at, ids=p.ids[at : at + size]) for p in pool for at in range(0, len(p.ids), size)]


def _tokens(pool: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in pool)


def _bundles(pool: list[Piece], size: float) -> list[list[Piece]]:
    """Pieces of at least ``size`` tokens alone, shorter ones together."""
    bundles, short, held = [], [], 0
    for piece in pool:
        if len(piece.ids) >= size:
            bundles.append([piece])
            continue
        short.append(piece)
        held += len(piece.ids)
        if held >= size:
            bundles.append(short)
            short, held = [], 0
    return [*bundles, short] if short else bundles


def _parts(bundles: list[list[Piece]], parts: int) -> list[list[Piece]]:
    split = differencing([_tokens(bundle) for bundle in bundles], parts)
    return [[piece for i in part for piece in bundles[i]] for part in split if part]


def _placed(pool: list[Piece], length: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Nearly full sequences made of a pool, none if too few come out, and the pieces that are in none."""
    held, longest = _tokens(pool), length
    while True:
        bundles = _bundles(pool, length * BUNDLE)
        parts = _parts(bundles, math.ceil(held / (length * FILL)))
        fits = [LEAST_FULL * length <= _tokens(part) <= length for part in parts]
        full = [part for part, fit in zip(parts, fits, strict=True) if fit]
        if sum(map(_tokens, full)) >= LEAST_PLACED * held:
            return full, [piece for part, fit in zip(parts, fits, strict=True) if not fit for piece in part]
        if longest <= max(1, length * SHORTEST_HALVED):
            return [], pool
        longest //= 2
        pool = _chop(pool, longest)


def _split(pool: list[Piece], length: int) -> list[list[Piece]]:
    """A whole pool in as many even sequences as it takes."""
    bundles = _bundles(pool, length * BUNDLE)
    count = math.ceil(_tokens(pool) / length)
    parts = _parts(bundles, count)
    while any(_tokens(part) > length for part in parts):
        count += 1
        parts = _parts(bundles, count)
    return parts


def sequences(pieces: Iterator[Piece], length: int = LENGTH) -> Iterator[list[Piece]]:
    """Group pieces, cut where needed, into sequences of at most ``length`` tokens."""
    pool, held = [], 0
    for piece in pieces:
        while len(piece.ids) >= length:
            full, piece = piece.cut(length)
            yield [full]
        if len(piece.ids):
            pool.append(piece)
            held += len(piece.ids)
        if held >= POOL * length:
            placed, pool = _placed(pool, length)
            if not placed:
                placed, pool = _split(pool, length), []
            yield from placed
            held = _tokens(pool)
    placed = [pool]
    while placed and held >= LAST * length:
        placed, pool = _placed(pool, length)
        yield from placed
        held = _tokens(pool)
    while held:
        power = min(1 << (held.bit_length() - 1), length)
        taken, pool = _take(pool, power)
        held -= power
        yield taken


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which part of which document it is, its ids (little-endian unsigned
    32-bit), and its place in which sequence.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a vocabulary file, read
    here and sent to the tasks.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        columns: list[list] = [[] for _ in range(7)]
        tokens = 0

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), document_tokens(batch["text"], definition, end_id), strict=True):
                    yield Piece(doc_id, 0, ids, len(ids))

        def batch() -> pa.RecordBatch:
            kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for sequence in sequences(pieces(), length):
            offset = 0
            for piece in sequence:
                size = len(piece.ids)
                row = (piece.doc_id, piece.start, size, piece.ids.astype("<u4").tobytes(), piece.doc_tokens, sequence_id, offset)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
                offset += size
            tokens += offset
            sequence_id += 1
            if tokens >= 1 << 20:
                yield batch()
                columns, tokens = [[] for _ in range(7)], 0
        yield batch()

    return docs.select("doc_id", "text").mapInArrow(tidy(packed, own=unit_tokenizer), SCHEMA)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents, and give a checksum of each piece in place of its ids."""
    return digest(spark.read.parquet(f"{tables}/documents.parquet"))


def digest(docs: DataFrame) -> DataFrame:
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
