"""Packed sequences read back against ids from the tokenizer itself."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetrail.llm import packing
from pricetrail.llm.tokens import document_tokens

#: Made up for the test: scripts, marks, digits, shortened words and signs that normalising changes.
ODD = [
    None, "", "  \t\n", "It's 2024's don't WE'LL ''s l'été", "a,b.c!!! 12a34 x-y_z #$%&*", "ÉTÉ été İstanbul ǅ ß ſ K",
    "…. «quoted» “x”.’s ½ ² ٣٤ 漢字かな", "tab nbsp em　wide\u0085next", "😀👩‍👩‍👧 a‍b", "x" * 9000, "n.́ a'́ 1́ b́.",
    "a<|endoftext|>b <|startoftext|>", "e'’s '' ' 'S'T", "\x00\x01 a\x1cb \x1f", "Σας ΟΔΟΣ ΟΔΟΣ.",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizer(spark, sf001, path):
    import pyarrow as pa

    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found = list(document_tokens(pa.array(texts * 2), open(path, encoding="utf-8").read()))
    for text, ids in zip(texts * 2, found, strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_every_token_once_and_little_padding(spark, sf001, path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tokenizer = Tokenizer.from_file(path)
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    found, loads, held = defaultdict(dict), defaultdict(int), defaultdict(list)
    for r in packing.pack(docs, path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id][r.start] = ids
        held[r.sequence_id].append((r.offset, r.length))
        loads[r.sequence_id] += r.length
    for doc_id, ids in expected.items():
        assert sum((found[doc_id][k] for k in sorted(found[doc_id])), []) == ids
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    assert max(loads.values()) <= packing.LENGTH
    padding = sum(packing.LENGTH - n for n in loads.values() if n & (n - 1))
    assert padding < 0.015 * sum(loads.values())


def test_differencing_is_even():
    sizes = np.random.default_rng(1).integers(20, 1500, 400).tolist()
    split = packing.differencing(sizes, 60)
    assert sorted(i for part in split for i in part) == list(range(400))
    sums = [sum(sizes[i] for i in part) for part in split]
    assert max(sums) - min(sums) < 0.03 * np.mean(sums)
    assert packing.differencing([], 3) == []


@pytest.mark.parametrize(("sizes", "cut", "padding"), [
    (np.random.default_rng(2).lognormal(6.3, 1, 6000).astype(int) + 1, 0.1, 0.01),
    (np.full(1000, 3000), 1, 0.05),
    (np.full(50_000, 1), 0, 0.02),
])
def test_few_documents_are_cut(sizes, cut, padding):
    """Made up: ordinary lengths, texts of which no two share a sequence, and empty ones."""
    ids = np.arange(sizes.max())
    places, lost = defaultdict(list), 0
    for sequence in packing.sequences(packing.Piece(i, 0, ids[:n], n) for i, n in enumerate(sizes)):
        held = sum(len(piece.ids) for piece in sequence)
        assert held <= packing.LENGTH
        lost += packing.LENGTH - held if held & (held - 1) else 0
        for piece in sequence:
            places[piece.doc_id].append(piece)
    for doc_id, n in enumerate(sizes):
        own = sorted(places[doc_id], key=lambda piece: piece.start)
        assert [piece.start for piece in own] == [int(piece.ids[0]) for piece in own]
        assert sum(len(piece.ids) for piece in own) == n
    fitting = np.flatnonzero(sizes <= packing.LENGTH)
    assert sum(len(places[i]) > 1 for i in fitting) <= cut * len(fitting)
    assert lost <= padding * sizes.sum()


def test_odd_rows(spark, path):
    """Made up: missing and repeated ids, an empty table, a further column with a taken name."""
    docs = spark.createDataFrame([(None, "a", 1), (1, "b c", 2), (1, "b c", 2), (2, None, 3)], "doc_id long, text string, offset int")
    rows = packing.pack(docs, path).collect()
    assert sum(r.length for r in rows) == 9
    assert packing.pack(docs.where('false'), path).count() == 0
