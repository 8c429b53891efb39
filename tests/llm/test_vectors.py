"""Found pairs against comparing all vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import vectors


def brute_force(rows: list) -> set[tuple[int, int]]:
    pairs = set()
    usable = [r for r in rows if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    for label in {r.label for r in usable}:
        own = sorted((r for r in usable if r.label == label), key=lambda r: r.vec_id)
        matrix = np.array([r.embedding for r in own], float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        for i, j in np.argwhere(np.triu(matrix @ matrix.T >= 0.98, 1)):
            pairs.add((own[i].vec_id, own[j].vec_id))
    return pairs


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_and_exactness(spark, data_dir, size):
    table = spark.read.parquet(f"{data_dir}/{size}/embeddings.parquet")
    wanted = brute_force(table.collect())
    found = {(r.a, r.b) for r in vectors.close_pairs(spark, table).collect()}
    assert found <= wanted
    assert len(found) >= 0.95 * len(wanted)


def test_links_and_components_follow_from_the_pairs(spark, data_dir):
    """The given table, and one vector of it that 3,000 more rows repeat."""
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "label", "embedding")
    common = table.where("embedding is not null and label is not null").orderBy("vec_id").limit(1)
    copies = common.select(F.explode(F.sequence(F.lit(10**9).cast("long"), F.lit(10**9 + 2999).cast("long"))).alias("vec_id"), "label", "embedding")
    pairs = [(r.a, r.b) for r in vectors.close_pairs(spark, table).collect()]
    first = common.first().vec_id
    pairs += [(a if b == first else b, copy) for a, b in pairs if first in (a, b) for copy in range(10**9, 10**9 + 3000)]
    links, smallest = Counter(x for pair in pairs for x in pair), {}
    for x in [first, *range(10**9, 10**9 + 3000)]:
        links[x] += 3000
    pairs += [(first, copy) for copy in range(10**9, 10**9 + 3000)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(smallest.get(a, a), smallest.get(b, b))
            changed |= smallest.get(a, a) != least or smallest.get(b, b) != least
            smallest[a] = smallest[b] = least
    for r in vectors.linked_vectors(spark, table.union(copies)).collect():
        component = smallest.get(r.vec_id, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (links[r.vec_id], component, component == r.vec_id)


def test_vectors_of_every_length_link(spark):
    """Random vectors of four lengths, common and rare, each followed by a scaled copy."""
    rng, rows = np.random.default_rng(1), []
    for size, n in ((32, 400), (20, 50), (100, 20), (5, 1)):
        for x in rng.normal(size=(n, size)):
            rows += [(len(rows), x.tolist(), 1), (len(rows) + 1, (2 * x).tolist(), 1)]
    found = vectors.close_pairs(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.a, r.b) for r in found} == {(i, i + 1) for i in range(0, len(rows), 2)}


def test_odd_rows(spark):
    """Made up: unusable vectors, other lengths, a missing label and id, scaled copies."""
    v = [1.0, 2.0, 3.0, 4.0]
    rows = [(1, v, 1), (2, [2 * x for x in v], 1), (3, v, 2), (4, None, 1), (5, [0.0] * 4, 1), (6, [1.0, None, 3.0, 4.0], 1), (7, [float("nan")] * 4, 1),
            (8, [float("inf"), 1.0, 1.0, 1.0], 1), (9, v, None), (None, v, 1), (10, v[:3], 1), (11, [], 1), (12, v, 1), (13, [-x for x in v], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vectors.linked_vectors(spark, table).collect()
    assert Counter(r.vec_id for r in found) == Counter(r[0] for r in rows)
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == ((2, 1, r.vec_id == 1) if r.vec_id in (1, 2, 12) else (0, r.vec_id, True))
    assert vectors.linked_vectors(spark, table.where("false")).count() == 0
