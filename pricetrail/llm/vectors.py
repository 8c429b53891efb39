"""Near-equal embedding vectors by iterative quantisation and multi-index Hamming tables.

A rotation for each length of vectors, learned from a bounded sample, turns directions into
balanced binary codes; lengths that are rare in the sample get random directions. Codes are cut into 16-bit parts with a table for each; two vectors meet if some part differs in at
most one bit, and those that still look close by their whole codes are compared by the cosine
of the original vectors, in double precision. Vectors meet only under equal labels and lengths.

The tables find more than nine in ten of the pairs that comparing all would find (see the
tests), and every pair that they find is exact. Vectors that are missing, zero, or hold missing
or infinite values link with nothing, as do rows without a label or id. Rows of one id are one vector.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.graph import components, staged
from pricetrail.session import new_work_dir

PART_BITS = 16
MAX_BITS = 64
#: Of 64 bits, vectors at the least cosine differ in about 4; unrelated ones in 32.
MAX_APART = 0.35
#: With fewer sampled vectors of a length, their mean may lie so close to a group that its codes are chance.
LEAST_LEARNED = 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def fit_rotation(vectors: np.ndarray, rounds: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The mean direction, and the projection whose signs are the code."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    bits = min(MAX_BITS, vectors.shape[1])
    main = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    projected = centred @ main
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, main @ rotation


@functools.lru_cache(maxsize=64)
def random_rotation(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions that depend on the length alone, so that every task makes the same ones."""
    return np.zeros(size), np.linalg.qr(np.random.default_rng(size).normal(size=(size, min(MAX_BITS, size))))[0]


def _usable(vectors: DataFrame) -> DataFrame:
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(fine)


def with_codes(vectors: DataFrame, max_sample: int = 10_000) -> DataFrame:
    """Add ``length`` and ``parts``, the code in parts of 16 bits."""
    sample = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).toPandas()["embedding"]
    sizes = sample.map(len)
    # A vector that many rows repeat must not turn the codes towards itself.
    distinct = {int(size): np.unique(np.stack(sample[sizes == size].to_list()).astype(float), axis=0) for size in sizes.unique()}
    learned = {size: fit_rotation(rows) for size, rows in distinct.items() if len(rows) >= LEAST_LEARNED}

    @F.arrow_udf("array<int>")
    def parts(column: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        found: list = [None] * len(column)
        for size in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == size)
            mean, projection = learned.get(size) or random_rotation(size)
            bits = projection.shape[1]
            matrix = _matrix(column.take(pa.array(at)))
            signs = ((matrix / np.linalg.norm(matrix, axis=1, keepdims=True) - mean) @ projection >= 0).astype(np.int32)
            cut = [signs[:, k : k + PART_BITS] @ (1 << np.arange(min(PART_BITS, bits - k), dtype=np.int32)) for k in range(0, bits, PART_BITS)]
            for row, code in zip(at, np.column_stack(cut).tolist(), strict=True):
                found[row] = code
        return pa.array(found, pa.list_(pa.int32()))

    return vectors.withColumn("length", F.size("embedding")).withColumn("parts", parts.asNondeterministic()("embedding"))


def _apart(part: Column | int) -> Column:
    return F.bit_count(F.get("a_parts", F.lit(part)).bitwiseXOR(F.get("b_parts", F.lit(part))))


def _coded(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    coded = with_codes(_usable(vectors.select("vec_id", "label", "embedding")).dropDuplicates(["vec_id"]))
    return staged(spark, coded, f"{new_work_dir(spark, 'codes')}/coded")


def close_pairs(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``a`` < ``b`` of all found pairs of ``vec_id`` with equal ``label`` and a cosine of at least ``least``."""
    return _pairs(spark, _coded(spark, vectors), least)


def _pairs(spark: SparkSession, coded: DataFrame, least: float) -> DataFrame:
    folder = new_work_dir(spark, "vectors")
    tables = MAX_BITS // PART_BITS
    flips = F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(PART_BITS)))
    entries = coded.select("vec_id", "label", "length", "parts", F.posexplode("parts").alias("table", "part"))
    probes = entries.select(F.col("vec_id").alias("a"), "label", "length", "table", F.col("parts").alias("a_parts"), F.explode(flips).alias("flip"), "part")
    probes = probes.withColumn("part", F.col("part").bitwiseXOR(F.col("flip"))).drop("flip")
    entries = entries.select(F.col("vec_id").alias("b"), "label", "length", "table", F.col("parts").alias("b_parts"), "part")
    # A pair that meets in several tables is taken from the first.
    first = F.coalesce(*(F.when(_apart(table) <= 1, table) for table in range(tables)))
    # Short vectors have fewer parts.
    apart = sum((F.coalesce(_apart(table), F.lit(0)) for table in range(tables)), F.lit(0))
    near = apart <= F.floor(MAX_APART * F.least("length", F.lit(MAX_BITS)))
    met = probes.join(entries, ["label", "length", "table", "part"]).where((F.col("a") < F.col("b")) & near & (first == F.col("table"))).select("a", "b")
    met = staged(spark, met, f"{folder}/met")

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (side.flatten().to_numpy(zero_copy_only=False).astype(float) for side in (left, right))
        lengths = pc.list_value_length(left).to_numpy(zero_copy_only=False).astype(np.int64)
        xy, xx, yy = (np.add.reduceat(product, np.cumsum(lengths) - lengths) for product in (x * y, x * x, y * y))
        return pa.array(xy >= least * np.sqrt(xx * yy))

    pairs = met.join(coded.select(F.col("vec_id").alias("a"), F.col("embedding").alias("left")), "a")
    pairs = pairs.join(coded.select(F.col("vec_id").alias("b"), F.col("embedding").alias("right")), "b")
    return staged(spark, pairs.select("a", "b", close.asNondeterministic()("left", "right").alias("close")).where("close").select("a", "b"), f"{folder}/pairs")


def linked_vectors(spark: SparkSession, vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links and component of every vector; ``kept`` is true for the smallest id of each component.

    Equal vectors form a class, told by 128 bits of hashes. Only the smallest id of each class is
    compared with others, so a vector that many rows repeat costs no more than one that none does.
    """
    folder, same = new_work_dir(spark, "links"), ["label", "hash", "other_hash"]
    coded = _coded(spark, vectors)
    keyed = coded.select("vec_id", "label", F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("other_hash"))
    classes = staged(spark, keyed.groupBy(same).agg(F.min("vec_id").alias("first"), F.count("*").alias("n")), f"{folder}/classes")
    pairs = _pairs(spark, coded.join(classes.select(F.col("first").alias("vec_id")), "vec_id", "left_semi"), least)
    ways = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("first"), F.col("b").alias("to")), F.struct(F.col("b").alias("first"), F.col("a").alias("to")))).alias("way"))
    sizes = classes.select(F.col("first").alias("to"), F.col("n").alias("others"))
    linked = ways.select("way.*").join(sizes, "to").groupBy("first").agg(F.sum("others").alias("others"))
    found = classes.join(linked, "first", "left").join(components(spark, pairs), F.col("first") == F.col("node"), "left")
    found = found.select(*same, (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component"))
    found = keyed.join(found.where("n > 0"), same).select(F.col("vec_id").alias("linked"), "n", "component")
    found = staged(spark, found, f"{folder}/links")
    component = F.coalesce("component", "vec_id")
    return vectors.join(found, F.col("vec_id") == F.col("linked"), "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-equal embeddings of the whole table."""
    return linked_vectors(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
