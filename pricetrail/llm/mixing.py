"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in shuffled order and cut into blocks of
equal length. Multiples of the golden ratio, taken modulo 1, fall evenly into the sources'
cumulative weights, which gives every slot of the mix a source. A slot's rank among its
source's slots then picks the block, so a source that weighs more than it holds is gone
through again, and any stretch of the mix has close to the target proportions.

Everything here is DataFrame expressions. Running positions within a source are summed in
two steps, over buckets and then inside them, so a source that holds most rows is spread too.

A missing text has no words and is never drawn; a missing source is a source by itself, last
in order. Rows with equal ids are told apart. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricetrail.llm.choices import repeat_rows
from pricetrail.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times what it holds.
MAX_REPEATS = 3
BLOCK_WORDS = 4096
#: Small sources are cut finer, so that their share comes out close too.
MIN_BLOCKS = 64
GOLDEN = 0.6180339887498949
_BUCKET_ROWS = 4096
_CELLS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: what it holds, and the words that the mix shall take from it.

    The sources share the sum of all sizes by weight. No target passes ``MAX_REPEATS`` times
    the source's size; what that leaves over goes to the other sources by weight. Sources
    reach their bound in order of bound over weight, so one pass in that order finds them all.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source_id")
    cycle = F.array(*map(F.lit, weights))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("source_id", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.get(cycle, F.col("source_id") % len(weights)).cast("double"))
        .withColumn("bound", MAX_REPEATS * F.col("source_size").cast("double"))
        .withColumn("ratio", F.col("bound") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("bound_before", F.sum("bound").over(by_ratio) - F.col("bound"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight"))
        .withColumn("bounded", F.col("ratio") * F.col("weight_left") <= F.col("total") - F.col("bound_before"))
    )
    left = F.sum(F.when(F.col("bounded"), F.col("bound")).otherwise(0.0)).over(everything)
    share = F.col("weight") / F.sum(F.when(~F.col("bounded"), F.col("weight"))).over(everything)
    return sources.withColumn(
        "target", F.when(F.col("bounded"), F.col("bound")).otherwise((F.col("total") - left) * share)
    ).select("source", "source_id", "source_size", "source_docs", "target")


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Blocks of each source, slots that it gets, and its stretch of the unit interval."""
    in_order, everything = Window.orderBy("source_id"), Window.partitionBy()
    size = F.col("source_size")
    blocks = F.greatest(F.least(size, F.lit(MIN_BLOCKS)), F.ceil(size / block_words))
    return (
        targets.withColumn("blocks", blocks.cast("long"))
        .withColumn("slots", F.when(size > 0, F.round(F.col("target") / size * F.col("blocks"))).otherwise(0).cast("long"))
        .withColumn("all_slots", F.sum("slots").over(everything))
        .withColumn("upper", F.sum("slots").over(in_order) / F.greatest(F.col("all_slots"), F.lit(1)))
        .withColumn("lower", F.lag("upper", 1, 0.0).over(in_order))
    )


def _schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """``source_id``, ``block`` and ``slot`` of every draw, by low-discrepancy points."""
    held = sources.where("slots > 0")
    wanted = held.agg(F.coalesce(F.max("all_slots"), F.lit(0))).first()[0]
    points = (
        spark.range(wanted + wanted // 32 + 64 if wanted else 0).withColumnRenamed("id", "slot")
        .withColumn("point", (F.col("slot") * GOLDEN) % 1.0)
        .withColumn("cell", F.floor(F.col("point") * _CELLS))
    )
    cells = held.select(
        "source_id", "blocks", "slots", "lower", "upper",
        F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), F.floor(F.col("upper") * _CELLS))).alias("cell"),
    )
    drawn = (
        points.join(cells, "cell").where("point >= lower and point < upper")
        .withColumn("stretch", F.floor(F.col("slot") / _BUCKET_ROWS))
    )
    before = Window.partitionBy("source_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        drawn.groupBy("source_id", "stretch").agg(F.count("*").alias("n"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    )
    inside = Window.partitionBy("source_id", "stretch").orderBy("slot")
    return (
        drawn.withColumn("rank", F.row_number().over(inside) - 1).join(counts, ["source_id", "stretch"])
        .withColumn("rank", F.col("rank") + F.col("earlier")).where("rank < slots")
        .select("source_id", (F.col("rank") % F.col("blocks")).alias("block"), "slot")
    )


def _laid_out(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Give every row its first word's position in its source's shuffled order."""
    placed = (
        sized.join(sources.withColumnRenamed("source", "source_name"), F.col("source").eqNullSafe(F.col("source_name")))
        .drop("source_name")
        .withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.pmod("shuffled", F.ceil(F.col("source_docs") / _BUCKET_ROWS)))
    )
    before = Window.partitionBy("source_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy("source_id", "bucket").agg(F.sum("size").alias("held"))
        .select("source_id", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("bucket_start"))
    )
    inside = Window.partitionBy("source_id", "bucket").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("place", F.row_number().over(inside.orderBy("shuffled", "doc_id", "size")))
        .withColumn("before", F.sum("size").over(inside) - F.col("size"))
        .join(buckets, ["source_id", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.col("before"))
    )


def mixture(spark: SparkSession, sized: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """Draw the mix from rows of ``doc_id``, ``source`` and ``size`` (their number of words).

    Returns one row per draw of a piece: ``slot`` orders the mix, ``begin`` and ``words`` say
    which part of the document stands there. A document that is never drawn has one row with a
    missing slot and no words. ``place`` tells rows with equal ids apart, ``target`` is the source's.
    """
    folder = new_work_dir(spark, "mixture")
    _with_blocks(source_targets(sized), block_words).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    _schedule(spark, sources).write.parquet(f"{folder}/schedule")
    schedule = spark.read.parquet(f"{folder}/schedule")

    # The first `longer` blocks of a source hold one word more than the others.
    short, longer = F.floor(F.col("source_size") / F.col("blocks")), F.col("source_size") % F.col("blocks")
    edge = longer * (short + 1)

    def block_of(word: Column) -> Column:
        return F.when(word < edge, F.floor(word / (short + 1))).otherwise(longer + F.floor((word - edge) / short))

    def first_word(block: Column) -> Column:
        return block * short + F.least(block, longer)

    start, end = F.col("start"), F.col("start") + F.col("size")
    held = F.when(F.col("size") > 0, F.sequence(block_of(start), block_of(end - 1)))
    begin = F.greatest(start, first_word(F.col("block")))
    pieces = (
        _laid_out(sized, sources, seed).select("*", F.explode_outer(held).alias("block"))
        .withColumn("begin", begin - start)
        .withColumn("words", F.least(end, first_word(F.col("block") + 1)) - begin)
    )
    drawn = pieces.join(schedule, ["source_id", "block"], "left")
    words = F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).alias("words")
    return drawn.select("slot", "doc_id", "source", "size", "source_size", "target", "bucket", "place", "begin", words)


def with_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Count every text's words once and keep the narrow rows in the shared folder."""
    path = f"{new_work_dir(spark, 'sizes')}/documents"
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return spark.read.parquet(path)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return (
        mixture(spark, with_sizes(spark, docs))
        .groupBy("doc_id", "source", "size", "source_size", "target", "bucket", "place")
        .agg(F.sum("words").alias("taken")).drop("bucket", "place")
    )


def repeat_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep whole documents: each stands as often as the mix draws its first word, perhaps never."""
    draws = (
        mixture(spark, with_sizes(spark, docs)).groupBy("doc_id", "source", "size", "place")
        .agg(F.count_if((F.col("begin") == 0) & F.col("slot").isNotNull()).alias("times"))
        .groupBy("doc_id").agg(F.max("times").alias("times"))
    )
    path = f"{new_work_dir(spark, 'draws')}/draws"
    draws.write.parquet(path)
    return repeat_rows(docs, spark.read.parquet(path))
