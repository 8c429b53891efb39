"""Connected components of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.storage import filesystem
from pricetrail.session import new_work_dir


def staged(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that lost executors cost no more than one step."""
    rows.write.parquet(path)
    return spark.read.parquet(path)


def discard(*paths: str) -> None:
    """Remove tables that ``staged`` wrote in this run, once what was made of them is written too."""
    for path in paths:
        files, name = filesystem(path)
        files.delete_dir(name)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and the smallest id, ``component``, that links ``a``-``b`` lead to; smallest ids have no row.

    Each round points every node at its smallest neighbour, and then at that one's own, until
    nothing changes. The number of rounds grows with the logarithm of the longest chain.
    """
    folder = new_work_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to").distinct()
    edges = staged(spark, edges, f"{folder}/0-edges")
    before, turn = None, 0
    while True:
        turn += 1
        parents = staged(spark, edges.groupBy("node").agg(F.min("to").alias("parent")), f"{folder}/{turn}-parents")
        lifted = edges.join(parents, "node").select(
            F.explode(F.array(F.struct("node", F.col("parent").alias("to")), F.struct(F.col("to").alias("node"), F.col("parent").alias("to")))).alias("e")
        ).select("e.*").where("node > to")
        above = parents.select(F.col("node").alias("to"), F.col("parent").alias("further"))
        jumped = lifted.join(above, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
        # What a node pointed at must stay linked to where that one points.
        edges = jumped.union(parents.select("node", F.col("parent").alias("to"))).distinct()
        edges = staged(spark, edges, f"{folder}/{turn}-edges")
        discard(f"{folder}/{turn - 1}-edges", f"{folder}/{turn}-parents")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 31))).first()
        if now == before:
            break
        before = now
    found = staged(spark, edges.groupBy("node").agg(F.min("to").alias("component")), f"{folder}/components")
    discard(f"{folder}/{turn}-edges")
    return found
