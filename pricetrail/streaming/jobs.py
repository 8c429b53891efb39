"""Structured Streaming versions of the ingest and history jobs.

Every job reads its table as a file stream under the declared schema,
keeps its progress in a checkpoint folder (so a restart resumes where it
stopped, with neither loss nor repeats) and writes outputs idempotently per
micro-batch: a replayed batch overwrites exactly what it wrote before.
The registered entry points run a stream to completion over the whole table
(``availableNow``) and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricetrail import schemas
from pricetrail.plans.history import change_events
from pricetrail.plans.profiles import page_cards
from pricetrail.plans.runs import HTML_SOURCES, compute_run, enabled_pages_from
from pricetrail.session import new_work_dir
from pricetrail.sinks import destination as sink


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of ``root`` read as a file stream: ``name.parquet``, one file or a folder of them, and any ``name-<part>.parquet``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


# ---- fetch health ------------------------------------------------------------------------------

def fetch_health_stream(records: DataFrame) -> DataFrame:
    """Hourly health per source over a stream of fetch records, each record counted once.

    Deduplication by ``fetch_id`` keeps no watermark because late records
    must still count; the state holds one key per record.
    """
    failed = F.col("error").isNotNull() | F.col("status").isNull() | (F.col("status") != 200)
    return (
        records.dropDuplicates(["fetch_id"])
        .groupBy("source", F.window("fetched_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failures"),
             F.count_if(F.col("attempt") > 1).alias("retries"))
    )


def run_fetch_health(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> str:
    """Run the health stream to completion; the result table is ``{work}/health`` (complete per batch)."""
    out = f"{work}/health"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (fetch_health_stream(stream_table(spark, root, "page_fetches", files_per_batch))
         .writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def streaming_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fetch health per source, kept live from the fetch log read as a stream."""
    work = new_work_dir(spark, "fetch-health")
    return spark.read.parquet(run_fetch_health(spark, root, work))


# ---- history dedup -------------------------------------------------------------------------------

def run_history_dedup(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> str:
    """Stream the history, emitting each distinct row once into ``{work}/distinct`` (append, exactly once)."""
    out = f"{work}/distinct"
    q = (stream_table(spark, root, "price_history", files_per_batch)
         .dropDuplicates(schemas.OBSERVATION_COLUMNS)
         .writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def streaming_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct history row exactly once, as rows stream in."""
    work = new_work_dir(spark, "history-dedup")
    return spark.read.schema(schemas.PRICE_HISTORY).parquet(run_history_dedup(spark, root, work))


# ---- price change alerts ---------------------------------------------------------------------------

SERIES = ["store", "product", "url", "price_currency"]
BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in SERIES]
                             + [F.col(c).isNull() for c in SERIES]), F.lit(BUCKETS)).cast("int")


def run_price_change_alerts(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> str:
    """Stream the history into series points and keep change events of touched series current.

    A stateful aggregate keeps each point's lowest price (late rows land in
    place); each micro-batch writes its changed points by hash bucket and
    batch id, then recomputes the events of the buckets it touched from the
    points of those buckets alone and overwrites those buckets' events.
    Replays rewrite the same folders, so the result is exactly-once.
    """
    points_path, events_path = f"{work}/points", f"{work}/events"
    points = (
        stream_table(spark, root, "price_history", files_per_batch)
        .where(F.col("price").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*SERIES, "timestamp").agg(F.min("price").alias("price"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("bucket", _bucket()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(points_path))
        log = spark.read.schema(changed.schema).parquet(points_path)
        # At most BUCKETS numbers, so that only their folders are read.
        buckets = [row.bucket for row in log.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        touched = spark.createDataFrame([(bucket,) for bucket in buckets], "bucket int")
        all_points = log.where(F.col("bucket").isin(buckets))
        latest = all_points.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*SERIES, "timestamp").orderBy(F.col("batch_id").desc())))
        current = latest.where("_rn = 1").drop("_rn", "batch_id")
        events = change_events(current).withColumn("bucket", _bucket()).withColumn("_marker", F.lit(False))
        # One marker row per touched bucket, so a bucket whose events all went
        # away is still rewritten (and not left with stale events).
        markers = touched.withColumn("_marker", F.lit(True))
        full = events.unionByName(markers, allowMissingColumns=True)
        (full.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
         .parquet(events_path))

    q = (points.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return events_path


def streaming_price_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Price-change events raised from the history read as a stream (same rows as the batch report)."""
    work = new_work_dir(spark, "price-alerts")
    path = run_price_change_alerts(spark, root, work)
    cols = SERIES + ["changed_at", "old_price", "new_price", "change_pct"]
    try:
        return spark.read.parquet(path).where(~F.col("_marker")).select(*cols)
    except AnalysisException:
        return change_events(spark.createDataFrame([], schemas.PRICE_HISTORY)).select(*cols)


# ---- observation ingest -----------------------------------------------------------------------------

LOG_BUCKETS = 64


def run_bucket() -> F.Column:
    """A stable hash bucket of the run, the folder level of the ingested logs."""
    return F.pmod(F.xxhash64(F.col("run_id")), F.lit(LOG_BUCKETS)).cast("int")


def run_price_ingest(spark: SparkSession, root: str, work: str, files_per_batch: int | None = None) -> str:
    """Stream fetch records into the run pipeline; each batch recomputes the runs it touched.

    The cards of new pages and the pages' metadata go to two logs, partitioned by run bucket and
    batch, so a page is parsed once and its HTML neither kept nor shuffled. The runs they belong to
    are then recomputed from all their logged rows, so a late retry still takes part in its run's
    deduplication, and replaced as a whole at the returned destination. Records delivered again
    are copies, which the computation collapses like any others. Reads of the logs are pruned to
    the buckets of touched runs.
    """
    published = f"{work}/published"

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(run_bucket().alias("_bucket"), F.col("run_id").alias("_run")).distinct()

        def logged(rows: DataFrame, name: str) -> DataFrame:
            rows = rows.withColumn("bucket", run_bucket()).withColumn("batch_id", F.lit(batch_id).cast("long"))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "batch_id").parquet(f"{work}/{name}"))
            log = spark.read.schema(rows.schema).parquet(f"{work}/{name}")
            ours = (F.col("bucket") == F.col("_bucket")) & F.col("run_id").eqNullSafe(F.col("_run"))
            return enabled_pages_from(spark, root, log.join(touched, ours, "left_semi").drop("bucket", "batch_id"))

        pages, cards = logged(batch.drop("html"), "pages"), logged(page_cards(batch, HTML_SOURCES), "cards")
        out = compute_run(spark, root, pages, work=f"{work}/batches/{batch_id}", cards=cards)
        sink.add(published, touched.select(F.col("_run").alias("run_id")), batch_id, history=out.observations, rejects=out.rejects)

    q = (stream_table(spark, root, "page_fetches", files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return published


def streaming_price_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Observations of every enabled source, ingested from the fetch log as a stream."""
    work = new_work_dir(spark, "ingest")
    return sink.current(spark, run_price_ingest(spark, root, work), "history").select(*schemas.RUN_OBSERVATION_COLUMNS)
