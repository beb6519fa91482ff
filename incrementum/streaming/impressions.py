"""Impressions as a stream: arrival-ordered files in, a de-duplicated date-partitioned table out.

Structured Streaming reads the landing folder file by file in arrival order.
Each micro-batch is merged into the target idempotently:

* rows without an id or event time go to the quarantine folder of that batch
  (overwritten on replay);
* the remaining rows are kept once per id, and ids already in the target are
  removed with an anti join that reads only the event dates present in the
  batch (partition pruning), so repeats arriving in any later batch, and late
  rows for old dates, are handled alike;
* new rows are appended under their event date.

Progress is saved in the checkpoint folder. If a batch is replayed after a
failure, rows it already appended are found by the anti join and not written
again, so a stop and restart at any point gives the same final table. The
deduplication state lives in the target table itself, so it grows with the
data on the file system rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.functions import utc_date
from incrementum.sources.schemas import IMPRESSIONS

MAX_DATES_PER_BATCH = 100_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_impressions_batch(batch: DataFrame, batch_id: int, target_path: str, quarantine_path: str) -> list:
    """Merge one micro-batch into the target; returns the event dates it touched."""
    spark = batch.sparkSession
    ok = F.col("impression_id").isNotNull() & F.col("impression_ts").isNotNull()
    # Rejected rows are numbered, so that dropping repeats keeps them all.
    numbered = batch.withColumn("_rejected", F.when(~ok, F.monotonically_increasing_id()))
    distinct = numbered.dropDuplicates(["impression_id", "_rejected"]).drop("_rejected").withColumn("event_date", utc_date("impression_ts"))
    # Used three times (quarantine, dates, then the write); a lost cached block is recomputed from the batch's files.
    cached = distinct.cache()
    try:
        cached.where(~ok).drop("event_date").write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        rows = cached.where(ok)
        dates = [r["event_date"] for r in rows.select("event_date").distinct().limit(MAX_DATES_PER_BATCH + 1).collect()]
        if len(dates) > MAX_DATES_PER_BATCH:
            raise ValueError(f"a batch spans more than {MAX_DATES_PER_BATCH} event dates; lower maxFilesPerTrigger")
        if not dates:
            return []
        if _exists(spark, target_path):
            seen = spark.read.parquet(target_path).where(F.col("event_date").isin(dates)).select("event_date", "impression_id")
            rows = rows.join(seen, ["event_date", "impression_id"], "left_anti")
        cols = [f.name for f in IMPRESSIONS.fields]
        rows.select(*cols, "event_date").write.mode("append").partitionBy("event_date").parquet(target_path)
        return dates
    finally:
        cached.unpersist()


def stream_impressions(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    on_batch: Callable[[list, int], None] | None = None,
) -> DataFrame:
    """Run the stream over everything that has landed, then stop; returns the target table.

    Call again after more files land (or after a crash): progress resumes from
    the checkpoint. `on_batch(dates, batch_id)` runs after each merge, for
    downstream refreshes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = merge_impressions_batch(batch, batch_id, target_path, quarantine_path)
        if on_batch is not None and dates:
            on_batch(dates, batch_id)

    source = (
        spark.readStream.schema(IMPRESSIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_path)
    )
    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(target_path)
