"""Monthly delivery kept current while impressions stream in.

Spark keeps two states between batches, each spread over its keys: the impression ids seen, so that re-sent rows never
count twice, and the users reached per segment and month. A batch reads and writes only the keys that it brings, and adds
one small table of increments to the result. Rows may arrive in any order and however late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, SEGMENT, Study
from incrementum.functions import exact_amount, in_window, month_start
from incrementum.sources.schemas import IMPRESSIONS

KEY = [*SEGMENT, "month"]
MEASURES = ["reached_users", "total_spend_eur", "total_impressions"]
INCREMENTS = "channel string, audience_type string, country string, month date, reached_users long, total_spend_eur decimal(38,18), total_impressions long"


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row once per Arrow batch, so that a heavy user's impressions collapse before they are shuffled."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def stream_monthly_delivery(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, study: Study = DEFAULT, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the stream over everything that has landed, then stop; returns the monthly delivery so far.

    After all rows have arrived it equals `plans.attribution.monthly_delivery` over the whole table. Rows without an id or
    outside the study's window are left out. Call again after more files land or after a crash: state and progress resume
    from the checkpoint, and a replayed batch overwrites its own increments.
    """
    source = (
        spark.readStream.schema(IMPRESSIONS).option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_path)
    )
    usable = F.col("impression_id").isNotNull() & in_window("impression_ts", study.window_start, study.window_end)
    shown = source.where(usable).withColumn("month", month_start("impression_ts"))
    delivered = shown.select("impression_id", *KEY, "spend_eur").dropDuplicates(["impression_id"])
    users = shown.where(F.col("user_id").isNotNull()).select(*KEY, "user_id")
    reached = users.mapInArrow(_distinct_rows, users.schema).dropDuplicates([*KEY, "user_id"])
    increments = delivered.select(*KEY, F.lit(0).cast("long").alias("reached_users"), exact_amount("spend_eur").alias("total_spend_eur"), F.lit(1).cast("long").alias("total_impressions")).unionByName(
        reached.select(*KEY, F.lit(1).cast("long").alias("reached_users"), F.lit(None).cast("decimal(28,18)").alias("total_spend_eur"), F.lit(0).cast("long").alias("total_impressions")))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _totals(batch).coalesce(1).write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    query = increments.writeStream.foreachBatch(keep).outputMode("append").option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return delivery_table(spark, result_path)


def _totals(increments: DataFrame) -> DataFrame:
    return increments.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in MEASURES])


def delivery_table(spark: SparkSession, result_path: str) -> DataFrame:
    """Reach, spend and impressions per segment and month: the sum of the increments that the stream has written."""
    return _totals(spark.read.schema(INCREMENTS).parquet(result_path)).withColumn("total_spend_eur", F.col("total_spend_eur").cast("double"))
