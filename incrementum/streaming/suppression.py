"""The list of users who reached the monthly retargeting cap, kept current while impressions stream in.

Spark keeps two states between batches, each spread over its keys: the impression ids seen, so that re-sent rows never
count twice, and per user and month the number of impressions with the earliest ones up to the cap. A batch reads and
writes only the users it brings. Rows may arrive in any order and however late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incrementum.functions import is_retargeting, month_start
from incrementum.sources.schemas import IMPRESSIONS

CHANGES = "user_id long, month date, cap_reached_us long, retargeting_impressions long"


def _counted(cap: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, earliest = state.get if state.exists else (0, [])
        times = np.array(earliest, dtype=np.int64)
        for batch in batches:
            seen += len(batch)
            times = np.sort(np.concatenate((times, batch["event_us"].to_numpy(np.int64))))[:cap]
        state.update((int(seen), times.tolist()))
        if seen >= cap:
            yield pd.DataFrame({"user_id": [key[0]], "month": [key[1]], "cap_reached_us": [times[-1]], "retargeting_impressions": [seen]})

    return run


def stream_cap_suppression(
    spark: SparkSession, landing_path: str, result_path: str, checkpoint_path: str, cap: int = 9, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the stream over everything that has landed, then stop; returns the suppression list.

    One row per user and UTC month with at least `cap` distinct retargeting impressions, all segments together:
    user_id, month, cap_reached_ts (when the cap was reached) and retargeting_impressions. Rows without a user, id or
    event time are left out. Call again after more files land or after a crash: state and progress resume from the
    checkpoint. Each batch writes its changed rows to its own folder, which a replay overwrites.
    """
    if cap < 1:
        raise ValueError("the cap must be at least 1")
    source = (
        spark.readStream.schema(IMPRESSIONS).option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", "true").parquet(landing_path)
    )
    usable = F.col("user_id").isNotNull() & F.col("impression_id").isNotNull() & F.col("impression_ts").isNotNull()
    shown = source.where(usable & is_retargeting("audience_type")).select(
        "impression_id", "user_id", month_start("impression_ts").alias("month"), F.unix_micros("impression_ts").alias("event_us")
    )
    changes = shown.dropDuplicates(["impression_id"]).groupBy("user_id", "month").applyInPandasWithState(
        _counted(cap), CHANGES, "seen long, earliest array<long>", "append", GroupStateTimeout.NoTimeout
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    query = changes.writeStream.foreachBatch(keep).outputMode("append").option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return suppression_list(spark, result_path)


def suppression_list(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest row of every user and month among the changes that the stream has written."""
    changes = spark.read.schema(f"{CHANGES}, batch_id long").parquet(result_path)
    latest = changes.groupBy("user_id", "month").agg(F.max(F.struct("batch_id", "cap_reached_us", "retargeting_impressions")).alias("_l"))
    return latest.select("user_id", "month", F.timestamp_micros("_l.cap_reached_us").alias("cap_reached_ts"), "_l.retargeting_impressions")
