"""Keeping the CRM feature table current: merge snapshots by user, newest update wins.

Without a transactional table format the merge is written as a replace of the
affected hash buckets of user_id: the current bucket rows and the incoming
rows are combined, the newest row per user kept (an aggregate, so no user's
rows are sorted in one place), the result checkpointed to cut its lineage to
the files it will replace, and the touched buckets overwritten with dynamic
partition overwrite. Buckets without incoming rows are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.session import ensure_checkpoint_dir
from incrementum.sources.schemas import USER_FEATURES

BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def merge_user_features(
    spark: SparkSession, incoming: DataFrame, target_path: str, quarantine_path: str | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Merge a CRM snapshot into the table at `target_path` (created when absent) and return the table.

    A new user is inserted; an existing user is replaced only when the
    incoming updated_ts is later, so merging the same rows twice changes
    nothing. Rows without a user_id are rejected. Values are kept as stored.
    """
    cols = [f.name for f in USER_FEATURES.fields]
    rows = incoming.select(*cols)
    if quarantine_path is not None:
        rows.where(F.col("user_id").isNull()).write.mode("append").parquet(quarantine_path)
    rows = rows.where(F.col("user_id").isNotNull()).withColumn("user_bucket", _bucket(buckets))
    exists = _exists(spark, target_path)
    # Priority: a later update wins; on equal times the row already stored stays.
    if exists:
        current = spark.read.schema(USER_FEATURES).parquet(target_path).select(*cols, "user_bucket")
        touched = rows.select("user_bucket").distinct()
        current = current.join(touched, "user_bucket", "left_semi").withColumn("_prio", F.lit(1))
        both = current.unionByName(rows.withColumn("_prio", F.lit(0)))
    else:
        both = rows.withColumn("_prio", F.lit(0))
    others = [c for c in cols if c not in ("user_id", "updated_ts")]
    best = both.groupBy("user_bucket", "user_id").agg(
        F.max(F.struct("updated_ts", "_prio", *others)).alias("_b")
    )
    merged = best.select("user_id", *[F.col(f"_b.{c}").alias(c) for c in others], F.col("_b.updated_ts").alias("updated_ts"), "user_bucket")
    ensure_checkpoint_dir(spark)
    merged = merged.select(*cols, "user_bucket").checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("user_bucket").parquet(target_path)
    return spark.read.schema(USER_FEATURES).parquet(target_path).select(*cols)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs; the tests run it on DuckDB and
# compare rows with the merge above.

UPSERT_USER_FEATURES_SQL = """SELECT user_id, country, age_group, device_type, email_subscriber, n_prior_purchases,
       n_organic_sessions_30d, days_since_last_visit, loyalty_tier, category_affinity, updated_ts
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY updated_ts DESC) AS rn
      FROM user_features WHERE user_id IS NOT NULL)
WHERE rn = 1"""
