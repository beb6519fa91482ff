from pathlib import Path

from pyspark.sql import functions as F

from incrementum.llm.storage import stored


def test_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = files()
    sums = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("n")), "sums")
    assert not files() - before
    assert sums.agg(F.sum("n")).first()[0] == 499500
