import os

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from incrementum import jobs
from incrementum.plans.sql import reference_sql

NAMES = [
    "ingest_impressions",
    "ingest_conversions",
    "ingest_site_sessions",
    "upsert_user_features",
    "export_user_csv",
    "import_user_csv",
    "load_budget_plans",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


def test_ingest_rerun_replaces_table_and_quarantine(spark, tmp_path):
    from datetime import datetime, timezone

    from incrementum.sources import ingest
    from incrementum.sources.schemas import TABLES
    from incrementum.sources.tables import read_current, table_path

    target, schema = str(tmp_path / "warehouse"), TABLES["conversions"]

    def load(name, ids):
        rows = [(i, user, datetime(2025, 8, 1, tzinfo=timezone.utc)) for i, user in ids]
        source = spark.createDataFrame(rows, "conversion_id string, user_id long, conversion_ts timestamp")
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in source.columns}
        source.withColumns(missing).write.parquet(table_path(str(tmp_path / name), "conversions"))
        return {r["conversion_id"] for r in ingest.ingest_conversions(spark, str(tmp_path / name), target).collect()}

    assert load("first", [("a", 1), ("a", 1), ("b", 2), ("no user", None)]) == {"a", "b"}
    assert read_current(spark, target, "conversions_rejected").count() == 1
    assert load("second", [("b", 2), ("c", 3)]) == {"b", "c"}
    assert {r["conversion_id"] for r in read_current(spark, target, "conversions").collect()} == {"b", "c"}
    assert read_current(spark, target, "conversions_rejected").count() == 0


def test_csv_keeps_padding_and_nulls(spark, tmp_path):
    from incrementum.sources import user_csv
    from incrementum.sources.schemas import PSM_DATASET

    # Made-up rows for the test: padded text, a NULL flag and NULL segment columns.
    rows = [
        (1, None, None, "FR", 0, 0, 0.0, "25-34", " Mobile", None, 3, 4, None, "gold ", None, 0),
        (2, "meta", "retargeting_hot", "GB", 1, 7, 1.25, None, "desktop", True, 0, 1, 12, "none", "makeup", 1),
    ]
    df = spark.createDataFrame(rows, PSM_DATASET)
    path = str(tmp_path / "csv")
    user_csv.write_user_csv(df, path)
    back = user_csv.user_csv_to_model_table(user_csv.read_user_csv(spark, path))
    assert sorted(back.collect()) == sorted(df.collect())


def test_replace_table_keeps_old_versions_and_reads_the_newest(spark, tmp_path):
    from incrementum.sources.tables import read_current, replace_table

    root = str(tmp_path / "warehouse")
    first = replace_table(spark.range(3), root, "t")
    second = replace_table(spark.range(5), root, "t")
    assert first != second
    assert read_current(spark, root, "t").count() == 5
    # The replaced version is still there for readers that started on it.
    assert spark.read.parquet(first).count() == 3
    # A version without its completion marker (a failed write) is never current.
    (tmp_path / "warehouse" / "t" / "version=99999999T999999999999-zzzz").mkdir()
    assert read_current(spark, root, "t").count() == 5


def test_build_modelling_table_rerun_gives_a_new_current_version(spark):
    from incrementum.session import work_root
    from incrementum.sources.tables import read_current

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    a = jobs.build_modelling_table(spark, root).count()
    b = jobs.build_modelling_table(spark, root).count()
    assert a == b == read_current(spark, f"{work_root(spark)}/warehouse", "psm_dataset").count()
