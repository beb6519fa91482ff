import os

from incrementum import jobs
from incrementum.__main__ import job_names, main


def test_every_named_job_is_listed():
    names = job_names()
    assert "segment_lift" in names and "measure_incrementality" in names and "monthly_refresh" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_into_a_new_folder(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path / "delivery")
    main(["monthly_delivery", root, out, "--shuffle-partitions", "8"])
    got = spark.read.parquet(out)
    want = jobs.monthly_delivery(spark, root)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()), key=repr)
