import os
from datetime import date, datetime, timedelta, timezone

import pytest
from oracle import assert_same_rows

from incrementum import jobs
from incrementum.plans.completeness import REPORTING_COMPLETENESS_SQL, reporting_completeness


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(jobs.reporting_completeness(spark, root), REPORTING_COMPLETENESS_SQL, root, abs_=1e-6)


def test_month_ends_copies_and_quiet_days(spark):
    july, end, late = datetime(2025, 7, 31, 23, tzinfo=timezone.utc), datetime(2025, 8, 1, tzinfo=timezone.utc), timedelta(microseconds=1)
    shown = [("a", july, end - late, 1.0), ("b", july, end, None), ("b", july, end, None), ("c", july, end + timedelta(days=2), 3.0)]
    impressions = spark.createDataFrame(shown, "impression_id string, impression_ts timestamp, received_ts timestamp, spend_eur double")
    # All that was bought in July arrived late, so its day 0 has no events.
    bought = [("x", july, end + timedelta(days=1) - late, 0.0)]
    conversions = spark.createDataFrame(bought, "conversion_id string, conversion_ts timestamp, received_ts timestamp, revenue_eur double")
    got = sorted(tuple(r) for r in reporting_completeness(impressions, conversions).collect())
    month = date(2025, 7, 1)
    assert got == [
        ("conversions", month, 0, 0, 0.0, 0.0, None),
        ("conversions", month, 1, 1, 0.0, 1.0, None),
        ("impressions", month, 0, 1, 1.0, 1 / 3, 0.25),
        ("impressions", month, 1, 2, 1.0, 2 / 3, 0.25),
        ("impressions", month, 3, 3, 4.0, 1.0, 1.0),
    ]
