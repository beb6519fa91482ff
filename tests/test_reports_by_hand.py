"""Reports on a few made-up rows whose results are worked out by hand."""

from datetime import datetime, timezone

import pytest

from incrementum.config import DEFAULT
from incrementum.plans import budget, diagnostics, lift, planning, validation

SEGMENT = "channel string, audience_type string, country string"
HOT, BROAD = ("meta", "retargeting_hot", "FR"), ("meta", "broad", "GB")


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(1, 11, *HOT, 1, 0, 1), (2, 12, *HOT, 1, 1, 0), (3, 13, *BROAD, 0, 1, -1)]
    return spark.createDataFrame(rows, f"treated_user_id long, control_user_id long, {SEGMENT}, treated_converted int, control_converted int, incremental int")


@pytest.fixture(scope="module")
def exposure(spark):
    """User 1 was reached in two segments but has a pair in one."""
    rows = [(1, *HOT, 1, 10.0), (1, *BROAD, 4, 6.0), (2, *HOT, 2, None), (3, *BROAD, 12, 4.0)]
    return spark.createDataFrame(rows, f"user_id long, {SEGMENT}, total_impressions long, total_spend_eur double")


def rows_by(df, *key):
    found = {tuple(r[k] for k in key): tuple(r[c] for c in df.columns if c not in key) for r in df.collect()}
    return {k[0] if len(k) == 1 else k: v for k, v in found.items()}


def test_frequency_lift_repeats_a_pair_per_segment_of_its_user(pairs, exposure):
    assert rows_by(lift.frequency_lift(pairs, exposure), "freq_band") == {
        "01-02": (2, 1.0, 0.5, 0.5, 0.5), "03-05": (1, 1.0, 0.0, 1.0, 1.0), "10-14": (1, 0.0, 1.0, -1.0, None)
    }


def test_lift_matrix_averages_channels(spark):
    rows = [("meta", "a", "FR", 0.5), ("tiktok", "a", "FR", 0.25), ("youtube", "a", "FR", None), ("meta", "b", "FR", None)]
    got = lift.lift_matrix(spark.createDataFrame(rows, f"{SEGMENT}, lift_rate double"))
    assert rows_by(got, "audience_type", "country") == {("a", "FR"): (0.375,), ("b", "FR"): (None,)}


def test_segment_spend_counts_treated_rows(spark):
    rows = [(1, *HOT, 1, 10.0), (2, *HOT, 1, None), (3, *BROAD, 1, None), (4, "meta", "broad", None, 1, 2.0), (5, None, None, "FR", 0, 0.0)]
    got = lift.segment_spend(spark.createDataFrame(rows, f"user_id long, {SEGMENT}, treatment int, total_spend_eur double"))
    assert rows_by(got, "channel", "audience_type", "country") == {HOT: (10.0,), BROAD: (None,), ("meta", "broad", None): (2.0,)}


def test_cpa_comparison(spark):
    measured = spark.createDataFrame([(*HOT, 8, 0.5, 0.125, 0.25), (*BROAD, 10, 0.0, 0.0, None)], f"{SEGMENT}, matched_pairs long, treated_cvr double, incremental_cvr double, lift_rate double")
    spend = spark.createDataFrame([(*HOT, 100.0), (*BROAD, 50.0)], f"{SEGMENT}, total_spend_eur double")
    got = {r["country"]: r for r in lift.cpa_comparison(measured, spend).collect()}
    assert tuple(got["FR"])[-5:] == (1.0, 4.0, 100.0, 25.0, "meta · retargeting hot")
    assert tuple(got["GB"])[-5:] == (0.0, 0.0, None, None, "meta · broad")


def test_audience_ranking(spark):
    """The cheapest audience by reported CPA adds little, and one without lift comes last whatever its CPA."""
    rows = [("meta", "a", 60.0, 6.0, 5.0), ("meta", "a", 40.0, 4.0, 0.0), ("meta", "b", 90.0, 30.0, 1.0), ("tiktok", "c", 10.0, 2.0, -1.0)]
    got = planning.audience_ranking(spark.createDataFrame(rows, "channel string, audience_type string, total_spend_eur double, reported_conversions double, incremental_conversions double"))
    assert rows_by(got.drop("channel"), "audience_type") == {
        "a": (100.0, 10.0, 20.0, 0.5, 3, 1, 2, "Scale"), "b": (90.0, 3.0, 90.0, 1 / 30, 1, 2, -1, "Cut"), "c": (10.0, 5.0, -10.0, -0.5, 2, 3, -1, "Cut")
    }


def test_lift_by_dimension(spark, pairs, exposure):
    kinds = spark.createDataFrame([(1, *HOT, "ugc"), (1, *BROAD, "studio"), (2, *HOT, "studio"), (3, *BROAD, "ugc")], f"user_id long, {SEGMENT}, kind string")
    got = planning.lift_by_dimension(pairs, exposure, kinds, "kind", "studio")
    assert rows_by(got, "kind") == {"ugc": (2, 0.5, 0.5, 0.0, 0.0, 14.0, None, 0.0), "studio": (1, 1.0, 1.0, 0.0, 0.0, None, None, 0.0)}
    absent = planning.lift_by_dimension(pairs, exposure, kinds, "kind", "animated")
    assert {r["lift_gap_pp"] for r in absent.collect()} == {None}


def test_holdout_validation(spark, pairs, exposure):
    """Users 1 to 4 may see ads and 5 to 8 may not; half of the first are reached."""
    assignment = spark.createDataFrame([(u, u > 4) for u in range(1, 9)], "user_id long, is_holdout boolean")
    within, after = datetime(2025, 8, 1, tzinfo=timezone.utc), datetime(2025, 10, 1, tzinfo=timezone.utc)
    orders = spark.createDataFrame([(1, within), (1, within), (4, within), (5, within), (6, after)], "user_id long, conversion_ts timestamp")
    reached = exposure.where("user_id < 3")
    # (2/4 - 1/4) / (2/4 exposed) / (1/2 of the exposed bought) = 1; the pairs of FR give 0.5 / 1.
    assert validation.holdout_validation(assignment, reached, orders, pairs).collect() == [("FR", 1.0, 0.5, 50.0, True)]
    at_limit = validation.holdout_validation(assignment, reached, orders, pairs, DEFAULT.with_(drift_limit_pp=50.0))
    assert at_limit.first()["retrain"] is False


def test_budget_summary(spark):
    rows = [("s", 100.0, 50.0, 4.0, 2.0), ("s", 100.0, 200.0, 1.0, 2.0), ("none", 10.0, 10.0, 0.0, 0.0)]
    got = rows_by(budget.budget_summary(spark.createDataFrame(rows, "scenario_id string, current_spend double, optimised_spend double, current_inc_conv double, optimised_inc_conv double")), "scenario_id")
    assert got["s"] == pytest.approx((200.0, 250.0, 5.0, 4.0, -20.0, 40.0, 62.5, -300.0))
    assert got["none"] == (10.0, 10.0, 0.0, 0.0, None, None, None, 0.0)


def test_smd(spark):
    rows = [(1, 1, 5, 3, True), (1, 3, 5, 4, False), (0, 0, 5, 9, False), (0, 2, 5, None, False)]
    got = diagnostics.smd(spark.createDataFrame(rows, "treatment int, n_prior_purchases long, n_organic_sessions_30d long, days_since_last_visit long, email_subscriber boolean"))
    found = rows_by(got, "feature")
    assert found["n_prior_purchases"] == (2.0, 1.0, pytest.approx(2**-0.5))
    assert found["n_organic_sessions_30d"] == (5.0, 5.0, 0.0)
    assert found["days_since_last_visit"] == (3.5, 9.0, None)
    assert found["email_subscriber"] == (0.5, 0.0, pytest.approx(1.0))
