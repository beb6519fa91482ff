from datetime import datetime, timezone

import pytest

from incrementum import jobs
from incrementum.plans import lift, validation
from incrementum.plans.pipeline import month_window


def test_holdout_history_by_hand(spark):
    """Ten users a quarter: 1 and 2 are held out, 3 to 6 were reached."""
    quarters = ["2025Q1", "2025Q2"]
    users = [(u, q, "FR", u <= 2) for q in quarters for u in range(1, 11)] + [(99, "2025Q1", "FR", None), (1, "2025Q3", "FR", True)]
    exposed = [(u, q, c) for q in quarters for u in range(3, 7) for c in ("meta", "tiktok")]
    pairs = [(3, 21, q, "FR") for q in quarters] + [(4, 22, q, "FR") for q in quarters] + [(3, 23, "2025Q1", "GB")]
    day = lambda m, d: datetime(2025, m, d, tzinfo=timezone.utc)
    # First quarter: 1, 3, 4, 7 and control 21 buy; second: 3, 4, 5, 6. Repeated and later orders change nothing.
    orders = [(u, day(1, 1)) for u in (1, 3, 3, 4, 7, 21, 99)] + [(u, day(6, 30)) for u in (3, 4, 5, 6)] + [(2, day(7, 1)), (None, day(2, 1))]
    got = validation.holdout_history(
        spark.createDataFrame(users + users[:3], "user_id long, quarter string, country string, is_holdout boolean"),
        spark.createDataFrame(exposed, "user_id long, quarter string, channel string"),
        spark.createDataFrame(pairs, "treated_user_id long, control_user_id long, quarter string, country string"),
        spark.createDataFrame(orders, "user_id long, conversion_ts timestamp"),
        spark.createDataFrame([("FR", 0.5, 0.48)], "country string, holdout_lift double, psm_lift double"),
    )
    got = {r["quarter"]: r for r in got.collect()}
    assert set(got) == {"2025Q1", "2025Q2", "2025Q3"}
    first, second, now = got["2025Q1"], got["2025Q2"], got["2025Q3"]
    # (3/8 - 1/2) / (4/8) / (2/4) and (2 - 1) / 2
    assert (first["holdout_lift"], first["psm_lift"], first["gap_pp"], first["retrain"], first["gap_change_pp"]) == (-0.5, 0.5, -100, True, None)
    # (4/8 - 0) / (4/8) / (4/4) and 2 / 2
    assert (second["holdout_lift"], second["psm_lift"], second["gap_pp"], second["retrain"], second["gap_change_pp"]) == (1, 1, 0, False, 100)
    assert not now["retrain"] and now["gap_change_pp"] == pytest.approx(2)


def test_scorecard_joins_each_month_with_its_own_measurement(spark, sf001):
    key = ["channel", "audience_type", "country", "month"]
    card = {tuple(r[c] for c in key): r for r in jobs.monthly_scorecard(spark, sf001).collect()}
    reported = {tuple(r[c] for c in key): r for r in jobs.reported_performance(spark, sf001).collect()}
    assert set(card) == set(reported)
    for k, r in reported.items():  # sums of doubles depend on the order of the rows in the last digit
        assert card[k]["total_spend_eur"] == pytest.approx(r["total_spend_eur"], rel=1e-12)
        assert card[k]["reported_cpa"] == (r["reported_cpa"] and pytest.approx(r["reported_cpa"], rel=1e-12))
    august = jobs._Matched(spark, sf001, month_window("2025-08"))
    effect = {tuple(r[c] for c in key[:3]): r for r in lift.incremental_cpa_extrapolated(august.mp, august.psm).collect()}
    rows = {k[:3]: r for k, r in card.items() if k[3].month == 8}
    assert effect and all(rows[k]["matched_pairs"] == (effect[k]["matched_pairs"] if k in effect else None) for k in rows)
    assert all(r["cpa_gap"] is None or r["cpa_gap"] == r["incremental_cpa"] - r["reported_cpa"] for r in card.values())


def test_model_comparison_repeats_the_single_jobs(spark, sf001):
    got = {r["model"]: r for r in jobs.propensity_model_comparison(spark, sf001).collect()}
    assert set(got) == {"one_hot", "ordinal", "ordinal_no_country"}
    assert (got["ordinal"]["n_features"], got["ordinal_no_country"]["n_features"]) == (8, 7)
    assert got["one_hot"]["n_features"] == jobs.one_hot_features(spark, sf001).select("feature").distinct().count()
    assert got["one_hot"]["matched_pairs"] == pytest.approx(jobs.propensity_match(spark, sf001).count(), abs=3)
    assert all(0.5 < r["auc"] < 1 and 0 < r["log_loss"] < 0.7 and r["max_abs_smd"] >= 0 for r in got.values())
    assert got["one_hot"]["log_loss"] < got["ordinal_no_country"]["log_loss"]
