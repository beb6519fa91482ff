import datetime as dt
import os

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from incrementum import jobs
from incrementum.plans import budget, planning
from incrementum.plans.sql import reference_sql

SEG = ["channel", "audience_type", "country"]


@pytest.mark.parametrize("name", ["holdout_assignment", "load_budget_plans"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


def _lift_spend(spark, rows):
    """rows: (channel, audience, country, pairs, incremental_cvr, spend)."""
    lift = spark.createDataFrame(
        [(c, a, k, p, i) for c, a, k, p, i, _ in rows],
        "channel string, audience_type string, country string, matched_pairs long, incremental_cvr double",
    )
    spend = spark.createDataFrame([(c, a, k, s) for c, a, k, _, _, s in rows], "channel string, audience_type string, country string, total_spend_eur double")
    return lift, spend


def _plans(spark, rows):
    return spark.createDataFrame(
        [(s, a, v, dt.datetime(2025, 7, 1)) for s, a, v in rows], "scenario_id string, audience_type string, new_spend_eur double, created_ts timestamp"
    )


def test_response_is_capped_and_unplanned_keeps_spend(spark):
    # Spend 100 and 10 incremental conversions; plans of 300 (capped at 1.8x), 50, and none.
    lift, spend = _lift_spend(spark, [("meta", "retargeting_hot", "FR", 100, 0.1, 100.0)])
    plans = _plans(spark, [("up", "retargeting_hot", 300.0), ("down", "retargeting_hot", 50.0), ("other", "prospecting_broad", 10.0)])
    got = {r["scenario_id"]: r for r in budget.project_budget(lift, spend, plans).collect()}
    assert got["up"]["optimised_inc_conv"] == pytest.approx(18.0)
    assert got["down"]["optimised_inc_conv"] == pytest.approx(5.0)
    assert got["other"]["optimised_inc_conv"] == pytest.approx(10.0)
    assert got["other"]["optimised_spend"] == pytest.approx(100.0)
    assert got["up"]["current_inc_cpa"] == pytest.approx(10.0)


def test_pro_rata_keeps_plan_total_and_shift_keeps_total(spark):
    rows = [
        ("meta", "retargeting_hot", "FR", 100, 0.1, 300.0),
        ("tiktok", "retargeting_hot", "GB", 50, 0.2, 100.0),
        ("meta", "prospecting_broad", "FR", 80, 0.05, 200.0),
        ("youtube", "prospecting_broad", "DE", 40, 0.0, None),
    ]
    lift, spend = _lift_spend(spark, rows)
    plans = _plans(spark, [("s", "retargeting_hot", 1000.0)])
    pr = budget.project_budget(lift, spend, plans, allocation="pro_rata")
    hot = pr.where(F.col("audience_type") == "retargeting_hot").agg(F.sum("optimised_spend")).first()[0]
    assert hot == pytest.approx(1000.0)
    shift = budget.budget_shift(lift, spend).collect()
    before = sum(r["current_spend"] or 0.0 for r in shift)
    after = sum(r["optimised_spend"] or 0.0 for r in shift if r["current_spend"] is not None)
    assert after == pytest.approx(before)
    moved = sum(r["current_spend"] - r["optimised_spend"] for r in shift if "retargeting" in r["audience_type"])
    assert moved == pytest.approx(0.2 * 400.0)


def test_bridge_and_gap_arithmetic(spark):
    proj = spark.createDataFrame(
        [("s", 26400.0, 22200.0), ("s", 0.0, 12600.0)], "scenario_id string, current_inc_conv double, optimised_inc_conv double"
    )
    steps = {r["step"]: r for r in budget.conversion_bridge(proj).collect()}
    assert steps["loss"]["delta"] == pytest.approx(-4200.0)
    assert steps["gain"]["running_total"] == pytest.approx(34800.0)
    port = spark.createDataFrame(
        [("Reported", 6.5e6, 61425.0, 0.0, 6.5e6 / 61425), ("Incremental", 6.5e6, 26400.0, 0.0, 6.5e6 / 26400)],
        "measurement_type string, total_spend double, conversions double, revenue double, cpa double",
    )
    gap = planning.attribution_gap(port).first()
    assert gap["non_incremental_conversions"] == pytest.approx(35025.0)
    assert round(gap["non_incremental_share"], 2) == 0.57


def test_frequency_curve_baseline_and_peak(spark):
    # Band CVRs 3.8, 4.6, 4.9, 4.7, 4.2, 3.6 percent: peak at 06-09, +29% over the first band.
    bands = [("01-02", 38), ("03-05", 46), ("06-09", 49), ("10-14", 47), ("15-20", 42), ("21+", 36)]
    counts = {"01-02": 1, "03-05": 4, "06-09": 7, "10-14": 12, "15-20": 17, "21+": 25}
    mp_rows, t_rows = [], []
    uid = 0
    for band, per_thousand in bands:
        for i in range(1000):
            uid += 1
            inc = 1 if i < per_thousand else 0
            mp_rows.append((uid, uid + 10**6, "meta", "retargeting_hot", "FR", inc, 0, inc))
            t_rows.append((uid, "meta", "retargeting_hot", "FR", counts[band], 1.0))
    mp = spark.createDataFrame(
        mp_rows,
        "treated_user_id long, control_user_id long, channel string, audience_type string, country string, "
        "treated_converted int, control_converted int, incremental int",
    )
    treated = spark.createDataFrame(t_rows, "user_id long, channel string, audience_type string, country string, total_impressions long, total_spend_eur double")
    got = {(r["scope"], r["freq_band"]): r for r in planning.frequency_curve(mp, treated).collect()}
    assert got[("all", "06-09")]["is_peak"]
    assert round(got[("all", "06-09")]["change_vs_baseline"], 2) == 0.29
    assert round(got[("retargeting", "21+")]["change_vs_baseline"], 2) == -0.05


def test_shift_moves_nothing_without_prospecting_spend(spark):
    lift, spend = _lift_spend(spark, [("meta", "retargeting_hot", "FR", 100, 0.1, 300.0), ("meta", "prospecting_broad", "FR", 80, 0.05, None)])
    shift = {r.audience_type: r.optimised_spend for r in budget.budget_shift(lift, spend).collect()}
    assert shift["retargeting_hot"] == 300.0


def test_optimal_budget_split_equals_best_corner(spark):
    """The best split has all segments but one at an end of their range; all such splits are tried."""
    import itertools

    from incrementum.plans.budget import optimal_budget_split

    now = [("meta", "a", "FR", 100.0, 10.0), ("meta", "b", "FR", 300.0, 6.0), ("tiktok", "a", "FR", 50.0, 5.0), ("tiktok", "b", "GB", 80.0, -2.0)]
    idle = [("youtube", "a", "FR", None, 3.0), ("youtube", "b", "FR", 0.0, 1.0)]
    key = "channel string, audience_type string, country string"
    lifts = spark.createDataFrame([(*s[:3], s[4] / 4, 4) for s in now + idle], f"{key}, incremental_cvr double, matched_pairs long")
    spend = spark.createDataFrame([s[:4] for s in now + idle], f"{key}, total_spend_eur double")
    got = {tuple(r)[:3]: r for r in optimal_budget_split(lifts, spend, shift=0.4).collect()}
    total = sum(s[3] for s in now)
    best = 0.0
    for free in range(len(now)):
        for ends in itertools.product((0.6, 1.4), repeat=len(now) - 1):
            split = [s[3] * e for s, e in zip(now[:free] + now[free + 1 :], ends)]
            split.insert(free, total - sum(split))
            if 0.6 * now[free][3] <= split[free] + 1e-9 and split[free] <= 1.4 * now[free][3] + 1e-9:
                best = max(best, sum(s[4] * x / s[3] for s, x in zip(now, split)))
    assert abs(sum(got[s[:3]]["optimised_spend"] for s in now) - total) < 1e-9
    assert abs(sum(got[s[:3]]["optimised_inc_conv"] for s in now) - best) < 1e-9
    # Equal yields: the earlier segment is filled first.
    assert abs(got["meta", "a", "FR"]["optimised_spend"] - 140) < 1e-9
    assert got["tiktok", "b", "GB"]["optimised_inc_cpa"] is None
    for s in idle:
        r = got[s[:3]]
        assert (r["optimised_spend"], r["optimised_inc_conv"]) == (s[3], s[4])


def test_any_number_of_scenarios(spark):
    """30,000 plans each see all segments; without plans there is no projection."""
    lift = spark.createDataFrame(
        [("meta", "a", "FR", 10, 0.5), ("meta", "b", "FR", 10, 0.2)], "channel string, audience_type string, country string, matched_pairs long, incremental_cvr double"
    )
    spend = spark.createDataFrame([("meta", "a", "FR", 100.0), ("meta", "b", "FR", 50.0)], "channel string, audience_type string, country string, total_spend_eur double")
    plans = spark.range(30_000).selectExpr("concat('s', id) AS scenario_id", "'a' AS audience_type", "50D AS new_spend_eur")
    rows = budget.project_budget(lift, spend, plans).groupBy("audience_type", "optimised_spend", "optimised_inc_conv").count().collect()
    assert {tuple(r) for r in rows} == {("a", 50.0, 2.5, 30_000), ("b", 50.0, 2.0, 30_000)}
    assert budget.project_budget(lift, spend, plans.where("false")).count() == 0
