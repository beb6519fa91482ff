import math
import os

import pytest
from reference_matching import stratified

from incrementum import jobs
from incrementum.plans import matching, pipeline
from incrementum.plans.pipeline import REFRESH_OUTPUTS, RESULT_TABLES, month_window
from incrementum.session import scratch_path

SEG = ["channel", "audience_type", "country"]


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: repr([round(v, 6) if isinstance(v, float) else v for v in t]))


def _same(a, b):
    """Equal rows, floats equal to 1e-9 relative (sums may be added in another order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


def _inputs(spark, root):
    return jobs._inputs(spark, root)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def measured(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    out = scratch_path(spark, "measurement-test")
    man = pipeline.measure_incrementality(spark, *_inputs(spark, root), out, score="fixed")
    return root, out, man


def test_manifest_lists_every_table_with_its_rows(spark, measured):
    root, out, man = measured
    rows = {r["table"]: r for r in man.collect()}
    assert list(rows) == list(RESULT_TABLES) or set(rows) == set(RESULT_TABLES)
    for name, r in rows.items():
        assert r["path"] == f"{out}/{name}"
        assert r["rows"] == spark.read.parquet(r["path"]).count()
    assert rows["psm_dataset"]["rows"] == jobs._psm(spark, root).count()


@pytest.mark.parametrize(
    "table, job",
    [
        ("segment_lift", jobs.segment_lift),
        ("incremental_cpa", jobs.incremental_cpa),
        ("channel_incremental_cpa", jobs.channel_incremental_cpa),
        ("audience_lift", jobs.audience_lift),
        ("frequency_curve", jobs.frequency_curve),
        ("budget_summary", jobs.budget_summary),
        ("portfolio_comparison", jobs.portfolio_comparison),
        ("balance_report", jobs.balance_report),
    ],
)
def test_fixed_score_run_equals_the_single_jobs(spark, measured, table, job):
    root, out, _ = measured
    stored = spark.read.parquet(f"{out}/{table}")
    assert _same(_rows(stored), _rows(job(spark, root), stored.columns))


def test_run_refuses_an_existing_folder(spark, measured):
    from pyspark.errors import AnalysisException

    root, out, _ = measured
    with pytest.raises(AnalysisException):
        pipeline.measure_incrementality(spark, *_inputs(spark, root), out, score="fixed")
    assert spark.read.parquet(f"{out}/psm_dataset").count() == jobs._psm(spark, root).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_propensity_match_equals_brute_force_on_the_fitted_scores(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    psm = matching.materialize(jobs._psm(spark, root))
    scored = matching.materialize(pipeline.propensity_scored_rows(psm))
    got = matching.stratified_match(scored).collect()
    assert all(r["ps_distance"] <= 0.01 for r in got)
    pdf = scored.toPandas()
    want = stratified(pdf)
    assert {(r["treated_user_id"], r["channel"], r["audience_type"], r["country"], r["control_user_id"]) for r in got} == want
    # The matcher's scores are the fitted logits, not the stand-in score.
    logit = {(r["user_id"], r["channel"], r["audience_type"], r["country"]): r["score"] for r in scored.collect()}
    assert all(r["treated_ps"] == logit[(r["treated_user_id"], r["channel"], r["audience_type"], r["country"])] for r in got)


def test_propensity_match_job_is_one_to_one_within_the_caliper(spark, sf001):
    rows = jobs.propensity_match(spark, sf001).collect()
    assert rows
    assert all(abs(r["treated_ps"] - r["control_ps"]) <= 0.01 for r in rows)
    per_segment = {}
    for r in rows:
        per_segment.setdefault((r["channel"], r["audience_type"], r["country"]), []).append(r["control_user_id"])
    assert all(len(v) == len(set(v)) for v in per_segment.values())


def test_month_window_covers_the_whole_month():
    s = month_window("2025-02")
    assert s.window_start.isoformat() == "2025-02-01T00:00:00+00:00"
    assert s.window_end.isoformat() == "2025-02-28T23:59:59.999999+00:00"
    assert month_window("2025-12").window_end.isoformat() == "2025-12-31T23:59:59.999999+00:00"


def test_quarter_share():
    assert pipeline.quarter_share("2025-08") == 31 / 92
    assert sum(pipeline.quarter_share(f"2024-{m:02d}") for m in (1, 2, 3)) == 1


def test_monthly_refresh_replaces_only_its_month(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    target, runs = str(tmp_path / "reporting"), str(tmp_path / "runs")
    inputs = [*_inputs(spark, sf001)]

    def refresh(month, inputs=inputs):
        return pipeline.monthly_refresh(spark, *inputs, month, target, runs, score="fixed").collect()

    def month_rows(name, day):
        t = pipeline.reporting_table(spark, target, name).where(F.col("month") == F.lit(day).cast("date")).drop("month")
        return _rows(t, sorted(t.columns))

    first = refresh("2025-08")
    aug = {n: month_rows(n, "2025-08-01") for n in REFRESH_OUTPUTS}
    # Plans for half of what the month's share of a quarter would cost at today's rate show a cut.
    spend = {r["audience_type"]: r["s"] for r in pipeline.reporting_table(spark, target, "budget_view").where("scenario_id IS NOT NULL").groupBy("audience_type").agg(F.min("current_spend").alias("s")).collect()}
    halved = spark.createDataFrame([("half", a, s * 92 / 31 / 2, None) for a, s in spend.items()], inputs[4].schema)
    refresh("2025-09")
    refresh("2025-08", [*inputs[:4], halved])
    view = pipeline.reporting_table(spark, target, "budget_view").where("month = '2025-08-01'").collect()
    assert view and all(r["optimised_spend"] <= r["current_spend"] / 2 + 1e-6 for r in view)
    # Without delivery, the month is empty in all four tables and the other one stays.
    none = refresh("2025-08", [inputs[0].where("false"), *inputs[1:]])
    assert {r["rows"] for r in none} == {0}
    assert month_rows("channel_incremental_cpa", "2025-09-01")
    assert refresh("2025-08") == first
    for n in REFRESH_OUTPUTS:
        assert month_rows(n, "2025-08-01") == aug[n]
        months = {r["month"].isoformat() for r in pipeline.reporting_table(spark, target, n).select("month").distinct().collect()}
        assert months == {"2025-08-01", "2025-09-01"}
    # The August channel CPA is the single job run on August alone.
    single = jobs.channel_incremental_cpa(spark, sf001, study=month_window("2025-08"))
    assert _same(aug["channel_incremental_cpa"], _rows(single, sorted(single.columns)))
