"""The measurement as one run, and the monthly refresh built on it.

`measure_incrementality` goes from the four event logs and the budget plans to
stored result tables: cohorts, propensity scores, matched pairs, balance, lift,
incremental cost, the frequency curve and the budget projection. Each table is
written once to a new folder and every later step reads the stored rows, so
the model is fitted once and the matcher runs once however many results are
drawn from them. The rows that reach Python are ids and scores inside the
matching kernel; everything else is DataFrame plans.

`monthly_refresh` runs that measurement for one calendar month and replaces
that month in four reporting tables (incremental CPA by channel, lift by
audience, the frequency curve and the budget view). One commit record names
the run that each month is read from, so the four tables change together, and a
rerun - for instance after late conversions landed - leaves no earlier rows,
even where it has none itself. `reporting_table` reads them.
"""

from __future__ import annotations

import json
import logging
import uuid
from calendar import monthrange
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incrementum.config import DEFAULT, Study
from incrementum.plans import attribution, budget, cohorts, diagnostics, lift, matching, planning, propensity
from incrementum.plans.matching import ROW_KEY

log = logging.getLogger(__name__)

RESULT_TABLES = (
    "treated_users",
    "psm_dataset",
    "scores",
    "pairs",
    "matched_pairs",
    "balance_report",
    "segment_lift",
    "incremental_cpa",
    "channel_incremental_cpa",
    "audience_lift",
    "frequency_curve",
    "segment_spend",
    "budget_projection",
    "budget_summary",
    "portfolio_comparison",
)
"""Tables written by `measure_incrementality`, in the order they are made."""

REFRESH_OUTPUTS = {
    "channel_incremental_cpa": "channel_incremental_cpa",
    "audience_lift": "audience_lift",
    "frequency_curve": "frequency_curve",
    "budget_view": "budget_projection",
}
"""Monthly reporting tables and the run result each is taken from."""


def propensity_scored_rows(psm: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Key, arm and clipped propensity logit of each modelling row: the matcher's input."""
    scores = propensity.propensity_scores(psm, study)
    return scores.select(*ROW_KEY, F.col("treatment").cast("int").alias("treatment"), F.col("logit_ps").alias("score"))


def propensity_match(psm: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Stratified greedy caliper matching on the fitted propensity logit.

    The scores are stored before matching: the matcher reads them per block,
    and a model refit on a retried task could move a score by solver noise.
    """
    scored = matching.materialize(propensity_scored_rows(psm, study))
    return matching.stratified_match(scored, study)


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` (which must not exist) and continue from the stored rows.

    The rows are read back with the written schema, so an empty result (a
    write with no files) reads as an empty table.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def manifest(out_root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored result table: its step, name, path and row count (from Parquet metadata)."""
    parts = [
        t.agg(F.count("*").alias("rows")).select(
            F.lit(i).alias("step"), F.lit(n).alias("table"), F.lit(f"{out_root}/{n}").alias("path"), "rows"
        )
        for i, (n, t) in enumerate(tables.items(), start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_measurement(
    spark: SparkSession,
    impressions: DataFrame,
    conversions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    budget_plans: DataFrame,
    out_root: str,
    study: Study = DEFAULT,
    score: str = "propensity",
    plan_share: float = 1.0,
) -> dict[str, DataFrame]:
    """Run the whole measurement into a new folder `out_root`; returns the stored tables by name.

    `score="propensity"` matches on the fitted propensity logit, the method's
    own path; `score="fixed"` matches on the deterministic stand-in score, for
    runs that must be compared without solver noise. Budgets are planned per
    quarter; `plan_share` is the part of a quarter that the window covers.
    Budget plan rows that are unusable go to `<out_root>/rejected_budget_plans`.
    """
    if score not in ("propensity", "fixed"):
        raise ValueError(f"unknown score {score}")
    root = out_root.rstrip("/")

    stored: dict[str, DataFrame] = {}

    def p(name: str) -> str:
        return f"{root}/{name}"

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = _store(df, p(name))
        return stored[name]

    treated = keep("treated_users", cohorts.treated_users(impressions, study))
    psm = keep("psm_dataset", cohorts.psm_dataset(impressions, conversions, site_sessions, user_features, study, treated=treated))
    scored_plan = propensity_scored_rows(psm, study) if score == "propensity" else matching.scored_rows(psm)
    scored = keep("scores", scored_plan)
    pairs = keep("pairs", matching.stratified_match(scored, study))
    mp = keep("matched_pairs", matching.matched_pairs(pairs, psm))

    report = keep("balance_report", diagnostics.balance_report(psm, pairs, study))
    diagnostics.warn_on_imbalance(report)
    seg_lift = keep("segment_lift", lift.segment_lift(mp, study))
    keep("incremental_cpa", lift.incremental_cpa(mp, treated))
    keep("channel_incremental_cpa", lift.channel_incremental_cpa(mp, treated))
    keep("audience_lift", lift.audience_lift(mp))
    keep("frequency_curve", planning.frequency_curve(mp, treated, study))
    spend = keep("segment_spend", lift.segment_spend(psm))

    plans, rejected = budget.load_budget_plans(budget_plans)
    rejected.write.mode("errorifexists").parquet(p("rejected_budget_plans"))
    plans = _store(plans.withColumn("new_spend_eur", F.col("new_spend_eur") * F.lit(plan_share)), p("budget_plans"))
    projection = keep("budget_projection", budget.project_budget(seg_lift, spend, plans, study, "whole"))
    keep("budget_summary", budget.budget_summary(projection, study))
    reported = attribution.any_touch_totals(impressions, conversions, study)
    keep("portfolio_comparison", lift.portfolio_comparison(reported, mp, treated, study))
    log.info("measurement stored under %s", root)
    return {n: stored[n] for n in RESULT_TABLES}


def measure_incrementality(
    spark: SparkSession,
    impressions: DataFrame,
    conversions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    budget_plans: DataFrame,
    out_root: str,
    study: Study = DEFAULT,
    score: str = "propensity",
) -> DataFrame:
    """Run the whole measurement into a new folder `out_root`; returns the manifest of stored tables."""
    tables = run_measurement(spark, impressions, conversions, site_sessions, user_features, budget_plans, out_root, study, score)
    return manifest(out_root.rstrip("/"), tables)


def month_window(month: str, study: Study = DEFAULT) -> Study:
    """The study narrowed to one calendar month 'YYYY-MM', both ends inclusive to the microsecond."""
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc)
    nxt = (start.replace(day=28) + timedelta(days=4)).replace(day=1)
    return study.with_(window_start=start, window_end=nxt - timedelta(microseconds=1))


def quarter_share(month: str) -> float:
    """The part of its quarter's days that the month 'YYYY-MM' has."""
    year, number = map(int, month.split("-"))
    first = (number - 1) // 3 * 3 + 1
    days = {m: monthrange(year, m)[1] for m in range(first, first + 3)}
    return days[number] / sum(days.values())


COMMITS = "month date, run string, committed_at timestamp, schemas map<string,string>"


def monthly_refresh(
    spark: SparkSession,
    impressions: DataFrame,
    conversions: DataFrame,
    site_sessions: DataFrame,
    user_features: DataFrame,
    budget_plans: DataFrame,
    month: str,
    target_root: str,
    run_root: str,
    study: Study = DEFAULT,
    score: str = "propensity",
) -> DataFrame:
    """Measure one month and replace that month in the four reporting tables under `target_root`.

    The run's own tables go to a new folder under `run_root`. Its reporting
    rows are written beside those of earlier runs, and count once the commit
    record is written, all four tables at once; a run that fails before leaves
    the month as it was. The month's share of the quarterly budget plans is set
    against its spend. Returns the rows now stored for the month, per table.
    """
    month_study = month_window(month, study)
    run = f"{month}-{uuid.uuid4().hex[:12]}"
    tables = run_measurement(
        spark, impressions, conversions, site_sessions, user_features, budget_plans,
        f"{run_root.rstrip('/')}/run-{run}", month_study, score, quarter_share(month),
    )
    root, day = target_root.rstrip("/"), month_study.window_start.date()
    schemas = {}
    for name, source in REFRESH_OUTPUTS.items():
        schemas[name] = tables[source].schema.json()
        tables[source].write.mode("errorifexists").parquet(f"{root}/{name}/run={run}")
    commit = spark.createDataFrame([(day, run, datetime.now(timezone.utc), schemas)], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return refreshed_month(spark, root, month)


def reporting_table(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    """A monthly reporting table: the rows of each month's latest committed run, with their month."""
    root = target_root.rstrip("/")
    commits = spark.read.schema(COMMITS).parquet(f"{root}/commits")
    latest = commits.groupBy("month").agg(F.max_by(F.struct("run", "schemas"), F.struct("committed_at", "run")).alias("_l")).select("month", "_l.*")
    schema = T.StructType.fromJson(json.loads(latest.select(F.col("schemas")[name]).first()[0]))
    rows = spark.read.schema(schema.add("run", "string")).parquet(f"{root}/{name}")
    return rows.join(latest.select("run", "month"), "run").drop("run")


def refreshed_month(spark: SparkSession, target_root: str, month: str) -> DataFrame:
    """Row counts of one month in each reporting table, read back from storage."""
    day = datetime.strptime(month, "%Y-%m").date()
    parts = [
        reporting_table(spark, target_root, name).where(F.col("month") == F.lit(day)).agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("output"), F.lit(day).alias("month"), "rows")
        for name in REFRESH_OUTPUTS
    ]
    return reduce(DataFrame.unionByName, parts)
