"""Named jobs: each takes a session and the folder holding the input tables.

A job reads `impressions`, `conversions`, `site_sessions`, `user_features` and
`budget_plans` from `<root>/<table>.parquet` and returns a lazy DataFrame with
default study parameters. They are thin: the work is in `incrementum.plans`,
whose functions take DataFrames and a `Study` and can be composed freely.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, Study
from incrementum.plans import (
    anchored,
    attribution,
    budget,
    cohorts,
    completeness,
    confidence,
    diagnostics,
    exploration,
    features,
    lift,
    matching,
    pair_orders,
    pipeline,
    planning,
    propensity,
    uplift,
    validation,
)
from incrementum.session import scratch_path, work_root
from incrementum.sources import crm, ingest, user_csv
from incrementum.sources.tables import read_source, replace_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


# Attribution -----------------------------------------------------------------


def monthly_delivery(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.monthly_delivery(_t(spark, root, "impressions"), study)


def attributed_conversions(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.attributed_conversions(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


def reported_performance(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.reported_performance(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


def any_touch_totals(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.any_touch_totals(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


def any_touch_totals_dedup(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.any_touch_totals(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study, dedupe=True)


def any_touch_by_segment(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Any-touch totals per segment and conversion month, beside the last-touch credit."""
    return attribution.any_touch_by_segment(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


def last_touch_attribution(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return attribution.last_touch_attribution(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


# Cohorts ------------------------------------------------------------------------


def _psm(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return cohorts.psm_dataset(
        _t(spark, root, "impressions"),
        _t(spark, root, "conversions"),
        _t(spark, root, "site_sessions"),
        _t(spark, root, "user_features"),
        study,
    )


def treated_users(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return cohorts.treated_users(_t(spark, root, "impressions"), study)


def control_pool(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return cohorts.control_pool(
        _t(spark, root, "impressions"), _t(spark, root, "site_sessions"), _t(spark, root, "user_features"), study
    )


def build_modelling_table(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Stores treated_users, control_pool and psm_dataset as new current versions in the work folder's warehouse."""
    return cohorts.build_modelling_table(
        spark,
        _t(spark, root, "impressions"),
        _t(spark, root, "conversions"),
        _t(spark, root, "site_sessions"),
        _t(spark, root, "user_features"),
        f"{work_root(spark)}/warehouse",
        study,
    )


def cohort_summary(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return cohorts.cohort_summary(_psm(spark, root, study))


def _anchored(spark: SparkSession, root: str, study: Study) -> DataFrame:
    """Anchors of all modelling rows, from tables that are stored once."""
    treated = matching.materialize(treated_users(spark, root, study))
    logs = (_t(spark, root, n) for n in ("impressions", "conversions", "site_sessions", "user_features"))
    psm = matching.materialize(cohorts.psm_dataset(*logs, study, treated=treated))
    return matching.materialize(anchored.anchors(psm, treated))


def post_exposure_outcome(spark: SparkSession, root: str, study: Study = DEFAULT, days: int = 7) -> DataFrame:
    """Purchases within `days` after first exposure, per modelling row."""
    return anchored.purchases_around(_anchored(spark, root, study), _t(spark, root, "conversions"), study, days).drop("converted_before")


def pre_exposure_covariates(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Behavioural covariates as they stood before first exposure, per modelling row."""
    logs = (_t(spark, root, n) for n in ("conversions", "site_sessions", "user_features"))
    return anchored.pre_exposure_covariates(_anchored(spark, root, study), *logs)


# Exploration ----------------------------------------------------------------------


def intent_profile(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.intent_profile(_t(spark, root, "impressions"), _t(spark, root, "user_features"), study)


def selection_bias(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.selection_bias(_psm(spark, root, study))


def user_frequency(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.user_frequency(_t(spark, root, "impressions"), study)


def frequency_response(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.frequency_response(_t(spark, root, "impressions"), _t(spark, root, "conversions"), study)


def market_spend_mix(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.market_spend_mix(_t(spark, root, "impressions"), study)


def frequency_cap_waste(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return exploration.frequency_cap_waste(_t(spark, root, "impressions"), study)


# Matching ---------------------------------------------------------------------------


def _scored(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Modelling rows with the fixed score, materialised once for the matchers.

    Exposure is stored first: both arms need it, and it takes a scan and a shuffle of all impressions. Scores need no
    delivery totals, so none are computed.
    """
    exposed = matching.materialize(treated_users(spark, root, study).select(*matching.ROW_KEY))
    treated = exposed.withColumns({c: F.lit(None) for c in ("total_impressions", "total_spend_eur")})
    logs = (_t(spark, root, n) for n in ("impressions", "conversions", "site_sessions", "user_features"))
    return matching.materialize(matching.scored_rows(cohorts.psm_dataset(*logs, study, treated=treated)))


def seeded_sample(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return matching.seeded_sample(_psm(spark, root, study), study)


def caliper_match(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return matching.caliper_match(_scored(spark, root, study), study)


def stratified_match(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return matching.stratified_match(_scored(spark, root, study), study)


def stratified_match_exclusive(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return matching.exclusive_match(_scored(spark, root, study), study)


def sharded_match(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return matching.stratified_match(_scored(spark, root, study), study, shards=study.shards)


def windowed_match(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    scored = matching.materialize(matching.scored_rows(_psm(spark, root, study)))
    return matching.windowed_match(scored, study)


def _pairs(spark: SparkSession, root: str, study: Study = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(modelling rows, scored rows, stratified pairs), each materialised once."""
    psm = matching.materialize(_psm(spark, root, study))
    scored = matching.materialize(matching.scored_rows(psm))
    pairs = matching.materialize(matching.stratified_match(scored, study))
    return psm, scored, pairs


def match_rates(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    _, scored, pairs = _pairs(spark, root, study)
    return matching.match_rates(scored, pairs, study)


def matched_pairs(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    psm, _, pairs = _pairs(spark, root, study)
    return matching.matched_pairs(pairs, psm)


class _Matched:
    """Stored intermediate tables of one study run: modelling rows, exposure, scores, pairs.

    Each is written once to the shared checkpoint folder, so the matcher runs
    once however many results are derived from it.
    """

    def __init__(self, spark: SparkSession, root: str, study: Study = DEFAULT):
        self.study = study
        self.treated = matching.materialize(treated_users(spark, root, study))
        self.psm = matching.materialize(
            cohorts.psm_dataset(
                _t(spark, root, "impressions"),
                _t(spark, root, "conversions"),
                _t(spark, root, "site_sessions"),
                _t(spark, root, "user_features"),
                study,
                treated=self.treated,
            )
        )
        # A projection of the stored modelling table; cheap to recompute.
        self.scored = matching.scored_rows(self.psm)
        self.pairs = matching.materialize(matching.stratified_match(self.scored, study))
        self.mp = matching.materialize(matching.matched_pairs(self.pairs, self.psm))


# Lift and cost -------------------------------------------------------------------------


def segment_lift(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return lift.segment_lift(_Matched(spark, root, study).mp, study)


def lift_significance(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return lift.lift_significance(_Matched(spark, root, study).mp)


def incremental_cpa(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.incremental_cpa(m.mp, m.treated)


def incremental_cpa_full_key(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.incremental_cpa(m.mp, m.treated, full_key=True)


def incremental_cpa_extrapolated(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.incremental_cpa_extrapolated(m.mp, m.psm)


def portfolio_comparison(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.portfolio_comparison(any_touch_totals(spark, root, study), m.mp, m.treated, study)


def frequency_lift(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.frequency_lift(m.mp, m.treated, study)


def lift_matrix(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return lift.lift_matrix(lift.segment_lift(_Matched(spark, root, study).mp, study))


def segment_spend(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return lift.segment_spend(_psm(spark, root, study))


def cpa_comparison(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.cpa_comparison(lift.segment_lift(m.mp, study), lift.segment_spend(m.psm))


def channel_incremental_cpa(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return lift.channel_incremental_cpa(m.mp, m.treated)


def audience_lift(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return lift.audience_lift(_Matched(spark, root, study).mp)


def post_exposure_lift(spark: SparkSession, root: str, study: Study = DEFAULT, days: int = 7) -> DataFrame:
    """Lift on purchases after first exposure, with a placebo test on purchases before it."""
    m = _Matched(spark, root, study)
    outcomes = anchored.purchases_around(anchored.anchors(m.psm, m.treated), _t(spark, root, "conversions"), study, days)
    return anchored.post_exposure_lift(m.mp, matching.materialize(outcomes))


def incremental_revenue(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Revenue, ROAS and new customers that the ads added per segment, from actual orders."""
    m = _Matched(spark, root, study)
    return pair_orders.incremental_revenue(m.mp, m.treated, _t(spark, root, "conversions"), study)


def effect_by_day(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Orders that the ads added, day by day after first exposure."""
    m = _Matched(spark, root, study)
    return pair_orders.effect_by_day(m.mp, m.treated, _t(spark, root, "conversions"), study)


def decision_confidence(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Each audience's scale-or-cut decision with its certainty."""
    m = _Matched(spark, root, study)
    return confidence.decision_confidence(m.mp, m.treated)


# Diagnostics ---------------------------------------------------------------------------


def smd(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return diagnostics.smd(_psm(spark, root, study))


def balance_report(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Balance before and after matching; logs a warning for each feature that fails."""
    m = _Matched(spark, root, study)
    report = matching.materialize(diagnostics.balance_report(m.psm, m.pairs, study))
    diagnostics.warn_on_imbalance(report)
    return report


def score_histogram(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return diagnostics.score_histogram(m.psm, m.pairs, matching.fixed_score(), study.hist_bins)


# Features and propensity -------------------------------------------------------------------


def one_hot_features(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return features.one_hot_features(matching.materialize(_psm(spark, root, study)))


def ordinal_features(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return features.ordinal_features(matching.materialize(_psm(spark, root, study)))


def standardise_features(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return features.standardise_features(features.one_hot_features(matching.materialize(_psm(spark, root, study))))


def propensity_scores(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return propensity.propensity_scores(matching.materialize(_psm(spark, root, study)), study)


def propensity_scores_ordinal(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return propensity.propensity_scores_ordinal(matching.materialize(_psm(spark, root, study)), study)


def logit_scores(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Clipped log-odds of a stand-in probability, prior purchases / 20, which hits both ends."""
    psm = _psm(spark, root, study)
    return propensity.logit_scores(psm, F.col("n_prior_purchases") / F.lit(20.0), study)


def propensity_auc(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """AUC of the fixed stand-in score against treatment."""
    scored = matching.materialize(matching.scored_rows(_psm(spark, root, study)))
    return propensity.propensity_auc(spark, scored)


def propensity_model_comparison(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """The default feature sets compared by fit, matched pairs and balance."""
    return propensity.compare_models(spark, matching.materialize(_psm(spark, root, study)), study)


def uplift_targeting(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Every CRM user by how much ads are expected to change their chance of buying."""
    return uplift.uplift_scores(_t(spark, root, "user_features"), matching.materialize(_psm(spark, root, study)), study)


# Budget scenarios --------------------------------------------------------------------------


def load_budget_plans(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Usable plans, one per scenario and audience; rejected rows go to the quarantine folder."""
    plans, rejected = budget.load_budget_plans(read_source(spark, root, "budget_plans", checked=True))
    rejected.write.parquet(scratch_path(spark, "quarantine-budget_plans"))
    return plans


def _projection(spark: SparkSession, root: str, study: Study, allocation: str) -> DataFrame:
    m = _Matched(spark, root, study)
    seg_lift = matching.materialize(lift.segment_lift(m.mp, study))
    plans = matching.materialize(load_budget_plans(spark, root, study))
    return budget.project_budget(seg_lift, lift.segment_spend(m.psm), plans, study, allocation)


def project_budget(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return _projection(spark, root, study, "whole")


def project_budget_pro_rata(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return _projection(spark, root, study, "pro_rata")


def budget_summary(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return budget.budget_summary(_projection(spark, root, study, "whole"), study)


def conversion_bridge(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return budget.conversion_bridge(_projection(spark, root, study, "whole"))


def budget_shift(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return budget.budget_shift(lift.segment_lift(m.mp, study), lift.segment_spend(m.psm), study)


def optimal_budget_split(spark: SparkSession, root: str, study: Study = DEFAULT, shift: float = 0.4) -> DataFrame:
    """The best split of today's spend over segments within a moderate shift."""
    m = _Matched(spark, root, study)
    return budget.optimal_budget_split(lift.segment_lift(m.mp, study), lift.segment_spend(m.psm), study, shift)


# Planning and validation -------------------------------------------------------------------


def audience_ranking(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return planning.audience_ranking(lift.cpa_comparison(lift.segment_lift(m.mp, study), lift.segment_spend(m.psm)))


def attribution_gap(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return planning.attribution_gap(portfolio_comparison(spark, root, study))


def frequency_curve(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    return planning.frequency_curve(m.mp, m.treated, study)


def lift_by_dimension(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Lift by creative type (the creative name's prefix), against the reference creative type."""
    m = _Matched(spark, root, study)
    creative = planning.dominant_creative(_t(spark, root, "impressions"), study)
    return planning.lift_by_dimension(m.mp, m.treated, creative, "creative_type", study.reference_creative)


def holdout_assignment(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return validation.holdout_assignment(_t(spark, root, "user_features"), study)


def holdout_validation(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    m = _Matched(spark, root, study)
    assignment = validation.holdout_assignment(_t(spark, root, "user_features"), study)
    return validation.holdout_validation(assignment, m.treated, _t(spark, root, "conversions"), m.mp, study)


def holdout_lift_by_quarter(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Holdout lift against matched lift for every quarter and market held out so far."""
    past = [_t(spark, root, n) for n in ("holdout_users", "past_exposures", "past_pairs")]
    orders = (_t(spark, root, n).select("user_id", "conversion_ts") for n in ("past_conversions", "conversions"))
    return validation.holdout_history(*past, reduce(DataFrame.unionByName, orders), holdout_validation(spark, root, study), study)


def reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's delivery and sales had arrived by each day after month end."""
    return completeness.reporting_completeness(_t(spark, root, "impressions"), _t(spark, root, "conversions"))


def monthly_scorecard(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Writes the reported and measured results per segment and month as the new current scorecard table."""
    month, measured = study.window_start, []
    while month <= study.window_end:
        whole = pipeline.month_window(f"{month:%Y-%m}", study)
        part = whole.with_(window_start=max(month, study.window_start), window_end=min(whole.window_end, study.window_end))
        m = _Matched(spark, root, part)
        measured.append(lift.incremental_cpa_extrapolated(m.mp, m.psm).withColumn("month", F.lit(whole.window_start.date())))
        month = whole.window_end + timedelta(microseconds=1)
    card = planning.monthly_scorecard(reported_performance(spark, root, study), reduce(DataFrame.unionByName, measured))
    return spark.read.schema(card.schema).parquet(replace_table(card, f"{work_root(spark)}/warehouse", "monthly_scorecard"))


# Sources and sinks ---------------------------------------------------------------------------


def ingest_impressions(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Replaces the clean impressions table and its quarantine in the work folder's warehouse."""
    return ingest.ingest_impressions(spark, root, f"{work_root(spark)}/warehouse")


def ingest_conversions(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return ingest.ingest_conversions(spark, root, f"{work_root(spark)}/warehouse")


def ingest_site_sessions(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    return ingest.ingest_site_sessions(spark, root, f"{work_root(spark)}/warehouse")


def upsert_user_features(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Merges the CRM snapshot into a new, empty feature table twice; the second merge changes nothing."""
    target = scratch_path(spark, "crm-user-features")
    quarantine = scratch_path(spark, "crm-quarantine")
    snapshot = read_source(spark, root, "user_features", checked=True)
    crm.merge_user_features(spark, snapshot, target, quarantine)
    return crm.merge_user_features(spark, snapshot, target, quarantine)


def export_user_csv(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Writes the modelling table as user-level CSV and returns the files read back."""
    path = scratch_path(spark, "user-csv")
    user_csv.write_user_csv(matching.materialize(_psm(spark, root, study)), path)
    return user_csv.read_user_csv(spark, path)


def import_user_csv(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Reads the user-level CSV written by the export back into the modelling table's layout."""
    path = scratch_path(spark, "user-csv")
    user_csv.write_user_csv(matching.materialize(_psm(spark, root, study)), path)
    return user_csv.user_csv_to_model_table(user_csv.read_user_csv(spark, path))


# The whole measurement -----------------------------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return tuple(_t(spark, root, n) for n in ("impressions", "conversions", "site_sessions", "user_features", "budget_plans"))


def propensity_match(spark: SparkSession, root: str, study: Study = DEFAULT) -> DataFrame:
    """Stratified matching on the fitted propensity logit, the method's own score."""
    return pipeline.propensity_match(matching.materialize(_psm(spark, root, study)), study)


def measure_incrementality(spark: SparkSession, root: str, study: Study = DEFAULT, score: str = "propensity") -> DataFrame:
    """Runs the whole measurement into a new folder under the work folder; returns the manifest of stored tables."""
    return pipeline.measure_incrementality(spark, *_inputs(spark, root), scratch_path(spark, "measurement"), study, score)


def monthly_refresh(
    spark: SparkSession, root: str, study: Study = DEFAULT, month: str | None = None, target_root: str | None = None
) -> DataFrame:
    """Refreshes one month (by default the study's last) in the four monthly reporting tables.

    Without `target_root` the tables go to a new folder under the work folder.
    """
    month = month or study.window_end.strftime("%Y-%m")
    target = target_root or scratch_path(spark, "monthly-reporting")
    return pipeline.monthly_refresh(spark, *_inputs(spark, root), month, target, work_root(spark), study)
