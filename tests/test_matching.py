import os

import pandas as pd
import pytest
from reference_matching import exclusive, global_match, stratified

from incrementum import jobs


def _as_set(df):
    return {
        (r["treated_user_id"], r["channel"], r["audience_type"], r["country"], r["control_user_id"])
        for r in df.collect()
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    psm = jobs._psm(spark, root).toPandas()
    return root, psm


def test_stratified_equals_brute_force(spark, case):
    root, psm = case
    got = jobs.stratified_match(spark, root)
    rows = got.collect()
    assert all(r["ps_distance"] <= 0.01 for r in rows)
    assert _as_set(got) == stratified(psm)


def test_sharded_equals_brute_force(spark, case):
    root, psm = case
    got = jobs.sharded_match(spark, root)
    assert all(r["shard"] == r["treated_user_id"] % 8 for r in got.collect())
    assert _as_set(got) == stratified(psm, shards=8)


def test_exclusive_equals_brute_force(spark, case):
    root, psm = case
    got = jobs.stratified_match_exclusive(spark, root)
    pairs = _as_set(got)
    assert len({p[4] for p in pairs}) == len(pairs)
    assert pairs == exclusive(psm)


def test_caliper_match_equals_brute_force(spark, case):
    root, psm = case
    assert _as_set(jobs.caliper_match(spark, root)) == global_match(psm)


def test_matched_pairs_outcomes(spark, case):
    root, psm = case
    mp = jobs.matched_pairs(spark, root).toPandas()
    pairs = stratified(psm)
    assert len(mp) == len(pairs)
    conv = psm[psm["treatment"] == 0].set_index("user_id")["converted"]
    assert (mp["control_converted"] == mp["control_user_id"].map(conv)).all()
    assert (mp["incremental"] == mp["treated_converted"] - mp["control_converted"]).all()


def test_match_rates_totals(spark, case):
    root, psm = case
    mr = jobs.match_rates(spark, root).toPandas()
    overall = mr[mr["scope"] == "overall"].iloc[0]
    assert overall["n_treated"] == int((psm["treatment"] == 1).sum())
    assert overall["matched_pairs"] == len(stratified(psm))
    seg = mr[mr["scope"] == "segment"]
    assert seg["matched_pairs"].sum() == overall["matched_pairs"]
    assert not seg[seg["skipped"]]["matched_pairs"].any()


def test_windowed_equals_reference(spark, case):
    from reference_matching import windowed

    root, psm = case
    sample = jobs.seeded_sample(spark, root).toPandas()
    got = jobs.windowed_match(spark, root)
    assert _as_set(got) == windowed(sample, psm)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seeded_sample_matches_reference_sql(spark, scale):
    from oracle import assert_same_rows

    from incrementum.plans.sql import reference_sql

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(jobs.seeded_sample(spark, root), reference_sql("seeded_sample"), root)
