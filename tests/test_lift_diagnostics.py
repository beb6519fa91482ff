import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from incrementum.functions.columns import erfc
from incrementum import jobs
from incrementum.plans import diagnostics, lift, matching

SEG = ["channel", "audience_type", "country"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def study(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    m = jobs._Matched(spark, root)
    return root, m, m.mp.toPandas(), m.treated.toPandas(), m.psm.toPandas()


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol * max(1.0, abs(b))


def _by_seg(df):
    return {tuple(r[c] for c in SEG): r for r in df.to_dict("records")}


def test_segment_lift_and_significance(spark, study):
    _, m, mp, _, _ = study
    got = _by_seg(lift.segment_lift(m.mp).toPandas())
    sig = _by_seg(lift.lift_significance(m.mp).toPandas())
    for key, g in mp.groupby(SEG):
        n = len(g)
        xt, xc = g["treated_converted"].sum(), g["control_converted"].sum()
        tc, cc, ic = xt / n, xc / n, g["incremental"].mean()
        r = got[key]
        assert r["matched_pairs"] == n
        assert _close(r["treated_cvr"], float(np.round(tc, 4)))
        assert _close(r["incremental_cvr"], float(np.round(ic, 4)))
        assert _close(r["lift_rate"], None if tc == 0 else float(np.round(ic / tc, 3)))
        p = (xt + xc) / (2 * n)
        if 0 < p < 1:
            z = ((xt - xc) / n) / math.sqrt(2 * p * (1 - p) / n)
            pv = math.erfc(abs(z) / math.sqrt(2))
            assert _close(sig[key]["z"], z, 1e-12)
            assert abs(sig[key]["p_value"] - pv) < 1e-12
            assert r["significant_at_05"] == (pv < 0.05)
        else:
            assert sig[key]["z"] is None or math.isnan(sig[key]["z"])
            assert not r["significant_at_05"]


def test_incremental_cpa_full_key(spark, study):
    _, m, mp, treated, _ = study
    got = _by_seg(lift.incremental_cpa(m.mp, m.treated, full_key=True).toPandas())
    t = treated.rename(columns={"user_id": "treated_user_id"})
    j = mp.merge(t, on=["treated_user_id", *SEG], how="left")
    for key, g in j.groupby(SEG):
        inc = g["incremental"].mean() * len(g)
        spend = g["total_spend_eur"].sum()
        r = got[key]
        assert r["matched_pairs"] == len(g)
        assert _close(r["incremental_cpa"], None if inc == 0 else spend / inc)


def test_incremental_cpa_repeats_pairs_on_partial_key(spark, study):
    _, m, mp, treated, _ = study
    got = lift.incremental_cpa(m.mp, m.treated).toPandas()
    t = treated.rename(columns={"user_id": "treated_user_id", "country": "t_country"})
    j = mp.merge(t, on=["treated_user_id", "channel", "audience_type"], how="left")
    assert got["matched_pairs"].sum() == len(j)


def test_portfolio_and_extrapolated(spark, study):
    root, m, mp, treated, psm = study
    port = lift.portfolio_comparison(jobs.any_touch_totals(spark, root), m.mp, m.treated).toPandas()
    inc = port[port["measurement_type"] == "Incremental"].iloc[0]
    j = mp.merge(treated.rename(columns={"user_id": "treated_user_id"})[["treated_user_id", "total_spend_eur"]], on="treated_user_id")
    assert _close(inc["conversions"], float(j["incremental"].sum()))
    assert _close(inc["total_spend"], float(j["total_spend_eur"].sum()))
    ext = _by_seg(lift.incremental_cpa_extrapolated(m.mp, m.psm).toPandas())
    t = psm[psm["treatment"] == 1]
    for key, g in mp.groupby(SEG):
        rows = t[(t["channel"] == key[0]) & (t["audience_type"] == key[1]) & (t["country"] == key[2])]
        assert ext[key]["n_treated"] == len(rows)
        est = g["incremental"].mean() * len(rows)
        assert _close(ext[key]["incremental_cpa"], None if est == 0 else rows["total_spend_eur"].sum() / est)


def test_channel_and_audience(spark, study):
    _, m, mp, treated, _ = study
    ch = lift.channel_incremental_cpa(m.mp, m.treated).toPandas().set_index("channel")
    j = mp.merge(treated.rename(columns={"user_id": "treated_user_id"}), on=["treated_user_id", *SEG], how="left")
    for c, g in j.groupby("channel"):
        assert ch.loc[c, "matched_pairs"] == len(g)
        assert ch.loc[c, "incremental_conversions"] == g["incremental"].sum()
    au = lift.audience_lift(m.mp).toPandas().set_index("audience_type")
    for a, g in mp.groupby("audience_type"):
        assert _close(au.loc[a, "incremental_cvr"], g["incremental"].mean())


def test_smd_and_balance(spark, study):
    _, m, mp, _, psm = study
    feats = list(diagnostics.BALANCE_FEATURES)

    def ref(a, b):
        a, b = a.dropna().astype(float), b.dropna().astype(float)
        if len(a) < 2 or len(b) < 2:
            return None
        den = math.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 2)
        return 0.0 if den == 0 else (a.mean() - b.mean()) / den

    rep = diagnostics.balance_report(m.psm, m.pairs).toPandas().set_index("feature")
    t_rows = mp.merge(
        psm[psm["treatment"] == 1].rename(columns={"user_id": "treated_user_id"}), on=["treated_user_id", *SEG]
    )
    c_rows = mp[["control_user_id"]].merge(
        psm[psm["treatment"] == 0].drop(columns=SEG).rename(columns={"user_id": "control_user_id"}), on="control_user_id"
    )
    for f in feats:
        col = lambda d: d[f].astype("float") if f != "email_subscriber" else d[f].map({True: 1.0, False: 0.0})
        before = ref(col(psm[psm["treatment"] == 1]), col(psm[psm["treatment"] == 0]))
        after = ref(col(t_rows), col(c_rows))
        assert _close(rep.loc[f, "smd_before"], before, 1e-9)
        assert _close(rep.loc[f, "smd_after"], after, 1e-9)
        assert rep.loc[f, "balance_achieved"] == (after is not None and abs(after) < 0.1)


def test_score_histogram_matches_numpy(spark, study):
    _, m, _, _, psm = study
    hist = diagnostics.score_histogram(m.psm, m.pairs, matching.fixed_score()).toPandas()
    score = (psm["n_prior_purchases"].fillna(0) * 64 + psm["days_since_last_visit"].fillna(0)) / 256.0
    pairs = m.pairs.toPandas()
    series = {
        ("before", 1): score[psm["treatment"] == 1],
        ("before", 0): score[psm["treatment"] == 0],
        ("after", 1): pairs["treated_ps"],
        ("after", 0): pairs["control_ps"],
    }
    for (stage, arm), v in series.items():
        counts, edges = np.histogram(v.to_numpy(), bins=40)
        h = hist[(hist["stage"] == stage) & (hist["treatment"] == arm)].sort_values("bin")
        assert h["n"].tolist() == counts.tolist()
        assert np.allclose(h["bin_lo"].to_numpy(), edges[:-1])
        dens, _ = np.histogram(v.to_numpy(), bins=40, density=True)
        assert np.allclose(h["density"].to_numpy(), dens)


def test_p_values_keep_their_tail(spark):
    rows = spark.range(0, 301).select((F.col("id") / 10 / math.sqrt(2)).alias("x")).select("x", erfc("x").alias("p")).collect()
    assert all(math.isclose(r.p, math.erfc(r.x), rel_tol=1e-9) for r in rows)
