import os

import numpy as np
import pandas as pd
import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from incrementum import jobs
from incrementum.plans import features, matching, propensity, uplift
from incrementum.plans.sql import reference_sql

KEY = ["user_id", "channel", "audience_type", "country"]


@pytest.mark.parametrize("name", ["ordinal_features", "logit_scores", "propensity_auc"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, root), reference_sql(name), root)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def psm(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    df = matching.materialize(jobs._psm(spark, root))
    return df, df.toPandas()


def _design(pdf: pd.DataFrame) -> pd.DataFrame:
    """The one-hot design matrix built independently with pandas."""
    out = pd.DataFrame(index=pdf.index)
    for c in features.NUMERIC:
        out[c] = pdf[c].fillna(0).astype(float)
    out["email_subscriber"] = pdf["email_subscriber"].map({True: 1.0, False: 0.0}).fillna(0.0)
    for c in features.ONE_HOT:
        levels = sorted(pdf[c].dropna().unique())
        for level in levels[1:]:
            out[f"{c}_{level}"] = (pdf[c] == level).astype(float)
    return out


def _newton(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Minimise sum log loss + ||w||^2 / (2c), intercept unpenalised, by Newton's method."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + pen @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-xa @ w))


def test_one_hot_long_form(spark, psm):
    df, pdf = psm
    got = features.one_hot_features(df).toPandas()
    design = _design(pdf)
    assert len(got) == len(pdf) * design.shape[1]
    assert sorted(got["feature"].unique()) == sorted(design.columns)
    wide = got.pivot_table(index=KEY, columns="feature", values="value", dropna=False).reset_index()
    merged = pdf[KEY].join(design).merge(wide, on=KEY, suffixes=("", "_spark"))
    for c in design.columns:
        assert np.allclose(merged[c], merged[f"{c}_spark"])


def test_standardised_moments(spark, psm):
    df, _ = psm
    got = features.standardise_features(features.one_hot_features(df)).toPandas()
    for _, g in got.groupby("feature"):
        assert abs(g["value"].mean()) < 1e-9
        sd = g["value"].std(ddof=0)
        assert abs(sd - 1) < 1e-9 or sd < 1e-12


def test_propensity_matches_newton(spark, psm):
    df, pdf = psm
    design = _design(pdf)
    x = design.to_numpy()
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    expected = _newton(z, pdf["treatment"].to_numpy(dtype=float))
    got = propensity.propensity_scores(df).toPandas()
    ref = pdf[KEY].assign(expected=expected)
    m = ref.merge(got, on=KEY)
    assert len(m) == len(pdf)
    assert np.abs(m["expected"] - m["propensity_score"]).max() < 1e-5


def test_ordinal_model_matches_newton(spark, psm):
    df, pdf = psm
    codes = features.ordinal_features(df).toPandas()
    m = pdf.merge(codes, on=KEY)
    x = np.column_stack(
        [m[c].fillna(0).astype(float) for c in features.NUMERIC]
        + [m["email_subscriber"].map({True: 1.0, False: 0.0}).fillna(0.0)]
        + [m[c].astype(float) for c in propensity.ORDINAL_MODEL_CODES]
    )
    expected = np.clip(_newton(x, m["treatment"].to_numpy(dtype=float)), 1e-6, 1 - 1e-6)
    got = propensity.propensity_scores_ordinal(df).toPandas()
    chk = m[KEY].assign(expected=expected).merge(got, on=KEY)
    assert np.abs(chk["expected"] - chk["ps"]).max() < 1e-5


def test_hundred_thousand_levels_are_numbered_and_fitted(spark):
    n = 100_000
    row = ["id AS user_id", "'meta' AS channel", "'a' AS audience_type", "'FR' AS country", "CAST(id % 2 AS INT) AS treatment", "id % 7 AS n_prior_purchases",
           "id % 5 AS n_organic_sessions_30d", "id % 3 AS days_since_last_visit", "true AS email_subscriber", "CAST(NULL AS STRING) AS age_group",
           "'mobile' AS device_type", "IF(id % 4 = 0, NULL, 'gold') AS loyalty_tier", "lpad(id, 6, '0') AS category_affinity"]
    df = spark.range(0, n, 1, 8).selectExpr(*row)
    codes = features.ordinal_features(df)
    assert codes.where("category_affinity_enc = user_id AND age_group_enc = 0").count() == n
    design, size = features.one_hot_design(df)
    assert size == 4 + n - 1
    assert propensity.fit_scores(design).where("_p > 0 AND _p < 1").count() == n


def test_uplift_equals_two_plain_models(spark, psm):
    """Both models, fitted on the CRM rows of their side, score every CRM row; tenths follow the uplift."""
    df, modelling = psm
    crm = modelling.drop_duplicates("user_id").reset_index(drop=True)
    columns = ["user_id", "country", *features.ONE_HOT[:4], *features.NUMERIC, "email_subscriber"]
    users = df.dropDuplicates(["user_id"]).select(*columns)
    # Users outside both sides are scored too.
    known = df.where("user_id % 7 <> 0")
    got = uplift.uplift_scores(users, known).toPandas().sort_values("user_id", ignore_index=True)
    crm = users.toPandas().merge(crm[["user_id", "treatment", "converted"]]).sort_values("user_id", ignore_index=True)
    x = _design(crm)
    x = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).to_numpy()
    for name, arm in (("p_exposed", 1), ("p_unexposed", 0)):
        own = ((crm["treatment"] == arm) & (crm["user_id"] % 7 != 0)).to_numpy()
        xa = np.hstack([np.ones((own.sum(), 1)), x[own]])
        y = crm["converted"].to_numpy()[own]
        if y.min() == y.max():
            assert (got[name] == y.min()).all()
            continue
        # The weights follow from the fitted log-odds, and then score all rows.
        p = _newton(x[own], y)
        w = np.linalg.lstsq(xa, np.log(p / (1 - p)), rcond=None)[0]
        assert np.allclose(got[name], 1 / (1 + np.exp(-(w[0] + x @ w[1:]))), atol=1e-4)
    sizes = got["target_tenth"].value_counts()
    assert len(got) == len(crm) and sizes.max() - sizes.min() <= 1
    ranges = got.groupby("target_tenth")["uplift"].agg(["min", "max"])
    assert (ranges["min"].to_numpy()[:-1] >= ranges["max"].to_numpy()[1:]).all()


def test_uplift_with_one_outcome_or_side(spark, psm):
    df, _ = psm
    users = df.dropDuplicates(["user_id"])
    buyers = df.where("treatment = 1").withColumn("converted", F.lit(1))
    rows = uplift.uplift_scores(users, buyers).select("p_exposed", "p_unexposed", "uplift", "target_tenth").distinct().collect()
    assert [tuple(r) for r in rows] == [(1.0, None, None, None)]
