"""Propensity of exposure: L2 logistic regression with MLlib, scored on the training rows.

The model minimises the summed log loss plus ||w||^2 / (2C) with an
unpenalised intercept. MLlib minimises the mean log loss plus
regParam * ||w||^2 / 2, so regParam = 1 / (C * n) gives the same optimum;
its internal standardisation is switched off because the objective is stated
on the features as given. Training is distributed (L-BFGS over partitions);
only the coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incrementum.config import DEFAULT, Study
from incrementum.functions import clipped_logit
from incrementum.plans import diagnostics, matching
from incrementum.plans.cohorts import PSM_DATASET_CTE
from incrementum.plans.features import KEY, NUMERIC, level_codes, one_hot_design, plain_columns, with_codes


def fit_model(df: DataFrame, study: Study = DEFAULT, label: str = "treatment") -> LogisticRegressionModel:
    """The L2 logistic regression of `label` on the vectors `_x`; it adds the probabilities of 0 and 1 as `_prob`."""
    n = df.count()
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        regParam=1.0 / (study.inverse_reg * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=study.max_iter,
        tol=study.tol,
        probabilityCol="_prob",
        rawPredictionCol="_raw",
        predictionCol="_pred",
    )
    return lr.fit(df.withColumn("_y", F.col(label).cast("double")))


def fit_scores(df: DataFrame, study: Study = DEFAULT, label: str = "treatment") -> DataFrame:
    """Fit the regression on `df` and add `_p`, the fitted probability of `label`."""
    scored = fit_model(df, study, label).transform(df)
    return scored.withColumn("_p", vector_to_array("_prob").getItem(1)).drop("_x", "_prob", "_raw", "_pred")


def propensity_scores(psm: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """Fitted probability of exposure per modelling row from the standardised one-hot design."""
    scored = fit_scores(one_hot_design(psm)[0], study)
    return scored.select(
        *KEY,
        F.col("treatment").cast("int"),
        F.col("_p").alias("propensity_score"),
        clipped_logit("_p", study.prob_clip).alias("logit_ps"),
    )


ORDINAL_MODEL_CODES = ("country_enc", "age_group_enc", "device_type_enc", "loyalty_tier_enc")


def ordinal_design(psm: DataFrame, codes: Sequence[str] = ORDINAL_MODEL_CODES) -> tuple[DataFrame, int]:
    """The demo model's unscaled features, the three counts, the email flag and ordinal codes, as vectors `_x`, and their length."""
    columns = [c.removesuffix("_enc") for c in codes]
    coded = with_codes(psm, level_codes(psm, columns, "unknown"), columns, "unknown").select(*KEY, "treatment", *plain_columns(), *codes)
    names = [*NUMERIC, "email_subscriber", *codes]
    return VectorAssembler(inputCols=names, outputCol="_x").transform(coded).select(*KEY, "treatment", "_x"), len(names)


def propensity_scores_ordinal(psm: DataFrame, study: Study = DEFAULT) -> DataFrame:
    """The demo model: eight unscaled features, four of them ordinal codes; probabilities clipped."""
    scored = fit_scores(ordinal_design(psm)[0], study)
    eps = study.prob_clip
    ps = F.least(F.greatest(F.col("_p"), F.lit(eps)), F.lit(1.0 - eps))
    return scored.select(
        *KEY,
        F.col("treatment").cast("int"),
        ps.alias("ps"),
        clipped_logit("_p", eps).alias("logit_ps"),
    )


FEATURE_SETS: dict[str, Callable[[DataFrame], tuple[DataFrame, int]]] = {
    "one_hot": one_hot_design,
    "ordinal": ordinal_design,
    "ordinal_no_country": partial(ordinal_design, codes=ORDINAL_MODEL_CODES[1:]),
}
"""Named designs: each gives a modelling table's feature vectors and their length."""


def compare_models(
    spark: SparkSession, psm: DataFrame, study: Study = DEFAULT, feature_sets: Mapping[str, Callable] = FEATURE_SETS
) -> DataFrame:
    """Fit, match and judge one propensity model per feature set, to choose the one to match on.

    A good fit (auc, log_loss) is no aim in itself: what counts are many matched pairs whose covariates agree, so that
    max_abs_smd, the worst balance after matching, is small.
    """
    rows = []
    for name, design in feature_sets.items():
        table, n_features = design(psm)
        fitted = fit_scores(table, study).select(*KEY, F.col("treatment").cast("int").alias("treatment"), "_p", clipped_logit("_p", study.prob_clip).alias("score"))
        fitted = matching.materialize(fitted)
        given = F.when(F.col("treatment") == 1, F.col("_p")).otherwise(1 - F.col("_p"))
        loss = fitted.agg(F.avg(-F.log(F.least(F.greatest(given, F.lit(study.prob_clip)), F.lit(1 - study.prob_clip))))).first()[0]
        pairs = matching.materialize(matching.stratified_match(fitted.select(*KEY, "treatment", "score"), study))
        worst = diagnostics.balance_report(psm, pairs, study).agg(F.max(F.abs("smd_after"))).first()[0]
        rows.append((name, n_features, propensity_auc(spark, fitted, "_p").first()[0], loss, pairs.count(), worst))
    return spark.createDataFrame(rows, "model string, n_features int, auc double, log_loss double, matched_pairs long, max_abs_smd double")


def logit_scores(psm: DataFrame, p: Column, study: Study = DEFAULT) -> DataFrame:
    """Clipped log-odds of a probability column; NULL stays NULL."""
    return psm.select(*KEY, p.cast("double").alias("p"), clipped_logit(p.cast("double"), study.prob_clip).alias("logit_ps"))


def propensity_auc(spark: SparkSession, scored: DataFrame, score: str = "score", label: str = "treatment") -> DataFrame:
    """In-sample ROC AUC of a score against treatment, ties counting half; NULL if an arm is empty.

    MLlib's evaluator with numBins=0 sorts scores with a distributed sort and
    keeps every distinct threshold, which equals the rank formula with tied
    scores counting half.
    """
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("t"), F.count_if(F.col(label) == 0).alias("c")
    ).first()
    schema = T.StructType([T.StructField("auc", T.DoubleType())])
    if not counts["t"] or not counts["c"]:
        return spark.createDataFrame([(None,)], schema)
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_y", metricName="areaUnderROC", numBins=0)
    auc = ev.evaluate(scored.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y")))
    return spark.createDataFrame([(float(auc),)], schema)


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default parameters; the tests
# run it on DuckDB and compare rows with the jobs above.

LOGIT_SCORES_SQL = f"""WITH {PSM_DATASET_CTE.strip()}, p AS (
    SELECT user_id, channel, audience_type, country, n_prior_purchases / 20.0 AS p FROM psm
)
SELECT user_id, channel, audience_type, country, p,
       CASE WHEN p IS NOT NULL THEN ln(least(greatest(p, 1e-6), 1 - 1e-6) / (1 - least(greatest(p, 1e-6), 1 - 1e-6))) END
           AS logit_ps
FROM p"""

PROPENSITY_AUC_SQL = f"""WITH {PSM_DATASET_CTE.strip()}, s AS (
    SELECT treatment, (COALESCE(n_prior_purchases, 0) * 64 + COALESCE(days_since_last_visit, 0)) / 256.0 AS score FROM psm
), ranked AS (
    SELECT treatment, RANK() OVER (ORDER BY score) + (COUNT(*) OVER (PARTITION BY score) - 1) / 2.0 AS r FROM s
), rank_sums AS (
    SELECT SUM(CASE WHEN treatment = 1 THEN r END) AS r_t,
           COUNT(*) FILTER (WHERE treatment = 1) AS n_t,
           COUNT(*) FILTER (WHERE treatment = 0) AS n_c
    FROM ranked
)
SELECT CASE WHEN n_t > 0 AND n_c > 0 THEN (r_t - n_t * (n_t + 1) / 2.0) / (n_t * n_c) END AS auc FROM rank_sums"""
