"""Whom to reach: how much ads are expected to change each user's chance of buying."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.config import DEFAULT, Study
from incrementum.operators.ranking import with_position
from incrementum.plans.features import one_hot_design
from incrementum.plans.matching import materialize
from incrementum.plans.propensity import fit_model


def uplift_scores(user_features: DataFrame, psm: DataFrame, study: Study = DEFAULT, groups: int = 10) -> DataFrame:
    """Chance of buying with and without ads for every CRM user, their difference and its tenth.

    One model is fitted on the exposed users of the modelling table and one on the others; both score all users of
    `user_features`, whose columns alone are the features. If all users of one side had the same outcome, it is the
    probability; without any users on a side its probability, the uplift and the tenth are NULL. `target_tenth` 1
    holds the users worth reaching most, ties in order of user_id; those who buy anyway rank low.
    """
    outcomes = psm.groupBy("user_id").agg(F.max("treatment").alias("exposed"), F.max("converted").alias("converted"))
    nothing = F.lit(None).cast("string")
    design, _ = one_hot_design(user_features.withColumns({"channel": nothing, "audience_type": nothing, "treatment": F.lit(None).cast("int")}))
    users = materialize(design.select("user_id", "_x").join(outcomes, "user_id", "left"))
    scored = users
    for name, arm in (("p_exposed", 1), ("p_unexposed", 0)):
        own = users.where(F.col("exposed") == arm)
        least, most = own.agg(F.min("converted"), F.max("converted")).first()
        if least == most:
            scored = scored.withColumn(name, F.lit(least).cast("double"))
        else:
            scored = fit_model(own, study, "converted").transform(scored).withColumn(name, vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred")
    scored = scored.select("user_id", "p_exposed", "p_unexposed", (F.col("p_exposed") - F.col("p_unexposed")).alias("uplift"))
    placed = with_position(scored, [F.desc("uplift"), F.asc("user_id")], materialize)
    tenth = F.floor(F.col("position") * groups / F.lit(max(users.count(), 1))).cast("int") + 1
    return placed.select("user_id", "p_exposed", "p_unexposed", "uplift", F.when(F.col("uplift").isNotNull(), tenth).alias("target_tenth"))
