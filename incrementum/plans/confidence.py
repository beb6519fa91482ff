"""How certain the decision to scale or cut an audience is, by resampling the treated users."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.functions import exact_amount, ratio
from incrementum.plans.lift import pairs_with_spend
from incrementum.plans.matching import materialize

AUDIENCE = ["channel", "audience_type"]
GROUP_USERS = 200_000
MAX_GROUPS = 1_000
CHUNK_USERS = 2_000


def _judged(totals: DataFrame, per: list[str]) -> DataFrame:
    """Add conversions_per_1000_eur and the decision, which compares it with the ratio over all rows that agree in `per`."""
    together = Window.partitionBy(*per)
    own = 1000 * ratio("incremental_conversions", "spend_eur")
    overall = 1000 * ratio(F.sum("incremental_conversions").over(together), F.sum("spend_eur").over(together))
    scale = (F.col("incremental_conversions") > 0) & (own >= overall)
    return totals.select("*", own.alias("conversions_per_1000_eur"), F.when(scale, "Scale").otherwise("Cut").alias("decision"))


def resampled_totals(rows: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Spend and incremental conversions per audience in each of `resamples` draws of all users with replacement.

    `rows` has one row per treated_user_id and audience. Users are split into groups by a hash. How many of a draw's
    users fall in each group is settled first, and each task then draws that many from its own group, a few thousand
    users at a time. This gives the same distribution as drawing from one list, without ever holding that list, and
    depends on the users and the seed alone.
    """
    n_users = rows.select("treated_user_id").distinct().count()
    n_groups = min(MAX_GROUPS, 1 + n_users // GROUP_USERS)
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64("treated_user_id"), F.lit(n_groups)).cast("int"))
    sizes = np.zeros(n_groups)
    # One row per group, at most MAX_GROUPS.
    for r in grouped.groupBy("_group").agg(F.count_distinct("treated_user_id").alias("n")).collect():
        sizes[r["_group"]] = r["n"]
    per_group = np.random.default_rng(seed).multinomial(n_users, sizes / max(n_users, 1), size=resamples) if n_users else None

    def draw(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([seed, int(key[0])])
        pdf = pdf.sort_values(["treated_user_id", *AUDIENCE], ignore_index=True)
        user = pd.factorize(pdf["treated_user_id"])[0]
        audience = pdf.groupby(AUDIENCE, sort=True).ngroup().to_numpy()
        amounts = pdf[["spend_eur", "incremental_conversions"]].to_numpy(dtype=float)
        totals = np.zeros((audience.max() + 1, resamples, 2))
        to_draw, n = per_group[:, key[0]], user[-1] + 1
        for first in range(0, n, CHUNK_USERS):
            size = min(CHUNK_USERS, n - first)
            here = rng.binomial(to_draw, size / (n - first))
            times = rng.multinomial(here, np.full(size, 1 / size))
            lo, hi = np.searchsorted(user, [first, first + size])
            for a in np.unique(audience[lo:hi]):
                own = lo + np.flatnonzero(audience[lo:hi] == a)
                totals[a] += times[:, user[own] - first] @ amounts[own]
            to_draw = to_draw - here
        names = pdf[AUDIENCE].drop_duplicates().sort_values(AUDIENCE)
        return pd.concat(
            pd.DataFrame({"channel": c, "audience_type": t, "resample": np.arange(resamples), "_spend": s[:, 0], "_incremental": s[:, 1]})
            for (c, t), s in zip(names.itertuples(index=False), totals)
        )

    drawn = grouped.groupBy("_group").applyInPandas(draw, "channel string, audience_type string, resample int, _spend double, _incremental double")
    return drawn.groupBy(*AUDIENCE, "resample").agg(
        F.sum(exact_amount("_spend")).cast("double").alias("spend_eur"), F.sum("_incremental").alias("incremental_conversions")
    )


def decision_confidence(mp: DataFrame, treated: DataFrame, resamples: int = 4000, seed: int = 42) -> DataFrame:
    """The scale-or-cut decision per channel and audience, and how often it stands when other users had been reached.

    An audience is scaled when its ads added conversions, and at least as many per euro as all pairs together. Users
    are drawn with all their pairs, since these share one person's behaviour. `certainty` is the share of draws with
    the same decision; the bounds hold the middle 95 % of conversions per 1,000 euros, draws without spend left out.
    """
    own = pairs_with_spend(mp, treated).groupBy("treated_user_id", *AUDIENCE).agg(
        F.count("*").alias("matched_pairs"),
        F.coalesce(F.sum(exact_amount("total_spend_eur")), F.lit(0)).alias("_spend"),
        F.sum("incremental").alias("incremental_conversions"),
    )
    own = materialize(own)
    totals = own.groupBy(*AUDIENCE).agg(
        F.sum("matched_pairs").alias("matched_pairs"),
        F.sum("_spend").cast("double").alias("spend_eur"),
        F.sum("incremental_conversions").alias("incremental_conversions"),
    )
    rows = own.select("treated_user_id", *AUDIENCE, F.col("_spend").cast("double").alias("spend_eur"), "incremental_conversions")
    drawn = _judged(resampled_totals(rows, resamples, seed), ["resample"])
    spread = drawn.groupBy(*AUDIENCE).agg(
        F.avg((F.col("decision") == "Scale").cast("int")).alias("_scaled"),
        F.percentile("conversions_per_1000_eur", 0.025).alias("low_per_1000_eur"),
        F.percentile("conversions_per_1000_eur", 0.975).alias("high_per_1000_eur"),
    )
    certainty = F.when(F.col("decision") == "Scale", F.col("_scaled")).otherwise(1 - F.col("_scaled"))
    return _judged(totals, []).join(spread, AUDIENCE).select(
        *AUDIENCE, "matched_pairs", "spend_eur", "incremental_conversions", "conversions_per_1000_eur", "decision",
        certainty.alias("certainty"), "low_per_1000_eur", "high_per_1000_eur",
    )
