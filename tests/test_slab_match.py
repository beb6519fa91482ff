import random

import pandas as pd
import pytest
from reference_matching import exclusive, global_match, stratified

from incrementum.config import DEFAULT
from incrementum.plans import matching

SEG = ["channel", "audience_type", "country"]


def modelling_rows(seed, n_treated, n_controls, levels, reach):
    """Treated and control rows whose scores crowd on few levels, so rows compete across slab borders."""
    rng = random.Random(seed)
    score = lambda: rng.randint(0, levels) * reach
    treated = {(rng.randint(1, 400), rng.choice("ab"), rng.choice("xy"), rng.choice(["FR", "GB", None])) for _ in range(n_treated)}
    rows = [(*t, 1, score()) for t in sorted(treated, key=str)]
    rows += [(i, None, None, rng.choice(["FR", "GB", None]), 0, score()) for i in range(1000, 1000 + n_controls)]
    return pd.DataFrame(rows, columns=["user_id", *SEG, "treatment", "score"])


def as_set(df):
    return {(r["treated_user_id"], r["channel"], r["audience_type"], r["country"], r["control_user_id"]) for r in df.collect()}


@pytest.mark.parametrize("seed, n_treated, n_controls, levels, reach, slab_rows", [
    (1, 300, 300, 400, 0.25, 60),  # about as many controls as treated rows
    (2, 500, 90, 300, 0.125, 40),  # controls run out, so rows search far over many slabs
    (3, 200, 600, 12, 0.5, 30),  # few scores, each with more rows than a slab
])
def test_small_slabs_equal_one_pass(spark, seed, n_treated, n_controls, levels, reach, slab_rows):
    rows = modelling_rows(seed, n_treated, n_controls, levels, reach)
    study = DEFAULT.with_(caliper=8 * reach, min_per_arm=1)
    scored = spark.createDataFrame(
        [tuple(None if pd.isna(v) else v for v in r) for r in rows.astype(object).itertuples(index=False)],
        "user_id long, channel string, audience_type string, country string, treatment int, score double",
    )
    want = stratified(rows, study.caliper, 1)
    assert want and as_set(matching.stratified_match(scored, study, slab_rows=slab_rows)) == want
    assert as_set(matching.caliper_match(scored, study, slab_rows=slab_rows)) == global_match(rows, study.caliper)
    assert as_set(matching.exclusive_match(scored, study, slab_rows=slab_rows)) == exclusive(rows, study.caliper, 1)


def test_ids_beyond_double_precision(spark):
    big = 2**62
    rows = [(big + i, "a", "x", "FR", 1, i / 4) for i in range(40)] + [(big + 1001 + 2 * i, None, None, "FR", 0, i / 4) for i in range(30)]
    scored = spark.createDataFrame(rows, "user_id long, channel string, audience_type string, country string, treatment int, score double")
    study = DEFAULT.with_(caliper=2.0, min_per_arm=1)
    want = global_match(pd.DataFrame(rows, columns=["user_id", *SEG, "treatment", "score"]), study.caliper)
    assert len(want) == 30 and as_set(matching.caliper_match(scored, study, slab_rows=12)) == want
