import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from incrementum.plans import anchored

DAY0 = datetime(2025, 8, 1, tzinfo=timezone.utc)
ROWS = "user_id long, channel string, audience_type string, country string, treatment int"


def at(days=0.0, micros=0):
    return DAY0 + timedelta(days=days, microseconds=micros)


def plain(ts):
    return ts if ts is None or ts.tzinfo else ts.astimezone(timezone.utc)


def test_anchors(spark):
    psm = spark.createDataFrame(
        [(1, "meta", "a", "FR", 1), (2, "meta", "a", "FR", 1), (3, "meta", "a", None, 1), (8, None, None, "FR", 0), (9, None, None, "DE", 0), (7, None, None, None, 0)], ROWS
    )
    treated = spark.createDataFrame(
        [(1, "meta", "a", "FR", at(5)), (2, "meta", "a", "FR", at(2)), (3, "meta", "a", None, at(3)), (4, "meta", "a", "FR", at(0))],
        "user_id long, channel string, audience_type string, country string, first_impression_ts timestamp",
    )
    got = {r["user_id"]: plain(r["anchor_ts"]) for r in anchored.anchors(psm, treated).collect()}
    # User 4 has no modelling row; of two rows the earlier is the lower median.
    assert got == {1: at(5), 2: at(2), 3: at(3), 8: at(2), 9: None, 7: None}


def test_purchases_and_lift(spark):
    """Two pairs worked out by hand: range ends count, and a purchase just before the anchor is a placebo only."""
    rows = [(1, "meta", "a", "FR", 1, at(10)), (2, "meta", "a", "FR", 1, at(10)), (8, None, None, "FR", 0, at(10)), (9, None, None, "FR", 0, at(10)), (5, None, None, None, 0, None)]
    bought = [(1, at(17)), (1, at(17)), (2, at(17, 1)), (2, at(10, -1)), (8, at(3)), (9, at(3, -1)), (5, at(10)), (None, at(10))]
    rows = spark.createDataFrame(rows, ROWS + ", anchor_ts timestamp")
    outcomes = anchored.purchases_around(rows, spark.createDataFrame(bought, "user_id long, conversion_ts timestamp"))
    assert {r["user_id"]: (r["converted_window"], r["converted_before"]) for r in outcomes.collect()} == {
        1: (1, 0), 2: (0, 1), 8: (0, 1), 9: (0, 0), 5: (0, 0)
    }
    pairs = spark.createDataFrame([(1, 8, "meta", "a", "FR"), (2, 9, "meta", "a", "FR")], "treated_user_id long, control_user_id long, channel string, audience_type string, country string")
    (got,) = anchored.post_exposure_lift(pairs, outcomes).collect()
    assert (got["matched_pairs"], got["treated_cvr"], got["control_cvr"], got["incremental_cvr"], got["lift_rate"]) == (2, 0.5, 0, 0.5, 1)
    assert (got["placebo_cvr_gap"], got["placebo_p_value"]) == (0, 1)
    assert got["p_value"] == pytest.approx(math.erfc(0.5 / math.sqrt(0.25 * 0.75) / math.sqrt(2)))


@pytest.mark.parametrize("url, paid", [
    ("https://s.example/x?utm_medium=paid", True), ("https://s.example/x?a=1&utm_medium=paid&b=2", True), ("https://s.example/?utm_medium=paid#top", True),
    ("https://s.example/?utm_medium=email&utm_medium=paid", True), ("https://s.example/?utm_medium=Paid", False), ("https://s.example/?utm_medium=paid_social", False),
    ("https://s.example/?x_utm_medium=paid", False), ("https://s.example/#?utm_medium=paid", False), ("https://s.example/utm_medium=paid", False), (None, False),
])
def test_paid_visits(spark, url, paid):
    row = spark.createDataFrame([(url,)], "url string").select(anchored.is_paid_visit("url").alias("paid")).first()
    assert row["paid"] == paid


def test_covariates_equal_plain_counts(spark):
    rng = random.Random(3)
    some_time = lambda: at(rng.randint(0, 80), rng.choice([-1, 0, 1]))
    rows = [(u, c, "a", "FR", 1, some_time()) for u in range(12) for c in ("meta", "tiktok")] + [(u, None, None, "FR", 0, at(40)) for u in range(12, 20)] + [(20, None, None, None, 0, None)]
    visits = [(rng.choice([*range(21), None]), some_time(), rng.choice(["/?utm_medium=paid", "/"])) for _ in range(400)]
    orders = [(rng.choice([*range(21), None]), f"o{i}", some_time()) for i in range(60)]
    crm = [(u, some_time()) for u in range(21)]

    def covariates(visits, orders):
        found = anchored.pre_exposure_covariates(
            spark.createDataFrame(rows, ROWS + ", anchor_ts timestamp"),
            spark.createDataFrame([*orders, *orders[:9]], "user_id long, conversion_id string, conversion_ts timestamp"),
            spark.createDataFrame(visits, "user_id long, session_ts timestamp, landing_url string"),
            spark.createDataFrame(crm, "user_id long, updated_ts timestamp"),
        )
        return {(r["user_id"], r["channel"]): tuple(r)[6:] for r in found.collect()}

    want = {}
    for user, channel, _, _, _, anchor in rows:
        if anchor is None:
            want[user, channel] = (None,) * 4
            continue
        before = [(t, url) for u, t, url in visits if u == user and t < anchor]
        want[user, channel] = (
            sum(t >= anchor - timedelta(days=30) and "paid" not in url for t, url in before),
            (anchor - max(t for t, _ in before)).days if before else None,
            sum(u == user and t < anchor for u, _, t in orders),
            dict(crm)[user] > anchor,
        )
    got = covariates(visits, orders)
    assert got == want
    later = [(r[0], r[5]) for r in rows if r[5]]
    more_visits = [(u, t, "/") for u, t in later if all(t >= a for v, a in later if v == u)]
    assert covariates(visits + more_visits, orders + [(u, f"late{i}", t) for i, (u, t, _) in enumerate(more_visits)]) == want
