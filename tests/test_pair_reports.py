"""Reports on what matched pairs bought, against plain loops over made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from incrementum.plans import confidence, pair_orders

SEGMENT = "channel string, audience_type string, country string"
END = datetime(2025, 9, 30, tzinfo=timezone.utc)
DAY = timedelta(days=1)
SEGMENTS = [("meta", "retargeting_hot", "FR"), ("meta", "broad", "FR"), ("tiktok", "broad", "GB")]


@pytest.fixture(scope="module")
def made_up():
    """Pairs (treated, control, segment), first impressions with spend, and orders around them."""
    rng = random.Random(5)
    pairs = [(u, 100 + i, *s) for s in SEGMENTS for i, u in enumerate(rng.sample(range(40), 15))]
    edge = [END - 3 * DAY, END - 3 * DAY + timedelta(microseconds=1), END, END - timedelta(hours=5)]
    starts = {(p[0], *p[2:]): rng.choice([*edge, END - rng.randint(1, 12) * DAY - timedelta(hours=rng.randint(0, 23))]) for p in pairs}
    spend = {k: rng.choice([None, 0.25, 1.5, 4.0]) for k in starts}
    times = [*edge, END + timedelta(microseconds=1), END - DAY, END - 2 * DAY, END - 20 * DAY]
    orders = [
        (f"o{i}", rng.choice([*range(40), *range(100, 115)]), rng.choice([*times, END - timedelta(hours=rng.randint(0, 300))]), rng.choice([None, 0.0, 10.5, 99.0]), rng.choice([None, True, False]))
        for i in range(250)
    ]
    return pairs, starts, spend, orders


def tables(spark, made_up):
    pairs, starts, spend, orders = made_up
    return (
        spark.createDataFrame(pairs, f"treated_user_id long, control_user_id long, {SEGMENT}"),
        spark.createDataFrame([(*k, t, spend[k]) for k, t in starts.items()], f"user_id long, {SEGMENT}, first_impression_ts timestamp, total_spend_eur double"),
        spark.createDataFrame([*orders, *orders[:30]], "conversion_id string, user_id long, conversion_ts timestamp, revenue_eur double, is_first_purchase boolean"),
    )


def test_incremental_revenue_equals_plain_sums(spark, made_up):
    pairs, starts, spend, orders = made_up
    want = {}
    for treated, control, *segment in pairs:
        row = want.setdefault(tuple(segment), [0, 0.0, 0, 0.0, 0])
        start = starts[treated, *segment]
        row[0] += 1
        row[1] += spend[treated, *segment] or 0
        for user, sign in ((treated, 1), (control, -1)):
            own = [o for o in orders if o[1] == user and start <= o[2] <= END]
            row[2] += sign * len(own)
            row[3] += sign * sum(o[3] or 0 for o in own)
            row[4] += sign * any(o[4] for o in own)
    got = {tuple(r)[:3]: r for r in pair_orders.incremental_revenue(*tables(spark, made_up)).collect()}
    assert {k: list(r)[3:7] + [r["incremental_new_customers"]] for k, r in got.items()} == want
    for r in got.values():
        assert r["incremental_roas"] == pytest.approx(r["incremental_revenue_eur"] / r["spend_eur"])
        new = r["incremental_new_customers"]
        assert r["cost_per_new_customer"] == (pytest.approx(r["spend_eur"] / new) if new else None)


def test_pairs_without_orders_or_spend(spark, made_up):
    pairs, treated, orders = tables(spark, made_up)
    treated = treated.selectExpr("user_id", "channel", "audience_type", "country", "first_impression_ts", "double(null) AS total_spend_eur")
    for r in pair_orders.incremental_revenue(pairs, treated, orders.where("false")).collect():
        assert tuple(r)[3:] == (15, 0.0, 0, 0.0, None, 0, None)
    assert pair_orders.incremental_revenue(pairs.where("false"), treated, orders).count() == 0


def test_effect_by_day_equals_plain_counts(spark, made_up):
    pairs, starts, _, orders = made_up
    want = {}
    for treated, control, *segment in pairs:
        start, day = starts[treated, *segment], 0
        while start + (day + 1) * DAY <= END:
            row = want.setdefault(("retargeting" if "retargeting" in segment[1] else "prospecting", day), [0, 0, 0])
            row[0] += 1
            for i, user in ((1, treated), (2, control)):
                row[i] += sum(o[1] == user and start + day * DAY <= o[2] < start + (day + 1) * DAY for o in orders)
            day += 1
    rows = pair_orders.effect_by_day(*tables(spark, made_up)).orderBy("tactic", "day").collect()
    assert {(r["tactic"], r["day"]): [r["pairs"], r["treated_orders"], r["control_orders"]] for r in rows} == want
    total = {}
    for r in rows:
        assert r["daily_effect"] == (r["treated_orders"] - r["control_orders"]) / r["pairs"]
        total[r["tactic"]] = total.get(r["tactic"], 0) + r["daily_effect"]
        assert r["cumulative_effect"] == pytest.approx(total[r["tactic"]])


def made_up_outcomes(n=300):
    rng = random.Random(9)
    return [(u, *s, rng.choice([0.5, 2.0, 7.0]), rng.choices([-1, 0, 1], [1, 6, 2 + 2 * (s[0] == "tiktok")])[0]) for u in range(n) for s in SEGMENTS if rng.random() < 0.6]


@pytest.mark.parametrize("group_users, chunk_users", [(200_000, 2_000), (40, 7)])
def test_confidence_equals_drawing_from_one_list(spark, monkeypatch, group_users, chunk_users):
    """The split into groups of users and chunks leaves the distribution as it is."""
    monkeypatch.setattr(confidence, "GROUP_USERS", group_users)
    monkeypatch.setattr(confidence, "CHUNK_USERS", chunk_users)
    rows = made_up_outcomes()
    mp = spark.createDataFrame([(r[0], *r[1:4], r[5]) for r in rows], f"treated_user_id long, {SEGMENT}, incremental int")
    treated = spark.createDataFrame([(*r[:5], 1) for r in rows], f"user_id long, {SEGMENT}, total_spend_eur double, total_impressions long")
    result = confidence.decision_confidence(mp, treated)
    got = {tuple(r)[:2]: r for r in result.collect()}
    assert {tuple(r)[:2]: r for r in result.collect()} == got

    users = sorted({r[0] for r in rows})
    audiences = sorted({r[1:3] for r in rows})
    amounts = np.zeros((len(users), len(audiences), 2))
    for r in rows:
        amounts[users.index(r[0]), audiences.index(r[1:3])] += r[4:6]
    assert set(got) == set(audiences)

    def judged(totals):
        ratio = 1000 * totals[:, 1] / totals[:, 0]
        return ratio, (totals[:, 1] > 0) & (ratio >= 1000 * totals[:, 1].sum() / totals[:, 0].sum())

    ratio, scale = judged(amounts.sum(axis=0))
    rng = np.random.default_rng(1)
    drawn = [judged(amounts[rng.integers(len(users), size=len(users))].sum(axis=0)) for _ in range(4000)]
    for i, a in enumerate(audiences):
        low, high = np.percentile([d[0][i] for d in drawn], [2.5, 97.5])
        r = got[a]
        assert r["matched_pairs"] == sum(x[1:3] == a for x in rows)
        assert (r["conversions_per_1000_eur"], r["decision"]) == (pytest.approx(ratio[i]), "Scale" if scale[i] else "Cut")
        assert r["certainty"] == pytest.approx(np.mean([d[1][i] == scale[i] for d in drawn]), abs=0.05)
        assert [r["low_per_1000_eur"], r["high_per_1000_eur"]] == pytest.approx([low, high], abs=0.1 * (high - low))


def test_confidence_without_pairs_or_spend(spark):
    mp = spark.createDataFrame([(1, *SEGMENTS[0], 1), (2, *SEGMENTS[0], 1)], f"treated_user_id long, {SEGMENT}, incremental int")
    treated = spark.createDataFrame([(1, *SEGMENTS[0], None, 1), (2, *SEGMENTS[0], 0.0, 1)], f"user_id long, {SEGMENT}, total_spend_eur double, total_impressions long")
    (row,) = confidence.decision_confidence(mp, treated).collect()
    assert tuple(row)[2:] == (2, 0.0, 2, None, "Cut", 1.0, None, None)
    assert confidence.decision_confidence(mp.where("false"), treated).collect() == []
