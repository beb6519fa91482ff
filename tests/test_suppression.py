import random
from datetime import datetime, timedelta, timezone

from incrementum.sources.schemas import IMPRESSIONS
from incrementum.streaming.suppression import stream_cap_suppression


def test_stopped_and_restarted_stream_equals_all_rows(spark, tmp_path):
    """Late and re-sent rows in later files can add users and move the time back, and count once."""
    rng = random.Random(6)
    start = datetime(2025, 7, 20, tzinfo=timezone.utc)
    names = [f.name for f in IMPRESSIONS.fields]

    def impression(i):
        when = start + timedelta(minutes=rng.randint(0, 30 * 1440))
        row = {"impression_id": f"i{i}", "user_id": rng.choice([1, 1, 1, 2, 3, 4, None]), "audience_type": rng.choice(["retargeting_hot", "retargeting_warm", "prospecting_lal"]), "impression_ts": when}
        return tuple(row.get(n) for n in names)

    rows = [impression(i) for i in range(160)]
    files = [rows[:50], rows[40:90], rows[90:] + rows[:10], []]
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    for n, part in enumerate(files):
        spark.createDataFrame(part, IMPRESSIONS).coalesce(1).write.parquet(f"{landing}/{n}")
        if n != 1:
            found = stream_cap_suppression(spark, landing, result, checkpoint, cap=5)
    want = {}
    for row in map(dict, (zip(names, r) for r in rows)):
        if row["user_id"] and "retargeting" in row["audience_type"]:
            want.setdefault((row["user_id"], row["impression_ts"].date().replace(day=1)), []).append(row["impression_ts"])
    want = {(*k, sorted(t)[4], len(t)) for k, t in want.items() if len(t) >= 5}
    assert {(r[0], r[1], r[2].astimezone(timezone.utc), r[3]) for r in found.collect()} == want and len(want) > 3
