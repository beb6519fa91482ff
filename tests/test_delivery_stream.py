from datetime import date, datetime, timezone

from incrementum.sources.schemas import IMPRESSIONS
from incrementum.streaming.delivery import stream_monthly_delivery

NAMES = [f.name for f in IMPRESSIONS.fields]


def impression(i, user, day, spend, country="FR", month=7):
    when = datetime(2025, month, day, 12, tzinfo=timezone.utc)
    row = {"impression_id": i, "user_id": user, "channel": "meta", "audience_type": "retargeting_hot", "country": country, "impression_ts": when, "spend_eur": spend}
    return tuple(row.get(n) for n in NAMES)


def test_restarted_stream_counts_late_and_resent_rows_once(spark, tmp_path):
    first = [impression("a", 1, 2, 1.0), impression("b", 1, 3, 2.0), impression("c", None, 3, None), impression("d", 2, 1, 4.0, None, 8)]
    resent = [first[0], impression("e", 1, 5, 8.0), impression(None, 9, 5, 8.0), impression("f", 9, 1, 8.0, month=1)]
    late = [impression("g", 3, 1, None), impression("h", 2, 9, None, None, 8), impression("i", None, 9, None, "GB", 8), first[3]]
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    spark.createDataFrame(first, IMPRESSIONS).coalesce(1).write.parquet(f"{landing}/0")
    segment = ("meta", "retargeting_hot")
    july, august = date(2025, 7, 1), date(2025, 8, 1)
    found = stream_monthly_delivery(spark, landing, result, checkpoint)
    assert {tuple(r) for r in found.collect()} == {(*segment, "FR", july, 1, 3.0, 3), (*segment, None, august, 1, 4.0, 1)}
    for n, rows in enumerate((resent, late, []), 1):
        spark.createDataFrame(rows, IMPRESSIONS).coalesce(1).write.parquet(f"{landing}/{n}")
    found = stream_monthly_delivery(spark, landing, result, checkpoint)
    assert {tuple(r) for r in found.collect()} == {
        (*segment, "FR", july, 2, 11.0, 5), (*segment, None, august, 1, 4.0, 2), (*segment, "GB", august, 0, None, 1)}


def test_stream_without_rows_gives_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], IMPRESSIONS).coalesce(1).write.parquet(str(tmp_path / "landing" / "0"))
    assert stream_monthly_delivery(spark, *(str(tmp_path / n) for n in ("landing", "result", "checkpoint"))).count() == 0
