from datetime import datetime, timezone
from pathlib import Path

import pytest

from incrementum.sources.schemas import IMPRESSIONS
from incrementum.streaming.impressions import merge_impressions_batch, stream_impressions

NAMES = [f.name for f in IMPRESSIONS.fields]


def impression(i, day, user=1, country="FR"):
    when = None if day is None else datetime(2025, 7, day, 12, tzinfo=timezone.utc)
    row = {"impression_id": i, "user_id": user, "channel": "meta", "audience_type": "retargeting_hot", "country": country, "impression_ts": when, "spend_eur": 1.0}
    return tuple(row.get(n) for n in NAMES)


def shown(table):
    return sorted((r["impression_id"], r["impression_ts"].day, r["user_id"], r["country"]) for r in table.collect())


def test_restarted_stream_keeps_each_impression_once_and_quarantines_the_rest(spark, tmp_path):
    landing, target, quarantine, checkpoint = (str(tmp_path / n) for n in ("landing", "target", "quarantine", "checkpoint"))
    waves = [
        [impression("a", 2), impression("a", 2), impression("b", 3, user=None), impression(None, 3), impression(None, 3), impression("x", None)],
        [impression("a", 2), impression("c", 2, country=None), impression("d", 9)],
        [impression(None, None)],
        [],
        # An id that comes again with another date is another row.
        [impression("b", 3, user=None), impression("a", 9), impression("e", 2)],
    ]
    for n, rows in enumerate(waves):
        spark.createDataFrame(rows, IMPRESSIONS).coalesce(1).write.parquet(f"{landing}/{n}")
        found = stream_impressions(spark, landing, target, quarantine, checkpoint)
    assert shown(found) == [("a", 2, 1, "FR"), ("a", 9, 1, "FR"), ("b", 3, None, "FR"), ("c", 2, 1, None), ("d", 9, 1, "FR"), ("e", 2, 1, "FR")]
    rejected = spark.read.schema(IMPRESSIONS).parquet(quarantine)
    assert rejected.columns == [*NAMES, "batch_id"]
    assert sorted((str(r["impression_id"]), r["batch_id"]) for r in rejected.collect()) == [("None", 0), ("None", 0), ("None", 2), ("x", 0)]


@pytest.mark.parametrize("earlier", [False, True])
def test_a_batch_is_read_once(spark, tmp_path, earlier):
    target, quarantine = str(tmp_path / "target"), str(tmp_path / "quarantine")
    if earlier:
        merge_impressions_batch(spark.createDataFrame([impression("a", 2)], IMPRESSIONS), 0, target, quarantine)
    reads = tmp_path / "reads"
    reads.mkdir()

    def counted(batches):
        Path(reads / str(len(list(reads.iterdir())))).touch()
        yield from batches

    batch = spark.createDataFrame([impression("a", 2), impression("b", 3), impression(None, 3)], IMPRESSIONS).coalesce(1)
    dates = merge_impressions_batch(batch.mapInArrow(counted, IMPRESSIONS), 1, target, quarantine)
    assert sorted(d.day for d in dates) == [2, 3]
    assert len(list(reads.iterdir())) == 1
    assert shown(spark.read.parquet(target)) == [("a", 2, 1, "FR"), ("b", 3, 1, "FR")]
