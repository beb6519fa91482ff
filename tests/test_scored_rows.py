from datetime import datetime, timezone

from incrementum import jobs
from incrementum.sources.schemas import TABLES


def rows_of(name, *rows):
    return [tuple(r.get(f.name) for f in TABLES[name].fields) for r in rows]


def test_scored_rows_scan_the_impressions_once(spark, tmp_path, monkeypatch):
    at = datetime(2025, 8, 1, tzinfo=timezone.utc)
    early = datetime(2025, 1, 1, tzinfo=timezone.utc)

    def shown(i, user, country="FR", when=at, channel="meta"):
        return {"impression_id": i, "user_id": user, "channel": channel, "audience_type": "prospecting", "country": country, "impression_ts": when}

    tables = {
        # User 1 has a repeated impression, 2 no country, 4 only an impression before the window, 6 no features.
        "impressions": [shown("a", 1), shown("a", 1), shown("b", 1, channel="tv"), shown("c", 2, None), shown("d", None), shown("e", 4, when=early), shown("f", 6)],
        "conversions": [{"conversion_id": "a", "user_id": 1, "conversion_ts": at}],
        "site_sessions": [{"session_id": str(n), "user_id": u, "session_ts": at} for n, u in enumerate([1, 2, 3, 3, 4, 5, None])],
        "user_features": [{"user_id": u, "country": None if u == 3 else "GB", "n_prior_purchases": u, "days_since_last_visit": None} for u in (1, 2, 3, 4)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows_of(name, *rows), TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    plans, materialize = [], jobs.matching.materialize

    def kept(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(jobs.matching, "materialize", kept)
    found = {tuple(r) for r in jobs._scored(spark, str(tmp_path)).collect()}
    assert found == {
        (1, "meta", "prospecting", "FR", 1, 0.25), (1, "tv", "prospecting", "FR", 1, 0.25), (2, "meta", "prospecting", None, 1, 0.5),
        (3, None, None, None, 0, 0.75), (4, None, None, "GB", 0, 1.0)}
    assert sum(p.count("Relation [impression_id") for p in plans) == 1
