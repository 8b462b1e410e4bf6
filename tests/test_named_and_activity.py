"""Histories with names, visits and regional changelogs: hand-written cases."""

import datetime as dt

from changefold import schemas
from changefold.plans.activity import region_changes, regional_user_changes, user_visits
from tests.cases import DEL, T0, U, captures


def test_visits(spark, data_root, scratch):
    # Made-up views, in minutes after the start: 30 minutes continue a visit, more do not.
    times = [("a", 0, "p"), ("a", 30, None), ("a", 60.1, "q"), ("a", 60.1, "q"), ("A", 5, None)]
    rows = [
        (i, None, 0, i, T0 + dt.timedelta(minutes=m), (1, user, page)) for i, (user, m, page) in enumerate(times)
    ]
    spark.createDataFrame(rows + rows[:2], schemas.VIEW_EVENTS).write.parquet(f"{scratch}/view_events.parquet")
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in user_visits(spark, scratch).collect())
    assert [r[:3] for r in got] == [("A", 1, 0), ("a", 2, 1), ("a", 2, 1)]
    assert {r[3:] for r in got} == {(None, None), ("p", None), ("q", "q")}
    base = f"{data_root}/sf0.001"
    assert sorted(user_visits(spark, base).collect(), key=str) == sorted(user_visits(spark, base, chunk_rows=7).collect(), key=str)


def test_regions(spark, scratch):
    records = [U(regionid="r1"), U(regionid="r1"), U(regionid="r2"), DEL(), DEL(), U(regionid="R1")]
    users, _ = captures(spark, records, copies={2})
    users.write.parquet(f"{scratch}/user_changes.parquet")
    got = regional_user_changes(spark, scratch, f"{scratch}/out")
    assert sorted((r.seq, r.regionid, r.deleted) for r in got.collect()) == [
        (1, "r1", False), (2, "r1", False), (3, "r1", True), (3, "r2", False), (4, "r2", True), (6, "R1", False)
    ]
    assert [r.seq for r in region_changes(spark, f"{scratch}/out", "R1").collect()] == [6]
