"""Retention, reach and the forecast of returning users."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changefold import schemas
from changefold.plans.audience import page_reach
from changefold.plans.returning import forecast_returning_users
from changefold.sources.captures import read_table
from tests.cases import T0


def viewers(spark, base):
    """``{page: {day: (views, users)}}`` by a plain loop."""
    records = {(r.partition, r.offset): r for r in read_table(spark, base, "view_events").collect()}
    pages = {}
    for r in records.values():
        if r.value and r.value.userid is not None and r.value.pageid is not None:
            pages.setdefault(r.value.pageid, {}).setdefault(r.timestamp.date(), []).append(r.value.userid)
    return pages


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_is_kept_current(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    rows = page_reach(spark, base, scratch, runs=4).collect()
    pages = viewers(spark, base)
    assert len(rows) == sum(map(len, pages.values()))
    for r in rows:
        days = pages[r.pageid]
        week = set().union(*(users for day, users in days.items() if 0 <= (r.day - day).days < 7))
        assert r.views == len(days[r.day])
        for estimate, users in ((r.viewers, set(days[r.day])), (r.viewers_7d, week)):
            assert abs(estimate - len(users)) <= max(1, 0.05 * len(users))
    # A repeated run changes nothing, and one that failed before its mark counts for nothing.
    table = spark.read.parquet(f"{scratch}/changes")
    table.withColumn("seq", F.col("seq") + 10**12).write.mode("append").parquet(f"{scratch}/changes")
    assert sorted(page_reach(spark, base, scratch, runs=2).collect()) == sorted(rows)


def test_forecast_beats_the_last_view(spark, data_root):
    base = f"{data_root}/sf0.01"
    views = read_table(spark, base, "view_events").where("value.userid IS NOT NULL")
    cutoff = views.agg(F.max("timestamp")).first()[0] - dt.timedelta(days=7)
    back = {r[0] for r in views.where(F.col("timestamp") >= F.lit(cutoff)).select("value.userid").distinct().collect()}
    rows = forecast_returning_users(spark, base).collect()
    assert {r.userid for r in rows} == {r[0] for r in views.where(F.col("timestamp") < F.lit(cutoff)).select("value.userid").distinct().collect()}

    def ordered(score):
        """The share of pairs of a user who came back and one who did not that ``score`` puts in order."""
        yes, no = ([score(r) for r in rows if (r.userid in back) == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)

    assert all(0 <= r.score <= 1 for r in rows)
    assert ordered(lambda r: r.score) >= ordered(lambda r: r.last_view) + 0.01


def test_forecast_of_few_users(spark, scratch):
    # Made-up views, in days after the start; user c comes only after the cutoff.
    times = [("a", 0), ("a", 1), ("a", 1), ("b", 3), ("c", 20)]
    rows = [(i, None, 0, i, T0 + dt.timedelta(days=d), (1, user, None)) for i, (user, d) in enumerate(times)]
    cutoff = T0 + dt.timedelta(days=4)
    for name, some in (("all", rows + rows[:2]), ("before", rows[:4]), ("none", [])):
        spark.createDataFrame(some, schemas.VIEW_EVENTS).write.parquet(f"{scratch}/{name}/view_events.parquet")
    found = sorted(forecast_returning_users(spark, f"{scratch}/all", cutoff).collect())
    assert [(r.userid, r.views, r.last_view) for r in found] == [("a", 3, T0 + dt.timedelta(days=1)), ("b", 1, T0 + dt.timedelta(days=3))]
    assert found[0].score < found[1].score
    assert found == sorted(forecast_returning_users(spark, f"{scratch}/before", cutoff).collect())
    assert forecast_returning_users(spark, f"{scratch}/none").isEmpty()
