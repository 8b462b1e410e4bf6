"""Regional traffic over streams that grow between runs."""

import pytest
from pyspark.sql import functions as F

from changefold.sources.captures import read_table
from changefold.streaming.traffic import (
    REGIONAL_TRAFFIC_SQL, STATE_SCHEMA, count_views, next_state, stream_regional_traffic, traffic_log,
)
from tests.cases import DEL, U, V, captures
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traffic_after_a_second_run_equals_sql(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    topics = {name: read_table(spark, base, name) for name in ("user_changes", "view_events")}
    middle = topics["view_events"].agg(F.percentile_approx("seq", 0.6)).first()[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        for name, rows in topics.items():
            rows.where(part).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        got = stream_regional_traffic(spark, f"{scratch}/in", f"{scratch}/out")
    ok, message = compare(got, REGIONAL_TRAFFIC_SQL, base)
    assert ok, message
    again = stream_regional_traffic(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(again.collect(), key=str) == sorted(got.collect(), key=str)


def test_views_of_an_active_user_are_counted_in_ranges(spark):
    records = [U(), V(1, "Page_1"), V(2, "Page_1"), U(regionid="Region_7"), V(3, "Page_2"), DEL(), V(4, "Page_2"), V(5, "Page_3")]
    log = traffic_log(*captures(spark, records, copies=(1, 3, 6)))
    state = spark.createDataFrame([], STATE_SCHEMA)
    wanted = [(None, 2), ("Region_6", 2), ("Region_7", 1)]
    for rows in (2, 1000):
        got = count_views(log, state, chunk_rows=rows)
        assert sorted(((r.regionid, r.views) for r in got.collect()), key=str) == sorted(wanted, key=str)
    # A later batch with copies of earlier records goes on from the stored details.
    state = next_state(log.where("seq <= 4"), state, 0)
    got = count_views(log.where("seq >= 3"), state, chunk_rows=2)
    assert sorted(((r.regionid, r.views) for r in got.collect()), key=str) == [("Region_7", 1), (None, 2)]
