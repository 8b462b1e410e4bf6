"""The streaming fold applies the same rules as the batch fold."""

import time

import pytest
from pyspark.sql import functions as F

from changefold.streaming import history as H
from changefold.streaming.sources import StreamInput
from tests.cases import U, V, captures
from tests.test_history_rules import CASES


@pytest.mark.parametrize("parts", [1, 2])
def test_rules_of_the_streaming_fold(spark, scratch, parts):
    """Every case under a user of its own, at once or with each case cut in two micro-batches."""
    def renamed(x, case):
        return x.replace("User_", f"{case}/User_") if isinstance(x, str) else x

    cases = [[(side, renamed(key, i), value and tuple(renamed(v, i) for v in value)) for side, key, value in records]
             for i, (records, _) in enumerate(CASES.values())]
    for part in range(parts):
        for i, records in enumerate(cases):
            half = len(records) // 2 if parts == 2 else len(records)
            users, views = captures(spark, records)
            mine = F.col("seq") <= half if part == 0 else F.col("seq") > half
            for name, rows in (("users", users), ("views", views)):
                rows.where(mine).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        H.run_history_stream(spark, StreamInput(f"{scratch}/users"), StreamInput(f"{scratch}/views"), f"{scratch}/out", f"{scratch}/cp")
    got = {}
    for r in spark.read.schema(H.UPDATES_SCHEMA).parquet(f"{scratch}/out/updates").orderBy("seq").collect():
        assert r.userid == r.key
        got.setdefault(r.key, []).append(r.pageviews)
    wanted = {f"{i}/User_3": maps for i, (_, maps) in enumerate(CASES.values()) if maps}
    assert {key: maps for key, maps in got.items() if key.endswith("User_3")} == wanted


def test_a_very_active_user_takes_seconds(spark, scratch):
    # One live user with 50,000 views in a micro-batch, then one more view.
    users, views = captures(spark, [U()])
    users.write.parquet(f"{scratch}/users")
    seq = F.col("id") + 2
    many = spark.range(50_001).select(
        seq.alias("seq"), F.lit(None).cast("string").alias("key"), F.lit(1).alias("partition"), F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.struct(F.col("id").alias("viewtime"), F.lit("User_3").alias("userid"), F.lit("Page_1").alias("pageid")).alias("value"),
    )
    for part in ("id < 50000", "id = 50000"):
        many.where(part.replace("id", "offset")).write.mode("append").parquet(f"{scratch}/views")
        started = time.time()
        H.run_history_stream(spark, StreamInput(f"{scratch}/users"), StreamInput(f"{scratch}/views"), f"{scratch}/out", f"{scratch}/cp", "last")
        assert time.time() - started < 90
    rows = spark.read.schema(H.UPDATES_SCHEMA).parquet(f"{scratch}/out/updates").orderBy("seq").collect()
    assert [len(r.pageviews) for r in rows] == [50_000, 50_001]


def test_coalesced_stream_emits_one_record(spark, scratch):
    # R7: a user and a view in one micro-batch publish a single record.
    users, views = captures(spark, [U(), V(284221, "Page_15")])
    users.write.parquet(f"{scratch}/in/users")
    views.write.parquet(f"{scratch}/in/views")
    H.run_history_stream(spark, StreamInput(f"{scratch}/in/users"), StreamInput(f"{scratch}/in/views"),
                         f"{scratch}/out", f"{scratch}/cp", mode="last")
    rows = spark.read.schema(H.UPDATES_SCHEMA).parquet(f"{scratch}/out/updates").collect()
    assert [(r.key, r.userid, r.pageviews) for r in rows] == [("User_3", "User_3", {"284221": "Page_15"})]
