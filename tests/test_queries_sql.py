"""Every query with reference SQL agrees with it on the smallest tables and on
the odd tables (nulls, repeated rows, repeated keys)."""

import os
import re

import pytest
from pyspark.sql import functions as F

from changefold.plans import activity, audience, tables, topics
from tests.oracle import compare

QUERIES = {
    "latest_by_key": (tables.latest_by_key, tables.LATEST_BY_KEY_SQL),
    "first_by_key": (tables.first_by_key, tables.FIRST_BY_KEY_SQL),
    "stream_to_table": (tables.stream_to_table, tables.STREAM_TO_TABLE_SQL),
    "table_left_join": (tables.table_left_join, tables.TABLE_LEFT_JOIN_SQL),
    "table_left_join_updates": (tables.table_left_join_updates, tables.TABLE_LEFT_JOIN_UPDATES_SQL),
    "rekey_views": (tables.rekey_views, tables.REKEY_VIEWS_SQL),
    "copartition": (tables.copartition, tables.COPARTITION_SQL),
    "scan_changelog": (topics.scan_changelog, topics.SCAN_CHANGELOG_SQL),
    "scan_events": (topics.scan_events, topics.SCAN_EVENTS_SQL),
    "scan_resume": (topics.scan_resume, topics.SCAN_RESUME_SQL),
    "dedupe_records": (topics.dedupe_records, topics.DEDUPE_RECORDS_SQL),
    "check_required": (topics.check_required, topics.CHECK_REQUIRED_SQL),
    "quarantine_invalid_records": (topics.quarantine_invalid_records, topics.QUARANTINE_INVALID_RECORDS_SQL),
    "consumer_lag": (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    "out_of_order_times": (topics.out_of_order_times, topics.OUT_OF_ORDER_TIMES_SQL),
    "user_visits": (activity.user_visits, activity.USER_VISITS_SQL),
    "regional_user_changes": (activity.regional_user_changes, activity.REGIONAL_USER_CHANGES_SQL),
    "user_retention": (audience.user_retention, audience.USER_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", list(QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} absent")
    fn, sql = QUERIES[name]
    ok, msg = compare(fn(spark, base), sql, base)
    assert ok, msg


def test_equal_keys_of_both_sides_meet_in_one_bucket(spark, data_root):
    rows = tables.copartition(spark, f"{data_root}/sf0.001", buckets=4)
    per_key = rows.groupBy("key").agg(F.count_distinct("bucket").alias("buckets"), F.count_distinct("side").alias("sides"))
    assert per_key.where("buckets > 1").isEmpty() and not per_key.where("sides = 2").isEmpty()
    assert {r.bucket for r in rows.select("bucket").distinct().collect()} == {0, 1, 2, 3}


def test_each_bucket_is_sorted_by_a_task_of_its_own(spark, data_root, scratch):
    tables.rekey_views(spark, f"{data_root}/sf0.001", scratch)
    files = spark.read.parquet(f"{scratch}/views").select("bucket", F.input_file_name().alias("file")).distinct()
    # A part's name starts with the number of the task that wrote it.
    tasks = {r.bucket: re.search(r"/part-(\d+)", r.file)[1] for r in files.collect()}
    assert len(tasks) == tables.DEFAULT_BUCKETS == len(set(tasks.values())) == files.count()
