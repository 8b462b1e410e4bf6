"""Jobs over the raw topic captures: scans, de-duplication, validation, lag."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import offsets
from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS, Carry, keyed_scan
from changefold.operators.validation import quarantine, required_field_violations, user_reason, view_reason
from changefold.plans.common import output_dir, topics, write_table
from changefold.sources import captures
from changefold.sources.captures import RECORD_ID, distinct_records, read_table

CAPTURES = ("user_changes", "view_events", "history_records")


def scan_changelog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The users capture as a typed changelog of keyed upserts and deletes."""
    return captures.scan_changelog(spark, input_dir)


def scan_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """The page-view capture as a typed append-only stream, each record once."""
    return captures.scan_events(spark, input_dir)


def scan_resume(
    spark: SparkSession, input_dir: str, group_id: str = "pageviews-report-1", topic: str = "history_records"
) -> DataFrame:
    """Records of ``topic`` the consumer group has not consumed yet."""
    committed = read_table(spark, input_dir, "committed_offsets")
    unread = offsets.resume_from_commits(read_table(spark, input_dir, topic), committed, group_id, topic)
    rows = distinct_records(unread)
    return rows.select("partition", "offset", "key", "timestamp", "value")


def dedupe_records(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Writes each capture with one row per record and returns, per record that
    had more than one copy, ``topic, partition, offset, copies``."""
    out = output_dir(spark, output, "dedupe_records")
    reports = []
    for name in CAPTURES:
        df = read_table(spark, input_dir, name)
        cols = df.columns
        # One aggregation gives both the kept row and the copy count.
        grouped = (
            df.groupBy(*RECORD_ID)
            .agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*cols)).alias("r"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        write_table(grouped.select("r.*"), f"{out}/{name}")
        write_table(
            grouped.where(F.col("copies") > 1).select(F.lit(name).alias("topic"), *RECORD_ID, "copies"),
            f"{out}/copies/{name}",
        )
        grouped.unpersist()
        reports.append(f"{out}/copies/{name}")
    return spark.read.parquet(*reports).select("topic", "partition", "offset", "copies")


def check_required(spark: SparkSession, input_dir: str) -> DataFrame:
    """Records breaking their writer schema's required fields, once each."""
    users, views = topics(spark, input_dir)
    return distinct_records(required_field_violations(users, views), within=("topic",))


def quarantine_invalid_records(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Splits both topics into clean tables (written as stored, each record once)
    and a quarantine with reasons, which is written and returned."""
    out = output_dir(spark, output, "quarantine_invalid_records")
    users, views = topics(spark, input_dir)
    write_table(distinct_records(users.where(user_reason(users).isNull())), f"{out}/user_changes")
    write_table(distinct_records(views.where(view_reason(views).isNull())), f"{out}/view_events")
    write_table(distinct_records(quarantine(users, views), within=("topic",)), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def out_of_order_times(spark: SparkSession, input_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per topic partition, records whose record time is earlier than that of
    a record captured before them (lower offset), and by how much.

    Producers' clocks run behind at times; this is why the jobs order by
    arrival and never by record time.  Each partition is an ordered scan with a
    running maximum, split into offset ranges for large partitions.
    Returns ``topic, partition, records, late_records, max_lateness_ms``.
    """
    reports = None
    for name in CAPTURES:
        rows = read_table(spark, input_dir, name).select("partition", "offset", F.unix_micros("timestamp").alias("t"))
        scanned = keyed_scan(rows, "partition", ["offset"], [Carry("seen", "t", mode="max", before=True)],
                             drop_copies=True, chunk_rows=chunk_rows)
        late = F.col("t") < F.col("seen")
        report = scanned.groupBy("partition").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, 1)).alias("late_records"),
            F.max(F.when(late, F.col("seen") - F.col("t"))).alias("_lag_us"),
        ).select(
            F.lit(name).alias("topic"), "partition", "records", "late_records",
            F.floor(F.col("_lag_us") / 1000).cast("long").alias("max_lateness_ms"),
        )
        reports = report if reports is None else reports.unionByName(report)
    return reports


def consumer_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unread records per consumer group, topic and partition."""
    bounds = None
    for name in CAPTURES:
        b = offsets.partition_bounds(read_table(spark, input_dir, name), name)
        bounds = b if bounds is None else bounds.unionByName(b)
    return offsets.consumer_lag(bounds, read_table(spark, input_dir, "committed_offsets"))


# Reference SQL (DuckDB) over the captures registered under their table names.
SCAN_CHANGELOG_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", seq, key, "timestamp", value
FROM user_changes WHERE key IS NOT NULL
"""

SCAN_EVENTS_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", seq, key, "timestamp", value FROM view_events
"""

SCAN_RESUME_SQL = """
WITH h AS (SELECT DISTINCT ON (partition, "offset") * FROM history_records),
c AS (SELECT DISTINCT partition, committed FROM committed_offsets
      WHERE group_id = 'pageviews-report-1' AND topic = 'history_records'),
s AS (SELECT h.partition, coalesce(any_value(c.committed), min(h."offset")) AS start
      FROM h LEFT JOIN c USING (partition) GROUP BY h.partition)
SELECT h.partition, h."offset", h.key, h."timestamp", h.value FROM h JOIN s USING (partition) WHERE h."offset" >= s.start
"""

DEDUPE_RECORDS_SQL = """
SELECT 'user_changes' AS topic, partition, "offset", count(*) AS copies FROM user_changes
GROUP BY partition, "offset" HAVING count(*) > 1
UNION ALL
SELECT 'view_events', partition, "offset", count(*) FROM view_events GROUP BY partition, "offset" HAVING count(*) > 1
UNION ALL
SELECT 'history_records', partition, "offset", count(*) FROM history_records
GROUP BY partition, "offset" HAVING count(*) > 1
"""

CHECK_REQUIRED_SQL = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") * FROM user_changes),
v AS (SELECT DISTINCT ON (partition, "offset") * FROM view_events)
SELECT 'user_changes' AS topic, partition, "offset", seq, key,
       list_filter(['gender', 'regionid', 'registertime', 'userid'],
                   lambda f: (f = 'gender' AND value.gender IS NULL) OR (f = 'regionid' AND value.regionid IS NULL)
                        OR (f = 'registertime' AND value.registertime IS NULL)
                        OR (f = 'userid' AND value.userid IS NULL)) AS fields
FROM u WHERE value IS NOT NULL AND (value.registertime IS NULL OR value.userid IS NULL OR value.regionid IS NULL
                                    OR value.gender IS NULL)
UNION ALL
SELECT 'view_events', partition, "offset", seq, key,
       CASE WHEN value IS NULL THEN ['value']
            ELSE list_filter(['pageid', 'userid', 'viewtime'],
                             lambda f: (f = 'pageid' AND value.pageid IS NULL) OR (f = 'userid' AND value.userid IS NULL)
                                  OR (f = 'viewtime' AND value.viewtime IS NULL)) END
FROM v WHERE value IS NULL OR value.viewtime IS NULL OR value.userid IS NULL OR value.pageid IS NULL
"""

QUARANTINE_INVALID_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") * FROM user_changes),
v AS (SELECT DISTINCT ON (partition, "offset") * FROM view_events)
SELECT 'user_changes' AS topic, partition, "offset", seq,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'null_field' END AS reason
FROM u WHERE key IS NULL OR (value IS NOT NULL AND (value.registertime IS NULL OR value.userid IS NULL
                                                    OR value.regionid IS NULL OR value.gender IS NULL))
UNION ALL
SELECT 'view_events', partition, "offset", seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'null_field' END
FROM v WHERE value IS NULL OR value.viewtime IS NULL OR value.userid IS NULL OR value.pageid IS NULL
"""

CONSUMER_LAG_SQL = """
WITH b AS (
  SELECT 'user_changes' AS topic, partition, min("offset") AS start, max("offset") + 1 AS end_offset
  FROM user_changes GROUP BY partition
  UNION ALL SELECT 'view_events', partition, min("offset"), max("offset") + 1 FROM view_events GROUP BY partition
  UNION ALL SELECT 'history_records', partition, min("offset"), max("offset") + 1 FROM history_records GROUP BY partition
), c AS (SELECT DISTINCT group_id, topic, partition, committed FROM committed_offsets),
g AS (SELECT DISTINCT group_id, topic FROM c)
SELECT g.group_id, g.topic, b.partition, b.end_offset, c.committed, b.end_offset - coalesce(c.committed, b.start) AS lag
FROM g JOIN b USING (topic) LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c.partition = b.partition
"""

OUT_OF_ORDER_TIMES_SQL = """
WITH r AS (
  SELECT 'user_changes' AS topic, partition, "offset", epoch_us("timestamp") AS t
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM user_changes)
  UNION ALL SELECT 'view_events', partition, "offset", epoch_us("timestamp")
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM view_events)
  UNION ALL SELECT 'history_records', partition, "offset", epoch_us("timestamp")
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM history_records)
), s AS (
  SELECT topic, partition, t, max(t) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r
)
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE t < seen) AS late_records,
       CAST(floor(max(seen - t) FILTER (WHERE t < seen) / 1000) AS BIGINT) AS max_lateness_ms
FROM s GROUP BY topic, partition
"""
