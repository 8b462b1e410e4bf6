"""Tables derived from the topics: current users, latest views, their join, and
key-bucketed copies for co-located joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import tables
from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS
from changefold.operators.timeline import join_timeline, join_updates, rekey_views as _rekey
from changefold.plans.common import output_dir, topics
from changefold.plans.histories import state_sql
from changefold.sources.captures import distinct_records, read_table

DEFAULT_BUCKETS = 12


def latest_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current users: the last write per key wins and a delete removes the key."""
    return tables.latest_by_key(read_table(spark, input_dir, "user_changes"))


def first_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first upsert per users key: ``key, seq, userid``."""
    return tables.first_by_key(read_table(spark, input_dir, "user_changes"))


def stream_to_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest page view per user by arrival order: ``key, seq, viewtime, pageid``."""
    return tables.latest_views(read_table(spark, input_dir, "view_events"))


def table_left_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each current user with their latest page view, or nulls without one."""
    users, views = topics(spark, input_dir)
    return tables.users_with_latest_view(users, views)


def table_left_join_updates(
    spark: SparkSession, input_dir: str, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Every change of the users-with-latest-view join, tombstones included."""
    users, views = topics(spark, input_dir)
    return join_updates(join_timeline(users, views, chunk_rows, whole_values=False))


def _write_buckets(df: DataFrame, n: int, path: str) -> None:
    # All rows of a bucket go to one task, so each bucket folder gets one part,
    # sorted by key then seq.  No task gets a second bucket.
    (
        df.repartitionById(n, "bucket")
        .sortWithinPartitions("bucket", "key", "seq")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(path)
    )


def rekey_views(spark: SparkSession, input_dir: str, output: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Views re-keyed by user id with a key bucket, written one part per bucket.

    Returns the written rows: ``key, seq, viewtime, pageid, bucket``.
    """
    out = output_dir(spark, output, "rekey_views")
    views = distinct_records(read_table(spark, input_dir, "view_events"))
    rows = _rekey(views).select(
        "key", "seq", F.col("value.viewtime").alias("viewtime"), F.col("value.pageid").alias("pageid"),
        tables.key_bucket(F.col("key"), buckets).alias("bucket"),
    )
    _write_buckets(rows, buckets, f"{out}/views")
    return spark.read.parquet(f"{out}/views").select("key", "seq", "viewtime", "pageid", F.col("bucket").cast("int"))


def copartition(spark: SparkSession, input_dir: str, output: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Users (by key) and views (by user id) written into the same key buckets.

    Returns ``side, key, seq, bucket`` for every kept record of both sides.
    """
    out = output_dir(spark, output, "copartition")
    users, views = topics(spark, input_dir)
    u = distinct_records(users).where(F.col("key").isNotNull()).select(
        F.lit("user").alias("side"), "key", "seq", tables.key_bucket(F.col("key"), buckets).alias("bucket")
    )
    v = _rekey(distinct_records(views)).select(
        F.lit("view").alias("side"), "key", "seq", tables.key_bucket(F.col("key"), buckets).alias("bucket")
    )
    _write_buckets(u, buckets, f"{out}/users")
    _write_buckets(v, buckets, f"{out}/views")
    back = spark.read.parquet(f"{out}/users").unionByName(spark.read.parquet(f"{out}/views"))
    return back.select("side", "key", "seq", F.col("bucket").cast("int"))


_DEDUPED = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") * FROM user_changes),
v AS (SELECT DISTINCT ON (partition, "offset") * FROM view_events)
"""

# Reference SQL (DuckDB) over the captures registered under their table names.
LATEST_BY_KEY_SQL = _DEDUPED + """
SELECT key, w.seq AS seq, w.value.registertime AS registertime, w.value.userid AS userid,
       w.value.regionid AS regionid, w.value.gender AS gender
FROM (SELECT key, arg_max(struct_pack(seq := seq, value := value), seq) AS w FROM u WHERE key IS NOT NULL GROUP BY key)
WHERE w.value IS NOT NULL
"""

FIRST_BY_KEY_SQL = _DEDUPED + """
SELECT key, f.seq AS seq, f.userid AS userid
FROM (SELECT key, arg_min(struct_pack(seq := seq, userid := value.userid), seq) AS f
      FROM u WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
"""

STREAM_TO_TABLE_SQL = _DEDUPED + """
SELECT key, w.seq AS seq, w.viewtime AS viewtime, w.pageid AS pageid
FROM (SELECT value.userid AS key, arg_max(struct_pack(seq := seq, viewtime := value.viewtime, pageid := value.pageid), seq) AS w
      FROM v WHERE value IS NOT NULL AND value.userid IS NOT NULL GROUP BY value.userid)
"""

TABLE_LEFT_JOIN_SQL = f"""
WITH lu AS ({LATEST_BY_KEY_SQL}), lv AS ({STREAM_TO_TABLE_SQL})
SELECT lu.key, lu.userid, lu.regionid, lu.gender, lu.registertime, lv.viewtime, lv.pageid
FROM lu LEFT JOIN lv ON lu.key = lv.key
"""

TABLE_LEFT_JOIN_UPDATES_SQL = state_sql("TRUE", "value.userid IS NOT NULL") + """
SELECT key, seq, false AS deleted, usr.uid AS userid, vw.vt AS viewtime, vw.page AS pageid FROM st WHERE live
UNION ALL
SELECT key, seq, true, NULL, NULL, NULL FROM st WHERE side = 0 AND NOT set_live AND live_before
"""

REKEY_VIEWS_SQL = _DEDUPED + """
SELECT value.userid AS key, seq, value.viewtime AS viewtime, value.pageid AS pageid
FROM v WHERE value IS NOT NULL AND value.userid IS NOT NULL
"""

COPARTITION_SQL = _DEDUPED + """
SELECT 'user' AS side, key, seq FROM u WHERE key IS NOT NULL
UNION ALL
SELECT 'view', value.userid, seq FROM v WHERE value IS NOT NULL AND value.userid IS NOT NULL
"""
