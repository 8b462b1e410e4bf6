"""Hourly page views and viewers per region and gender, kept current as both topics stream in.

Each micro-batch is scanned as a batch job, so that the records of a very active
user are shared among tasks.  What it has to know of earlier ones, the newest
details of each user and the last ``seq`` of each topic, is stored with the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS, Carry, keyed_scan
from changefold.operators.tables import newest_by_key
from changefold.operators.timeline import STATE_SIDE, USER_SIDE, VIEW_SIDE, rekey_views
from changefold.streaming.fold import new_records
from changefold.streaming.history import DEFAULTS, _dirs
from changefold.streaming.sinks import RetryingBatchWriter, read_written
from changefold.streaming.sources import StreamSettings

GROUP = ["hour", "regionid", "gender"]
COUNTS_SCHEMA = "hour long, regionid string, gender string, key string, views long"
STATE_SCHEMA = (
    "key string, number long, details struct<regionid:string,gender:string>, last_user_seq long, last_view_seq long"
)


def traffic_log(users: DataFrame, views: DataFrame) -> DataFrame:
    """Users records, with the ``details`` they set, and page views by user id; ``hour`` counts UTC hours since 1970."""
    u = users.where("key IS NOT NULL").select(
        "key", "seq", F.lit(USER_SIDE).alias("side"), F.lit(None).cast("long").alias("hour"),
        F.struct("value.regionid", "value.gender").alias("details"),
    )
    v = rekey_views(views).select(
        "key", "seq", F.lit(VIEW_SIDE).alias("side"), F.floor(F.unix_seconds("timestamp") / 3600).cast("long").alias("hour"),
        F.lit(None).cast("struct<regionid:string,gender:string>").alias("details"),
    )
    return u.unionByName(v)


def count_views(log: DataFrame, state: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The views of each user by hour, under the details that the user had at each view."""
    known = state.join(log.select("key").distinct(), "key", "left_semi").select(
        "key", F.lit(-1).cast("long").alias("seq"), F.lit(STATE_SIDE).alias("side"), F.lit(None).cast("long").alias("hour"), "details"
    )
    scanned = keyed_scan(new_records(log, state).unionByName(known), "key", ["seq", "side"], [Carry("present", "details")],
                         drop_copies=True, chunk_rows=chunk_rows)
    views = scanned.where(F.col("side") == VIEW_SIDE).select("hour", "present.regionid", "present.gender", "key")
    return views.groupBy(*GROUP, "key").agg(F.count(F.lit(1)).alias("views"))


def next_state(log: DataFrame, state: DataFrame, number: int) -> DataFrame:
    """The state of each user in ``log`` after it, as of micro-batch ``number``."""
    seqs = [F.max(F.when(F.col("side") == side, F.col("seq"))).alias(name) for side, name in ((USER_SIDE, "user_seq"), (VIEW_SIDE, "view_seq"))]
    is_user = F.when(F.col("side") == USER_SIDE, F.col("seq"))
    added = new_records(log, state).groupBy("key").agg(F.max_by("details", is_user).alias("set"), *seqs)
    return added.join(state, "key", "left").select(
        "key", F.lit(number).cast("long").alias("number"), F.coalesce("set", "details").alias("details"),
        F.coalesce("user_seq", "last_user_seq").alias("last_user_seq"), F.coalesce("view_seq", "last_view_seq").alias("last_view_seq"),
    )


def stream_regional_traffic(spark: SparkSession, input_dir: str, output: str | None = None,
                            settings: StreamSettings = DEFAULTS) -> DataFrame:
    """Views and viewers per UTC hour of the view, region and gender.

    A view counts under the details that its user has at that moment; both are
    null for users who are unknown or deleted.  Late views count in their own
    hour.  Micro-batches must bring both topics in ``seq`` order.  Each adds its
    counts by user to ``<output>/counts`` once, and readers sum them.  Running it
    again with the same ``output`` goes on where it stopped.
    Returns ``hour_start, regionid, gender, views, viewers``.
    """
    out, checkpoint = _dirs(spark, output, "stream_regional_traffic")
    users, views = (settings.read(spark, input_dir, name) for name in ("user_changes", "view_events"))

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = newest_by_key(read_written(session, out, "state", STATE_SCHEMA), ["key"], "number")
        writer = RetryingBatchWriter(
            out, {"counts": lambda log: count_views(log, state), "state": lambda log: next_state(log, state, batch_id)},
            attempts=1, formats={"state": "parquet"}, file_format=settings.output_format,
        )
        writer(batch, batch_id)

    settings.wait(settings.start(traffic_log(users, views).writeStream.foreachBatch(add), f"{checkpoint}/counts"))
    counts = read_written(spark, out, "counts", COUNTS_SCHEMA, settings.output_format)
    by_user = counts.groupBy(*GROUP, "key").agg(F.sum("views").alias("views"))
    totals = by_user.groupBy(*GROUP).agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("viewers"))
    return totals.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "regionid", "gender", "views", "viewers")


# Reference SQL (DuckDB) over the captures registered under their table names.
REGIONAL_TRAFFIC_SQL = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") key, seq, value FROM user_changes WHERE key IS NOT NULL),
v AS (SELECT DISTINCT ON (partition, "offset") value.userid AS userid, seq, "timestamp" AS t FROM view_events
      WHERE value.userid IS NOT NULL)
SELECT date_trunc('hour', v.t) AS hour_start, u.value.regionid AS regionid, u.value.gender AS gender,
       count(*) AS views, count(DISTINCT v.userid) AS viewers
FROM v ASOF LEFT JOIN u ON v.userid = u.key AND v.seq > u.seq
GROUP BY ALL
"""
