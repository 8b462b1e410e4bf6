"""Tables kept current from changelog streams.

Each micro-batch adds the newest row of every key that it brings, deletes
included.  Readers take the newest row of each key, so rows that are added twice
or late change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.tables import newest_by_key
from changefold.streaming.history import DEFAULTS, _dirs
from changefold.streaming.sinks import read_if_written
from changefold.streaming.sources import StreamSettings

USERS_TABLE_SCHEMA = (
    "key string, seq long, registertime long, userid string, regionid string, gender string, deleted boolean"
)
VIEWS_TABLE_SCHEMA = "key string, seq long, viewtime long, pageid string, deleted boolean"


def latest_user_changes(batch: DataFrame) -> DataFrame:
    """A micro-batch's winning record per users key, deletes as tombstones."""
    win = (
        batch.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "value"), "seq").alias("w"))
    )
    return win.select(
        "key", F.col("w.seq").alias("seq"), F.col("w.value.registertime").alias("registertime"),
        F.col("w.value.userid").alias("userid"), F.col("w.value.regionid").alias("regionid"),
        F.col("w.value.gender").alias("gender"), F.col("w.value").isNull().alias("deleted"),
    )


def latest_view_changes(batch: DataFrame) -> DataFrame:
    """A micro-batch's latest view per viewing user."""
    win = (
        batch.where(F.col("value").isNotNull() & F.col("value.userid").isNotNull())
        .groupBy(F.col("value.userid").alias("key"))
        .agg(F.max_by(F.struct("seq", "value.viewtime", "value.pageid"), "seq").alias("w"))
    )
    return win.select(
        "key", F.col("w.seq").alias("seq"), F.col("w.viewtime").alias("viewtime"),
        F.col("w.pageid").alias("pageid"), F.lit(False).alias("deleted"),
    )


def current_rows(spark: SparkSession, path: str, schema: str, key: list[str], file_format: str = "parquet") -> DataFrame:
    """The table whose changes were added at ``path``: the newest row of each key, without deleted ones."""
    rows = read_if_written(spark, path, schema, file_format)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return newest_by_key(rows, key, "seq").where(~F.col("deleted")).drop("deleted")


def _keep_current(spark: SparkSession, input_dir: str, name: str, changes: Callable[[DataFrame], DataFrame], schema: str,
                  out: str, checkpoint: str, settings: StreamSettings) -> DataFrame:
    """Runs the stream of topic ``name`` into the table of its ``changes``, and returns the table."""
    path = f"{out}/changes"

    def add(batch: DataFrame, batch_id: int) -> None:
        changes(batch).write.mode("append").format(settings.output_format).options(**settings.output_options).save(path)

    records = settings.read(spark, input_dir, name)
    settings.wait(settings.start(records.writeStream.foreachBatch(add), f"{checkpoint}/table"))
    return current_rows(spark, path, schema, ["key"], settings.output_format)


def stream_latest_by_key(spark: SparkSession, input_dir: str, output: str | None = None,
                         settings: StreamSettings = DEFAULTS) -> DataFrame:
    """Current users table maintained from the users changelog stream: the last
    record of each key counts, and a delete removes the key.
    Returns the table: ``key, seq, registertime, userid, regionid, gender``."""
    dirs = _dirs(spark, output, "stream_latest_by_key")
    return _keep_current(spark, input_dir, "user_changes", latest_user_changes, USERS_TABLE_SCHEMA, *dirs, settings)


def stream_latest_views(spark: SparkSession, input_dir: str, output: str | None = None,
                        settings: StreamSettings = DEFAULTS) -> DataFrame:
    """Latest page view per user maintained from the view stream.
    Returns the table: ``key, seq, viewtime, pageid``."""
    dirs = _dirs(spark, output, "stream_latest_views")
    return _keep_current(spark, input_dir, "view_events", latest_view_changes, VIEWS_TABLE_SCHEMA, *dirs, settings)
