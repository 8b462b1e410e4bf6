"""Consumer-group progress over topic captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_bounds(capture: DataFrame, topic: str) -> DataFrame:
    """``topic, partition, start, end_offset`` (smallest offset, largest + 1) per
    partition; a partially aggregated pass producing one row per partition."""
    return capture.groupBy("partition").agg(
        F.min("offset").alias("start"), (F.max("offset") + 1).alias("end_offset")
    ).select(F.lit(topic).alias("topic"), "partition", "start", "end_offset")


def distinct_commits(committed: DataFrame) -> DataFrame:
    """One commit per group, topic and partition (copies of a commit are equal)."""
    return committed.dropDuplicates(["group_id", "topic", "partition"])


def consumer_lag(bounds: DataFrame, committed: DataFrame) -> DataFrame:
    """Unread records per group, topic and partition.

    For every group with a commit on a topic, every partition of that topic is
    reported: lag is the end offset minus the committed offset, or minus the
    partition's first offset when the group never committed there (it would
    start from the earliest record).  Both inputs hold one row per partition.
    """
    commits = distinct_commits(committed)
    groups = commits.select("group_id", "topic").distinct()
    rows = groups.join(bounds, on="topic", how="inner").join(
        commits.select("group_id", "topic", "partition", "committed"),
        on=["group_id", "topic", "partition"],
        how="left",
    )
    return rows.select(
        "group_id",
        "topic",
        "partition",
        "end_offset",
        "committed",
        (F.col("end_offset") - F.coalesce(F.col("committed"), F.col("start"))).alias("lag"),
    )


def resume_from_commits(capture: DataFrame, committed: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's committed offset in each partition, or the
    whole partition when the group has no commit there.

    The start offsets are one row per topic partition, so they are broadcast.
    """
    commits = distinct_commits(committed).where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)
    ).select("partition", "committed")
    starts = capture.groupBy("partition").agg(F.min("offset").alias("first")).join(
        commits, on="partition", how="left"
    ).select("partition", F.coalesce(F.col("committed"), F.col("first")).alias("_start"))
    return capture.join(F.broadcast(starts), on="partition").where(F.col("offset") >= F.col("_start")).drop("_start")
