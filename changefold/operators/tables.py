"""Changelog-to-table conversions.

All of these are "latest / earliest record per key" questions.  They are plain
aggregates with ``max_by``/``min_by`` on the arrival order, which Spark
aggregates partially in every map task before the shuffle, so a hot key sends
one row per task rather than all of its records to one place.  Redelivered
copies cannot change a max or min, so no separate de-duplication is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.timeline import rekey_views


def latest_by_key(users: DataFrame) -> DataFrame:
    """Current table of a changelog: last write per key wins, a delete removes it.

    The winner is found first and dropped afterwards when it is a delete, so a
    delete hides every earlier upsert of its key.
    """
    win = (
        users.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "value"), "seq").alias("w"))
    )
    return win.where(F.col("w.value").isNotNull()).select(
        "key",
        F.col("w.seq").alias("seq"),
        F.col("w.value.registertime").alias("registertime"),
        F.col("w.value.userid").alias("userid"),
        F.col("w.value.regionid").alias("regionid"),
        F.col("w.value.gender").alias("gender"),
    )


def first_by_key(users: DataFrame) -> DataFrame:
    """The earliest upsert's ``userid`` per key, the one the history fold keeps."""
    first = (
        users.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key")
        .agg(F.min_by(F.struct("seq", F.col("value.userid").alias("userid")), "seq").alias("f"))
    )
    return first.select("key", F.col("f.seq").alias("seq"), F.col("f.userid").alias("userid"))


def latest_views(views: DataFrame) -> DataFrame:
    """Latest page view per viewing user, by arrival order rather than view time."""
    win = (
        rekey_views(views)
        .groupBy("key")
        .agg(F.max_by(F.struct("seq", "value.viewtime", "value.pageid"), "seq").alias("w"))
    )
    return win.select(
        "key",
        F.col("w.seq").alias("seq"),
        F.col("w.viewtime").alias("viewtime"),
        F.col("w.pageid").alias("pageid"),
    )


def users_with_latest_view(users: DataFrame, views: DataFrame) -> DataFrame:
    """Each current user with their latest view (or nulls), as of the end of input.

    Both sides are one row per key and already hash-partitioned by key by their
    aggregations, so the join adds no exchange; adaptive execution may still turn
    it into a broadcast when one side measures small.
    """
    u = latest_by_key(users)
    v = latest_views(views).select("key", "viewtime", "pageid")
    return u.join(v, on="key", how="left").select(
        "key", "userid", "regionid", "gender", "registertime", "viewtime", "pageid"
    )


def newest_by_key(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row of each key with the highest ``order``, with all columns of ``rows``."""
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")


def key_bucket(key: F.Column, n: int) -> F.Column:
    """Bucket in ``[0, n)`` from a stable hash of the key; equal keys, equal bucket."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
