"""The users-with-latest-view timeline: both topics as one keyed log.

Users are keyed by record key; views are re-keyed by ``value.userid``.  Taken in
arrival order (``seq``, shared by both topics), a user record sets or clears the
key's current user and a view replaces its latest view.  The timeline holds, for
every valid record, the key's state right after it (and the user before it),
which is everything the join, its changelog and the history fold need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.operators.changelog import rekey
from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS, Carry, keyed_scan
from changefold.operators.validation import valid_users, valid_views

USER_SIDE = 0
VIEW_SIDE = 1
STATE_SIDE = -1  # a stored state row, sorted before the records it precedes

_USER_STATE = "struct<live:boolean,userid:string,regionid:string,gender:string,registertime:bigint>"
_VIEW_STATE = "struct<viewtime:bigint,pageid:string>"
_FIRST_UPSERT = "struct<seq:bigint,userid:string>"


def rekey_views(views: DataFrame) -> DataFrame:
    """Page views keyed by the viewing user's id; records without one are dropped."""
    return rekey(views.where(F.col("value").isNotNull()), F.col("value.userid"))


def join_log(users: DataFrame, views: DataFrame, whole_values: bool = True) -> DataFrame:
    """User records and re-keyed views as one log.

    With ``whole_values``, as the history fold needs them, records with a null
    field are left out; without, only records without a key are.

    ``user_set`` is the user state a users record sets (``live`` false for a
    delete); ``view_set`` the view a page view sets; the other is null.
    """
    v = F.col("value")
    u = (valid_users(users) if whole_values else users.where(F.col("key").isNotNull())).select(
        "key",
        "seq",
        F.lit(USER_SIDE).alias("side"),
        "partition",
        "offset",
        "timestamp",
        F.struct(
            v.isNotNull().alias("live"),
            v["userid"].alias("userid"),
            v["regionid"].alias("regionid"),
            v["gender"].alias("gender"),
            v["registertime"].alias("registertime"),
        ).alias("user_set"),
        F.lit(None).cast(_VIEW_STATE).alias("view_set"),
        F.when(v.isNotNull(), F.struct(F.col("seq"), v["userid"].alias("userid"))).alias("upsert"),
    )
    pv = rekey_views(valid_views(views) if whole_values else views).select(
        "key",
        "seq",
        F.lit(VIEW_SIDE).alias("side"),
        "partition",
        "offset",
        "timestamp",
        F.lit(None).cast(_USER_STATE).alias("user_set"),
        F.struct(v["viewtime"].alias("viewtime"), v["pageid"].alias("pageid")).alias("view_set"),
        F.lit(None).cast(_FIRST_UPSERT).alias("upsert"),
    )
    return u.unionByName(pv)


def join_timeline(
    users: DataFrame,
    views: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    initial: DataFrame | None = None,
    whole_values: bool = True,
) -> DataFrame:
    """Every record of :func:`join_log` (redelivered copies once) with the key's state.

    Columns added: ``user`` (current user after the record, ``live`` false or
    null when none), ``user_before`` (the same before it), ``view`` (latest
    view), ``first_upsert`` (seq and userid of the key's first upsert so far).
    ``initial`` holds stored per-key state from earlier input as log rows with
    ``side`` = ``STATE_SIDE`` and a ``seq`` below every record; they seed the
    scan and are returned too, with any extra columns they carry.
    """
    log = join_log(users, views, whole_values)
    if initial is not None:
        log = log.unionByName(initial, allowMissingColumns=True)
    return with_state(log, chunk_rows)


def with_state(log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The rows of ``log`` with the columns that :func:`join_timeline` adds."""
    carries = [
        Carry("user", "user_set"),
        Carry("user_before", "user_set", before=True),
        Carry("view", "view_set"),
        Carry("first_upsert", "upsert", mode="first"),
    ]
    return keyed_scan(
        log,
        "key",
        ["seq", "side", "partition", "offset"],
        carries,
        drop_copies=True,
        chunk_rows=chunk_rows,
    )


def is_live(col: str = "user") -> F.Column:
    return F.coalesce(F.col(col)["live"], F.lit(False))


def join_updates(timeline: DataFrame) -> DataFrame:
    """The users-with-latest-view join as a changelog.

    One row per record after which the key has a current user (a view while no
    user is current emits nothing), and a tombstone per delete that clears a
    current user.
    """
    upd = timeline.where(is_live("user")).select(
        "key",
        "seq",
        F.lit(False).alias("deleted"),
        F.col("user.userid").alias("userid"),
        F.col("view.viewtime").alias("viewtime"),
        F.col("view.pageid").alias("pageid"),
    )
    tomb = timeline.where(
        (F.col("side") == USER_SIDE) & ~F.col("user_set.live") & is_live("user_before")
    ).select(
        "key",
        "seq",
        F.lit(True).alias("deleted"),
        F.lit(None).cast("string").alias("userid"),
        F.lit(None).cast("bigint").alias("viewtime"),
        F.lit(None).cast("string").alias("pageid"),
    )
    return upd.unionByName(tomb)
