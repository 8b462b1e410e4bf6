"""Folding the join changelog into per-user page-view histories.

Each record after which a key has a current user is an *update*: the userid of
the key's first update, and a one-entry map ``viewtime -> pageid`` of the latest
view (or no map when there is none).  The reducer keeps the accumulator's
userid and unions the maps, the later page winning per view time; the first
update is stored unchanged, so a key whose only update carried no view keeps a
null map while any later update makes it non-null (possibly empty).

The reducer is associative, so the final history needs no ordered fold: it is
the latest page per ``(key, viewtime)`` plus a per-key update count.  When no
key was split these aggregations reuse the scan's partitioning by key (no
further shuffle); for split hot keys they are partially aggregated before their
shuffle.  Only the running form (every intermediate map) needs order; it runs
per key, or per ``(key, chunk)`` with the map carried into each later chunk of
a hot key built separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold import schemas
from changefold.operators.timeline import STATE_SIDE, USER_SIDE, is_live

# Each update of a range emits up to a whole map, so these ranges are short.
RUNNING_CHUNK_ROWS = 1 << 13


def fold_updates(timeline: DataFrame) -> DataFrame:
    """The updates the history fold consumes, one per live record.

    ``k``/``page`` are the carried view's time as decimal text and page (null
    without a view); ``is_first`` marks the key's first update.
    """
    chunks = ["chunk", "last_chunk"] if "chunk" in timeline.columns else []
    return timeline.where(is_live("user") & (F.col("side") != STATE_SIDE)).select(
        "key",
        "seq",
        *chunks,
        "timestamp",
        F.col("first_upsert.userid").alias("userid"),
        F.col("view.viewtime").cast("string").alias("k"),
        F.col("view.pageid").alias("page"),
        ((F.col("side") == USER_SIDE) & (F.col("seq") == F.col("first_upsert.seq"))).alias("is_first"),
    )


def final_histories(updates: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per key: ``key, userid, pageviews`` after folding all its updates.

    First the latest page per ``(key, view time)`` (partial aggregation keeps a
    hot key's shuffle to one row per distinct view time and map task), then the
    entries of each key become its map.
    """
    per_entry = updates.groupBy("key", "k").agg(
        F.max_by("page", "seq").alias("page"),
        F.count(F.lit(1)).alias("n"),
        F.min("userid").alias("userid"),
    )
    per_key = per_entry.groupBy("key").agg(
        F.min("userid").alias("userid"),
        F.sum("n").alias("n_updates"),
        F.count("k").alias("n_entries"),
        F.collect_list(F.when(F.col("k").isNotNull(), F.struct(F.col("k"), F.col("page")))).alias("entries"),
    )
    pageviews = F.when(
        (F.col("n_updates") == 1) & (F.col("n_entries") == 0), F.lit(None).cast(schemas.PAGEVIEWS_MAP)
    ).otherwise(F.map_from_entries("entries").cast(schemas.PAGEVIEWS_MAP))
    cols = ["key", "userid", pageviews.alias("pageviews")]
    if with_count:
        cols.append(F.col("n_updates").cast("bigint").alias("n_updates"))
    return per_key.select(*cols)


def history_entries(updates: DataFrame) -> DataFrame:
    """The final histories in long form: one row per key and map entry.

    Never builds a map, so a very active user's history stays spread over many
    rows and tasks.
    """
    entries = updates.where(F.col("k").isNotNull()).groupBy("key", "k").agg(
        F.max_by("page", "seq").alias("pageid"), F.min("userid").alias("userid")
    )
    return entries.select("key", "userid", F.col("k").alias("viewtime"), "pageid")


def running_histories(updates: DataFrame, keep: tuple[str, ...] = (), emit: str | None = None) -> DataFrame:
    """Every update with the key's whole accumulated map after it.

    An entry event (update carrying a view) stays in force until the next event
    of the same key and view time (``lead`` over ``(key, k)``).  Within a chunk
    the running list of events, filtered to those still in force, is the map;
    for later chunks of a hot key, the map in force at the chunk start is built
    from the events of earlier chunks and the running map is laid over it.
    With ``emit`` (a boolean column), only those rows are returned.
    """
    by_entry = Window.partitionBy("key", "k").orderBy("seq")
    has_view = F.col("k").isNotNull()
    events = updates.withColumn("next_seq", F.when(has_view, F.lead("seq").over(by_entry)))
    split = "chunk" in updates.columns
    if not split:
        # No key was split: one window per key, reusing the scan's partitioning.
        w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = events.withColumn(
            "trail", F.collect_list(F.when(has_view, F.struct("k", "page", "next_seq"))).over(w)
        ).withColumn("base", F.lit(None).cast(schemas.PAGEVIEWS_MAP))
        return _emit_maps(running, has_view, keep, emit)
    events = events.withColumn("next_chunk", F.when(has_view, F.lead("chunk").over(by_entry)))

    # Map in force at the start of each later chunk of a hot key.
    carried = (
        events.where(
            has_view
            & (F.col("chunk") < F.col("last_chunk"))
            & (F.col("next_chunk").isNull() | (F.col("next_chunk") > F.col("chunk")))
        )
        .select(
            "key",
            "k",
            "page",
            F.explode(
                F.sequence(F.col("chunk") + 1, F.coalesce(F.col("next_chunk"), F.col("last_chunk")))
            ).alias("chunk"),
        )
        .groupBy("key", "chunk")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "page"))).alias("base"))
    )

    w = Window.partitionBy("key", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn(
        "trail", F.collect_list(F.when(has_view, F.struct("k", "page", "next_seq"))).over(w)
    )
    joined = running.join(carried, on=["key", "chunk"], how="left")
    return _emit_maps(joined, has_view, keep, emit)


def _emit_maps(running: DataFrame, has_view: F.Column, keep, emit) -> DataFrame:
    """Turns each row's trail of entry events (and carried base map) into its map."""
    if emit is not None:
        running = running.where(F.col(emit))
    in_force = F.filter(F.col("trail"), lambda e: e["next_seq"].isNull() | (e["next_seq"] > F.col("seq")))
    local = F.map_from_entries(F.transform(in_force, lambda e: F.struct(e["k"], e["page"])))
    merged = F.when(F.col("base").isNull(), local).otherwise(
        F.map_zip_with(F.col("base"), local, lambda _, a, b: F.coalesce(b, a))
    )
    pageviews = F.when(F.col("is_first") & ~has_view, F.lit(None).cast(schemas.PAGEVIEWS_MAP)).otherwise(
        merged.cast(schemas.PAGEVIEWS_MAP)
    )
    return running.select("key", "seq", *keep, "userid", pageviews.alias("pageviews"))


def latest_per_interval(updates: DataFrame, interval: str = "30 seconds") -> DataFrame:
    """The last update per key and epoch-aligned ``interval`` of record time.

    Winners are picked on the narrow update rows; maps are built only for them.
    """
    flagged = updates.withColumn("window_start", F.window("timestamp", interval).start)
    w = Window.partitionBy("key", "window_start")
    flagged = flagged.withColumn("_last", F.col("seq") == F.max("seq").over(w))
    return running_histories(flagged, keep=("window_start",), emit="_last")


def history_volume(updates: DataFrame) -> DataFrame:
    """Per key, how much the history job publishes: ``n_updates``, ``n_entries``
    (final map size) and ``emitted_entries``, the map entries summed over every
    update, since each update re-emits the whole map.

    An entry first carried by the key's j-th of n updates is re-emitted by the
    n - j + 1 updates from there on, so the sum needs only a rank per update and
    the first update of each view time; no map is built.
    """
    first_of_entry = F.col("seq") == F.min("seq").over(Window.partitionBy("key", "k"))
    if "chunk" in updates.columns:
        # Ranks within a range of a hot key go on from the ranges before it.
        sizes = updates.groupBy("key", "chunk").agg(F.count(F.lit(1)).alias("_n"))
        prior = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.select("key", "chunk", F.sum("_n").over(prior).alias("_earlier")).where("_earlier > 0")
        updates = updates.join(sizes, ["key", "chunk"], "left")
        rank = F.row_number().over(Window.partitionBy("key", "chunk").orderBy("seq")) + F.coalesce("_earlier", F.lit(0))
    else:
        rank = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    ranked = updates.select(
        "key",
        rank.alias("rank"),
        (F.col("k").isNotNull() & first_of_entry).alias("new_entry"),
    )
    per_key = ranked.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count(F.when(F.col("new_entry"), 1)).alias("n_entries"),
        F.sum(F.when(F.col("new_entry"), F.col("rank"))).alias("_ranks"),
    )
    return per_key.select(
        "key",
        "n_updates",
        "n_entries",
        (F.col("n_entries") * (F.col("n_updates") + 1) - F.coalesce(F.col("_ranks"), F.lit(0))).alias(
            "emitted_entries"
        ),
    )
