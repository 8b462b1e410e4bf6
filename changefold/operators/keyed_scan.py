"""Ordered per-key scans that stay parallel when one key is very hot.

Changelog semantics are order dependent: a record's effect depends on the
latest user, the latest view and the first upsert seen *before it* in the same
key.  A plain window partitioned by key puts all of a key's rows in one task,
so a key holding a third of the input would serialise a third of the job.

``keyed_scan`` splits such keys into consecutive order ranges (chunks):

1. A key-count pass (partially aggregated) finds the keys holding more than
   ``chunk_rows`` rows, and stores that list.  When it is empty, the scan is a
   single window and nothing else.
2. Each hot key's rows are cut, by their counts along the order, into chunks of
   about ``chunk_rows`` rows; every other key is a single chunk.
3. For hot chunks a per-chunk summary (last / first non-null of each carried
   column) is folded over the preceding chunks of the key, giving the state
   carried into each chunk.
4. That carried state is prepended to its chunk as one extra row, and a single
   window partitioned by ``(key, chunk)`` finishes the scan.

The carried state only needs "latest non-null", "earliest non-null" or
"largest" values, which compose across chunks, so the result equals one window
over the whole key.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.config import new_work_dir

# About 100 MB of scan rows per window task; hot keys are cut into ranges this size.
DEFAULT_CHUNK_ROWS = 1 << 20


@dataclass(frozen=True)
class Carry:
    """A column carried along a key in order.

    ``source`` is the value a row sets (null when it sets nothing).  ``mode`` is
    ``"last"`` (latest non-null so far), ``"first"`` (earliest non-null so far)
    or ``"max"`` (largest so far); ``before`` excludes the row itself, giving
    the state the row found.
    """

    name: str
    source: str
    mode: str = "last"
    before: bool = False


def _order_block(order: str, chunk_rows: int) -> Column:
    return F.expr(f"`{order}` div {chunk_rows}")


def hot_key_ranges(
    df: DataFrame,
    key: str,
    order: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame | None:
    """``(key, block, chunk, last_chunk)`` of the keys above ``chunk_rows`` rows, or
    None when no key is that hot.

    A block is ``chunk_rows`` consecutive values of ``order``, so it cannot hold
    more records than that, however they bunch.  Neighbouring blocks are put
    together by their row counts, so no chunk has over twice ``chunk_rows``
    records.  Both lists are written to the shared work folder: the planner knows
    their sizes and broadcasts them only while they are small.
    """
    spark = df.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    hot = kept(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows).select(key), "hot_keys")
    if hot.isEmpty():
        return None
    blocks = (
        df.select(key, _order_block(order, chunk_rows).alias("_block"))
        .join(hot, key, "left_semi")
        .groupBy(key, "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_key = Window.partitionBy(key)
    before = F.sum("_n").over(by_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    chunks = blocks.select(key, "_block", before.alias("_before")).select(
        key, "_block", F.floor(F.coalesce("_before", F.lit(0)) / chunk_rows).cast("long").alias("chunk")
    )
    return kept(chunks.withColumn("last_chunk", F.max("chunk").over(by_key)), "hot_key_ranges")


def hot_key_chunks(
    df: DataFrame,
    key: str,
    order: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, bool]:
    """``df`` with ``chunk`` (0 for ordinary keys) and ``last_chunk`` added, and
    whether any key was split.  Without hot keys ``df`` is returned unchanged."""
    ranges = hot_key_ranges(df, key, order, chunk_rows)
    if ranges is None:
        return df, False
    out = df.withColumn("_block", _order_block(order, chunk_rows)).join(ranges, [key, "_block"], "left")
    return out.drop("_block").fillna(0, ["chunk", "last_chunk"]), True


def apart_from_hot_keys(df: DataFrame, key: str, order: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> list[DataFrame]:
    """The rows of ordinary keys and, if there are any, those of hot keys with their chunks.

    For jobs with several steps for each key: ordinary keys then need one exchange for
    all of them, and only the rows of hot keys are dealt out again for each step.
    """
    ranges = hot_key_ranges(df, key, order, chunk_rows)
    if ranges is None:
        return [df]
    ordinary = df.join(ranges.select(key).distinct(), key, "left_anti")
    hot = df.withColumn("_block", _order_block(order, chunk_rows)).join(ranges, [key, "_block"]).drop("_block")
    return [ordinary, hot]


def _chunk_summary(src: str, mode: str, ordering):
    """What one chunk contributes to the state carried past it."""
    if mode == "max":
        return F.max(src)
    pick = F.max_by if mode == "last" else F.min_by
    return pick(F.col(src), F.when(F.col(src).isNotNull(), ordering))


def _running(mode: str, col):
    """The window aggregate carrying ``col`` along the rows of a frame."""
    if mode == "max":
        return F.max(col)
    return (F.last if mode == "last" else F.first)(col, ignorenulls=True)


def keyed_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    carries: list[Carry],
    *,
    drop_copies: bool = False,
    chunk_rows: int | None = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Adds one column per ``Carry`` holding the key's state at each row.

    ``order`` must be a total order within a key; its first column, a whole
    number that few records of a key share, drives the chunking.  With ``drop_copies``, rows equal on every ``order`` column are
    redelivered copies of one record (``order`` must then include the record
    id): they sit next to each other, change no state, and all but one are
    dropped from the result.

    ``chunk_rows`` None is for the result of a scan by the same key and order,
    whose ranges are used again.

    When keys were split the output has ``chunk`` and ``last_chunk`` columns
    and is partitioned by ``(key, chunk)``; otherwise it has neither and is
    partitioned by ``key``, which later per-key and per-``(key, x)`` stages
    reuse without another exchange.
    """
    if chunk_rows is None:
        chunked, split = df, "chunk" in df.columns
    else:
        chunked, split = hot_key_chunks(df, key, order[0], chunk_rows)
    modes = sorted({(c.source, c.mode) for c in carries})
    # A source that is carried in two modes has a column for each, since carried rows set them apart.
    by_source = Counter(src for src, _ in modes)
    sources = {(src, mode): src if by_source[src] == 1 else f"_{mode}_{src}" for src, mode in modes}
    ordering = F.struct(*order)
    body = chunked.select("*", *[F.col(src).alias(name) for (src, _), name in sources.items() if name != src])
    if not split:
        return _finish(body, [key], order, carries, sources, drop_copies)

    # State carried into each chunk of a hot key from the chunks before it.
    summary = chunked.where(F.col("last_chunk") > 0).groupBy(key, "chunk").agg(
        *[_chunk_summary(src, mode, ordering).alias(f"_{mode}_{src}") for src, mode in modes]
    )
    prior = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key,
        "chunk",
        *[_running(mode, F.col(f"_{mode}_{src}")).over(prior).alias(name) for (src, mode), name in sources.items()],
    )
    # One leading row per chunk and mode: "last" values may be overridden by the
    # chunk's own rows, "first" values must win over them; both hold because the
    # carried row sorts first.
    both = body.withColumn("_pos", F.lit(1)).unionByName(carried.withColumn("_pos", F.lit(0)), allowMissingColumns=True)
    return _finish(both, [key, "chunk"], order, carries, sources, drop_copies)


def _finish(both: DataFrame, by: list[str], order: list[str], carries: list[Carry], sources, drop_copies: bool) -> DataFrame:
    """The single window over ``by`` that completes the scan."""
    carried = "_pos" in both.columns
    w = Window.partitionBy(*by).orderBy(*(["_pos"] if carried else []), *order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for c in carries:
        frame = before if c.before else upto
        cols.append(_running(c.mode, F.col(sources[c.source, c.mode])).over(frame).alias(c.name))
    if drop_copies:
        ident = F.struct(*order)
        cols.append(F.coalesce(F.lag(ident).over(w) == ident, F.lit(False)).alias("_copy"))
    keep = F.col("_pos") == 1 if carried else F.lit(True)
    if drop_copies:
        keep = keep & ~F.col("_copy")
    helpers = {"_pos", "_copy", *[name for (src, _), name in sources.items() if name != src]}
    out = both.select("*", *cols).where(keep)
    return out.select(*[c for c in out.columns if c not in helpers])
