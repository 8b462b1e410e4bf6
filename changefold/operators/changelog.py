"""Generic changelog operators taking Column expressions.

A changelog here is a DataFrame with ``key``, an arrival order column and a
nullable ``value`` struct (null = delete).  The user logic of a job — how to
re-key, which records to keep, how to map or combine values — is passed as
Column expressions, so Catalyst sees inside it and keeps it in generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS, hot_key_chunks


def key_to_bytes(key: Column) -> Column:
    """A string key as its UTF-8 bytes (null stays null)."""
    return F.encode(key, "UTF-8")


def key_from_bytes(raw: Column) -> Column:
    """UTF-8 key bytes back to a string (null stays null)."""
    return F.decode(raw, "UTF-8")


def rekey(stream: DataFrame, new_key: Column) -> DataFrame:
    """Replaces ``key`` with ``new_key``; records whose new key is null are
    dropped, since a keyless record cannot be grouped or joined."""
    return stream.withColumn("key", new_key).where(F.col("key").isNotNull())


def filter_stream(stream: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Keeps records with a key and a value (so deletes stop here) that pass
    ``predicate``."""
    keep = F.col("key").isNotNull() & F.col("value").isNotNull()
    return stream.where(keep if predicate is None else keep & predicate)


def filter_table(changelog: DataFrame, predicate: Column) -> DataFrame:
    """Table filter on a changelog: a record failing ``predicate`` becomes a
    delete of its key (the row stays, its value turns null), so a downstream
    table drops a key that stops qualifying."""
    return changelog.withColumn("value", F.when(predicate, F.col("value")))


def map_values(changelog: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Applies ``fn`` to every value; keys and deletes pass through."""
    return changelog.withColumn("value", F.when(F.col("value").isNotNull(), fn(F.col("value"))))


def _sorted_by(items: Column, field: str) -> Column:
    """An array of structs sorted by one orderable field (other fields may be
    maps, which have no order)."""
    return F.array_sort(
        items, lambda a, b: F.when(a[field] < b[field], -1).when(a[field] > b[field], 1).otherwise(0)
    )


def _fold(items: Column, reducer: Callable[[Column, Column], Column]) -> Column:
    """Folds an ordered, non-empty array of values: first as is, then reducer."""
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), items[0], reducer)


def ordered_reduce(
    df: DataFrame,
    key: str,
    order: str,
    value: Column,
    reducer: Callable[[Column, Column], Column],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Per key, folds ``value`` in ``order``: the first value is kept as it is,
    each later one combined as ``reducer(accumulated, next)``.

    ``reducer`` must be associative.  The busiest keys are cut into ranges of
    about ``chunk_rows`` rows (see ``keyed_scan``); each range is folded on its
    own and the range results are folded in order, so no task ever holds more
    than one range of a hot key.  Returns ``key, result``.
    """
    chunked, split = hot_key_chunks(df.withColumn("_v", value), key, order, chunk_rows)
    if not split:
        chunked = chunked.withColumn("chunk", F.lit(0).cast("long"))
    partial = chunked.groupBy(key, "chunk").agg(
        _fold(F.transform(_sorted_by(F.collect_list(F.struct(order, "_v")), order), lambda e: e["_v"]), reducer).alias(
            "_r"
        )
    )
    if not split:
        return partial.select(key, F.col("_r").alias("result"))
    return partial.groupBy(key).agg(
        _fold(F.transform(_sorted_by(F.collect_list(F.struct("chunk", "_r")), "chunk"), lambda e: e["_r"]), reducer).alias(
            "result"
        )
    )
