"""Mixes sources to target weights through a tree of groups.

A budget of tokens is handed down level by level, for instance from domains to
languages to sources, in proportion to weights.  A group can take no more than
its documents give in the largest allowed number of epochs.  What it cannot
take goes to its siblings; since a parent is never given more than its children
hold together, shortages reach other branches only when all siblings are full.

Each source then gives whole epochs and a part of one more: its documents in an
order drawn from a seed and the epoch's number, up to the tokens that are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.common import stored, whole_text

MAX_EPOCHS = 4
HASH_BUCKETS = 4096


def count_words(text: Column) -> Column:
    """Words between white space, the default measure of a document."""
    return F.regexp_count(text, F.lit(r"\S++")).cast("long")


def share_out(groups: DataFrame, parents: list[str]) -> DataFrame:
    """Replaces ``budget``, which each group's parent has, by the group's own share.

    ``groups`` has ``weight``, ``capacity`` and ``budget``.  Groups fill up in
    order of capacity per weight.  ``level`` is what a unit of weight gets if all
    groups before are full; it rises until one is not, so the highest is right.
    """
    inside = Window.partitionBy(*parents)
    names = [F.col(c) for c in groups.columns if c not in (*parents, "weight", "capacity", "budget")]
    before = inside.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), *names).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(inside) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when((F.col("weight") > 0) & (weight_left > 0), (F.col("budget") - full) / weight_left)
    leveled = groups.withColumn("level", level).withColumn("level", F.max("level").over(inside))
    share = F.least(F.col("capacity"), F.col("weight") * F.coalesce("level", F.lit(0.0)))
    return leveled.withColumn("budget", share).drop("level", "weight", "capacity")


def budgets(leaves: DataFrame, levels: list[str], weights: list[DataFrame | None], total: float | None, max_epochs: int) -> DataFrame:
    """``levels`` and ``budget`` for each leaf of ``leaves(levels..., tokens)``.

    ``weights[i]`` has the columns ``levels[: i + 1]`` and ``weight``.  A group
    without a row there, or with a null weight, gets nothing; ``None`` weighs
    all groups of that level alike.
    """
    full = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    if total is None:
        total = leaves.agg(F.sum("tokens")).first()[0] or 0
    # From the leaves up: a group holds what its weighted children hold.
    tables, below = [], full
    for depth in range(len(levels), 0, -1):
        keys = levels[:depth]
        table = below.groupBy(*keys).agg(F.sum("capacity").alias("capacity"))
        wanted = weights[depth - 1]
        if wanted is None:
            table = table.withColumn("weight", F.lit(1.0))
        else:
            wanted = wanted.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("weight").cast("double").alias("weight"))
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
            table = table.join(wanted, same, "left").select(*keys, "capacity", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
        table = table.withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
        tables.append(table)
        below = table
    # From the root down.
    given = None
    for depth, table in enumerate(reversed(tables), start=1):
        parents = levels[: depth - 1]
        if parents:
            up = given.select(*[F.col(k).alias(f"up_{k}") for k in parents], "budget")
            table = table.join(up, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"up_{k}")) for k in parents])).drop(*[f"up_{k}" for k in parents])
        else:
            table = table.withColumn("budget", F.lit(float(total)))
        given = share_out(table, parents)
    return given


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: list[DataFrame | None],
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    total_tokens: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    columns: list[str] | None = None,
) -> DataFrame:
    """The selected rows of ``docs`` with ``n_tokens`` and ``epochs``, the times a document is used.

    ``levels`` names the groups from the root down and says how to compute each
    from a row; null is a group like any other.  ``tokens`` measures a document
    (words by default) and ``total_tokens`` is the budget, by default as many
    tokens as the input has.  The part of an epoch ends before the first
    document that would exceed the leaf's budget.  Documents are ordered by a
    hash of seed, epoch and id; rows that share an id stay or go together.
    Documents without tokens go with their place in the order; a source that has
    none but those, or no weight, gives nothing.
    ``columns`` are the input columns to return (all by default); ``n_tokens``
    and ``epochs`` replace input columns of these names.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    size = count_words(whole_text(docs, text_column)) if tokens is None else tokens
    carried = [c for c in (docs.columns if columns is None else columns) if c.lower() not in ("n_tokens", "epochs")]
    rows = docs.select(
        F.struct(*[docs[c] for c in carried]).alias("row"),
        docs[id_column].alias("id"),
        *[value.alias(name) for name, value in zip(names, levels.values())],
        F.coalesce(size, F.lit(0)).cast("long").alias("n_tokens"),
    )
    narrow = stored(rows.drop("row"), "mixing")
    weights = [w if w is None else w.toDF(*names[: i + 1], "weight") for i, w in enumerate(weights)]
    leaves = stored(narrow.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "mixing")
    shares = budgets(leaves, names, weights, total_tokens, max_epochs)

    key = F.struct(*names)
    shares = shares.select(key.alias("leaf"), "budget").join(leaves.select(key.alias("leaf"), "tokens"), "leaf").filter("budget > 0")
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("long")
    plan = stored(
        shares.select("leaf", epochs.alias("whole"), (F.col("budget") - epochs * F.col("tokens") + 1e-6).alias("rest")), "mixing"
    )

    # Where the part of an epoch ends: first the bucket of hashes, then the hash.
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("id"))
    placed = narrow.select(key.alias("leaf"), "id", "n_tokens").join(plan, "leaf").select(
        "leaf", "rest", "n_tokens", place.alias("place"), F.shiftright(place, 52).alias("bucket")
    )
    in_order = Window.partitionBy("leaf").orderBy("bucket")
    buckets = placed.groupBy("leaf", "rest", "bucket").agg(F.sum("n_tokens").alias("tokens"))
    ends = (
        buckets.withColumn("upto", F.sum("tokens").over(in_order))
        .filter(F.col("upto") > F.col("rest"))
        .groupBy("leaf")
        .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("tokens")).alias("before"))).alias("end"))
        .select(F.col("leaf").alias("end_leaf"), "end.*")
    )
    ends = stored(ends, "mixing")
    last = placed.join(ends.withColumnRenamed("bucket", "end_bucket"), (F.col("leaf") == F.col("end_leaf")) & (F.col("bucket") == F.col("end_bucket")))
    by_place = last.groupBy("leaf", "rest", "before", "place").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    cut = by_place.withColumn("upto", upto).filter(F.col("upto") > F.col("rest")).groupBy("leaf").agg(F.min("place").alias("cut"))
    plan = stored(plan.join(cut, "leaf", "left").select(F.col("leaf").alias("of_leaf"), "whole", "cut"), "mixing")

    used = F.col("whole") + F.when(F.col("cut").isNull() | (place < F.col("cut")), 1).otherwise(0)
    chosen = rows.join(plan, key == F.col("of_leaf")).withColumn("used", used).filter("used > 0")
    return chosen.select(*[F.col("row")[c].alias(c) for c in carried], "n_tokens", F.col("used").cast("int").alias("epochs"))
