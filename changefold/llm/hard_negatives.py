"""Hard negatives for training embeddings: near misses of another label.

Every row stores its length and its angles to a few reference directions.  The
angle between two vectors lies between the difference and the sum of their
angles to any third one, so stored angles give an interval for their cosine,
and with the lengths one for their inner product.  Rows are kept in runs of
similar angles.  An anchor is scored against a run only if the interval meets
the window of scores that can still change the anchor's answer.

Anchors are taken in blocks of limited size.  Each block is compared with all
rows where these lie, so no rows are shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.config import new_work_dir
from changefold.llm.common import stored

REFERENCES = 16
SAMPLE_ROWS = 2048  # the reference directions are chosen among about so many rows
BLOCK_ANCHORS = 1 << 14
RUN_ROWS = 256
ANGLE_SLACK = 1e-6  # far above the rounding error of a stored angle
LONGEST = 2.0**31  # the product of two such lengths still fits in a long


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "id",
    vector_column: str = "vector",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Vectors hold whole numbers and are scored by their inner product; ids and
    labels are whole numbers too.  The positives of an anchor are the best other
    rows of its label.  For each, the best rows of other labels are returned
    whose score is from ``least_percent`` to ``most_percent`` of the positive's.
    Equal scores go by the smaller id.

    Rows take no part if their id, label, vector or a component is null, or if
    the vector is longer than 2^31.  Rows that repeat an id count once, with the
    largest label and then vector.  Shorter vectors are filled up with zeros.
    """
    kept = (
        rows.select(
            rows[id_column].cast("long").alias("id"),
            rows[label_column].cast("long").alias("label"),
            rows[vector_column].cast("array<long>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.max(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", "row.*")
    )
    ready = stored(_with_angles(stored(kept, "hard_negatives")), "hard_negatives")
    anchors = ready.filter("is_anchor")

    every = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    best = _search(ready, anchors.withColumn("windows", every), True, positives, block_anchors)
    best = stored(best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")

    exact = F.col("positive_score").cast("decimal(20,0)")
    window = F.struct(
        "place",
        F.ceil(exact * least_percent / 100).cast("long").alias("low"),
        F.floor(exact * most_percent / 100).cast("long").alias("high"),
    )
    windows = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))  # one for each positive
    asking = anchors.join(windows, anchors["id"] == windows["anchor_id"]).drop("anchor_id")
    found = _search(ready, asking, False, negatives, block_anchors)
    return found.join(best, (found["anchor_id"] == best["anchor_id"]) & (found["window"] + 1 == best["place"])).select(
        best["anchor_id"], "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _matrix(column, dtype: type):
    """An Arrow column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1)).astype(dtype)


def _with_angles(rows: DataFrame) -> DataFrame:
    """``rows`` with ``length`` and ``angles``, in runs of similar angles to the nearest reference."""
    import numpy as np
    import pyarrow as pa

    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(size, 1)) - F.size("vector"))))
    # A hash of the id draws about SAMPLE_ROWS rows; they only decide how well runs can be told apart.
    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    drawn = filled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()
    directions = reference_directions(_matrix(drawn["vector"].combine_chunks(), np.float64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.float64)
            length = np.linalg.norm(vectors, axis=1)
            angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(length, 1)[:, None], -1, 1))
            near = angles.argmin(axis=1)
            columns = [
                *batch.columns,
                pa.array(length),
                pa.FixedSizeListArray.from_arrays(angles.ravel(), angles.shape[1]).cast(pa.list_(pa.float64())),
                pa.array(near.astype(np.int32)),
                pa.array(angles[np.arange(len(near)), near]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "length", "angles", "near", "angle"])

    schema = "id long, label long, vector array<long>, is_anchor boolean, length double, angles array<double>, near int, angle double"
    measured = filled.mapInArrow(measure, schema).filter(F.col("length") <= LONGEST)
    # The id spreads equal vectors over several ranges.
    return measured.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle").drop("near", "angle")


def reference_directions(vectors, count: int = REFERENCES):
    """Up to ``count`` of ``vectors`` scaled to length 1, each as far as can be from those before it."""
    import numpy as np

    vectors = vectors[np.any(vectors != 0, axis=1)]
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    chosen, nearest = [0], vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def score_bounds(angles, lengths, run_angles, run_lengths):
    """Least and largest inner product that each anchor can have with any row of a run."""
    import numpy as np

    low, high = run_angles.min(axis=0), run_angles.max(axis=0)
    nearest = np.maximum(angles - high, low - angles).max(axis=1) - ANGLE_SLACK
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + ANGLE_SLACK
    most, least = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    short, long = run_lengths.min(), run_lengths.max()
    return (
        np.floor(lengths * least * np.where(least > 0, short, long) * (1 - np.sign(least) * 1e-12)) - 1,
        np.ceil(lengths * most * np.where(most > 0, long, short) * (1 + np.sign(most) * 1e-12)) + 1,
    )


@dataclass
class AnchorBlock:
    """Anchors as arrays, with the windows of scores that each of them asks for."""

    ids: object
    labels: object
    vectors: object
    lengths: object
    angles: object
    low: object  # one row for each anchor, one column for each window
    high: object

    @classmethod
    def read(cls, anchors: DataFrame) -> AnchorBlock:
        import numpy as np

        table = anchors.select("id", "label", "vector", "length", "angles", "windows.low", "windows.high").toArrow().combine_chunks()
        widest = max((len(x) for x in table["low"]), default=0)
        columns = [table[c].to_numpy() for c in ("id", "label", "length")]
        vectors, angles = (_matrix(table[c].combine_chunks(), np.float64) for c in ("vector", "angles"))
        # Anchors with fewer positives get windows that nothing fits.
        low, high = (
            np.array([x.as_py() + [none] * (widest - len(x)) for x in table[c]], dtype=np.int64).reshape(len(table), widest)
            for c, none in (("low", 1), ("high", 0))
        )
        return cls(columns[0], columns[1], vectors, columns[2], angles, low, high)


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, block_anchors: int) -> DataFrame:
    """``(anchor_id, window, rank, id, score)``: the ``count`` best rows in each window of each anchor.

    The rows of an anchor's own label are searched, or those of all others.
    """
    import pyarrow as pa

    spark = rows.sparkSession
    path = new_work_dir(spark, "hard_negatives")
    blocks = max(1, -(-anchors.count() // block_anchors))
    for number in range(blocks):
        block = AnchorBlock.read(anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number))

        def run(batches: Iterator[pa.RecordBatch], block: AnchorBlock = block) -> Iterator[pa.RecordBatch]:
            best = BestRows(block, same_label, count)
            for batch in batches:
                for at in range(0, batch.num_rows, RUN_ROWS):
                    best.add(batch.slice(at, RUN_ROWS))
            yield best.result()

        found = rows.select("id", "label", "vector", "length", "angles").mapInArrow(run, "anchor_id long, window int, id long, score long")
        found.write.mode("append").parquet(path)
    found = spark.read.schema("anchor_id long, window int, id long, score long").parquet(path)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


class BestRows:
    """The best rows met so far for each window of a block of anchors."""

    def __init__(self, block: AnchorBlock, same_label: bool, count: int):
        import numpy as np

        self.block, self.same_label, self.count = block, same_label, count
        self.floor = block.low.copy()  # the least score that can still change an answer
        self.found = np.empty((3, 0), dtype=np.int64)  # window, score, id
        self.new: list = []
        self.waiting = 0

    def add(self, batch) -> None:
        """Scores the rows of ``batch`` for the anchors whose windows they can reach."""
        import numpy as np

        block = self.block
        if not block.low.size:
            return
        lengths = batch.column("length").to_numpy()
        least, most = score_bounds(block.angles, block.lengths, _matrix(batch.column("angles"), np.float64), lengths)
        asking = np.flatnonzero(((most[:, None] >= self.floor) & (least[:, None] <= block.high) & (self.floor <= block.high)).any(axis=1))
        if not len(asking):
            return
        exact = np.float64 if block.lengths.max() * lengths.max() < 2.0**53 else object
        vectors = _matrix(batch.column("vector"), np.int64).astype(exact)
        scores = (block.vectors[asking].astype(np.int64).astype(exact) @ vectors.T).astype(np.int64)
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        fits = (labels == block.labels[asking, None]) == self.same_label
        fits &= (scores >= self.floor[asking].min(axis=1)[:, None]) & (scores <= block.high[asking].max(axis=1)[:, None])
        fits &= ids != block.ids[asking, None]
        anchor, row = np.nonzero(fits)
        score, anchor = scores[anchor, row], asking[anchor]
        for window in range(block.low.shape[1]):
            inside = (score >= self.floor[anchor, window]) & (score <= block.high[anchor, window])
            self.new.append(np.stack([anchor[inside] * block.low.shape[1] + window, score[inside], ids[row[inside]]]))
            self.waiting += self.new[-1].shape[1]
        if self.waiting > max(1 << 16, self.found.shape[1]):
            self.merge()

    def merge(self) -> None:
        """Keeps the best of all rows found and raises the floor of full windows."""
        import numpy as np

        window, score, ids = found = np.concatenate([self.found, *self.new], axis=1)
        window, score, ids = found = found[:, np.lexsort((ids, -score, window))]
        first = np.searchsorted(window, window)
        rank = np.arange(len(window)) - first
        self.found = found[:, rank < self.count]
        last = rank == self.count - 1
        self.floor.reshape(-1)[window[last]] = score[last]
        self.new, self.waiting = [], 0

    def result(self):
        import numpy as np
        import pyarrow as pa

        self.merge()
        window, score, ids = self.found
        anchor, window = np.divmod(window, max(self.block.low.shape[1], 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.block.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(ids), pa.array(score)],
            names=["anchor_id", "window", "id", "score"],
        )
