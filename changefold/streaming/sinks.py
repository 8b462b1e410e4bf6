"""Micro-batch sinks for writes that may fail or be repeated.

``foreachBatch`` hands over each micro-batch with its id; a batch can be handed
over again after a failure or restart.  A table whose readers take the newest
row of each key simply gets the rows again.  Where every row counts, an attempt
to write a batch has its own folder, and a small marker beside the data names the
attempt that succeeded.  Outputs are never deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DEFAULT_RETRY_DELAY_SECONDS = 5.0
MARKER = "attempt string, next_offsets map<string,long>"
BEFORE_FIRST_BATCH = -1  # its marker holds the offsets a topic is read from


def read_if_written(spark: SparkSession, path: str, schema: str, file_format: str = "parquet",
                    options: Mapping[str, object] | None = None) -> DataFrame | None:
    """The rows at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.schema(schema).format(file_format).options(**(options or {})).load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def batch_marker(spark: SparkSession, root: str, batch_id: int) -> Row | None:
    """The marker of a written batch; None while the batch is not written."""
    marker = read_if_written(spark, f"{root}/_written/batch={batch_id}", MARKER, "json")
    return None if marker is None else marker.first()


def mark_batch(spark: SparkSession, root: str, batch_id: int, attempt: str, next_offsets: dict[str, int] | None = None) -> None:
    marker = spark.createDataFrame([(attempt, next_offsets)], MARKER).coalesce(1)
    marker.write.mode("append").json(f"{root}/_written/batch={batch_id}")


def read_written(spark: SparkSession, root: str, output: str, schema: str, file_format: str = "parquet",
                 options: Mapping[str, object] | None = None, keep_batch: bool = False) -> DataFrame:
    """Rows of ``output`` from the successful attempt at every batch under ``root``.

    ``output`` is a name under ``root``, or the whole path of rows that are elsewhere.
    With ``keep_batch``, they have the number of their ``batch``.
    """
    path = output if "/" in output else f"{root}/{output}"
    rows = read_if_written(spark, path, f"{schema}, batch long, attempt string", file_format, options)
    if rows is None:
        return spark.createDataFrame([], f"{schema}, batch long" if keep_batch else schema)
    markers = spark.read.schema(f"{MARKER}, batch long").json(f"{root}/_written")
    rows = rows.join(F.broadcast(markers), ["batch", "attempt"], "left_semi").drop("attempt")
    return rows if keep_batch else rows.drop("batch")


class RetryingBatchWriter:
    """``foreachBatch`` function writing named outputs of each micro-batch.

    ``outputs`` maps an output name to a function of the batch DataFrame giving
    the rows to write.  A failed write is retried after ``delay`` seconds, up to
    ``attempts`` times in all (None: without limit); once spent, the error ends
    the query.  A batch already written (replayed after a restart) is skipped.
    ``formats`` names the file format of outputs that have another than ``file_format``;
    ``write(df, path, file_format)`` replaces the write, e.g. to reach another store.
    """

    def __init__(
        self,
        root: str,
        outputs: dict[str, Callable[[DataFrame], DataFrame]],
        delay: float = DEFAULT_RETRY_DELAY_SECONDS,
        attempts: int | None = None,
        write: Callable[[DataFrame, str, str], None] | None = None,
        formats: dict[str, str] | None = None,
        file_format: str = "parquet",
    ):
        self.root, self.outputs, self.delay, self.attempts = root.rstrip("/"), outputs, delay, attempts
        self.write = write or (lambda df, path, file_format: df.write.format(file_format).mode("errorifexists").save(path))
        self.formats, self.file_format = formats or {}, file_format

    def __call__(self, batch: DataFrame, batch_id: int, next_offsets: dict[str, int] | None = None) -> None:
        spark = batch.sparkSession
        tried = 0
        while batch_marker(spark, self.root, batch_id) is None:
            tried += 1
            attempt = uuid.uuid4().hex
            try:
                batch.persist()
                for name, rows in self.outputs.items():
                    path = f"{self.root}/{name}/batch={batch_id}/attempt={attempt}"
                    self.write(rows(batch), path, self.formats.get(name, self.file_format))
                mark_batch(spark, self.root, batch_id, attempt, next_offsets)
                batch.unpersist()
            except Exception:
                batch.unpersist()
                if self.attempts is not None and tried >= self.attempts:
                    raise
                time.sleep(self.delay)


class TopicReader:
    """``foreachBatch`` function that passes each record of a topic on to ``writer`` once.

    Every marker holds the next offset of each topic partition, and records below
    it are redelivered copies, so a batch only needs the marker of the one before it.
    A partition's records must come in offset order across micro-batches; within
    one their order is free.  ``start(spark)`` gives the first offset by partition
    (others are read from the earliest record).  It is asked once, before the
    first batch: what a consumer group commits later skips no record here.
    ``prepare`` turns the records into the rows that ``writer`` gets.
    """

    def __init__(
        self,
        writer: RetryingBatchWriter,
        prepare: Callable[[DataFrame], DataFrame],
        start: Callable[[SparkSession], dict[str, int]] | None = None,
    ):
        self.writer, self.prepare, self.start = writer, prepare, start

    def begin(self, spark: SparkSession) -> None:
        """Fixes the start offsets, unless an earlier run has."""
        if batch_marker(spark, self.writer.root, BEFORE_FIRST_BATCH) is None:
            mark_batch(spark, self.writer.root, BEFORE_FIRST_BATCH, "start", self.start(spark) if self.start else {})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = batch_marker(batch.sparkSession, self.writer.root, batch_id - 1)["next_offsets"] or {}
        partition = F.col("partition").cast("string")
        due = F.lit(True)
        if last:
            known = F.create_map(*[F.lit(x) for item in last.items() for x in item])
            due = F.col("offset") >= F.coalesce(F.try_element_at(known, partition), F.col("offset"))
        records = batch.where(due).dropDuplicates(["partition", "offset"])
        # One row per topic partition.
        ends = batch.groupBy(partition.alias("p")).agg((F.max("offset") + 1).alias("next")).collect()
        following = last | {r.p: max(r.next, last.get(r.p, 0)) for r in ends}
        self.writer(self.prepare(records), batch_id, following)
