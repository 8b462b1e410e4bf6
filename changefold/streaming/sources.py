"""How streaming jobs read topic captures, run and write."""

from __future__ import annotations

import time
from collections.abc import Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changefold import schemas
from changefold.config import RECOMMENDED_CONF

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamInput:
    """A folder to watch, or a glob of files and folders."""

    path: str


def capture_input(input_dir: str, name: str, file_format: str = "parquet") -> StreamInput:
    """The capture ``<name>.<file_format>`` of an input folder, be it one file or a folder of parts.

    Files that land there later are read by the next micro-batch or run.  The path
    is a glob, because Spark streams a single file only through one.
    """
    return StreamInput(f"{input_dir.rstrip('/')}/{name}.{file_format[:-1]}[{file_format[-1]}]")


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and formats of a streaming job.

    ``trigger`` is passed to Spark.  By default a job ends once it has read the
    input that is there; with ``{"processingTime": "10 seconds"}`` it runs until
    its queries are stopped, or for ``timeout`` seconds.  A job that should end by
    itself fails if that takes longer than ``timeout``.
    """

    trigger: Mapping[str, object] = field(default_factory=lambda: {"availableNow": True})
    timeout: float | None = None
    input_format: str = "parquet"
    input_options: Mapping[str, object] = field(default_factory=dict)
    output_format: str = "parquet"
    output_options: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession, source: str | StreamInput, name: str) -> DataFrame:
        """Streams table ``name`` with its declared schema, from an input folder or a place of its own.

        Files are taken oldest first, so a producer that lands them in arrival order is read in order.
        """
        if isinstance(source, str):
            source = capture_input(source, name, self.input_format)
        reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).format(self.input_format)
        return reader.options(**self.input_options).load(source.path)

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Starts ``writer``; state is kept by Spark's RocksDB store."""
        with rocksdb_state(SparkSession.active()):
            return writer.option("checkpointLocation", checkpoint).trigger(**self.trigger).start()

    def append(self, rows: DataFrame, path: str, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
        """Starts a query that adds ``rows`` to the files at ``path``, each micro-batch once."""
        writer = rows.writeStream.format(self.output_format).options(**self.output_options).option("path", path)
        return self.start(writer.queryName(query_name) if query_name else writer, checkpoint)

    def written(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """The rows that :meth:`append` has added."""
        return spark.read.schema(schema).format(self.output_format).options(**self.output_options).load(path)

    def wait(self, *queries: StreamingQuery) -> None:
        """Waits until ``queries`` end or the time is over; if one fails, none is left running."""
        ends = "processingTime" not in self.trigger and "continuous" not in self.trigger
        deadline = None if self.timeout is None else time.monotonic() + self.timeout
        try:
            for query in queries:
                query.awaitTermination(None if deadline is None else max(deadline - time.monotonic(), 0.001))
                if ends and query.isActive:
                    raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {self.timeout} s")
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started in this block keep their state in RocksDB, whatever the session's own setting."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
