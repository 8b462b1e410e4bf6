"""Readers for topic captures and side tables.

A capture is a topic as a job reads it: one row per delivered record with its
``partition``, ``offset`` and ``timestamp``.  A redelivered record appears twice,
identical in every column; ``(partition, offset)`` identifies a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold import schemas
from changefold.config import table_path

RECORD_ID = ["partition", "offset"]


def read_table(spark: SparkSession, base: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Reads table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).format(file_format).load(table_path(base, name, file_format))


def distinct_records(capture: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: drops redelivered copies by ``(partition, offset)``
    (inside each value of the ``within`` columns, e.g. a topic name).

    Hash-partitions on the record id, which spreads evenly whatever the key skew.
    """
    return capture.dropDuplicates([*within, *RECORD_ID])


def scan_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The users topic as a changelog: keyed upserts and deletes, each record once.

    Records without a key cannot be placed in a table and are skipped; a null
    value stays null and means a delete.
    """
    users = read_table(spark, base, "user_changes").where(F.col("key").isNotNull())
    return distinct_records(users).select("partition", "offset", "seq", "key", "timestamp", "value")


def scan_events(spark: SparkSession, base: str) -> DataFrame:
    """The page-view topic as an append-only event stream, each record once."""
    views = read_table(spark, base, "view_events")
    return distinct_records(views).select("partition", "offset", "seq", "key", "timestamp", "value")
