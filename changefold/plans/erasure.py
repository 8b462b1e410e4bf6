"""Erases users who deleted their account from all stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators import avro
from changefold.plans.common import output_dir, write_table
from changefold.plans.results import HISTORY_FIELDS
from changefold.sources.captures import read_table

# Tables with rows about users.
USER_TABLES = ("user_changes", "view_events", "history_records", "person_directory", "detail_requests")


def with_owner(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """A table of :data:`USER_TABLES` with ``owner``, the id of the user that a row is about.

    Changes and results belong to their key, or without one to the user id in
    their value; only results without a key have to be decoded for that.
    """
    rows = read_table(spark, input_dir, name)
    if name == "history_records":
        registry = avro.load_registry(read_table(spark, input_dir, "registry_schemas"))
        decoded = avro.decode_framed(rows.where("key IS NULL"), registry, HISTORY_FIELDS[:1])
        keyed = rows.where("key IS NOT NULL").withColumn("owner", F.col("key"))
        return keyed.unionByName(decoded.select(*rows.columns, F.col("userid").alias("owner")))
    owner = {
        "user_changes": F.coalesce("key", "value.userid"),
        "view_events": F.col("value.userid"),
        "person_directory": F.col("userid"),
        "detail_requests": F.concat(F.lit("User_"), F.col("n").cast("string")),
    }
    return rows.withColumn("owner", owner[name])


def erase_deleted_users(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Writes the tables about users anew, without the rows of users whose last change is a delete.

    That delete stays, with its redelivered copies, so that the user still reads
    as deleted.  ``output`` gets one ``<table>.parquet`` per table, and the
    schema registry, so it can be the input folder of a further run; the input
    itself is left as it is.  Returns ``userid`` and, named as the tables, the
    numbers of rows removed, copies counted.
    """
    out = output_dir(spark, output, "erase_deleted_users")
    last = read_table(spark, input_dir, "user_changes").where("key IS NOT NULL").groupBy(F.col("key").alias("erased")).agg(
        F.max("seq").alias("last_seq"), F.max_by(F.col("value").isNull(), "seq").alias("deleted")
    )
    # Written first, so the planner knows the list's size and broadcasts it only while it is small.
    write_table(last.where("deleted").select("erased", "last_seq"), f"{out}/erased")
    erased = spark.read.parquet(f"{out}/erased")

    removed = []
    for name in USER_TABLES:
        rows = with_owner(spark, input_dir, name)
        marked = rows.join(erased, F.col("owner") == F.col("erased"), "left")
        gone = F.col("erased").isNotNull()
        if name == "user_changes":
            gone &= F.col("key").isNull() | (F.col("seq") != F.col("last_seq"))
        write_table(marked.where(~gone).drop("owner", *erased.columns), f"{out}/{name}.parquet")
        removed.append(marked.where(gone).groupBy("erased").agg(F.count("*").alias("n")).withColumn("place", F.lit(name)))
    write_table(read_table(spark, input_dir, "registry_schemas"), f"{out}/registry_schemas.parquet")

    # Users without any removed row are reported too.
    everyone = erased.select("erased", F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("place"))
    counts = [F.sum(F.when(F.col("place") == name, F.col("n")).otherwise(0)).alias(name) for name in USER_TABLES]
    report = reduce(DataFrame.unionByName, removed, everyone).groupBy(F.col("erased").alias("userid")).agg(*counts)
    write_table(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")
