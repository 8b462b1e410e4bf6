"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.config import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later uses read the files instead of repeating the work, a lost executor
    costs nothing, and the planner knows the table's size, so that it
    broadcasts the table only while that is below the session's threshold.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_table(df: DataFrame, key: str, order: list[str], job: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``key`` that are sorted by ``order``.

    Tables stored so in one session are merged by ``key`` without a shuffle.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, job)
    name = f"{job}_{path.rsplit('/', 1)[-1]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the entry in the catalog: the files stay in the work folder
    return table


def whole_text(df: DataFrame, text_column: str) -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(df[text_column].cast("string"), F.lit(""))


def distinct_sample(rows: DataFrame, group: str, size: int) -> DataFrame:
    """About ``size`` different texts of ``rows(text, group)`` for each group, drawn by hash.

    Copies count once, so the sample stays as small however often a text repeats.
    """
    counts = stored(rows.groupBy(group).agg(F.approx_count_distinct("text").alias("texts")), "sample")
    drawn = F.xxhash64("text").cast("double") / 2.0**64 + 0.5
    wanted = rows.join(counts, group).filter(drawn * F.col("texts") < size)
    return wanted.select(group, "text").distinct()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, largest: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has one row for each ``key``.

    ``size`` is the column of ``groups`` with the number of their rows.  Fewer
    than ``largest`` groups can hold more than that part of all rows.  Those are
    broadcast, so that the rows of a large group never have to meet in one task.
    """
    groups = stored(groups, "groups")
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total / largest
    large = F.broadcast(groups.filter(is_large))
    others = rows.join(large.select(key), key, "left_anti").join(groups.filter(~is_large), key)
    return rows.join(large, key).unionByName(others)


def without_rows(docs: DataFrame, dropped: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` without the documents listed in ``dropped(gone_id, gone_text)``.

    A document is known by its id and the hash of its text, so that rows which
    share an id, or have none, are told apart.  Columns stay as they are.
    """
    return docs.join(
        dropped,
        docs[id_column].eqNullSafe(dropped["gone_id"])
        & (F.xxhash64(whole_text(docs, text_column)) == dropped["gone_text"]),
        "left_anti",
    )
