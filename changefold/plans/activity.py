"""What users do over time: their visits, and their moves between regions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.operators.changelog import filter_table, map_values
from changefold.operators.keyed_scan import DEFAULT_CHUNK_ROWS, Carry, apart_from_hot_keys, keyed_scan
from changefold.plans.common import output_dir
from changefold.sources.captures import read_table


def user_visits(spark: SparkSession, input_dir: str, idle_minutes: int = 30, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each user's page views, by record time, as visits.

    A view more than ``idle_minutes`` after the one before starts a new visit.
    Returns ``userid, visit_start, visit_end, views, pages, entry_page, exit_page``.
    """
    views = read_table(spark, input_dir, "view_events").where("value.userid IS NOT NULL").select(
        F.col("value.userid").alias("userid"), F.col("value.pageid").alias("pageid"),
        F.unix_micros("timestamp").alias("t"), "seq", "partition", "offset",
    )
    return reduce(DataFrame.unionByName, [_visits(part, idle_minutes) for part in apart_from_hot_keys(views, "userid", "t", chunk_rows)])


def _visits(views: DataFrame, idle_minutes: int) -> DataFrame:
    order = ["t", "seq", "partition", "offset"]
    timed = keyed_scan(views, "userid", order, [Carry("before", "t", "max", before=True)], drop_copies=True, chunk_rows=None)
    starts = F.col("before").isNull() | (F.col("t") - F.col("before") > idle_minutes * 60_000_000)
    marked = timed.withColumn("start", F.when(starts, F.col("t")))
    in_visits = keyed_scan(marked, "userid", order, [Carry("visit", "start", "max")], chunk_rows=None)
    position = F.struct("t", "seq")
    visits = in_visits.groupBy("userid", "visit").agg(
        F.timestamp_micros(F.max("t")).alias("visit_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("pageid").alias("pages"),
        F.min_by("pageid", position).alias("entry_page"),
        F.max_by("pageid", position).alias("exit_page"),
    )
    return visits.select(
        "userid", F.timestamp_micros("visit").alias("visit_start"), "visit_end", "views", "pages", "entry_page", "exit_page"
    )


def _region_folder(regionid: Column) -> Column:
    """Region ids can be too long for a folder name, or differ only in case."""
    return F.sha2(regionid, 256)


def regional_user_changes(spark: SparkSession, input_dir: str, output: str | None = None,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The users changelog as one changelog per region: the changes of its users,
    and a delete for each who leaves.

    Written to ``<output>/changes`` with a folder per region (see
    :func:`region_changes`).
    Returns ``regionid, key, seq, deleted, userid, gender, registertime``.
    """
    out = output_dir(spark, output, "regional_user_changes")
    users = read_table(spark, input_dir, "user_changes").where("key IS NOT NULL").select(
        "key", "seq", "partition", "offset", "value", F.struct("value.regionid").alias("region")
    )
    moves = keyed_scan(users, "key", ["seq", "partition", "offset"], [Carry("before", "region", before=True)],
                       drop_copies=True, chunk_rows=chunk_rows)
    regions = F.array_distinct(F.array_compact(F.array("region.regionid", "before.regionid")))
    seen = moves.select("key", "seq", "value", F.explode(regions).alias("regionid"))
    # For the region that a user has left, or was deleted from, the record is a delete.
    changes = map_values(
        filter_table(seen, F.col("value.regionid") == F.col("regionid")),
        lambda value: F.struct(value["userid"], value["gender"], value["registertime"]),
    )
    rows = changes.select("regionid", "key", "seq", F.col("value").isNull().alias("deleted"), "value.*")
    rows.withColumn("region", _region_folder(F.col("regionid"))).write.partitionBy("region").parquet(f"{out}/changes")
    return spark.read.schema(rows.schema).parquet(f"{out}/changes").select(*rows.columns)


def region_changes(spark: SparkSession, output: str, regionid: str) -> DataFrame:
    """The changelog of one region from the ``output`` of :func:`regional_user_changes`; no other is read."""
    changes = spark.read.parquet(f"{output.rstrip('/')}/changes")
    return changes.where(F.col("region") == _region_folder(F.lit(regionid))).drop("region")


USER_VISITS_SQL = """
WITH v AS (SELECT DISTINCT ON (partition, "offset") * FROM view_events),
r AS (
  SELECT value.userid AS userid, value.pageid AS page, "timestamp" AS t, seq FROM v WHERE value.userid IS NOT NULL
),
gaps AS (SELECT *, lag(t) OVER (PARTITION BY userid ORDER BY t, seq) AS p FROM r),
visits AS (
  SELECT *, sum(CASE WHEN p IS NULL OR t > p + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps
)
SELECT userid, min(t) AS visit_start, max(t) AS visit_end, count(*) AS views, count(DISTINCT page) AS pages,
       first(page ORDER BY t, seq) AS entry_page, last(page ORDER BY t, seq) AS exit_page
FROM visits GROUP BY userid, visit
"""

REGIONAL_USER_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT ON (partition, "offset") * FROM user_changes),
r AS (
  SELECT key, seq, value, value.regionid AS now, lag(value.regionid) OVER (PARTITION BY key ORDER BY seq) AS was
  FROM u WHERE key IS NOT NULL
)
SELECT now AS regionid, key, seq, false AS deleted, value.userid AS userid, value.gender AS gender,
       value.registertime AS registertime
FROM r WHERE now IS NOT NULL
UNION ALL
SELECT was, key, seq, true, NULL, NULL, NULL FROM r WHERE was IS NOT NULL AND now IS DISTINCT FROM was
"""
