"""Who comes back, and how many people each page reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.config import new_work_dir
from changefold.operators.tables import newest_by_key
from changefold.plans.maintenance import finish_run, high_water, seq_slices
from changefold.sources.captures import distinct_records, read_table

END_OF_9999 = 253_402_300_800_000  # epoch milliseconds of the year 10000
REACH_DAYS = 7
SKETCH_LG_SIZE = 14  # standard error of a distinct count: 0.8 %
REACH_SCHEMA = "pageid string, day date, seq long, views long, sketch binary, viewers long, viewers_7d long"


def _week(time: Column) -> Column:
    """The Monday of a time's week."""
    return F.date_trunc("week", time).cast("date")


def user_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Of the users who registered in each week, how many view pages in that week and in each later one.

    A user registers once: at the first registration time on record that lies in
    the years 1970 to 9999.  Views count by their record time.  Weeks run up to
    that of the latest view, also where nobody came back.
    Returns ``cohort_week, week, users, active``; ``week`` counts from 0.
    """
    views = read_table(spark, input_dir, "view_events")
    registered = F.col("value.registertime")
    users = (
        read_table(spark, input_dir, "user_changes")
        .where(F.col("key").isNotNull() & (registered >= 0) & (registered < END_OF_9999))
        .groupBy("key")
        .agg(_week(F.timestamp_millis(F.min_by(registered, "seq"))).alias("cohort_week"))
    )
    # One row per user and week, so that a busy user's views are reduced before they meet.
    seen = views.where("value.userid IS NOT NULL").select(F.col("value.userid").alias("key"), _week(F.col("timestamp")).alias("seen")).distinct()
    week = (F.datediff("seen", "cohort_week") / 7).cast("int")
    active = users.join(seen, "key").where("seen >= cohort_week").groupBy("cohort_week", week.alias("week")).agg(F.count("*").alias("active"))

    last = views.agg(_week(F.max("timestamp")).alias("last"))  # one row
    cohorts = users.groupBy("cohort_week").agg(F.count("*").alias("users")).join(F.broadcast(last), F.col("cohort_week") <= F.col("last"))
    weeks = F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int")))
    grid = cohorts.select("cohort_week", weeks.alias("week"), "users")
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "users", F.coalesce("active", F.lit(0)).cast("long").alias("active")
    )


def _stored_reach(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of each page and day up to the mark of the last finished run."""
    mark = high_water(spark, root)
    if mark is None:
        return spark.createDataFrame([], REACH_SCHEMA)
    rows = spark.read.schema(REACH_SCHEMA).parquet(f"{root}/changes")
    return newest_by_key(rows.where(F.col("seq") <= mark), ["pageid", "day"], "seq")


def update_page_reach(spark: SparkSession, root: str, views: DataFrame, upto: int | None = None) -> int | None:
    """Takes the views above the stored mark into the table under ``root``; returns the new mark.

    Viewers are kept as a sketch for each page and day, so earlier views are not
    read again.  A view changes its own day and the six after it: of the stored
    rows, only those of the pages viewed and near the days viewed are read.
    """
    mark = high_water(spark, root)
    if mark is not None:
        if upto is not None and upto <= mark:
            return mark
        views = views.where(F.col("seq") > mark)
    top, first, last = views.agg(F.max("seq"), F.to_date(F.min("timestamp")), F.to_date(F.max("timestamp"))).first()
    top = upto if upto is not None else top
    if top is None:
        return mark

    new = (
        distinct_records(views.where("value.userid IS NOT NULL AND value.pageid IS NOT NULL"))
        .groupBy(F.col("value.pageid").alias("pageid"), F.to_date("timestamp").alias("day"))
        .agg(F.count("*").alias("views"), F.hll_sketch_agg("value.userid", SKETCH_LG_SIZE).alias("sketch"))
        .withColumn("is_new", F.lit(True))
    )
    near = F.col("day").between(F.date_sub(F.lit(first).cast("date"), REACH_DAYS - 1), F.date_add(F.lit(last).cast("date"), REACH_DAYS - 1))
    viewed = views.select(F.col("value.pageid").alias("pageid")).distinct()
    old = _stored_reach(spark, root).where(near).join(viewed, "pageid", "left_semi")
    days = (
        new.unionByName(old.select("pageid", "day", "views", "sketch", F.lit(False).alias("is_new")))
        .groupBy("pageid", "day")
        .agg(F.sum("views").alias("views"), F.hll_union_agg("sketch").alias("sketch"), F.max("is_new").alias("is_new"))
    )
    # All days of a page fit in one task: there is one row for each.
    week = f"OVER (PARTITION BY pageid ORDER BY unix_date(day) RANGE BETWEEN {REACH_DAYS - 1} PRECEDING AND CURRENT ROW)"
    changed = days.select(
        "pageid", "day", F.lit(int(top)).cast("long").alias("seq"), "views", "sketch",
        F.hll_sketch_estimate("sketch").alias("viewers"),
        F.expr(f"hll_sketch_estimate(hll_union_agg(sketch) {week})").alias("viewers_7d"),
        F.expr(f"max(is_new) {week}").alias("changed"),
    ).where("changed").drop("changed")
    return finish_run(root, changed, int(top))


def page_reach(spark: SparkSession, input_dir: str, output: str | None = None, runs: int = 3) -> DataFrame:
    """Daily views and viewers of every page, and its viewers over seven days.

    The table is brought up to date over ``runs`` consecutive slices of the
    capture, as by a job that runs now and then; with ``output``, a later call
    takes in only what has arrived since.  Numbers of viewers are estimates.
    Returns ``pageid, day, views, viewers, viewers_7d``.
    """
    root = output.rstrip("/") if output else new_work_dir(spark, "page_reach")
    views = read_table(spark, input_dir, "view_events")
    for _, hi in seq_slices(views, runs):
        update_page_reach(spark, root, views.where(F.col("seq") <= hi), upto=hi)
    return _stored_reach(spark, root).select("pageid", "day", "views", "viewers", "viewers_7d")


USER_RETENTION_SQL = """
WITH r AS (
  SELECT key, value.registertime AS t, seq FROM user_changes
  WHERE key IS NOT NULL AND value.registertime >= 0 AND value.registertime < 253402300800000
),
users AS (SELECT key, date_trunc('week', make_timestamp(arg_min(t, seq) * 1000))::DATE AS cohort_week FROM r GROUP BY key),
cohorts AS (SELECT cohort_week, count(*) AS users FROM users GROUP BY cohort_week),
last AS (SELECT date_trunc('week', max("timestamp"))::DATE AS monday FROM view_events),
grid AS (
  SELECT cohort_week, users, unnest(range(0, (monday - cohort_week) // 7 + 1)) AS week FROM cohorts, last
  WHERE cohort_week <= monday
),
seen AS (SELECT DISTINCT value.userid AS key, date_trunc('week', "timestamp")::DATE AS monday FROM view_events)
SELECT g.cohort_week, g.week::INT AS week, g.users,
       (SELECT count(*) FROM users u JOIN seen s ON s.key = u.key
        WHERE u.cohort_week = g.cohort_week AND s.monday = g.cohort_week + 7 * g.week::INT) AS active
FROM grid g
"""
