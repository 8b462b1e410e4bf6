"""How likely users are to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.config import new_work_dir
from changefold.sources.captures import distinct_records, read_table

HORIZON_DAYS = 7
RECENT_DAYS = (1, 2, 3, 5, 7, 10, 14)
FEATURES = ["recency", "recency_root", "activity", "active_days", "lifetime", "pace", *(f"views_{d}" for d in RECENT_DAYS), *(f"quiet_{d}" for d in RECENT_DAYS)]


def habits(daily: DataFrame, days_back: int) -> DataFrame:
    """What each user's views up to ``days_back`` days before the cutoff say about them.

    ``daily`` has one row per user and day: ``userid, day, views, first_age,
    last_age``.  Days count from the cutoff (the last one before it is -1), ages
    are days before it.
    """
    past = daily.where(F.col("day") < -days_back)
    recent = [F.sum(F.when(F.col("day") >= -days_back - d, F.col("views")).otherwise(0)).alias(f"n_{d}") for d in RECENT_DAYS]
    users = past.groupBy("userid").agg(
        F.sum("views").alias("views"),
        F.count("*").alias("days"),
        (F.min("last_age") - days_back).alias("recency"),
        (F.max("first_age") - F.min("last_age")).alias("lifetime"),
        *recent,
    )
    return users.select(
        "userid",
        "views",
        "recency",
        F.sqrt("recency").alias("recency_root"),
        F.log1p("views").alias("activity"),
        F.log1p("days").alias("active_days"),
        "lifetime",
        (F.col("recency") / (F.col("lifetime") / F.col("days") + 1)).alias("pace"),
        *[F.log1p(f"n_{d}").alias(f"views_{d}") for d in RECENT_DAYS],
        *[(F.col("recency") > d).cast("double").alias(f"quiet_{d}") for d in RECENT_DAYS],
    )


def forecast_returning_users(spark: SparkSession, input_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Scores how likely each user is to view pages in the seven days from ``cutoff`` on.

    The default is seven days before the latest view.  The model learns from who
    came back in the seven days before the cutoff, so it never sees a later view.
    Where all or none came back then, or nobody was there before, scores only say
    how recently a user was active.
    Returns ``userid, views, last_view, score`` for users with a view before the cutoff.
    """
    views = read_table(spark, input_dir, "view_events").where("value.userid IS NOT NULL")
    end = F.lit(cutoff).cast("timestamp") if cutoff else None
    if end is None:
        latest = views.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        end = F.timestamp_micros(F.lit(latest).cast("long") - HORIZON_DAYS * 86_400_000_000)
    age = (F.unix_micros(end) - F.unix_micros("timestamp")) / 86_400_000_000
    path = new_work_dir(spark, "forecast_returning_users")
    # Busy users' views are reduced to one row for each day.
    distinct_records(views.where(F.col("timestamp") < end)).groupBy(F.col("value.userid").alias("userid"), (-F.ceil(age)).alias("day")).agg(
        F.count("*").alias("views"), F.max(age).alias("first_age"), F.min(age).alias("last_age"), F.max("timestamp").alias("last_view")
    ).write.parquet(path)
    daily = spark.read.parquet(path)

    returned = daily.where(F.col("day") >= -HORIZON_DAYS).select("userid").distinct().withColumn("label", F.lit(1.0))
    known = habits(daily, HORIZON_DAYS).join(returned, "userid", "left").fillna(0.0, ["label"])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    now = habits(daily, 0).join(daily.groupBy("userid").agg(F.max("last_view").alias("last_view")), "userid")
    outcomes = known.agg(F.min("label"), F.max("label")).first()
    if outcomes[0] == outcomes[1]:
        return now.select("userid", "views", "last_view", (1 / (1 + F.col("recency"))).alias("score"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(known).select("features", "label"))
    scored = model.transform(vectors.transform(now))
    return scored.select("userid", "views", "last_view", vector_to_array("probability")[1].alias("score"))
