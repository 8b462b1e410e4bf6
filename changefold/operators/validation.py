"""Required-field checks for the two input topics.

Both writer schemas mark every value field as required, yet captures hold
records with a null field.  The history job must ignore such records, so they
are split off into a quarantine with a reason instead of being folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold import schemas

USER_FIELDS = [f.name for f in schemas.USER_VALUE.fields]
VIEW_FIELDS = [f.name for f in schemas.VIEW_VALUE.fields]


def null_fields(value: Column, fields: list[str]) -> Column:
    """Names of the null fields of struct ``value``, sorted ascending."""
    return F.array_compact(F.array(*[F.when(value[f].isNull(), F.lit(f)) for f in sorted(fields)]))


def any_null(value: Column, fields: list[str]) -> Column:
    cond = F.lit(False)
    for f in fields:
        cond = cond | value[f].isNull()
    return cond


def user_reason(df: DataFrame) -> Column:
    """Why a users record is unusable, or null: a null key or a half-filled value."""
    v = F.col("value")
    return (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(v.isNotNull() & any_null(v, USER_FIELDS), F.lit("null_field"))
    )


def view_reason(df: DataFrame) -> Column:
    """Why a page-view record is unusable, or null: views cannot be deleted, and
    every field is needed (the user id becomes the key)."""
    v = F.col("value")
    return F.when(v.isNull(), F.lit("null_value")).when(any_null(v, VIEW_FIELDS), F.lit("null_field"))


def valid_users(users: DataFrame) -> DataFrame:
    """Users records the history job folds: keyed, and a delete or a full value."""
    return users.where(user_reason(users).isNull())


def valid_views(views: DataFrame) -> DataFrame:
    """Page-view records the history job folds: a value with every field set."""
    return views.where(view_reason(views).isNull())


def quarantine(users: DataFrame, views: DataFrame) -> DataFrame:
    """One row per unusable record of either topic with the first reason that applies."""
    u = users.select(
        F.lit("user_changes").alias("topic"), "partition", "offset", "seq", user_reason(users).alias("reason")
    )
    v = views.select(
        F.lit("view_events").alias("topic"), "partition", "offset", "seq", view_reason(views).alias("reason")
    )
    return u.unionByName(v).where(F.col("reason").isNotNull())


def required_field_violations(users: DataFrame, views: DataFrame) -> DataFrame:
    """Records breaking their writer schema's required fields.

    A users record breaks it with a non-null value holding a null field (a null
    value is a legal delete); a view also breaks it with a null value.  Keys are
    not part of the value schema and are not checked.
    """
    uv = F.col("value")
    u = users.where(uv.isNotNull() & any_null(uv, USER_FIELDS)).select(
        F.lit("user_changes").alias("topic"), "partition", "offset", "seq", "key",
        null_fields(uv, USER_FIELDS).alias("fields"),
    )
    v = views.where(uv.isNull() | any_null(uv, VIEW_FIELDS)).select(
        F.lit("view_events").alias("topic"), "partition", "offset", "seq", "key",
        F.when(uv.isNull(), F.array(F.lit("value"))).otherwise(null_fields(uv, VIEW_FIELDS)).alias("fields"),
    )
    return u.unionByName(v)
