"""Declared schemas of the topic captures and side tables.

Every reader in the library passes one of these to ``spark.read.schema(...)`` so
nothing is ever inferred from the files, and a changed file layout fails loudly
instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Value of a `users` topic record (writer schema: all four fields required).
USER_VALUE = StructType(
    [
        StructField("registertime", LongType()),
        StructField("userid", StringType()),
        StructField("regionid", StringType()),
        StructField("gender", StringType()),
    ]
)

# Value of a `pageviews` topic record (writer schema: all three fields required).
VIEW_VALUE = StructType(
    [
        StructField("viewtime", LongType()),
        StructField("userid", StringType()),
        StructField("pageid", StringType()),
    ]
)

# Map of view time (decimal text) to page id, as the history records carry it.
PAGEVIEWS_MAP = MapType(StringType(), StringType())


def _envelope(value_type, with_seq: bool = True) -> StructType:
    fields = [StructField("seq", LongType())] if with_seq else []
    fields += [
        StructField("key", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", value_type),
    ]
    return StructType(fields)


USER_CHANGES = _envelope(USER_VALUE)
VIEW_EVENTS = _envelope(VIEW_VALUE)
HISTORY_RECORDS = _envelope(BinaryType(), with_seq=False)

PERSON_DIRECTORY = StructType(
    [
        StructField("userid", StringType()),
        StructField("name", StringType()),
        StructField("surname", StringType()),
        StructField("document", StringType()),
    ]
)

DETAIL_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("n", LongType()),
    ]
)

REGISTRY_SCHEMAS = StructType(
    [
        StructField("schema_id", IntegerType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema", StringType()),
    ]
)

COMMITTED_OFFSETS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "user_changes": USER_CHANGES,
    "view_events": VIEW_EVENTS,
    "history_records": HISTORY_RECORDS,
    "person_directory": PERSON_DIRECTORY,
    "detail_requests": DETAIL_REQUESTS,
    "registry_schemas": REGISTRY_SCHEMAS,
    "committed_offsets": COMMITTED_OFFSETS,
}

# Registry ids the jobs write with.
USERS_SCHEMA_ID = 101
PAGEVIEWS_SCHEMA_ID = 102
USER_PAGEVIEWS_SCHEMA_ID = 103
USER_PAGEVIEWS_NAMED_SCHEMA_ID = 104  # with the optional name and surname
USER_DETAILS_SCHEMA_ID = 106
