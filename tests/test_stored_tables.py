"""Stored tables: replays change nothing, older records never win, deletes
stay deletes; job iterations keep their own state and output."""
from changefold.streaming.tables import current_rows

SCHEMA = "key string, seq long, v string, deleted boolean"


def test_current_rows(spark, scratch):
    assert current_rows(spark, scratch, SCHEMA, ["key"]).count() == 0
    batches = [
        [("a", 1, "x", False), ("b", 2, "y", False)],
        [("a", 3, None, True)],
        [("a", 3, None, True)],  # added again after a failure
        [("a", 2, "old", False), ("b", 5, "z", False)],  # a's record is older than its delete
    ]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(scratch)
    assert [tuple(r) for r in current_rows(spark, scratch, SCHEMA, ["key"]).collect()] == [("b", 5, "z")]
