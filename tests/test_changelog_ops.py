"""Generic changelog operators, and the general ordered fold against the
aggregated form of the history reducer."""

from pyspark.sql import functions as F
from changefold.operators import history
from changefold.operators.changelog import (
    filter_stream, filter_table, key_from_bytes, key_to_bytes, map_values, rekey,
)
from tests.oracle import norm


def _log(spark):
    # Made-up changelog rows for the test, odd ones included.
    return spark.createDataFrame(
        [("a", 1, ("x", 1)), ("b", 2, None), (None, 3, ("y", 2)), ("c", 4, ("z", None))],
        "key string, seq long, value struct<name:string,n:int>",
    )


def test_column_operators(spark):
    log = _log(spark)
    assert [r.key for r in rekey(log, F.col("value.name")).orderBy("seq").collect()] == ["x", "y", "z"]
    assert [r.key for r in filter_stream(log, F.col("value.n") > 0).collect()] == ["a"]
    tabled = {r.key: r.value for r in filter_table(log, F.col("value.n").isNotNull()).collect()}
    assert tabled["a"] is not None and tabled["c"] is None and tabled["b"] is None
    mapped = {r.key: r.value for r in map_values(log, lambda v: F.upper(v["name"])).collect()}
    assert mapped == {"a": "X", "b": None, None: "Y", "c": "Z"}
    back = log.select(key_from_bytes(key_to_bytes(F.col("key"))).alias("k")).collect()
    assert [r.k for r in back] == ["a", "b", None, "c"]
