"""Framed Avro values checked against fixed bytes, not only round trips."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefold.operators import avro

USERS = {"type": "record", "name": "users", "fields": [
    {"name": "registertime", "type": "long"}, {"name": "userid", "type": "string"},
    {"name": "regionid", "type": "string"}, {"name": "gender", "type": "string"}]}
PAGEVIEWS = {"type": "record", "name": "pageviews", "fields": [
    {"name": "viewtime", "type": "long"}, {"name": "userid", "type": "string"}, {"name": "pageid", "type": "string"}]}
REGISTRY = {101: USERS, 102: PAGEVIEWS}


def _hex(spark, rows, ddl, sid, schema):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(F.hex(avro.encode_framed(F.struct(*df.columns), sid, schema))).collect()]


def test_encode_negative_and_unicode(spark):
    # Zig-zag: -1 is 01, 64 is 8001; "é" is two UTF-8 bytes.
    out = _hex(spark, [(-1, "é", "", "x"), (64, "a", "b", "c")],
               "registertime long, userid string, regionid string, gender string", 101, USERS)
    assert out[0] == "0000000065" + "01" + "04C3A9" + "00" + "0278"
    assert out[1].startswith("0000000065" + "8001")


def test_round_trip_users(spark):
    df = spark.createDataFrame([(7, "u", "r", "g")], "registertime long, userid string, regionid string, gender string")
    enc = df.select(avro.encode_framed(F.struct(*df.columns), 101, USERS).alias("value"))
    back = avro.decode_framed(enc, REGISTRY, [(f["name"], T.StringType() if f["type"] == "string" else T.LongType())
                                              for f in USERS["fields"]]).collect()[0]
    assert (back.registertime, back.userid, back.regionid, back.gender, back.error) == (7, "u", "r", "g", None)
    assert json.loads(json.dumps(USERS)) == USERS


def test_encode_long_string_length(spark):
    # A 100-byte string: its length 100 zig-zags to 200, the varint C8 01.
    out = _hex(spark, [(1, "a" * 100, "", "")],
               "registertime long, userid string, regionid string, gender string", 101, USERS)
    assert out[0] == "0000000065" + "02" + "C801" + "61" * 100 + "00" + "00"


def test_large_values_are_decoded_in_small_parts():
    import pyarrow as pa

    values = [b"x" * n for n in (400, 0, 500, 200, 5000, 1, 2)] + [None]
    batch = pa.RecordBatch.from_pydict({"value": pa.array(values, pa.binary())})
    parts = [part.column("value").to_pylist() for part in avro.parts_by_size(batch, "value", 1000)]
    assert parts == [values[:3], values[3:4], values[4:5], values[5:]]
    assert list(avro.parts_by_size(batch.slice(0, 0), "value")) == []
