"""Result-topic jobs checked by exact round trips and brute-force decoding."""

import datetime as dt
import json

import pytest
from changefold.operators import avro
from changefold.plans import  results
from changefold.sources.captures import read_table
from tests.oracle import norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _registry(spark, base):
    return avro.load_registry(read_table(spark, base, "registry_schemas"))


def _records_once(spark, base):
    rows = {}
    for r in read_table(spark, base, "history_records").collect():
        rows[(r.partition, r.offset)] = r
    return rows


def test_encode_topic_round_trip(spark, base):
    reg = _registry(spark, base)
    stored = {(r.partition, r.offset): r.value for r in read_table(spark, base, "user_changes").collect()
              if r.key is not None}
    out = results.encode_topic(spark, base, permissive=True).collect()
    assert {(r.partition, r.offset) for r in out} == set(stored)
    for r in out:
        v = stored[(r.partition, r.offset)]
        if v is None:
            assert r.value is None and r.error is None
        elif any(x is None for x in v):
            assert r.value is None and r.error
        else:
            assert avro.decode_value(bytes(r.value), reg)[1] == v.asDict()


def test_encode_topic_fails_by_default(spark, base):
    with pytest.raises(Exception):
        results.encode_topic(spark, base).collect()


def test_decode_and_current_table_match_brute_force(spark, base):
    reg = _registry(spark, base)
    recs = _records_once(spark, base)
    decoded = {(r.partition, r.offset): r for r in results.decode_topic(spark, base).collect()}
    assert decoded.keys() == recs.keys()
    winners = {}
    for (p, o), r in recs.items():
        sid, rec, err = avro.decode_value(None if r.value is None else bytes(r.value), reg)
        d = decoded[(p, o)]
        assert (d.schema_id, d.deleted, d.error is None) == (sid, r.value is None, err is None)
        if rec is not None:
            assert d.userid == rec.get("userid") and norm(d.pageviews) == norm(rec.get("pageviews"))
            assert d.name == rec.get("name") and d.surname == rec.get("surname")
        if r.key is not None and err is None and (r.key not in winners or (o, p) > winners[r.key][0]):
            winners[r.key] = ((o, p), rec)
    expected = {k: (w[0][1], w[0][0], w[1]["userid"], norm(w[1].get("pageviews")))
                for k, w in winners.items() if w[1] is not None}
    got = {r.key: (r.partition, r.offset, r.userid, norm(r.pageviews))
           for r in results.history_current_table(spark, base).collect()}
    assert got == expected


def test_schema_versions_resolve_to_reader(spark, base):
    reg = _registry(spark, base)
    rows = results.read_schema_versions(spark, base).collect()
    recs = _records_once(spark, base)
    assert {r.schema_id for r in rows} <= {103, 104, 105}
    for r in rows:
        sid, rec, _ = avro.decode_value(bytes(recs[(r.partition, r.offset)].value), reg)
        assert r.userid == rec["userid"]
        assert norm(r.pageviews) == norm(rec.get("pageviews"))  # absent in 105: default null


def test_report_lines(spark, base):
    rows = results.user_pageviews_report(spark, base, permissive=True).collect()
    assert rows and all(r.message.startswith("UserPageViews received for user ") for r in rows)
    with pytest.raises(Exception):
        results.user_pageviews_report(spark, base)  # undecodable records fail by default


def test_whole_report_lines(spark, data_root, scratch):
    # Made-up records; the Avro bodies are written out by hand.
    frame = bytes.fromhex("0000000067")
    one_view = frame + bytes.fromhex("0c557365725f39" "02" "02" "043432" "0e50c3a167696e61" "00")  # User_9, {"42": "Página"}
    no_map = frame + bytes.fromhex("0c557365725f38" "00")  # User_8, null
    zone = dt.timezone.utc
    times = [dt.datetime(2026, 3, 1, 7, 47, 59, 726_999, zone), dt.datetime(2026, 12, 31, 23, 59, 59, 4_000, zone)]
    rows = [(0, 1, times[0], "User_9", one_view), (3, 2, times[1], "User_8", no_map), (3, 3, times[1], "User_8", None), (3, 4, times[1], "x", b"\x01")]
    columns = {"partition": "int", "offset": "long", "timestamp": "timestamp", "key": "string", "value": "binary"}
    records = spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    records.write.parquet(f"{scratch}/history_records.parquet")
    read_table(spark, f"{data_root}/sf0.001", "registry_schemas").write.parquet(f"{scratch}/registry_schemas.parquet")

    first = "UserPageViews received for user User_9, over the pages {42=Página}"
    second = "UserPageViews received for user User_8, over the pages null"
    report = results.user_pageviews_report(spark, scratch, f"{scratch}/report", permissive=True)
    assert sorted(map(tuple, report.collect())) == [(0, 1, "User_9", first), (3, 2, "User_8", second)]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/report/lines").collect()) == sorted([first, second])

    text = results.format_log_text(spark, scratch, f"{scratch}/text", application="shop")
    assert sorted(map(tuple, text.collect())) == [
        (0, 1, f"2026/03/01 07:47:59.726 [shop,,] INFO  - {first}"),
        (3, 2, f"2026/12/31 23:59:59.004 [shop,,] INFO  - {second}"),
    ]
    assert spark.read.text(f"{scratch}/text/lines").count() == 2

    logged = {r.offset: json.loads(r.json) for r in results.format_log_json(spark, scratch).collect()}
    same = {
        "level": "INFO ", "dd": {"trace_id": "", "span_id": ""}, "fields": {"application": "report-consumer", "version": ""}, "exception": "",
    }
    assert logged == {
        1: {"timestamp": "2026-03-01T07:47:59.726Z", "message": first, **same},
        2: {"timestamp": "2026-12-31T23:59:59.004Z", "message": second, **same},
    }
