"""Hot-key chunking changes nothing; random logs agree with a per-record model;
batch plans stay in the JVM and never funnel into one partition."""

import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from changefold.operators import history
from changefold.operators.keyed_scan import Carry, apart_from_hot_keys, hot_key_chunks, keyed_scan
from changefold.operators.timeline import join_timeline, join_updates
from changefold.sources.captures import read_table
from tests.cases import DEL, U, V, V_NULL, captures, model
from tests.oracle import norm


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_chunked_scan_equals_plain(spark, data_root):
    base = f"{data_root}/sf0.001"
    users, views = read_table(spark, base, "user_changes"), read_table(spark, base, "view_events")
    plain = join_timeline(users, views)
    chunked = join_timeline(users, views, chunk_rows=16)
    assert chunked.where("chunk > 0").count() > 0  # the hot path really ran
    up, uc = history.fold_updates(plain), history.fold_updates(chunked)
    assert _rows(history.final_histories(up)) == _rows(history.final_histories(uc))
    assert _rows(history.running_histories(up)) == _rows(history.running_histories(uc))
    assert _rows(join_updates(plain)) == _rows(join_updates(chunked))


def _random_log(rng, n):
    # Made-up records over two keys, with odd ones: nulls, repeats, other users.
    out = []
    for _ in range(n):
        r = rng.random()
        key = rng.choice(["User_3", "User_4"])
        if r < 0.2:
            out.append(U(key, userid=rng.choice([key, key.lower()])))
        elif r < 0.3:
            out.append(DEL(key))
        elif r < 0.33:
            out.append(("u", key, (1, key, None, "MALE")))
        elif r < 0.35:
            out.append(V_NULL())
        elif r < 0.37:
            out.append(("v", "1", (5, key, None)))
        else:
            out.append(V(rng.randint(1, 6), f"Page_{rng.randint(1, 3)}", userid=key))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_logs_match_model(spark, seed):
    rng = random.Random(seed)
    records = _random_log(rng, 60)
    copies = {i for i in range(len(records)) if rng.random() < 0.1}
    for chunk_rows in (1 << 17, 3):
        users, views = captures(spark, records, copies)
        upd = history.fold_updates(join_timeline(users, views, chunk_rows=chunk_rows))
        got = {}
        for r in history.running_histories(upd).collect():
            got.setdefault(r.key, []).append((r.seq, r.userid, r.pageviews))
        for key in ("User_3", "User_4"):
            mine = [rec for rec in records if (rec[1] if rec[0] == "u" else (rec[2] or (0, None))[1]) == key]
            idx = [i for i, rec in enumerate(records) if rec in mine]
            expected = [(idx[s - 1] + 1, u, m) for s, u, m in model(mine)]
            assert sorted(got.get(key, [])) == expected, (key, chunk_rows)


def test_out_of_order_times_chunked_equals_plain(spark, data_root):
    from changefold.plans.topics import out_of_order_times

    base = f"{data_root}/sf0.001"
    plain = out_of_order_times(spark, base)
    chunked = out_of_order_times(spark, base, chunk_rows=7)
    assert _rows(plain) == _rows(chunked)
    assert sum(r.late_records for r in plain.collect()) > 0


def test_bursts_are_split_by_row_count(spark):
    # 2,000 records in a row, then single ones far apart, as from a user who is active in bursts.
    orders = list(range(2_000)) + [10**9 + i * 10**6 for i in range(100)]
    rows = spark.createDataFrame([("hot", o) for o in orders] + [("calm", o) for o in orders[:20]], "key string, seq long")
    chunked, split = hot_key_chunks(rows, "key", "seq", chunk_rows=100)
    sizes = {(r.key, r.chunk): r["count"] for r in chunked.groupBy("key", "chunk").count().collect()}
    assert split and sum(sizes.values()) == 2_120 and sizes["calm", 0] == 20
    assert max(sizes.values()) <= 200 and len(sizes) > 10
    spans = chunked.where("key = 'hot'").groupBy("chunk").agg(F.min("seq"), F.max("seq")).orderBy("chunk").collect()
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_only_hot_keys_are_dealt_out_again(spark):
    rows = spark.createDataFrame([("hot", o) for o in range(300)] + [("calm", o) for o in range(20)], "key string, seq long")
    ordinary, hot = apart_from_hot_keys(rows, "key", "seq", chunk_rows=100)
    assert ordinary.columns == ["key", "seq"] and {r.key for r in ordinary.collect()} == {"calm"}
    assert hot.count() == 300 and hot.select("chunk").distinct().count() == 3
    assert len(apart_from_hot_keys(rows, "key", "seq", chunk_rows=300)) == 1


def test_scans_exchange_carried_columns_once(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None)], "key string, seq long, set string")
    scanned = keyed_scan(rows, "key", ["seq"], [Carry("now", "set"), Carry("was", "set", before=True)])
    assert [tuple(r) for r in scanned.orderBy("seq").collect()] == [("a", 1, "x", "x", None), ("a", 2, None, "x", "x")]
    exchange = next(line for line in scanned._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line)
    assert "_last_" not in exchange
