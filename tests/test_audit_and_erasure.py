"""The audit of published histories and the erasure of deleted users, against plain loops."""

from collections import Counter

import pytest
from changefold.plans.erasure import USER_TABLES, erase_deleted_users
from changefold.plans.results import decode_topic, history_current_table
from changefold.sources.captures import read_table

HISTORY = "key string, userid string, pageviews map<string,string>"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    tables = {name: read_table(spark, base, name).collect() for name in USER_TABLES}
    last = {}
    for r in tables["user_changes"]:
        if r.key is not None and r.seq >= last.get(r.key, r).seq:
            last[r.key] = r
    erased = {key for key, r in last.items() if r.value is None}
    decoded = {(r.partition, r.offset): r.userid for r in decode_topic(spark, base).collect()}

    def owner(name, r):
        if name == "user_changes":
            return r.key if r.key is not None else r.value and r.value.userid
        if name == "view_events":
            return r.value and r.value.userid
        if name == "history_records":
            return r.key if r.key is not None else decoded[r.partition, r.offset]
        return r.userid if name == "person_directory" else f"User_{r.n}"

    got = {r.userid: r for r in erase_deleted_users(spark, base, scratch).collect()}
    assert erased and got.keys() == erased
    for name, rows in tables.items():
        gone = [
            r for r in rows
            if owner(name, r) in erased and not (name == "user_changes" and r.key is not None and r.seq == last[r.key].seq)
        ]
        counts = Counter(owner(name, r) for r in gone)
        assert {u: r[name] for u, r in got.items()} == {u: counts[u] for u in erased}
        kept = Counter(map(str, read_table(spark, scratch, name).collect()))
        assert kept == Counter(map(str, rows)) - Counter(map(str, gone))

    again = erase_deleted_users(spark, scratch, f"{scratch}/again").collect()
    assert {r.userid for r in again} == erased and not any(any(r[name] for name in USER_TABLES) for r in again)
