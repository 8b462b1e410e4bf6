"""Exact and near copies against plain loops over small texts made up for the tests."""

import hashlib
import random
import re

import pytest
import xxhash

from changefold.llm import exact_dedup, simhash
from changefold.llm.common import distinct_sample, join_groups
from changefold.llm.components import connected_components

DOCS = "doc_id long, text string, kept string, row int"


def documents():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    texts = base + base[:9] + [base[0]] * 40
    texts += [t.replace(" ", "\n", 3) + " end" for t in base[:12]]  # near copies
    texts += ["", None, "a", "A", "  a ", "é ß 日本", "é ß 日本", "x" * 50_000, "x" * 49_999 + "y", "one two"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return rows + [(None, "no id", None, None), (None, "no id", None, None), (3, base[3], "clash", 1), (7, "other text", None, 2)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_fingerprint(text):
    words = words_of(text)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("filter_bits", [6, 26])  # 6: nearly every bit is set, which must not change results
def test_exact_copies_equal_grouping_by_text(spark, filter_bits):
    rows = documents()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    got = exact_dedup.mark_copies(spark.createDataFrame(rows, DOCS), columns=["doc_id", "text", "kept"], digest_all=True, filter_bits=filter_bits).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        t = r.text or ""
        assert (r.keep_id, r.group_size, r.text_sha256) == (keep[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        assert not r.kept or r.doc_id == r.keep_id


def test_dropping_copies_keeps_columns(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    left = exact_dedup.drop_copies(docs)
    assert left.schema == docs.schema
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, *_ in documents()})


def test_near_copies_equal_comparing_all_pairs(spark):
    rows = documents()
    marks = {plain_fingerprint(t) for _, t, *_ in rows}
    group = {m: {m} for m in marks}
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                joined = group[a] | group[b]
                for m in joined:
                    group[m] = joined
    smallest = {}
    for i, t, *_ in rows:
        if i is not None:
            for m in group[plain_fingerprint(t)]:
                smallest[m] = min(i, smallest.get(m, i))
    got = simhash.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    expected = [(i if i is not None else -1, signed(m := plain_fingerprint(t)), smallest.get(m)) for i, t, *_ in rows]
    found = [(r.id if r.id is not None else -1, r.fingerprint, r.component_id) for r in got]
    def key(row):
        return tuple(-1 if x is None else x for x in row)

    assert sorted(found, key=key) == sorted(expected, key=key)


def test_chains_find_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    for distance in (1, 3, 6):
        marks = {rng.getrandbits(64) for _ in range(40)}
        for m in list(marks):
            marks |= {m ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, distance + 3)}
        expected = {(a, b) for a in map(signed, marks) for b in map(signed, marks) if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        table = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
        assert {tuple(r) for r in simhash.near_fingerprints(table, distance).collect()} == expected


def test_one_document_of_each_near_group_stays(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    groups = {r.component for r in simhash.near_copy_groups(docs).collect()}
    left = simhash.drop_near_copies(docs)
    assert left.schema == docs.schema
    assert len({(r.doc_id, r.text) for r in left.collect()}) == len(groups)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (70, 69)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{1000 + i: 1000 for i in range(1, 50)}, 70: 69}


def test_rows_of_large_and_small_groups_meet_their_group(spark):
    keys = ["large"] * 50 + [f"small{i % 20}" for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, k string")
    for largest in (1, 10, 1000):  # no group counts as large, one, all
        got = join_groups(rows, rows.groupBy("k").count(), "k", "count", largest).collect()
        assert sorted((r.id, r.k, r["count"]) for r in got) == [(i, k, keys.count(k)) for i, k in enumerate(keys)]


def test_samples_hold_each_text_once(spark):
    texts = [("a", "copy")] * 3000 + [("a", f"text {i}") for i in range(2000)] + [("b", "copy")] * 500
    rows = spark.createDataFrame(texts, "g string, text string")
    got = distinct_sample(rows, "g", 200).collect()
    assert len(set(got)) == len(got) and 140 < sum(r.g == "a" for r in got) < 260
    assert [r.text for r in got if r.g == "b"] == ["copy"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.mark_copies(none).count() == 0 and exact_dedup.drop_copies(none).count() == 0
    assert simhash.near_copy_groups(none).count() == 0 and simhash.drop_near_copies(none).count() == 0
