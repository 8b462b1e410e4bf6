"""Repeated lines against a plain count over small texts made up for the tests."""

import hashlib
import random

import pytest

from changefold.llm import line_dedup, queries

SCHEMA = "doc_id long, text string, n_lines string, other int"
BLANK = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plain_lines(texts, min_documents=10, min_characters=1):
    """``(kept text, lines, dropped lines)`` of every text."""
    counts = {}
    for text in texts:
        for key in {key_of(line) for line in (text or "").split("\n")}:
            counts[key] = counts.get(key, 0) + 1
    result = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_characters or counts[key_of(x)] < min_documents]
        result.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def documents():
    rng = random.Random(8)
    common = [f"Common line {i}" for i in range(12)] + ["É", "é", "ab", "\x0b x\r", ""]
    texts = []
    for i in range(120):
        lines = [rng.choice(["", "  ", "\t"]) + rng.choice(common).swapcase() for _ in range(rng.randint(0, 6))]
        lines += [f"only here {i}"] * rng.randint(0, 2)
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += [None, "", "\n", "\n\n", "one\r\ntwo", "x" * 100_000, "\n".join(["Common line 1", "alone"] * 20_000)]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[4]] * 3 + [(None, texts[5], None, None), (None, "common LINE 2\nno id", None, None), (4, "same id\ncommon line 3", None, None)]


@pytest.mark.parametrize(("min_characters", "min_documents", "batches", "fanout"), [(1, 10, 6, 3), (3, 2, 5, 2), (1, 500, 1, 3)])
def test_dropped_lines_equal_a_plain_count(spark, min_characters, min_documents, batches, fanout):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = line_dedup.drop_repeated_lines(df, min_documents=min_documents, min_characters=min_characters, batches=batches, fanout=fanout)
    assert got.columns == ["doc_id", "other", "text", "n_lines", "n_dropped"]
    wanted = [(r[0], r[3], *x) for r, x in zip(rows, plain_lines([r[1] for r in rows], min_documents, min_characters))]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(wanted, key=repr)


def test_lines_of_an_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_of_repeated_lines(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    wanted = {
        (d.doc_id, n, dropped, hashlib.sha256(kept.encode()).hexdigest())
        for d, (kept, n, dropped) in zip(docs, plain_lines([d.text for d in docs]))
    }
    got = queries.documents_without_repeated_lines(spark, f"{data_root}/odd").collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == wanted
    assert any(r.n_dropped for r in got)
