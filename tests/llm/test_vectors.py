"""Hard negatives against a plain loop over all pairs of small vectors made up for the tests."""

import random

import numpy as np
import pytest

from changefold.llm import hard_negatives, queries

SCHEMA = "id long, label int, vector array<long>, rank string"


def vectors():
    rng = random.Random(3)
    centres = [[rng.randint(-90, 90) for _ in range(8)] for _ in range(6)]
    rows = [(i, rng.randrange(4), [x + rng.randint(-40, 40) for x in rng.choice(centres)], "clash") for i in range(400)]
    rows += [(1000 + i, i % 2, rows[0][2], None) for i in range(60)]  # copies of one vector
    rows += [rows[5], rows[5], (7, 0, [1, 2], None)]  # repeated ids
    rows += [(2000, 1, None, None), (2001, None, [1] * 8, None), (2002, 1, [1, None], None), (None, 1, [5] * 8, None)]
    return rows + [(2010, 2, [], None), (2020, 2, [3], None), (2030, 9, [9] * 8, None), (2040, 1, [2**30] * 2, None), (2050, 1, [2**40], None)]


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    best = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and None not in vector and sum(x * x for x in vector) <= 2**62:
            best[i] = max(best.get(i, (label, vector)), (label, vector))
    width = max((len(v) for _, v in best.values()), default=0)
    best = {i: (label, v + [0] * (width - len(v))) for i, (label, v) in best.items()}
    found = set()
    for a in filter(is_anchor, best):
        label, vector = best[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, (lab, v) in best.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            fitting = [x for x in scores if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s]
            found |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fitting[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_anchors", [7, 1 << 14])
def test_hard_negatives_equal_all_pairs(spark, block_anchors):
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, df["id"] % 10 == 0, block_anchors=block_anchors).collect()
    assert len(got) == len({tuple(r) for r in got}) > 100
    assert {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, df["id"] % 10 == 0).count() == 0


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(300, 5)) * 100)
    vectors[:3] = 0
    vectors[3:6] = vectors[6]
    lengths = np.linalg.norm(vectors, axis=1)
    directions = hard_negatives.reference_directions(vectors)
    angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1)[:, None], -1, 1))
    for start in range(0, 300, 4):
        run = slice(start, start + 4)
        least, most = hard_negatives.score_bounds(angles, lengths, angles[run], lengths[run])
        scores = vectors @ vectors[run].T
        assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()


def test_embedding_query_equals_all_pairs(spark, data_root):
    rows = []
    for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect():
        whole = r.embedding and [None if x is None or not np.isfinite(x) else int(np.floor(256 * x)) for x in r.embedding]
        rows.append((r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, whole))
    got = queries.embedding_hard_negatives(spark, f"{data_root}/odd").collect()
    assert got and {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 50 == 0)
