"""Benchmark items inside documents, and mixing to weights, over small made-up texts."""

import random
import re

import pytest

from changefold.llm import decontaminate, mixing, queries


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_contained_items_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate([5, 6, 9, 14, 20, 33, 40, 64, 65, 120] * 3)]
    items += [(90, None), (91, ""), (92, "too short here"), (0, items[0][1]), (None, " ".join(rng.choices(words, k=30)))]
    docs = []
    for n in range(150):
        text = rng.choices(words, k=rng.choice([0, 3, 200, 2000]))
        for _, item in rng.sample(items, 2):
            part = (item or "").split()
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):  # changed words lower the containment
                if part:
                    part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        docs.append((n, rng.choice([" ", ", ", "\n"]).join(text).upper(), "clash"))
    docs += [(None, items[8][1], None), (1, docs[2][1], None), (2, docs[2][1], "clash"), (500, None, None), (501, "", None)]
    expected = set()
    for i, t, _ in docs:
        for k, item in items:
            wanted = shingles(item)
            if wanted and len(wanted & shingles(t)) / len(wanted) >= 0.8 - 1e-9:
                expected.add((i, k, round(len(wanted & shingles(t)) / len(wanted), 6)))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.id, r.item_id, round(r.containment, 6)) for r in decontaminate.contained_items(table, benchmark).collect()]
    assert len(expected) > 100 and set(got) == expected and len(got) >= len(expected)

    left = decontaminate.drop_contaminated(table, benchmark)
    leaked = {(i, t) for i, t, _ in docs if any(s and len(s & shingles(t)) / len(s) >= 0.8 - 1e-9 for s in (shingles(x) for _, x in items))}
    assert left.schema == table.schema
    assert sorted(str(tuple(r)) for r in left.collect()) == sorted(str(r) for r in docs if r[:2] not in leaked)
    assert decontaminate.drop_contaminated(table.limit(0), benchmark).count() == 0
    assert decontaminate.drop_contaminated(table, benchmark.limit(0)).count() == len(docs)


def leaf_budgets(spark, leaves, weights, total, epochs=1):
    table = spark.createDataFrame(leaves, "a string, b string, tokens long")
    tables = [spark.createDataFrame(weights[0], "a string, weight double"), spark.createDataFrame(weights[1], "a string, b string, weight double")]
    return {(r.a, r.b): r.budget for r in mixing.budgets(table, ["a", "b"], tables, total, epochs).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = [("x", "1", 10), ("x", "2", 1000), ("y", "1", 1000), ("y", "2", 1000)]
    weights = [[("x", 0.5), ("y", 0.5)], [("x", "1", 0.5), ("x", "2", 0.5), ("y", "1", 0.25), ("y", "2", 0.75)]]
    assert leaf_budgets(spark, leaves, weights, 400) == pytest.approx({("x", "1"): 10, ("x", "2"): 190, ("y", "1"): 50, ("y", "2"): 150})
    # All of x is full, so the rest goes to y.
    assert leaf_budgets(spark, leaves, weights, 2400) == pytest.approx({("x", "1"): 10, ("x", "2"): 1000, ("y", "1"): 390, ("y", "2"): 1000})
    assert sum(leaf_budgets(spark, leaves, weights, 99_999).values()) == pytest.approx(3010)


def test_mix_takes_epochs_and_a_prefix_of_the_next(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small", "clash") for i in range(3000)]
    rows += [(9001, None, "big", None), (9002, "", None, None), (None, "w w", "big", None), (5, "w " * 6, "big", "clash"), (9003, "w", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epochs string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0)], "source string, weight double")

    def run(seed):
        got = mixing.mix(docs, {"source": docs["source"]}, [weights], total_tokens=9000, seed=seed, columns=["doc_id", "source", "epochs"]).collect()
        return {(r.doc_id, r.source, r.n_tokens): r.epochs for r in got}

    got = run(0)
    have = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in ("big", "small")}
    used = {s: sum(n * e for (_, x, n), e in got.items() if x == s) for s in have}
    assert 3000 - 14 < used["big"] + 6 and used["big"] <= 3000 and 6000 - 7 <= used["small"] <= 6000
    assert {e for (_, x, _), e in got.items() if x == "small"} == {6000 // have["small"], 6000 // have["small"] + 1}
    assert {x for _, x, _ in got} == {"big", "small"}
    assert got == run(0) and got != run(1)


def test_documents_without_a_listed_language_have_a_share(spark):
    langs = ["en"] * 400 + [None] * 20 + ["it"] * 20
    docs = spark.createDataFrame([(i, "five words in each text", lang, f"src{i % 2}") for i, lang in enumerate(langs)], "doc_id long, text string, lang string, source string")

    def used(total):
        return {r.doc_id: r.epochs for r in mixing.mix(docs, *queries.mixing_plan(docs), total_tokens=total).collect()}

    assert used(1e6) == {i: mixing.MAX_EPOCHS for i in range(len(langs))}
    assert 0 < sum(i >= 400 for i in used(None)) < 40


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, {"source": docs["source"]}, [None]).count() == 0
    silent = spark.createDataFrame([(1, None, "a"), (2, "", "b")], docs.schema)
    assert mixing.mix(silent, {"source": silent["source"]}, [None]).count() == 0
