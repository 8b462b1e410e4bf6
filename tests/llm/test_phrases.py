"""Collocations against a plain count over small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from changefold.config import new_work_dir
from changefold.llm import phrases, queries

SCHEMA = "lang string, text string, phrase string, place int"


def plain_phrases(rows, min_count=10, max_words=3, absorbed=50, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    result = {}
    for (lang, *words), a in frequent.items():
        longer = (
            b for (other, *more), b in frequent.items()
            if other == lang and len(more) > len(words) and words in [more[i : i + len(words)] for i in range(len(more))]
        )
        if any(100 * b >= absorbed * a for b in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, totals[lang], -score)
        for lang, found in result.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)
    }


def documents():
    rng = random.Random(2)
    fixed = ["New York City", "in spite of", "été à Paris", "ha ha ha ha", "日本 語", "\U0001f600 ￮"]
    rows = []
    for i in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(25)}" for _ in range(rng.randrange(30))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", " "]) for p in parts)
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    return rows + [rows[0]] * 12 + [("en", None), (None, ""), ("en", " "), ("de", "a " * 30_000), ("de", "one. two, three")]


@pytest.mark.parametrize(("min_count", "max_words", "top"), [(10, 3, 2000), (3, 4, 20), (10, 2, 5)])
def test_phrases_equal_a_plain_count(spark, min_count, max_words, top):
    rows = documents()
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    got = {tuple(r) for r in phrases.mine_phrases(df, min_count=min_count, max_words=max_words, top=top).collect()}
    assert len(got) > 5 and got == plain_phrases(rows, min_count, max_words, top=top)


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_counts_are_stored(spark, monkeypatch):
    folders = []

    def noted(session, job):
        folders.append(new_work_dir(session, job))
        return folders[-1]

    monkeypatch.setattr("changefold.llm.common.new_work_dir", noted)
    df = spark.createDataFrame([("en", "to be or not to be " * 500)], "lang string, text string")
    assert phrases.mine_phrases(df).count() > 0
    # Four words and few phrases, however often they occur.
    assert folders and all(spark.read.parquet(path).count() < 20 for path in folders)


def test_phrase_query_equals_a_plain_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "text").collect()
    got = queries.document_phrases(spark, f"{data_root}/odd").collect()
    assert len(got) > 100 and {tuple(r) for r in got} == plain_phrases([tuple(d) for d in docs])
