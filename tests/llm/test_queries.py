"""The corpus queries over a small table with odd rows, against plain Python over the same rows."""

import base64
import hashlib
import os
import re
import zlib

import pytest

from changefold.llm import decontaminate, queries, simhash
from tests.llm.test_copies import plain_fingerprint


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def spans(text, pattern, fits=lambda m: True):
    return [m.span() for m in re.finditer(pattern, text, re.ASCII) if fits(m)]


def test_exact_copies(spark, base, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    wanted = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), digest(t)) for i, t in texts.items()}
    got = queries.exact_copies(spark, base).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_near_copies(spark, base, texts):
    marks = {i: plain_fingerprint(t) for i, t in texts.items()}
    different = sorted(set(marks.values()))
    group = {m: m for m in different}

    def top(m):
        while group[m] != m:
            m = group[m]
        return m

    for k, a in enumerate(different):
        for b in different[:k]:
            if (a ^ b).bit_count() <= 3:
                group[top(a)] = top(b)
    first = {}
    for i in sorted(marks):
        first.setdefault(top(marks[i]), i)
    got = {tuple(r) for r in queries.near_copies(spark, base).collect()}
    assert got == {(i, f"{m:016x}", first[top(m)]) for i, m in marks.items()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_token_counts(spark, base, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    wanted = {(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    got = queries.document_tokens(spark, base).collect()
    assert {tuple(r)[:3] for r in got} == wanted and all(r.over_limit == (r.n_tokens > 1024) for r in got)


def test_secrets(spark, base, texts):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    got = {r.doc_id: r for r in queries.document_secrets(spark, base).collect()}
    assert got.keys() == texts.keys() and any(r.n_assign for r in got.values())
    for i, text in texts.items():
        found = [("assign", *s) for s in spans(text, assign, lambda m: len(m[2]) >= 6)]
        found += [("access", *s) for s in spans(text, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20)]
        found += [("hex", *s) for s in spans(text, r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
        listed = [f"{k}:{a}:{b}" for k, a, b in sorted(found, key=lambda s: s[1])]
        counts = [sum(s[0] == kind for s in found) for kind in ("assign", "access", "hex")]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256] == [*counts, digest(",".join(listed))]
        assert set(listed) <= set(got[i].spans.split(","))


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, base, texts):
    def numbers(text):
        return re.sub("[^0-9]", "", text)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(numbers(m[0])) <= 19 and luhn(numbers(m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(numbers(m[0])) <= 15),
    }
    got = {r.doc_id: r for r in queries.documents_personal_data(spark, base).collect()}
    assert got.keys() == texts.keys() and any(r.n_email for r in got.values())
    for i, text in texts.items():
        found = {kind: spans(text, *rule) for kind, rule in kinds.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind, places in found.items() for a, b in places)
        assert [got[i][f"n_{kind}"] for kind in kinds] == [len(places) for places in found.values()]
        assert got[i].base_sha256 == digest(listed)


def test_languages(spark, base, texts):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").collect()}
    right = []
    for r in queries.predict_languages(spark, base).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        has_letter = any(c.isalpha() for c in texts[r.doc_id])
        assert (r.lang_pred == "und") == (not has_letter)
        if r.held_out and has_letter and known[r.doc_id]:
            right.append(r.lang_pred == known[r.doc_id])
    assert len(right) > 100 and sum(right) > 0.97 * len(right)


def test_archived_pages(spark, base):
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "html").collect()
    first = {}
    for page in sorted(pages):
        first.setdefault(page.html or "", page.page_id)
    wanted = set()
    for page in pages:
        body, response = (page.html or "").encode(), first[page.html or ""]
        name = base64.b32encode(hashlib.sha1(body).digest()).decode()
        again = response != page.page_id
        wanted.add((page.page_id, len(body), name, "revisit" if again else "response", response if again else None))
    got = queries.archived_pages(spark, base).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(pages)


def test_pipeline(spark, base, texts):
    import corpus_pipeline

    docs = spark.read.parquet(f"{base}/documents.parquet")
    left = corpus_pipeline.run(spark, base).join(docs.select("doc_id", "text"), "doc_id", "left_semi")
    mixed = {r.doc_id for r in left.collect()}
    assert 0.5 * len(texts) < len(mixed) < len(texts)
    assert len({texts[i] for i in mixed}) == len(mixed)
    kept = docs.join(left.select("doc_id"), "doc_id", "left_semi")
    groups = simhash.near_copy_groups(kept)
    assert groups.select("component").distinct().count() == len(mixed)
    assert decontaminate.contained_items(kept, spark.read.parquet(f"{base}/benchmark.parquet")).isEmpty()
