"""URL rules and WARC archives.  Pages and rules are made up for the tests."""

import base64
import hashlib
import random

import pytest

from changefold.llm import url_filter, warc


@pytest.mark.parametrize("most_keys", [7, url_filter.MOST_KEYS])  # 7: several cascades
def test_rules_equal_trying_each(spark, most_keys):
    rng = random.Random(8)
    hosts = [f"{a}.{b}" for a in "abcdefgh" for b in ("example", "sub.example", "test")] + ["example", "notexample"]
    rules = [(rng.choice(hosts), rng.choice(["/", "/x/", "/x", "/y/z", ""]), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{rng.choice(['', 'www.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/x/1', '/xy', '/y/z?q=/x/', '?a', '#/x/'])}" for _ in range(2000)]
    urls += [None, "", "no scheme/x", "://", "HTTP://A.Example/x/É", "http://" + "a." * 500_000 + "example/x/", urls[0]]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_filter.judge_urls(pages, table, most_keys=most_keys).collect():
        fits = {(h + p, v) for h, p, v in rules if r.host and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)}
        longest = min((k for k, _ in fits), key=lambda k: (-len(k), k), default=None)
        verdicts = {v for k, v in fits if k == longest}
        assert (r.rule, r.verdict) == (longest, "block" if "block" in verdicts else "allow"), urls[r.id]
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_url_parts():
    assert url_filter.split_url("https://WWW.Ä.example/A/b?c=/d#e") == ("www.Ä.example", "/A/b")
    assert url_filter.split_url("https://h?x/y") == ("h", "") and url_filter.split_url("h/x") == ("", "") == url_filter.split_url(None)


def test_archives_return_what_was_written(spark, scratch):
    end = "\r\n\r\n"
    bodies = ["<p>é</p>", "", None, "x\r\n", "x\r", "x\n", end, end * 3, "\r\n" + end + "\r", f"a{end}WARC/1.1\r\nWARC-Type: response{end}b", "z" * 300_000, "<p>é</p>", "WARC/1.1"]
    pages = [(i, None if i == 4 else f"http://h.example/{i} x?é", b, "clash") for i, b in enumerate(bodies)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3), scratch)
    first = {}
    for i, b in enumerate(bodies):
        first.setdefault(b or "", i)
    captures = warc.assemble_captures(warc.read_records(spark, scratch)).collect()
    assert len(captures) == len(bodies)
    for c in captures:
        i = int(c.response.record_id.removeprefix(warc.PAGE_URN))
        body = (bodies[i] or "").encode()
        revisit = first[bodies[i] or ""] != i
        assert c.response.record_type == ("revisit" if revisit else "response")
        assert c.response.payload == (None if revisit else body) and c.response.payload_bytes == len(body)
        assert c.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert c.response.refers_to == (f"{warc.PAGE_URN}{first[bodies[i] or '']}" if revisit else None)
        assert c.request.record_id == c.response.concurrent_to == c.metadata.concurrent_to
        assert c.metadata.payload == f"page: {i}\r\n".encode()


def test_small_payloads_are_no_revisits(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, scratch, least_revisit_bytes=3)
    kinds = {r.record_id: r.record_type for r in warc.read_records(spark, scratch, keep_payload=False).collect() if r.record_type.startswith("re") and r.record_type != "request"}
    assert [kinds[f"{warc.PAGE_URN}{i}"] for i in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]
