"""URL rules by cascades of Bloom filters.

A rule is a key: a host and the start of a path.  It fits that host, all hosts
below it, and every path that begins so.  Keys of one verdict go into a cascade
of Bloom filters.  The first holds the keys; the second holds those keys of the
corpus that the first takes for listed by mistake; the third the listed keys
that the second takes for such a mistake; and so on, until nothing is mistaken.
Over the keys of that corpus the answer is exact, and a look-up needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import stored

BITS_PER_KEY = 10
HASHES = 7
MOST_KEYS = 50_000_000  # of one cascade, which every task holds
MOST_LEVELS = 64
DEFAULT_VERDICT = "allow"


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path.  The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    and has A-Z lower-cased; the path goes on to the next ``?`` or ``#``.  Both are empty without ``://``."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    rest = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def url_keys(host: str, path: str, lengths: list[int], labels: int) -> list[str]:
    """Keys that would fit a URL, the longest first.

    ``lengths`` are those of the rules' paths, and ``labels`` is the most that a rule's host has.
    """
    if not host or not labels:
        return []
    ends = host.rsplit(".", labels)[-labels:]
    hosts = [".".join(ends[i:]) for i in range(len(ends))]
    return sorted({h + path[:n] for h in hosts for n in lengths if n <= len(path)}, key=lambda k: (-len(k), k))


def key_places(key: str, level: int, bits: int) -> list[int]:
    import xxhash

    a = xxhash.xxh64_intdigest(key, level)
    b = xxhash.xxh64_intdigest(key, level + 1_000_003) | 1
    return [(a + i * b) % bits for i in range(HASHES)]


@dataclass
class Cascade:
    levels: list[np.ndarray] = field(default_factory=list)

    def passes(self, key: str, level: int) -> bool:
        bits = self.levels[level]
        return all(bits[p >> 3] >> (p & 7) & 1 for p in key_places(key, level, 8 * len(bits)))

    def holds(self, key: str) -> bool:
        """Odd levels speak for the key, even ones against it; the first that does not know it decides."""
        for level in range(len(self.levels)):
            if not self.passes(key, level):
                return level % 2 == 1
        return len(self.levels) % 2 == 1


def _bloom(keys: DataFrame, level: int) -> np.ndarray | None:
    """Bloom filter of ``keys(key)``, put together by the tasks; None for no keys."""
    n = keys.count()
    if n == 0:
        return None
    size = math.ceil(n * BITS_PER_KEY / 64) + 1

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([p for key in batch["key"] for p in key_places(key, level, 64 * size)], dtype=np.int64)
            yield pd.DataFrame({"word": found >> 6, "bit": np.int64(1) << (found & 63)})

    words = keys.mapInPandas(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(size, dtype="<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def _passing(cascade: Cascade, level: int) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def run(keys: pd.Series) -> pd.Series:
        return pd.Series([cascade.passes(k, level) for k in keys], dtype=bool)

    return run


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells the keys of ``listed(key)`` from all others in ``universe(key)``."""
    cascade = Cascade()
    inside, outside = stored(listed.select("key").filter("key is not null").distinct(), "url_filter"), universe.select("key")
    for level in range(MOST_LEVELS):
        bits = _bloom(inside if level % 2 == 0 else outside, level)
        if bits is None:
            return cascade
        cascade.levels.append(bits)
        mistaken = _passing(Cascade(list(cascade.levels)), level)
        if level % 2 == 0:
            outside = outside.filter(mistaken("key"))
            if level == 0:
                outside = outside.join(inside, "key", "left_anti")
            outside = stored(outside, "url_filter")
        else:
            inside = stored(inside.filter(mistaken("key")), "url_filter")
    raise RuntimeError("the cascade did not end; two keys have the same hashes")


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", most_keys: int = MOST_KEYS
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` (both not null) and ``verdict``,
    ``allow`` or ``block``.  The longest rule that fits decides, of equally
    long ones the first by text; a rule listed under both verdicts blocks.  A URL without a rule is allowed.  Null URLs,
    and URLs without ``://``, have an empty host and path and no rule.

    More than ``most_keys`` rules are split by hash, and one part after the other is tried.
    """
    rules = stored(rules.select(F.lower("host").alias("host"), "path", "verdict"), "url_filter")
    labels = rules.agg(F.max(F.size(F.split("host", "[.]")))).first()[0] or 0
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    urls = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": [*{k for url in batch["url"] for k in url_keys(*split_url(url), lengths, labels)}]}, dtype=object)

    universe = stored(urls.select("url").mapInPandas(keys, "key string").distinct(), "url_filter")
    parts = max(1, math.ceil(rules.count() / most_keys))
    judged = urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    for part in range(parts):
        mine = F.crc32(F.col("key").cast("binary")) % parts == part
        cascades = {
            verdict: build_cascade(
                rules.filter(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")).filter(mine), universe.filter(mine)
            )
            for verdict in ("block", "allow")
        }
        found = judged.withColumn("found", _first_rule(cascades, lengths, labels, part, parts)("url"))
        better = F.col("rule").isNull() | (F.struct(-F.length("found.rule"), "found.rule") < F.struct(-F.length("rule"), "rule"))
        better = F.col("found.rule").isNotNull() & better
        judged = found.select("id", "url", *[F.when(better, F.col(f"found.{c}")).otherwise(F.col(c)).alias(c) for c in ("rule", "verdict")])
        if parts > 1:
            judged = stored(judged, "url_filter")  # so that no task holds two cascades

    @F.pandas_udf("host string, path string")
    def split(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_url(u) for u in urls], columns=["host", "path"], dtype=object)

    return judged.withColumn("parts", split("url")).select("id", "parts.*", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def _first_rule(cascades: dict[str, Cascade], lengths: list[int], labels: int, part: int, parts: int) -> Callable[[str], Column]:
    """The longest rule in ``cascades`` that fits a URL, and its verdict; both null if there is none."""

    def first(url: str | None) -> tuple[str | None, str | None]:
        for key in url_keys(*split_url(url), lengths, labels):
            if crc32(key.encode()) % parts == part:
                for verdict, cascade in cascades.items():
                    if cascade.holds(key):
                        return key, verdict
        return None, None

    @F.pandas_udf("rule string, verdict string")
    def run(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([first(u) for u in urls], columns=["rule", "verdict"], dtype=object)

    return run
