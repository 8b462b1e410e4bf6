"""Near copies of texts by SimHash fingerprints that differ in few bits.

Fingerprints are cut into ``d + 1`` segments, ``d`` being the largest distance
that links.  If two differ in at most ``d`` bits, then there is a segment from
which, going round the ring, the first ``n`` segments differ in fewer than
``n`` bits together, for every ``n``.  The first segment of such a chain is
therefore equal and the second differs in one bit at most: a join finds these
pairs by equality when one side also looks up each one-bit change of its
second segment.  Longer chains and the whole distance are then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import join_groups, stored, whole_text, without_rows
from changefold.llm.components import connected_components

SEED = 42
BLOCK_WORDS = 1 << 20


def simhash(text: bytes, shingle_words: int = 3, seed: int = SEED) -> int:
    """Fingerprint of UTF-8 ``text`` as a signed 64-bit number.

    A-Z count as lower case, words end at ASCII white space, and shingles count
    as often as they occur.  A text with fewer words is one shingle; one with
    no word has fingerprint 0.  A bit is set if over half the hashes set it.
    """
    import numpy as np
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    last = len(words) - shingle_words + 1
    counts = np.zeros(8 * 256, dtype=np.int64)
    offsets = np.arange(8) * 256
    for at in range(0, last, BLOCK_WORDS):
        part = words[at : min(at + BLOCK_WORDS, last) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.frombuffer(b"".join([xxh64_digest(x, seed) for x in shingles]), dtype=np.uint8).reshape(-1, 8)
        counts += np.bincount((hashes + offsets).ravel(), minlength=8 * 256)
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    ones = (counts.reshape(8, 256) @ byte_bits).ravel()
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, text_hash, fingerprint)`` of every row; a null text counts as empty."""
    import pyarrow as pa

    text = whole_text(docs, text_column)
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(x.as_py(), shingle_words) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(marks, pa.int64())], names=["id", "text_hash", "fingerprint"]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long")


def near_fingerprints(marks: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct numbers in ``marks(fingerprint)`` that
    differ in 1 to ``max_distance`` bits.  A pair is returned once for each chain that finds it."""
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be from 1 to 15")
    n = max_distance + 1
    ends = [64 * i // n for i in range(n + 1)]
    masks = [(1 << ends[i + 1]) - (1 << ends[i]) for i in range(n)]

    def signed(x: int) -> Column:
        return F.lit(x - (1 << 64) if x >> 63 else x).cast("long")

    def starts(changes: bool) -> Column:
        """Lookup keys of a fingerprint: the place of the first segment, and the
        bits of the first two, with each one-bit change of the second if asked."""
        keys = []
        for i in range(n):
            second = (i + 1) % n
            bits = F.col("fingerprint").bitwiseAND(signed(masks[i] | masks[second]))
            flips = [0] + [1 << k for k in range(ends[second], ends[second + 1])] if changes else [0]
            keys += [F.struct(F.lit(i).alias("start"), bits.bitwiseXOR(signed(x)).alias("bits")) for x in flips]
        return F.explode(F.array(*keys))

    stored_side = marks.select(F.col("fingerprint").alias("b"), starts(False).alias("key")).select("b", "key.*")
    asking = marks.select(F.col("fingerprint").alias("a"), starts(True).alias("key")).select("a", "key.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def chain(i: int) -> Column:
        within = [
            F.bit_count(differing.bitwiseAND(signed(reduce(int.__or__, (masks[(i + k) % n] for k in range(length)))))) < length
            for length in range(3, n)
        ]
        return reduce(Column.__and__, within, F.lit(True))

    chains = reduce(lambda rest, i: F.when(F.col("start") == i, chain(i)).otherwise(rest), range(n), F.lit(False))
    return (
        asking.join(stored_side, ["start", "bits"])
        .filter((F.col("a") < F.col("b")) & chains & (F.bit_count(differing) <= max_distance))
        .select("a", "b")
    )


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``(id, text_hash, fingerprint, component, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``max_distance`` bits
    at most; ``component_id`` is the smallest id that links reach, and
    ``component`` the smallest fingerprint.  Documents with equal fingerprints
    are compared as one.  Null ids are passed over when
    the smallest is sought, so the group of a single row without id has none.
    """
    rows = stored(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    marks = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "simhash")
    tied = connected_components(near_fingerprints(marks, max_distance))
    grouped = marks.join(tied, marks["fingerprint"] == tied["node"], "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("marks"))
    by_mark = join_groups(grouped, names, "component", "marks").select("fingerprint", "copies", "component", "component_id")
    return join_groups(rows, by_mark, "fingerprint", "copies").select("id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Rows equal in id and text are one document and stay together; if different
    texts share that smallest id, the one with the smallest text hash stays.
    """
    groups = stored(near_copy_groups(docs, id_column, text_column, shingle_words, max_distance), "simhash")
    first = groups.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("members"))
    gone = (
        join_groups(groups, first, "component", "members")
        .filter(F.struct("id", "text_hash") != F.col("first"))
        .select(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_text"))
        .distinct()
    )
    return without_rows(docs, stored(gone, "simhash"), id_column, text_column)
