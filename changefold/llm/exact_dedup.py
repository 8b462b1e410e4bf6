"""Exact copies of texts, found by refining groups step by step.

Texts are first grouped by their length in bytes, then those of a repeated
length by a hash of their first characters.  Only texts that still share a
group are hashed in full.  Each step hands the next a bit filter of fixed size,
so texts are never shuffled to find out which of them have copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.bit_filter import DEFAULT_BITS, bit_filter, with_test
from changefold.llm.common import join_groups, stored, whole_text

PREFIX_CHARS = 128


def mark_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    columns: list[str] | None = None,
    digest_all: bool = False,
    filter_bits: int = DEFAULT_BITS,
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts, the one with the largest id is kept; ``keep_id``
    names it.  Texts are compared as they are; a null text equals an empty one.
    Null ids count as smallest.  If rows repeat the largest id, one of them is
    kept.  ``columns`` are the input columns to return (all by default); a
    result column replaces an input column of the same name.

    ``text_sha256`` is set for texts that had to be hashed in full, and with
    ``digest_all`` for every text.
    """
    results = {"keep_id", "group_size", "kept", "text_sha256"}
    carried = [c for c in (docs.columns if columns is None else columns) if c.lower() not in results]
    text = whole_text(docs, text_column)
    rows = docs.select(
        F.struct(*[docs[c] for c in carried]).alias("row"),
        docs[id_column].alias("id"),
        text.alias("text"),
        F.octet_length(text).cast("long").alias("length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
    )
    cheap = rows.select("length", "prefix")
    lengths = bit_filter(_repeated(cheap, "length"), F.col("length"), filter_bits)
    same_length = with_test(cheap, lengths, F.col("length"), "shared", filter_bits).filter("shared")
    start: Column = F.xxhash64("length", "prefix")
    starts = stored(bit_filter(_repeated(same_length, "length", "prefix"), start, filter_bits), "exact_dedup")

    tested = with_test(rows, starts, start, "shared", filter_bits)
    digest = F.sha2("text", 256)
    alone = tested.filter(~F.col("shared")).select(
        "row",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        (digest if digest_all else F.lit(None).cast("string")).alias("text_sha256"),
    )
    shared = stored(
        tested.filter("shared").select("row", "id", digest.alias("text_sha256"), F.monotonically_increasing_id().alias("tag")),
        "exact_dedup",
    )
    groups = shared.groupBy("text_sha256").agg(F.max(F.struct("id", "tag")).alias("last"), F.count("*").alias("group_size"))
    grouped = join_groups(shared, groups, "text_sha256", "group_size").select(
        "row",
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("tag") == F.col("last.tag")).alias("kept"),
        "text_sha256",
    )
    both = alone.unionByName(grouped)
    return both.select(*[F.col("row")[c].alias(c) for c in carried], "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, under the rules of :func:`mark_copies`."""
    packed = docs.select(F.struct(*docs.columns).alias("document"), docs[id_column].alias("id"), docs[text_column].alias("text"))
    return mark_copies(packed, "id", "text", ["document"]).filter("kept").select("document.*")


def _repeated(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")
