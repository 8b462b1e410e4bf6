"""Documents that hold benchmark items, found by sketches of the items.

An item is short and a document may be long, so what counts is containment:
the share of the item's word shingles that the document has.  Items are put in
classes by size.  An item's MinHash sketch holds its smallest shingle hashes,
one more than an item of its class can lack and still be contained.  Every
document that contains an item therefore has a shingle of the item's sketch.
Documents with such a shingle are then compared with the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.bit_filter import bit_filter, with_test
from changefold.llm.common import stored, whole_text, without_rows

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: str, n: int) -> Column:
    """Hashes of all runs of ``n`` neighbours in the array column named ``words``."""
    places = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(n)]))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``(id, text_hash, item_id, containment)`` for each item that a document contains.

    Case, punctuation and spacing are ignored.  Items of fewer than
    ``shingle_words`` words have no shingle and are never found; neither are
    items in null or empty texts.  Repeated rows give one result.
    """
    item_text = whole_text(items, item_text_column)
    parts = (
        items.select(items[item_id_column].alias("item_id"), F.xxhash64(items[item_id_column], item_text).alias("item"), word_hashes(item_text).alias("words"))
        .select("item_id", "item", F.array_sort(F.array_distinct(shingle_hashes("words", shingle_words))).alias("shingles"))
        .filter(F.size("shingles") > 0)
        .dropDuplicates(["item"])
    )
    parts = stored(parts, "decontaminate")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles"))))
    sketch_size = (largest - F.ceil(largest * containment - F.lit(1e-9)) + 1).cast("int")
    sketches = stored(
        parts.select("item", F.explode(F.slice("shingles", F.lit(1), sketch_size)).alias("shingle")), "decontaminate"
    )

    text = whole_text(docs, text_column)
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def shingled(rows: DataFrame) -> DataFrame:
        words = rows.select("id", "text_hash", word_hashes(F.col("text")).alias("words"))
        return words.select("id", "text_hash", shingle_hashes("words", shingle_words).alias("found"))

    # explode_outer: for explode, the optimizer would first compute every array's size in a filter
    shingles = shingled(rows).select("id", "text_hash", F.explode_outer("found").alias("shingle"))
    # Sketches can be too many to broadcast.  The filter keeps nearly all shingles out of that shuffle.
    touched = (
        with_test(shingles, bit_filter(sketches, F.col("shingle")), F.col("shingle"), "likely").filter("likely")
        .join(sketches, "shingle")
        .select("id", "text_hash", "item")
        .distinct()
    )
    touched = stored(touched, "decontaminate")

    marks = bit_filter(touched, F.col("text_hash"))
    likely = shingled(with_test(rows, marks, F.col("text_hash"), "likely").filter("likely"))
    share = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (
        likely.join(
            touched.select(F.col("id").alias("touched_id"), F.col("text_hash").alias("touched_text"), "item"),
            F.col("id").eqNullSafe(F.col("touched_id")) & (F.col("text_hash") == F.col("touched_text")),
        )
        .join(parts, "item")
        .select("id", "text_hash", "item_id", share.alias("containment"))
        .filter(F.col("containment") >= containment - 1e-9)
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain an item, under the rules of :func:`contained_items`."""
    found = contained_items(docs, items, id_column, text_column, **options)
    gone = found.select(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_text")).distinct()
    return without_rows(docs, stored(gone, "decontaminate"), id_column, text_column)
