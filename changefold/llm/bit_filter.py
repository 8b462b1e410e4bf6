"""A set of numbers as a table of 64-bit words, tested by a broadcast lookup.

The table has one row for each word with a bit set.  Numbers are taken modulo
``2 ** bits``, so it never has more than ``2 ** (bits - 6)`` rows of 16 bytes,
whatever the size of the set: 16 MB for the default of 26.  A number below
``2 ** bits`` is recognised exactly; larger ones (hashes) can share a bit, so a
set bit then means "perhaps", and a clear one "certainly not".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 26


def bit_filter(df: DataFrame, number: Column, bits: int = DEFAULT_BITS) -> DataFrame:
    """The set of ``number`` over the rows of ``df``."""
    place = F.pmod(number, F.lit(1 << bits))
    one = F.lit(1).cast("long")
    return (
        df.select(F.shiftright(place, 6).alias("word"), F.call_function("shiftleft", one, (place % 64).cast("int")).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("set_bits"))
    )


def with_test(df: DataFrame, members: DataFrame, number: Column, name: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """``df`` with boolean column ``name``: whether the bit of ``number`` is set."""
    place = F.pmod(number, F.lit(1 << bits))
    found = df.join(F.broadcast(members), F.shiftright(place, 6) == members["word"], "left")
    hit = F.call_function("shiftright", F.col("set_bits"), (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return found.withColumn(name, F.coalesce(hit, F.lit(False))).drop("word", "set_bits")
