"""Collocations: phrases whose words occur together more often than apart.

Texts are read once for each length of phrases, as runs of words that follow each
other in a piece of text.  Runs are never stored: only counts are shuffled.  Most
runs of words are rare, so those of each length but the last are first counted by
a hash, which takes little room.  What may be frequent is then counted by its
words, and only runs made of such phrases are counted at the next length.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.bit_filter import bit_filter, with_test
from changefold.llm.common import stored, whole_text

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
OTHER_LANGUAGE = "und"
JOB = "phrases"


def _names(words: int) -> list[str]:
    return [f"w{i}" for i in range(1, words + 1)]


def word_runs(docs: DataFrame, words: int, text_column: str = "text", group_column: str = "lang") -> DataFrame:
    """``(lang, w1, w2, ...)`` for every ``words`` words that follow each other in a piece of text, overlaps included.

    A-Z count as lower case, and words end at blanks and tabs.  A null group
    counts as ``und``, a null text as empty.
    """
    folded = F.translate(
        whole_text(docs, text_column), string.ascii_uppercase + PIECE_ENDS, string.ascii_lowercase + "\n" * len(PIECE_ENDS)
    )
    # The end of a piece stands among the words as one of its own.
    every = F.array_remove(F.split(F.replace(folded, F.lit("\n"), F.lit(" \n ")), "[ \t]+"), "")
    texts = docs.select(F.coalesce(docs[group_column], F.lit(OTHER_LANGUAGE)).alias("lang"), every.alias("words"))
    following = [F.slice("words", i, F.size("words")) for i in range(2, words + 1)]
    runs = texts.select("lang", F.inline(F.arrays_zip("words", *following)).alias(*_names(words)))
    return runs.filter(reduce(Column.__and__, [F.col(w) != "\n" for w in _names(words)]))


def _code(words: list[str]) -> Column:
    return F.xxhash64("lang", *words)


def _only(runs: DataFrame, members: DataFrame, words: list[str]) -> DataFrame:
    """The runs whose ``words`` are in the bit filter ``members``, and few others that share a bit with one."""
    return with_test(runs, members, _code(words), "perhaps").filter("perhaps").drop("perhaps")


def phrase_counts(
    docs: DataFrame, text_column: str = "text", group_column: str = "lang", min_count: int = 10, max_words: int = 3
) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, count)`` of all phrases up to ``max_words`` words that
    occur ``min_count`` times, overlaps included, and ``(lang, n)``, the number of all words."""
    frequent = F.col("count") >= min_count
    every = stored(word_runs(docs, 1, text_column, group_column).groupBy("lang", F.col("w1").alias("phrase")).count(), JOB)
    totals = every.groupBy("lang").agg(F.sum("count").alias("n"))
    counts = [every.filter(frequent).withColumn("words", F.lit(1))]
    members = None
    for words in range(2, max_words + 1):
        names = _names(words)
        runs = word_runs(docs, words, text_column, group_column)
        if members is not None:
            runs = _only(_only(runs, members, names[:-1]), members, names[1:])
        if words < max_words:
            codes = runs.groupBy(_code(names).alias("code")).count().filter(frequent)
            members = stored(bit_filter(codes, F.col("code")), JOB)
            runs = _only(runs, members, names)
        found = runs.groupBy("lang", F.concat_ws(" ", *names).alias("phrase")).count().filter(frequent)
        counts.append(stored(found.withColumn("words", F.lit(words)), JOB))
    return reduce(DataFrame.unionByName, counts), totals


def _parts(words: int, of_length) -> list[Column]:
    """The contiguous parts of a phrase of ``words`` words that have one of the lengths ``of_length``."""
    split = F.split("phrase", " ")
    return [F.array_join(F.slice(split, start, n), " ") for n in of_length for start in range(1, words - n + 2)]


def mine_phrases(
    docs: DataFrame,
    text_column: str = "text",
    group_column: str = "lang",
    min_count: int = 10,
    max_words: int = 3,
    absorbed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The first ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; its score is ``a * a / (l * r)`` in millionths, rounded down, at
    the cut where that is lowest (of equal ones the first).  ``n`` is the number
    of words in the language.  A phrase is left out if a longer frequent phrase
    contains it and occurs at least ``absorbed_percent`` as often.  Equal scores
    go by ``a``, then by the phrase.  Every row counts, also if it repeats another.
    """
    counts, totals = phrase_counts(docs, text_column, group_column, min_count, max_words)
    counts = stored(counts, JOB)
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    def by_words(value, none: Column) -> Column:
        """``value(words)`` for the length of each phrase."""
        return reduce(lambda rest, n: F.when(F.col("words") == n, value(n)).otherwise(rest), range(2, max_words + 1), none)

    def cuts(words: int) -> Column:
        halves = [(k, F.substring_index("phrase", " ", k), F.substring_index("phrase", " ", k - words)) for k in range(1, words)]
        return F.array(*[F.struct(F.lit(k).alias("k"), first.alias("first"), rest.alias("rest")) for k, first, rest in halves])

    no_cut = F.array().cast("array<struct<k:int,first:string,rest:string>>")
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = (
        phrases.select("*", F.inline(by_words(cuts, no_cut)))
        .join(first, ["lang", "first"])
        .join(rest, ["lang", "rest"])
        .withColumn("score", F.call_function("div", a * a * 1_000_000, l * r))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
    )

    inside = by_words(lambda n: F.array(*_parts(n, range(2, n))).cast("array<string>"), F.array().cast("array<string>"))
    longer = (
        phrases.select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    absorbed = F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored.join(longer, ["lang", "phrase"], "left")
        .filter(~absorbed)
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= top)
    )
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
