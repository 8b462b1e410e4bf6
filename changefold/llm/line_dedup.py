"""Lines that repeat across documents, found by levelled runs of line hashes.

Documents come in batches.  A run holds, sorted by hash, the lines of a batch
and the number of documents with each.  A new batch is merged against the runs:
lines already known to repeat are left out, the others become a run of their
own.  Whenever a level has ``fanout`` runs, they are compacted into one run of
the next level, so that the runs to merge against stay few.

The hashes have 128 bits, so that different lines do not share one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.config import new_work_dir
from changefold.llm.bit_filter import bit_filter, with_test
from changefold.llm.common import join_groups, sorted_table, stored, whole_text

BATCHES = 6
FANOUT = 3


def line_hashes(text: Column, min_characters: int = 1) -> Column:
    """The hash of every line; null for lines with a key of fewer characters.

    A line's key is the line without white space around it, with A-Z in lower case.
    """
    from xxhash import xxh3_128_digest

    def hashed(line: bytes) -> bytes | None:
        key = line.strip().lower()  # of bytes: ASCII only
        return xxh3_128_digest(key) if len(key.decode("utf-8", "replace")) >= min_characters else None

    @F.arrow_udf("array<binary>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[hashed(line) for line in t.as_py().split(b"\n")] for t in texts], pa.list_(pa.binary()))

    return run(text.cast("binary"))


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines at ``numbers``, which count from 0; null numbers drop none."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept = []
        for t, gone in zip(texts, dropped):
            gone = set(gone.as_py() or ())
            kept.append(b"\n".join([line for i, line in enumerate(t.as_py().split(b"\n")) if i not in gone]) if gone else t.as_py())
        return pa.array(kept, pa.binary())

    return run(text.cast("binary"), numbers).cast("string")


class LineRuns:
    """Runs of ``(line, documents)``, the small ones of late batches and the larger ones they were compacted into."""

    def __init__(self, min_documents: int, fanout: int = FANOUT):
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: ``lines(line)`` has a row for each document and different line in it."""
        new = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in [run for level in self.levels for run in level]:
            new = new.join(run.filter(F.col("documents") >= self.min_documents), "line", "left_anti")
        self._append(0, new)

    def _append(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(sorted_table(run, "line", ["line"], "line_runs"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._append(level + 1, _total(full))

    def repeated(self) -> DataFrame:
        """``(line, documents)`` of the lines in at least ``min_documents`` documents.

        Later documents with a line already known to repeat are not counted.
        """
        return _total([run for level in self.levels for run in level]).filter(F.col("documents") >= self.min_documents)


def _total(runs: list[DataFrame]) -> DataFrame:
    """The runs merged into one.  They are joined, since Spark 4.1 counts wrongly over a union of bucketed tables."""
    rows = runs[0]
    for run in runs[1:]:
        both = F.coalesce(rows["documents"], F.lit(0)) + F.coalesce(run["documents"], F.lit(0))
        rows = rows.join(run, "line", "full").select("line", both.alias("documents"))
    return rows


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 10,
    min_characters: int = 1,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """``docs`` with texts that lack every line found in ``min_documents`` documents, ``n_lines`` and ``n_dropped``.

    Lines are compared by their keys (see :func:`line_hashes`); those with a
    shorter key than ``min_characters`` always stay.  ``n_lines`` counts the lines
    before any is dropped.  A null text counts as one empty line and becomes an
    empty text.  Every row is a document, also if it repeats another or has no id.
    Other columns stay, except for those named like a result.
    """
    text = whole_text(docs, text_column)
    known = {"gone_id": docs[id_column], "gone_text": F.xxhash64(text)}
    hashed = docs.select(*[value.alias(name) for name, value in known.items()], line_hashes(text, min_characters).alias("lines"))
    path = new_work_dir(docs.sparkSession, "line_hashes")
    hashed.withColumn("batch", F.pmod("gone_text", F.lit(batches))).write.partitionBy("batch").parquet(path)
    hashed = docs.sparkSession.read.schema(f"{_ddl(hashed)}, batch int").parquet(path)

    runs = LineRuns(min_documents, fanout)
    for batch in range(batches):
        lines = hashed.filter(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(lines.filter(F.col("line").isNotNull()))
    repeated = stored(runs.repeated(), "line_runs")

    # The bit filter leaves only lines that can be among the repeated ones for the exact join.
    lines = hashed.select("gone_id", "gone_text", F.posexplode("lines").alias("number", "line")).filter(F.col("line").isNotNull())
    mark = F.xxhash64("line")
    perhaps = with_test(lines, stored(bit_filter(repeated, mark), "line_runs"), mark, "perhaps").filter("perhaps")
    gone = join_groups(perhaps, repeated, "line", "documents").groupBy("gone_id", "gone_text").agg(F.collect_set("number").alias("gone_lines"))
    gone = stored(gone, "line_runs")

    joined = docs.join(gone, known["gone_id"].eqNullSafe(gone["gone_id"]) & (known["gone_text"] == gone["gone_text"]), "left")
    results = {
        text_column: without_lines(text, gone["gone_lines"]),
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("gone_lines"), F.lit(0)).cast("long"),
    }
    others = [docs[c] for c in docs.columns if c.lower() not in {name.lower() for name in results}]
    return joined.select(*others, *[value.alias(name) for name, value in results.items()])


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
