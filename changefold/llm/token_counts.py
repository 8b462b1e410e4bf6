"""Token counts of texts for byte-level BPE tokenizers.

Such a tokenizer first cuts a text into pieces (words with their blank, numbers,
punctuation) and encodes each by itself, so a text's count is the sum over its
pieces.  The counts of frequent pieces travel to every task in one small table;
other pieces are encoded once per task and remembered there.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import distinct_sample

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
TABLE_SIZE = 1 << 16
SAMPLE_DOCUMENTS = 4000
REMEMBERED = 1 << 20


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for the letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class PieceCounter:
    """Counts tokens of texts; ``known`` has the counts of frequent pieces."""

    def __init__(self, tokenizer_path: str, known: dict[str, int] | None = None):
        import regex
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as f:
            spec = json.load(f)
        splitter, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = not spec["normalizer"] and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("only byte-level BPE tokenizers without normalizer are supported")
        self.model = Tokenizer.from_file(tokenizer_path).model
        self.letters = byte_letters()
        self.pieces = regex.compile(PIECES).findall
        # Strings of added tokens count as one token each, wherever they stand.
        self.added = sorted((t["content"] for t in added), key=len, reverse=True)
        self.split_added = regex.compile("|".join(map(regex.escape, self.added))).split
        self.known = known or {}
        self.seen = dict(self.known)

    def encode(self, pieces: Iterable[str]) -> dict[str, int]:
        tokens = self.model.tokenize
        return {p: len(tokens(p.encode().decode("latin-1").translate(self.letters))) for p in pieces}

    def cut(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text and the number of added tokens in it."""
        if not any(name in text for name in self.added):
            return self.pieces(text), 0
        parts = self.split_added(text)
        return [piece for part in parts for piece in self.pieces(part)], len(parts) - 1

    def count(self, text: str) -> int:
        pieces, total = self.cut(text)
        missing = set(pieces).difference(self.seen)
        if missing:
            if len(self.seen) + len(missing) > REMEMBERED:
                self.seen = dict(self.known)
                missing = set(pieces).difference(self.seen)
            self.seen.update(self.encode(missing))
        return total + sum(map(self.seen.__getitem__, pieces))


def frequent_pieces(docs: DataFrame, text_column: str, tokenizer_path: str, table_size: int, sample_documents: int) -> dict[str, int]:
    """Token counts of the ``table_size`` most frequent pieces in about ``sample_documents`` different texts.
    The table only saves time: counts are the same with any table."""
    rows = docs.select(F.lit("all").alias("corpus"), docs[text_column].alias("text")).filter(F.col("text").isNotNull())
    sample = distinct_sample(rows, "corpus", sample_documents)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, found = PieceCounter(tokenizer_path), Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(counter.cut(text)[0])
        yield pd.DataFrame(found.most_common(table_size), columns=["piece", "n"])

    total: Counter = Counter()
    for piece, n in sample.mapInPandas(tally, "piece string, n long").filter("n > 1").toLocalIterator():
        total[piece] += n
    return PieceCounter(tokenizer_path).encode(p for p, _ in total.most_common(table_size))


def token_count(text: Column, tokenizer_path: str, known: dict[str, int] | None = None) -> Column:
    """Number of tokens of a text column, without tokens added at its ends; null counts as empty.

    ``tokenizer_path`` must exist on every executor.
    """

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer_path, known)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return run(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    table_size: int = TABLE_SIZE,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``; null texts have neither bytes nor tokens."""
    known = frequent_pieces(docs, text_column, tokenizer_path, table_size, sample_documents)
    text = docs[text_column]
    return docs.select(
        docs[id_column].alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_path, known).alias("n_tokens"),
    )
