"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter n-grams, hashed to a
fixed number of places.  Labelled texts of each language are clustered, as one
language can be written in several ways; a text gets the language of the
centroid with the largest cosine.  A text that is clearly further from every
centroid than nearly all labelled texts of its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import distinct_sample

PLACES = 1 << 13
UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 4
FLOOR_QUANTILE = 0.001
FLOOR_MARGIN = 0.5
BLOCK_CHARS = 1 << 22


class Letters:
    """Tells letters among code points; the table holds those below 65,536."""

    def __init__(self) -> None:
        self.table = np.fromiter((chr(i).isalpha() for i in range(0x10000)), dtype=bool, count=0x10000)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        found = self.table[np.minimum(codes, 0xFFFF)]
        high = codes > 0xFFFF
        if high.any():
            found[high] = [chr(c).isalpha() for c in codes[high]]
        return found


def ngram_counts(text: str, letters: Letters) -> np.ndarray:
    """Counts of the hashed 2-grams and 3-grams of lower-case letters; all else counts as one blank."""
    counts = np.zeros(PLACES, dtype=np.int64)
    for at in range(0, len(text), BLOCK_CHARS):
        part = " " + text[at : at + BLOCK_CHARS].lower() + " "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_letter = letters(codes)
        codes = np.where(is_letter, codes, 32).astype(np.uint32)
        two = codes[:-1] * np.uint32(0x01000193) ^ codes[1:]
        three = two[:-1] * np.uint32(0x01000193) ^ codes[2:]
        for grams, kept in ((two, is_letter[:-1] | is_letter[1:]), (three, is_letter[1:-1])):
            mixed = grams[kept] * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(32 - 13), minlength=PLACES)
    return counts


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.sqrt(counts) * idf
    length = np.sqrt(vector @ vector)
    return (vector / length if length else vector).astype(np.float32)


def size_class(counts: np.ndarray) -> int:
    """Texts of one class differ in length by less than two times."""
    return int(counts.sum()).bit_length()


@dataclass(frozen=True)
class LanguageModel:
    """``floors[c]`` is the least cosine of an accepted text of size class ``c``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def predict(self, text: str | None, letters: Letters) -> tuple[str, float, bool]:
        """Language, cosine from 0 to 1, and whether the text is rejected."""
        counts = ngram_counts(text or "", letters)
        if not self.languages or not counts.any():
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ tfidf(counts, self.idf)
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, score < self.floors[min(size_class(counts), len(self.floors) - 1)]


def cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Centroids of length 1 by k-means over cosines; starts from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors))):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen[1:])
    for _ in range(passes):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        means = [vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]
        centroids = np.array([m / max(float(np.linalg.norm(m)), 1e-9) for m in means], dtype=np.float32)
    return centroids


def train(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids: int = CENTROIDS,
) -> LanguageModel:
    """A model of the labels in ``labelled``; rows without text or label teach nothing.

    N-gram statistics and the floors below which texts are rejected cover all
    rows.  Clusters are fitted on about ``sample_per_language`` different texts
    of each label.
    """
    rows = labelled.select(labelled[text_column].alias("text"), labelled[label_column].alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, seen, n = Letters(), np.zeros(PLACES, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text, letters) > 0
                n += 1
        yield pd.DataFrame({"place": np.arange(-1, PLACES), "n": np.concatenate([[n], seen])})

    totals = rows.select("text").mapInPandas(document_counts, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(PLACES + 1)
    seen[totals["place"].to_numpy() + 1] = totals["n"]
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    sample = distinct_sample(rows, "lang", sample_per_language)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            counts = (ngram_counts(text, letters) for text in batch["text"])
            found = [(lang, tfidf(c, idf).tobytes()) for lang, c in zip(batch["lang"], counts) if c.any()]
            yield pd.DataFrame(found, columns=["lang", "vector"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack([np.frombuffer(v, dtype=np.float32) for v in group["vector"]])
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "centres": [cluster(points, centroids).astype(np.float32).tobytes()]})

    fitted = (
        sample.mapInPandas(vectors, "lang string, vector binary")
        .groupBy("lang")
        .applyInPandas(fit, "lang string, centres binary")
        .orderBy("lang")
        .collect()
    )
    if not fitted:
        return LanguageModel([], np.zeros((0, PLACES), dtype=np.float32), idf, np.zeros(1))
    centres = [np.frombuffer(r["centres"], dtype=np.float32).reshape(-1, PLACES) for r in fitted]
    languages = [r["lang"] for r, c in zip(fitted, centres) for _ in range(len(c))]
    model = LanguageModel(languages, np.concatenate(centres), idf, np.zeros(1))
    return replace(model, floors=_floors(rows, model))


def _floors(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each size class, a cosine below which next to none of the labelled texts lie.

    It comes from all labelled texts of at least half the length of the class:
    longer texts are closer to their centroid, so they do not lower it.
    """

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            counts = (ngram_counts(text, letters) for text in batch["text"])  # of one text at a time
            found = [(size_class(c), int(1000 * (model.centroids @ tfidf(c, model.idf)).max())) for c in counts if c.any()]
            yield pd.DataFrame(found, columns=["size", "score"])

    # At most a thousand rows for each doubling of the length.
    tally = rows.select("text").mapInPandas(scores, "size int, score int").groupBy("size", "score").count().toPandas().sort_values("score")
    floors = np.zeros(int(tally["size"].max()) + 1)
    for size in range(1, len(floors)):
        texts = tally[tally["size"] >= size - 1]
        below = texts["count"].cumsum().to_numpy()
        floors[size] = FLOOR_MARGIN * max(0, texts["score"].iloc[np.searchsorted(below, FLOOR_QUANTILE * below[-1])]) / 1000
    return floors


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``rejected`` for a text column.

    The language is ``und``, with score 0 and rejected, if the text is null or
    has no letter.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for texts in batches:
            yield pd.DataFrame([model.predict(t, letters) for t in texts], columns=["lang", "score", "rejected"])

    return run(text)
