"""Secrets in texts: patterns, and a small character network for what they miss.

Patterns find assigned passwords and keys, access keys and long hex strings.
The network reads each candidate string with the characters around it, a long one
window by window of which the highest score counts, and adds
candidates that look like the labelled secrets it was trained on.  All labelled
candidates count: tasks train on their own rows and their networks are averaged,
round by round.  The threshold is the highest one that still finds a required share
of all labelled secrets which were kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.common import stored, whole_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Strings worth a look: long, and with a digit as well as a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

NOT_ASCII = re.compile(r"[^\x00-\x7f]")

BEFORE, INSIDE, AFTER = 24, 40, 16
WIDTH = BEFORE + INSIDE + AFTER
LONGEST = 1000
BLOCK = 8192
RECALL = 0.98
# Rounds of training.  Each takes another share of the candidates, of at least
# SHARE_ROWS: few candidates are seen in every round, and of many each at least once.
ROUNDS = 12
SHARE_ROWS = 8000
TASK_ROWS = 20_000
STEPS = 10_000  # scores are counted by ten-thousandths
KIND = "likely"

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that do not overlap, by start; at one start in the order assign, access, hex."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: s[1])


def encode(text: str, start: int, end: int) -> bytes:
    """Codes of a whole candidate and its surroundings: ASCII as it is, 1 for others, 0 for none; ``WIDTH`` at least."""
    part = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")
    return (part if part.isascii() else NOT_ASCII.sub("\1", part)).encode("ascii")


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Equal parts of at most ``LONGEST`` characters, so that examples stay small."""
    n = 1 + (end - start - 1) // LONGEST
    return [(start + (end - start) * i // n, start + (end - start) * (i + 1) // n) for i in range(n)]


def apart(places: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``places``, which come in order and do not overlap, that overlap none of ``spans``."""
    spans, result, at, end = sorted(spans), [], 0, 0
    for place in places:
        while at < len(spans) and spans[at][0] < place[1]:
            end = max(end, spans[at][1])
            at += 1
        if end <= place[0]:
            result.append(place)
    return result


@dataclass
class CharNetwork:
    """Letters to vectors, one convolution, the largest answer of each filter, and a logistic output."""

    letters: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    threshold: float = 0.5
    reach: int = 5

    @classmethod
    def start(cls, seed: int = 0, size: int = 8, filters: int = 24, reach: int = 5) -> CharNetwork:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        return cls(draw(128, size), draw(reach * size + 1, filters), draw(filters + 1), reach=reach)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        steps = WIDTH - self.reach + 1
        vectors = self.letters[codes]
        windows = np.concatenate([vectors[:, i : i + steps] for i in range(self.reach)], axis=2)
        answers = windows @ self.filters[:-1] + self.filters[-1]
        best = answers.argmax(axis=1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0], 0)
        score = 1 / (1 + np.exp(-np.clip(top @ self.output[:-1] + self.output[-1], -30, 30)))
        return windows, best, top, score

    def _window_scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of every ``WIDTH`` codes in a row; each filter is applied once to a place, not once to a window."""
        steps = len(codes) - self.reach + 1
        vectors = self.letters[codes]
        top = np.concatenate([vectors[i : i + steps] for i in range(self.reach)], axis=1) @ self.filters[:-1] + self.filters[-1]
        seen, width = 1, WIDTH - self.reach + 1
        while seen < width:
            more = min(seen, width - seen)
            top = np.maximum(top[:-more], top[more:])
            seen += more
        return 1 / (1 + np.exp(-np.clip(np.maximum(top, 0) @ self.output[:-1] + self.output[-1], -30, 30)))

    def best_windows(self, candidates: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The window of each encoded candidate that looks most like a secret, and its score."""
        if not candidates:
            return np.zeros((0, WIDTH), dtype=np.uint8), np.zeros(0)
        codes = np.frombuffer(b"".join(candidates), dtype=np.uint8)
        if len(codes) == WIDTH * len(candidates):  # one window each
            codes = codes.reshape(-1, WIDTH)
            return codes, np.concatenate([self._forward(codes[i : i + 256])[3] for i in range(0, len(codes), 256)])
        scores = np.concatenate([self._window_scores(codes[i : i + BLOCK + WIDTH - 1]) for i in range(0, len(codes) - WIDTH + 1, BLOCK)])
        best, start = [], 0
        for candidate in candidates:
            best.append(start + int(scores[start : start + len(candidate) - WIDTH + 1].argmax()))
            start += len(candidate)
        return codes[np.array(best)[:, None] + np.arange(WIDTH)], scores[best]

    def train(self, batches: Iterator[tuple[list[bytes], np.ndarray, np.ndarray]], rate: float = 0.01, seed: int = 0) -> int:
        """One pass of Adam over ``batches`` of candidates, labels and weights, 64 at a time; returns their number."""
        rng = np.random.default_rng(seed)
        weights = [self.letters, self.filters, self.output]
        first, second, t, seen = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0, 0
        for candidates, labels, counts in batches:
            long = [i for i, c in enumerate(candidates) if len(c) > WIDTH]
            codes = np.frombuffer(b"".join(c[:WIDTH] for c in candidates), dtype=np.uint8).reshape(-1, WIDTH).copy()
            codes[long] = self.best_windows([candidates[i] for i in long])[0]
            order = rng.permutation(len(codes))
            for at in range(0, len(order), 64):
                rows = order[at : at + 64]
                for w, gradient, m, v in zip(weights, self._gradients(codes[rows], labels[rows], counts[rows]), first, second):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient**2 - v)
                    w -= rate * (m / (1 - 0.9 ** (t + 1))) / (np.sqrt(v / (1 - 0.999 ** (t + 1))) + 1e-8)
                t += 1
            seen += len(codes)
        return seen

    def _gradients(self, codes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        windows, best, top, score = self._forward(codes)
        n, size = len(codes), self.letters.shape[1]
        error = ((score - labels) * counts / n).astype(np.float32)
        output = np.append(top.T @ error, error.sum())
        back = error[:, None] * self.output[:-1] * (top > 0)
        chosen = windows[np.arange(n)[:, None], best]
        filters = np.vstack([np.einsum("nf,nfd->df", back, chosen), back.sum(axis=0)])
        letters = np.zeros_like(self.letters)
        by_place = (back[:, :, None] * self.filters[:-1].T[None]).reshape(n, -1, self.reach, size)
        for i in range(self.reach):
            np.add.at(letters, codes[np.arange(n)[:, None], best + i], by_place[:, :, i])
        return [letters, filters, output]


def labelled_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(codes, secret)``: every different candidate of all texts with its label.

    The patterns do the labelling: a candidate inside a pattern's span is a
    secret, any other is not.  Long words and numbers serve as further examples
    of what is no secret.
    """
    other = re.compile(r"[^\s]{12,}")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: set[tuple[bytes, bool]] = set()
        for batch in batches:
            for text in batch["text"]:
                spans = pattern_spans(text)
                secrets = [m.span() for _, a, b in spans for m in CANDIDATE.finditer(text, a, b)]
                plain = apart([m.span() for m in other.finditer(text)], [s[1:] for s in spans])
                for label, places in ((True, secrets), (False, plain)):
                    found.update((encode(text, *piece), label) for s in places for piece in pieces(*s))
                if len(found) >= TASK_ROWS:
                    yield pd.DataFrame(list(found), columns=["codes", "secret"])
                    found.clear()
        yield pd.DataFrame(list(found), columns=["codes", "secret"])

    texts = docs.select(whole_text(docs, text_column).alias("text"))
    return stored(texts.mapInPandas(find, "codes binary, secret boolean").distinct(), "secret_scan")


def train_network(findings: DataFrame, recall: float = RECALL, seed: int = 0) -> CharNetwork | None:
    """Network trained on four fifths of ``findings(codes, secret)``, with the highest
    threshold that finds ``recall`` of the secrets in the rest.  None if one of the labels is missing.

    Both labels have the same weight in all, however many candidates have them."""
    sizes = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    if len(sizes) < 2:
        return None
    total = sum(sizes.values())
    weight = {label: total / (2 * n) for label, n in sizes.items()}
    shares = min(max(total // SHARE_ROWS, 1), ROUNDS)
    draw = F.pmod(F.xxhash64("codes"), F.lit(5 * ROUNDS))
    held_out, share = draw % 5 == 0, F.floor(draw / 5) % shares
    tasks = -(-total // (shares * TASK_ROWS))
    network = CharNetwork.start(seed)

    def train_round(number: int) -> CharNetwork:
        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = CharNetwork(network.letters.copy(), network.filters.copy(), network.output.copy(), reach=network.reach)
            examples = (
                (list(b["codes"]), b["secret"].to_numpy(dtype=np.float32), b["secret"].map(weight).to_numpy(dtype=np.float32)) for b in batches if len(b)
            )
            seen = own.train(examples, seed=seed + number)
            if seen:
                flat = np.concatenate([own.letters.ravel(), own.filters.ravel(), own.output])
                yield pd.DataFrame({"seen": [seen], "weights": [flat.astype(np.float64)]})

        rows = findings.filter(~held_out & (share == number % shares)).coalesce(tasks)
        found = rows.mapInPandas(train, "seen long, weights array<double>").collect()  # one small network from each task
        if not found:
            return network
        mean = np.average([r.weights for r in found], axis=0, weights=[r.seen for r in found]).astype(np.float32)
        letters, filters, output = np.split(mean, [network.letters.size, network.letters.size + network.filters.size])
        return CharNetwork(letters.reshape(network.letters.shape), filters.reshape(network.filters.shape), output, reach=network.reach)

    for number in range(ROUNDS):
        network = train_round(number)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"step": np.floor(network.best_windows(list(batch["codes"]))[1] * STEPS).astype(np.int64)})

    steps = findings.filter(held_out & F.col("secret")).select("codes").mapInPandas(score, "step long").groupBy("step").count().collect()
    missing, found = recall * sum(r["count"] for r in steps), 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        found += row["count"]
        if found >= missing:
            network.threshold = row["step"] / STEPS
            break
    return network


def find_secrets(docs: DataFrame, network: CharNetwork | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)`` for every row; a span has kind, start, end and score.

    Places count code points, ends are exclusive.  Pattern spans have score 1
    and always stay.  The network adds candidates that overlap none of them,
    with kind ``likely``.  Spans come by start.  Null and empty texts have none.
    """
    text = whole_text(docs, text_column)

    def scan(text: str) -> list[dict]:
        spans = [(*s, 1.0) for s in pattern_spans(text)]
        if network is not None:
            rest = apart([m.span() for m in CANDIDATE.finditer(text)], [s[1:3] for s in spans])
            if rest:
                scores = network.best_windows([encode(text, *s) for s in rest])[1]
                spans += [(KIND, *s, float(p)) for s, p in zip(rest, scores) if p >= network.threshold]
                spans.sort(key=lambda s: s[1])
        return [dict(zip(("kind", "start", "end", "score"), s)) for s in spans]

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in texts], dtype=object)

    return docs.select(docs[id_column].alias("id"), run(text).alias("spans"))
