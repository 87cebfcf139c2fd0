"""Language identification: a sparse multinomial logistic regression on TF-IDF character n-grams.

A text's features are the shares of its character n-grams (one to three characters,
A-Z lower-cased, hashed into ``BUCKETS``), weighted by inverse document frequency over
all labelled documents.  Follow-the-regularised-leader (FTRL-proximal) with elastic-net
penalties trains one weight vector per language and leaves most weights at zero.  A
temperature, fitted on labelled documents kept from training, calibrates the scores.

The weights are fitted on a sample of at most ``SAMPLE`` labelled documents, spread over
the languages; the document frequencies and predictions cover every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
ORDERS = (1, 2, 3)
SAMPLE = 2400
PIECE = 1 << 17  # characters looked at together
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def _buckets(text: str, order: int, at: int) -> np.ndarray:
    """Feature of each n-gram that starts in characters ``at`` to ``at + PIECE``."""
    piece = text[at : at + PIECE + order - 1].encode("utf-32-le", "surrogatepass")
    c = np.frombuffer(piece, dtype=np.uint32)
    c = np.where((c >= 65) & (c <= 90), c + 32, c).astype(np.uint32)
    n = len(c) - order + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint32)
    h = np.full(n, order, dtype=np.uint32)
    for i in range(order):
        h = (h ^ c[i : i + n]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h % np.uint32(BUCKETS)


def counts(text: str) -> np.ndarray:
    """How often each feature occurs in a text of any length."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for order in ORDERS:
        for at in range(0, len(text), PIECE):
            total += np.bincount(_buckets(text, order, at), minlength=BUCKETS)
    return total


def tfidf(n: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF vector of a text's counts."""
    x = n * idf
    return x / max(1e-9, float(np.linalg.norm(x)))


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per feature
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = _softmax((tfidf(counts(text), self.idf) @ self.weights + self.bias)[None] / self.temperature)[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_ftrl(x: np.ndarray, y: np.ndarray, n_classes: int, epochs: int = 12, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-4, batch: int = 16) -> np.ndarray:
    """Weights (features by classes) by FTRL-proximal, a step for every ``batch`` rows."""
    z = np.zeros((x.shape[1], n_classes))
    n = np.zeros_like(z)
    w = np.zeros_like(z)
    draw = np.random.default_rng(1)
    for _ in range(epochs):
        order = draw.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            error = _softmax(x[rows] @ w)
            error[np.arange(len(rows)), y[rows]] -= 1
            gradient = x[rows].T @ error / len(rows)
            grown = n + gradient**2
            z += gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            n = grown
            w = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    return w


def fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(y)), y], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""

    def count(batches):
        seen, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += counts(text.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(BUCKETS), -1)), pa.array(np.append(seen, n))], names=["feature", "n"])

    rows = docs.where("text is not null").select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    found = {r["feature"]: r["n"] for r in rows}
    return np.array([found.get(i, 0) for i in range(BUCKETS)], dtype=float), found.get(-1, 0)


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``text`` and ``lang``; rows without either are left out, no rows give a model of no language."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    per_language = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(per_language)
    if not languages:
        return Model([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    frequency, n_docs = document_frequencies(labelled)
    idf = np.log((1 + n_docs) / (1 + frequency)) + 1
    share = F.element_at(F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, sample / len(languages) / per_language[lang])))), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["text"]).limit(2 * sample)
    order = {lang: i for i, lang in enumerate(languages)}

    def features(batches):
        for batch in batches:
            rows = [counts(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([order[x.as_py()] for x in batch.column(1)], pa.int32()), pa.array([r.astype(np.int32).tobytes() for r in rows], pa.binary())], names=["y", "n"])

    rows = drawn.mapInArrow(features, "y int, n binary").collect()
    rows.sort(key=lambda r: (r["y"], bytes(r["n"])))  # the same model however the rows arrive
    y = np.array([r["y"] for r in rows], dtype=np.int64)
    x = np.empty((len(rows), BUCKETS + 1), dtype=np.float32)
    for to, r in zip(x, rows, strict=True):
        to[:-1] = tfidf(np.frombuffer(r["n"], dtype=np.int32), idf)
        to[-1] = 1.0
    held = np.arange(len(y)) % 5 == 4
    w = fit_ftrl(x[~held], y[~held], len(languages))
    temperature = fit_temperature(x[held] @ w, y[held]) if held.any() else 1.0
    return Model(languages, idf, w[:-1], w[-1], temperature)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the text alone."""
    out = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)})
    names = out.columns

    def add(batches):
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(names.index(text))]
            columns = list(batch.columns)
            columns[names.index("lang_pred")] = pa.array([f[0] for f in found], pa.string())
            columns[names.index("score")] = pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return out.mapInArrow(add, out.schema)
