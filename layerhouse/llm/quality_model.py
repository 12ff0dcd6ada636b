"""Quality scores from kernel ridge regression on statistics of a text.

Random Fourier features turn the Gaussian kernel into a plain dot product, so
ridge regression needs only sums over rows: each partition adds up its own
normal equations and the sums meet in one small system. Isotonic regression
on rows kept apart turns raw scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import stored

FEATURES = 256
RIDGE = 1e-3
SEED = 7

#: Classes of bytes whose shares describe a text.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:!?",
    b"\"'()-",
    b"#*$%&|<>",
    b"/\\=_+@~^`[]{}",
)
_CLASS = np.full(256, len(BYTE_CLASSES))
for _i, _bytes in enumerate(BYTE_CLASSES):
    _CLASS[list(_bytes)] = _i
STATISTICS = len(BYTE_CLASSES) + 10


def statistics(text: str | None) -> list[float]:
    """Figures on a whole text; an empty one has defined figures too."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    size = len(data)
    shares = np.bincount(_CLASS, np.bincount(np.frombuffer(data, np.uint8), minlength=256)) / max(size, 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return [
        *np.log(shares + 1e-3),
        np.log1p(size),
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        len(set(words)) / n,
        np.log(sum(map(eq, words, words[1:])) / n + 1e-3),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        len(zlib.compress(data, 1)) / (size + 20),
        max(map(len, words), default=0) ** 0.25,
    ]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        figures = [statistics(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(figures, pa.list_(pa.float64()))], ["doc_id", "figures"])


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, figures) for every row of ``docs``, stored in the shared folder."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(_described, "doc_id long, figures array<double>"), "text_figures")


@dataclass
class QualityModel:
    """A fitted model; a few hundred numbers, whatever it was fitted on."""

    mean: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, figures: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised figures, and a constant."""
        random = np.random.default_rng(SEED)
        waves = random.normal(size=(figures.shape[1], FEATURES)) / np.sqrt(figures.shape[1])
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((figures - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(scaled @ waves + shift) * np.sqrt(2 / FEATURES), np.ones((len(figures), 1))])

    def raw(self, figures: np.ndarray) -> np.ndarray:
        return np.clip(self.features(figures) @ self.coefficients, -1, 2)

    def score(self, figures: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(figures), self.steps, self.chances)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["figures"].flatten().to_numpy().reshape(batch.num_rows, -1)


def isotonic(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``labels`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for label, weight in zip(labels, weights):
        pools.append([label, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            weight = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / weight, weight, a[2] + b[2]])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit(labelled: DataFrame) -> QualityModel:
    """Fits ``labelled`` (doc_id, figures, label 0 or 1). A fifth of the rows, by
    a hash of doc_id, only calibrates. Without rows every score is 0.5."""
    spread = labelled.select(
        *[f(F.get("figures", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    figures = np.array([np.nan if x is None else x for x in spread], float).reshape(2, -1)
    if np.isnan(figures).any():
        figures = np.stack([np.zeros(STATISTICS), np.ones(STATISTICS)])
    width = FEATURES + 1
    model = QualityModel(figures[0], np.maximum(figures[1], 1e-6), np.zeros(width), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy().astype(float)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * (width + 1))
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = labelled.where(~apart).mapInArrow(sums, "total binary").repartition(16).mapInArrow(merged, "total binary").collect()
    total = sum(np.frombuffer(row.total) for row in parts).reshape(width, width + 1)
    rows = total[-1, -2]
    if rows:
        model.coefficients = np.linalg.solve(total[:, :-1] + RIDGE * rows * np.eye(width) / FEATURES, total[:, -1])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.round(model.raw(_matrix(batch)), 3)), batch["label"]], ["raw", "label"])

    # Raw scores lie between -1 and 2, so there are 3001 steps at most.
    steps = (
        labelled.where(apart).select("figures", F.col("label").cast("double")).mapInArrow(rated, "raw double, label double")
        .groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("raw").collect()
    )
    if steps:
        model.steps = np.array([s.raw for s in steps])
        model.chances = isotonic(np.array([s.label for s in steps]), np.array([s.n for s in steps], float))
    return model


def scored(figures: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row that ``described`` returns; the score is
    the probability of good quality, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(_matrix(batch)))], ["doc_id", "score"])

    return figures.mapInArrow(run, "doc_id long, score double")


def held_out():
    """True for a third of the ids, which never teach the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learned(figures: DataFrame, labels: DataFrame) -> QualityModel:
    """A model fitted on the figures of all labelled rows that are not held out."""
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    return fit(stored(figures.join(known, "doc_id"), "labelled_figures"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) for every row of ``docs``.

    Learns from ``labels`` (doc_id, quality) but not from held-out ids. Scores
    depend on the text alone; null texts count as empty, rows with null or
    repeated ids are scored like others, and labels that are null are ignored.
    """
    figures = described(docs)
    return scored(figures, learned(figures, labels)).select("doc_id", held_out().alias("held_out"), "score")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is ``least`` or more."""
    model = learned(described(docs), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(text) for text in texts]).reshape(-1, STATISTICS)))

    return docs.where(score("text") >= least)
