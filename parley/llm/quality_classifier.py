"""Score the quality of documents with a kernel model learned from labels.

Each text is reduced to a dozen statistics of its words, signs and repeats.
Random Fourier features of the standardised statistics approximate a Gaussian
kernel, so ridge regression on them is a kernel method whose fit needs only sums
over rows: every partition adds up its part of the normal equations. A monotone
(isotonic) curve fitted on labels that the regression has not seen turns raw
scores into probabilities.

Every text gets a score, null and empty ones too (they count as zero words).
Labels with a null label or id are ignored, repeated labels count as often as
they stand there, and labels without a document are ignored. If no label is left
to learn from, every text scores 1, since nothing speaks against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from parley.session import materialize

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>{}[]\\^~_=+@"
MARKS = b"!?.,;:'\"()-"
SPACES = b" \t\n\v\f\r"


def statistics(text: str | None) -> list[float]:
    """Statistics of a text that tell prose from junk, whatever its language."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = [len(word) for word in words]
    return [
        np.log1p(len(words)),
        sum(letters) / n,
        max(letters, default=0) ** 0.5,
        share(UPPER),
        share(DIGITS),
        share(SYMBOLS),
        share(MARKS),
        len(set(words)) / n**0.8,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(len(words) / max(1, len(lines))),
        len(set(zip(words, words[1:], words[2:]))) / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` applies it to rows of statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        angles = ((stats - self.mean) / self.scale).clip(-8, 8) @ self.directions + self.phases
        return np.c_[np.cos(angles) * (2 / len(self.phases)) ** 0.5, np.ones(len(stats))]

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, *self.curve).clip(0, 1)


#: The model of no labels: every text scores 1.
UNTAUGHT = QualityModel(
    np.zeros(1), np.ones(1), np.zeros((len(statistics(None)), 1)), np.zeros(1), np.zeros(2), (np.zeros(1), np.ones(1))
)


def _summed(rows: DataFrame, add, merge_parts: int = 8) -> np.ndarray:
    """The sum over all rows of the array that ``add`` makes of a frame of rows.

    Partitions are summed where they lie, then in ``merge_parts`` tasks, so that
    the driver receives only a few arrays of fixed size.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                total = total + add(frame)
        if np.ndim(total):
            yield pd.DataFrame({"part": [total.tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            for part in frame["part"]:
                total = total + np.frombuffer(part)
        if np.ndim(total):
            yield pd.DataFrame({"part": [total.tobytes()]})

    parts = rows.mapInPandas(partial, "part binary").repartition(merge_parts).mapInPandas(merge, "part binary")
    return sum(np.frombuffer(bytes(row.part)) for row in parts.collect())


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, count = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += count
    return np.concatenate([np.full(int(count), value) for value, _, count in blocks])


def fit(labelled: DataFrame, width: int = 256, bandwidth: float = 4.0, ridge: float = 1e-4, seed: int = 7) -> QualityModel:
    """A model of ``labelled``: rows of ``stats``, ``label`` (0 or 1) and ``calibrate`` (kept for the curve).

    ``width`` random features; ``bandwidth`` of the kernel in standard deviations.
    """
    stack = lambda frame: np.stack(frame["stats"].to_numpy())
    learn = labelled.where("not calibrate").select("stats", "label")

    def moments(frame: pd.DataFrame) -> np.ndarray:
        x = stack(frame)
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    sums = _summed(learn, moments)
    if np.ndim(sums) == 0:
        return UNTAUGHT
    n, size = sums[0], (len(sums) - 1) // 2
    mean = sums[1 : size + 1] / n
    scale = np.sqrt(np.maximum(sums[size + 1 :] / n - mean**2, 0)) + 1e-6
    rng = np.random.default_rng(seed)
    blank = QualityModel(mean, scale, rng.normal(size=(size, width)) / bandwidth, rng.uniform(0, 2 * np.pi, width), np.zeros(width + 1))

    def equations(frame: pd.DataFrame) -> np.ndarray:
        z = blank.features(stack(frame))
        return np.concatenate([(z.T @ z).ravel(), z.T @ frame["label"].to_numpy(float)])

    sums = _summed(learn, equations)
    left, right = sums[: (width + 1) ** 2].reshape(width + 1, -1), sums[(width + 1) ** 2 :]
    weights = np.linalg.solve(left + ridge * n * np.eye(width + 1) / width, right)
    raw = QualityModel(mean, scale, blank.directions, blank.phases, weights)
    return QualityModel(mean, scale, blank.directions, blank.phases, weights, _calibration(labelled.where("calibrate"), raw))


def _calibration(held: DataFrame, model: QualityModel, bins: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """The monotone curve from raw scores to the share of label 1, over a fixed grid of raw scores."""
    low, high = -0.5, 1.5

    def counted(frame: pd.DataFrame) -> np.ndarray:
        raw = model.features(np.stack(frame["stats"].to_numpy())) @ model.weights
        cell = ((raw.clip(low, high) - low) / (high - low) * (bins - 1)).round().astype(int)
        return np.concatenate([np.bincount(cell, minlength=bins), np.bincount(cell, frame["label"], bins), np.bincount(cell, raw, bins)])

    sums = _summed(held.select("stats", "label"), counted)
    if np.ndim(sums) == 0:
        return model.curve
    count, ones, raw = sums.reshape(3, bins)
    seen = count > 0
    share = isotonic(ones[seen] / count[seen], count[seen])
    return raw[seen] / count[seen], share


def score_column(model: QualityModel) -> Column:
    """The probability of label 1 from the column ``stats``."""

    @F.pandas_udf(DoubleType())
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    return score("stats")


def label_fold(doc_id: Column) -> Column:
    """Four folds by document id; fold 2 is never learned from, fold 3 fits the calibration curve."""
    return F.crc32(doc_id.cast("string")) % 4


def learn_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality`` from the statistics of documents (doc_id, stats)."""
    fold = label_fold(F.col("doc_id"))
    known = labels.where("quality is not null").where(fold != 2).select("doc_id", F.col("quality").alias("label"))
    return fit(materialize(stats.join(known, "doc_id").select("stats", "label", (fold == 3).alias("calibrate"))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether its fold is held out, its score from 0 to 1, and 1 if that is at least 0.7."""
    stats = materialize(docs.select("doc_id", text_statistics("text").alias("stats")))
    held_out = F.coalesce(label_fold(F.col("doc_id")) == 2, F.lit(False))
    scored = stats.select("doc_id", held_out.alias("held_out"), score_column(learn_quality(stats, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """``docs`` without those that score below ``least``; the others stay as they are."""
    model = learn_quality(docs.select("doc_id", text_statistics("text").alias("stats")), labels)
    scored = docs.select(F.struct("*").alias("doc"), text_statistics("text").alias("stats"))
    return scored.where(score_column(model) >= least).select("doc.*")
