"""Quality classifier: a Gaussian-kernel ridge regression over document statistics.

Random Fourier features approximate the kernel, so the fit needs only the sums
``Z'Z`` and ``Z'y``, which partitions compute apart and Spark adds up.  An
isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.quality_rules import class_histogram, heuristic_counts
from murmur.llm.texts import batch_texts, measure_texts

STATISTICS = 17


def document_statistics(text: bytes) -> list[float]:
    """Length, word shape, character classes, marks and repetition of one text."""
    words = text.split()
    n, chars, symbols, dup_lines, repeated = heuristic_counts(text, words)
    size, lines = max(len(text), 1), text.count(b"\n") + 1
    often = Counter(words)
    return [
        np.log1p(n),
        chars / max(n, 1),
        symbols / max(chars, 1),
        dup_lines / lines,
        repeated / max(n, 1),
        np.log1p(n / lines),
        len(often) / max(n, 1) ** 0.9,
        max(often.values(), default=0) / max(n, 1),
        text.count(b"|") / max(n, 1),
        text.count(b"!") / max(n, 1),
        *(class_histogram(text) / size),
    ]


@dataclass
class KernelRidge:
    """Projection of standardised statistics, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = np.cos((statistics - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.hstack([z * (2 / len(self.phases)) ** 0.5, np.ones((len(z), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw_scores(statistics), self.raw, self.probability), 0.0, 1.0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, STATISTICS)


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    return measure_texts(
        docs, [text], keep, "statistics array<double>",
        lambda: lambda batch: [[document_statistics(t) for t in batch_texts(batch, text)]],
    )


def fit_quality(labelled: DataFrame, size: int = 256, width: float = 4.0, ridge: float = 1.0, seed: int = 7) -> KernelRidge:
    """Fits ``label`` (0 or 1) on ``statistics``, over all rows of ``labelled``.

    ``size`` features of a kernel ``width`` standard deviations wide.  Only
    sums of fixed size reach the driver.  Rows with a null label are left out;
    without any row every score is one half.
    """
    labelled = labelled.filter("label IS NOT NULL").select("statistics", F.col("label").cast("double").alias("label"))
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = labelled.agg(F.array(*map(F.avg, each)).alias("mean"), F.array(*map(F.stddev_pop, each)).alias("scale")).first()
    random = np.random.default_rng(seed)
    frequencies, phases = random.normal(size=(STATISTICS, size)) / width, random.uniform(0, 2 * np.pi, size)
    if moments["mean"][0] is None:
        zero = np.zeros(STATISTICS)
        return KernelRidge(zero, zero + 1, frequencies, phases, np.zeros(size + 1), np.zeros(1), np.full(1, 0.5))
    scale = np.array(moments["scale"])
    model = KernelRidge(
        np.array(moments["mean"]), np.where(scale > 1e-9, scale, 1.0), frequencies, phases, np.zeros(size + 1), np.zeros(1), np.zeros(1)
    )

    def sums(batches):
        total = np.zeros((size + 1, size + 2))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(list(total))], ["i", "terms"])

    rows = (
        labelled.mapInArrow(sums, "i int, terms array<double>")
        .groupBy("i").agg(Summarizer.sum(array_to_vector("terms")).alias("terms")).orderBy("i").collect()
    )
    equations = np.array([row.terms.toArray() for row in rows])
    model.weights = np.linalg.solve(equations[:, :-1] + ridge * np.eye(size + 1), equations[:, -1])

    def rounded(batches):
        for batch in batches:
            raw = np.round(np.clip(model.raw_scores(_matrix(batch)), -1, 2), 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], ["raw", "label"])

    curve = labelled.mapInArrow(rounded, "raw double, label double").groupBy("raw").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
    )
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(curve)
    model.raw, model.probability = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def score_quality(measured: DataFrame, model: KernelRidge, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``score``, the probability of label 1, from 0 to 1."""
    return measure_texts(
        measured, ["statistics"], keep, "score double",
        lambda: lambda batch: [pa.array(model.scores(_matrix(batch)))],
    )


def score_texts(docs: DataFrame, model: KernelRidge, keep: list[str], text: str = "text") -> DataFrame:
    """As ``score_quality`` of ``with_statistics``, in one pass, so a task keeps one Python worker instead of two."""

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        statistics = np.array([document_statistics(t) for t in batch_texts(batch, text)], np.float64)
        return [pa.array(model.scores(statistics.reshape(-1, STATISTICS)))]

    return measure_texts(docs, [text], keep, "score double", lambda: score)
