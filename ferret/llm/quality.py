"""Quality grades by ordinal regression on hashed text.

A cumulative-link model explains ordered grades 0 .. K: the chance that a document's grade
exceeds k is a logistic function of (weights . features - threshold k), with one weight
vector for all grades and thresholds in ascending order.  Features are the square roots of
the frequencies of hashed byte trigrams, so they need no vocabulary and no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ferret.context import ship_package
from ferret.llm.labelled import training_texts
from ferret.llm.shingles import text_slices

TRAINING_ROWS = 4096  # graded documents that the model is fitted on, at most
BUCKETS = 4096


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text the square roots of its hashed trigram frequencies (all zero below three bytes)."""
    for _, data, offsets in text_slices(texts):
        wide = data.astype(np.uint32)
        grams = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) if len(wide) > 2 else wide[:0]
        places = (grams * np.uint32(2654435761)) >> np.uint32(20)
        for first, last in zip(offsets[:-1], offsets[1:], strict=True):
            counts = np.bincount(places[first : max(first, last - 2)], minlength=BUCKETS)
            yield np.sqrt(counts / max(1, counts.sum()))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Shared weights and ascending thresholds, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, per row."""
        return logistic((features @ self.weights)[:, None] - self.thresholds)

    def grade(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """(``row``: struct of all columns, ``expected_grade``, ``tails``: chances of at least grade 1, 2, ...)."""
        ship_package(docs.sparkSession)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dots = np.array([x @ self.weights for x in text_features(batch.column(1))])
                tails = logistic(dots[:, None] - self.thresholds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))], ["row", "expected_grade", "tails"])

        rows = docs.select(F.struct(*docs.columns).alias("row"), docs[text].alias("text"))
        return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("expected_grade", DoubleType()), StructField("tails", ArrayType(DoubleType()))]))


def fit_grades(x: np.ndarray, grades: np.ndarray, top: int, rounds: int = 200, ridge: float = 1e-4) -> GradeModel:
    """Fit by gradient steps with momentum (Adam) on the cumulative likelihood.

    Thresholds are the first one plus positive gaps, which keeps them in order.
    """
    above = (grades[:, None] > np.arange(top)).astype(float)
    state = np.concatenate([np.zeros(x.shape[1]), np.zeros(top)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    split = lambda s: (s[: x.shape[1]], np.cumsum(np.concatenate([s[x.shape[1] :][:1], np.exp(s[x.shape[1] :][1:])])))
    for step in range(1, rounds + 1):
        weights, thresholds = split(state)
        wrong = logistic((x @ weights.astype(np.float32))[:, None] - thresholds) - above
        later = -wrong.mean(0)[::-1].cumsum()[::-1]
        later[1:] *= np.exp(state[x.shape[1] :][1:])
        slope = np.concatenate([x.T @ wrong.sum(1).astype(np.float32) / len(x) + ridge * weights, later])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return GradeModel(*split(state))


def learn(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade") -> GradeModel:
    """Fit a model on graded documents outside the held-out fifth (without any, all grades are even chances)."""
    ship_package(docs.sparkSession)
    sample = training_texts(docs, ratings, ratings[grade], TRAINING_ROWS, key, text)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype(np.float32).tobytes() for x in text_features(batch.column(0))], pa.binary()), batch.column(1)], ["x", "grade"])

    rows = sample.mapInArrow(features, "x binary, grade int").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    grades = rows["grade"].to_numpy()
    top = max(1, int(grades.max(initial=0)))
    return fit_grades(x, grades, top) if len(x) else GradeModel(np.zeros(BUCKETS), np.zeros(top))
