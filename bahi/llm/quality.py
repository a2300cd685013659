"""Text quality by ordinal cumulative-link regression on graded ratings.

All grades share one weight for each hashed word or run of marks, and ordered thresholds cut
the weighted sum into grades: ``P(grade > k) = sigmoid(sum - threshold_k)``. The model gives an
expected grade and the probability of reaching a grade, on which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = re.compile(r"\w+|[^\w\s]+")


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words and runs of punctuation of a whole text."""
    return set(_PARTS.findall((text or "").lower()))


def _hashed(features: set[str]) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in features]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature hash and one threshold between each two neighbouring grades."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def tails(self, text: str | None) -> list[float]:
        """P(grade > k) for each threshold, falling with k."""
        total = sum(map(self.weights.get, self.weights.keys() & _hashed(text_features(text))))
        return _sigmoid(total - np.asarray(self.thresholds)).tolist()


def fit_grades(features: list[np.ndarray], grades: np.ndarray, least_documents: int = 8, steps: int = 150,
               rate: float = 0.1, decay: float = 1e-3, evenness: float = 0.5) -> GradeModel:
    """Fit by full-batch Adam steps; features of fewer than ``least_documents`` texts get no weight.

    ``evenness`` 1 gives rare grades as much say as common ones, 0 gives every text the same.
    """
    ids, counts = np.unique(np.concatenate(features) if features else np.zeros(0, np.uint32), return_counts=True)
    ids = ids[counts >= least_documents]
    if not len(ids) or grades.max(initial=0) == 0:
        return GradeModel({}, (0.0,))
    flat = np.concatenate(features)
    at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    known = ids[at] == flat
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])[known]
    column = at[known]
    top = int(grades.max())
    importance = (1.0 / np.maximum(np.bincount(grades, minlength=top + 1), 1) ** evenness)[grades]
    importance /= importance.sum()
    weights = np.zeros(len(ids))
    gaps = np.concatenate([[-1.0], np.zeros(top - 1)])  # first threshold, then logs of the distances
    parameters = np.concatenate([weights, gaps])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:len(ids)], parameters[len(ids):]
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        total = np.bincount(row, weights[column], minlength=len(features))
        above = np.concatenate([np.ones((len(total), 1)), _sigmoid(total[:, None] - thresholds), np.zeros((len(total), 1))], 1)
        here = np.arange(len(total))
        upper, lower = above[here, grades], above[here, grades + 1]  # P(grade) = upper - lower
        slope_up, slope_low = upper * (1 - upper), lower * (1 - lower)
        inverse = importance / np.maximum(upper - lower, 1e-12)
        d_total = -(slope_up - slope_low) * inverse
        d_thresholds = (np.bincount(grades, slope_up * inverse, minlength=top + 1)[1:]
                        - np.bincount(grades, slope_low * inverse, minlength=top + 1)[:-1])
        d_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.concatenate([[1.0], np.exp(gaps[1:])])
        gradient = np.concatenate([np.bincount(column, d_total[row], minlength=len(ids)) + decay * weights, d_gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        parameters = parameters - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights, gaps = parameters[:len(ids)], parameters[len(ids):]
    thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
    return GradeModel(dict(zip(ids.tolist(), weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def learn_grades(docs: DataFrame, ratings: DataFrame, sample: int = 12_000, doc_id: str = "doc_id",
                 text: str = "text", grade: str = "grade") -> GradeModel:
    """Fit on at most ``sample`` rated documents, chosen by the hash of their id.

    The bound makes the fit fit the driver and the rated ids small enough to broadcast. Ratings
    are whole numbers from 0; rows without id, grade or document teach nothing.
    """
    rated = (ratings.where(F.col(doc_id).isNotNull() & F.col(grade).isNotNull())
             .select(F.col(doc_id).alias("__id"), F.col(grade).cast("int").alias("__grade"))
             .orderBy(F.xxhash64("__id"), "__grade").limit(sample))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.array(sorted(_hashed(text_features(t.as_py()))), "<u4").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], names=["grade", "features"])

    rows = (docs.join(F.broadcast(rated), F.col(doc_id) == F.col("__id")).select("__grade", F.col(text))
            .mapInArrow(hashed, "grade int, features binary").toPandas())
    return fit_grades([np.frombuffer(f, "<u4") for f in rows["features"]], rows["grade"].to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, least_grade: int | None = None, least_probability: float = 0.5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` (of reaching ``least_grade``) and ``kept``.

    ``least_grade`` is the highest one by default. A null text is graded like an empty one.
    """
    wanted = (least_grade or len(model.thresholds)) - 1

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(t.as_py()) for t in batch.column(1)]
            reached = [t[wanted] for t in tails]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(sum(t)) for t in tails], pa.float64()), pa.array(reached, pa.float64()),
                 pa.array([r >= least_probability for r in reached], pa.bool_())],
                names=["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text)).mapInArrow(
        grade, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, expected_grade double, tail_probability double, kept boolean")
