"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight vector serves all grades; ordered thresholds turn a text's score into the
probability of reaching each grade: ``P(grade >= k) = sigmoid(score - threshold_k)``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Features are hashed into this many weights.
WEIGHTS = 1 << 18
#: Lengths of the word beginnings that are features beside the word itself.
STARTS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """The weights that a word adds up: its own and those of its beginnings."""
    names = [f"{word}$", *(word[:n] for n in STARTS if len(word) >= n)]
    return [xxhash.xxh64_intdigest(n) % WEIGHTS for n in names]


def scale(words: int) -> float:
    """What a text of so many different words divides its sum by, so that long texts do not add up noise."""
    return max(words, 1) ** 0.5


def sparse_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, feature numbers and values of some texts."""
    rows, columns, values = [], [], []
    for i, text in enumerate(texts):
        words = set(WORD.findall((text or "").lower()))
        feature, count = np.unique([f for w in words for f in word_features(w)] or [0], return_counts=True)
        rows.append(np.full(len(feature), i))
        columns.append(feature)
        values.append(count / scale(len(words)) if words else np.zeros(1))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Weights of the features, and the thresholds of the grades above the lowest, in order."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def reach(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of reaching each grade above the lowest."""
        return sigmoid(np.asarray(score)[:, None] - self.thresholds)


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grade: np.ndarray, steps: int = 300, rate: float = 0.3,
        penalty: float = 1e-3) -> SeverityModel:
    """Maximise the likelihood of all thresholds together by Adagrad over the whole sample.

    Rarely reached grades weigh as much as common ones, so that they are not passed over.
    """
    grades = np.unique(grade)
    reached = (grade[:, None] >= grades[1:]).astype(float)
    share = np.clip(reached.mean(axis=0), 1e-6, 1 - 1e-6)
    balance = np.where(reached > 0, 0.5 / share, 0.5 / (1 - share)) / len(grade)
    weights, thresholds = np.zeros(WEIGHTS), np.arange(len(grades) - 1, dtype=float)
    past_w, past_t = np.full(WEIGHTS, 1e-8), np.full(len(thresholds), 1e-8)
    for _ in range(steps if len(thresholds) else 0):
        score = np.bincount(rows, values * weights[columns], len(grade))
        wrong = (sigmoid(score[:, None] - thresholds) - reached) * balance
        slope = np.bincount(columns, values * wrong.sum(axis=1)[rows], WEIGHTS) + penalty * weights / len(thresholds)
        past_w += slope ** 2
        weights -= rate * slope / np.sqrt(past_w)
        past_t += wrong.sum(axis=0) ** 2
        thresholds = np.maximum.accumulate(thresholds + rate * wrong.sum(axis=0) / np.sqrt(past_t))
    return SeverityModel(weights, thresholds, grades)


def severity_grades(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for clean texts, 1 for toxic ones, 2 for toxic ones of low quality.

    Labels without a toxicity are left out; a null quality counts as good.
    """
    return labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade")).distinct()


def learn_severity(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = 4000) -> SeverityModel:
    """Fit a model on about ``max_rows`` graded documents, chosen by a hash of their identifier.

    ``grades`` has ``doc_id`` and an integer ``grade``. Only this bounded sample reaches the driver.
    """
    total = max(grades.count(), 1)
    chosen = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.lit(total) < F.lit(1_000_000 * max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    sample = (texts.join(F.broadcast(chosen.limit(2 * max_rows)), F.col("id") == F.col("doc_id"))
              .select(F.col("grade").cast("int").alias("grade"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, columns, values = sparse_rows(part.column(1).to_pylist())
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(rows)) + 1, [len(rows)])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(cuts, pa.array(columns.astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(values.astype(np.float32)))], ["grade", "features", "counts"])

    table = sample.mapInArrow(run, "grade int, features array<int>, counts array<float>").toArrow().combine_chunks()
    if not table.num_rows:
        return SeverityModel(np.zeros(WEIGHTS), np.empty(0), np.zeros(1, int))
    lists = table["features"].combine_chunks()
    rows = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit(rows, lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(float),
               table["grade"].to_numpy())


def predict_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, toxic, severity, grade``.

    ``severity`` is the expected grade. ``grade`` is the highest that is more likely
    reached than not, and ``toxic`` tells whether it is above the lowest. Texts without
    words, null ones too, get the lowest grade and severity 0. Rows may repeat.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds, model.grades))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SeverityModel(*shared.value)

        class WordWeights(dict):
            def __missing__(self, word: str) -> float:
                self[word] = value = float(sum(known.weights[f] for f in word_features(word)))
                return value

        weight = WordWeights()
        steps = np.diff(known.grades)
        for part in slices(batches):
            if len(weight) > 1_000_000:
                weight.clear()
            words = [set(WORD.findall((t or "").lower())) for t in part.column(1).to_pylist()]
            reach = known.reach(np.array([sum(map(weight.__getitem__, w)) / scale(len(w)) for w in words]))
            reach[[not w for w in words]] = 0
            level = (reach >= 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(level > 0), pa.array(known.grades[0] + reach @ steps, pa.float64()),
                 pa.array(known.grades[level].astype(np.int32))], ["doc_id", "toxic", "severity", "grade"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, toxic boolean, severity double, grade int")
