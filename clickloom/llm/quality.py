"""A document quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the model linear. Each
partition sums its own normal equations, so the fit uses every labelled document but collects only a fixed-size matrix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.ragged import Ragged
from clickloom.llm.supervision import (
    IsotonicCalibrator,
    bin_counts,
    labelled_features,
    score_bin,
    clean_labels,
)
from clickloom.llm.text_statistics import STATISTICS, text_statistics
from clickloom.llm.workers import map_texts

_CHUNK_BYTES = 4 << 20
_MIN_STDDEV = 0.02
# Each task emits a full matrix, so limit the number of tasks.
_EXAMPLES_PER_TASK = 20_000
_MAX_TASKS = 4096
# Ridge predictions can fall slightly outside the label range. Raw scores rescale this interval to [0, 1].
_LOWEST, _HIGHEST = -0.5, 1.5


def _arrow_to_matrix(rows: pa.Array) -> np.ndarray:
    return (
        rows.flatten()
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else len(STATISTICS))
    )


def _matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    return Ragged.of_matrix(matrix).to_list()


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus an intercept term.

    The kernel does not extrapolate, so each statistic is first clipped to its range in the training data.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(angles), 1))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: IsotonicCalibrator

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, (_LOWEST, _HIGHEST), (0, 1)
        )

    def score_texts(self, texts: Ragged) -> pa.Array:
        statistics = text_statistics(texts)
        return pa.array(
            self.calibration(self.raw_scores(statistics)) * statistics.any(axis=1)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null texts and texts without words score 0."""
        return map_texts(self.score_texts, text, "double", _CHUNK_BYTES)


def _sample_fourier_features(
    train_df: DataFrame, frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    """Sample a random feature map, with the kernel bandwidth scaled by each statistic's standard deviation."""
    columns = [F.col("features")[i] for i in range(len(STATISTICS))]
    agg_exprs = [
        [F.coalesce(agg(column), F.lit(0.0)) for column in columns]
        for agg in (F.min, F.max, F.stddev_pop)
    ]
    mins, maxs, stddevs = map(np.array, train_df.agg(*map(F.array, agg_exprs)).first())
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), frequencies)
    )
    return FourierFeatures(
        mins, maxs, directions / (bandwidth * np.maximum(stddevs, _MIN_STDDEV)[:, None])
    )


def _partial_normal_equations(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    equations = np.zeros((features.width, features.width + 1))
    for batch in batches:
        design_matrix = features(_arrow_to_matrix(batch["features"]))
        equations += design_matrix.T @ np.column_stack(
            [design_matrix, batch["label"].to_numpy()]
        )
    yield pa.record_batch(
        {"row": np.arange(features.width), "terms": _matrix_to_arrow(equations)}
    )


def _sum_normal_equations(parts: pa.Table) -> pa.Table:
    total = _arrow_to_matrix(parts["terms"].combine_chunks()).sum(axis=0, keepdims=True)
    return pa.table({"row": parts["row"][:1], "terms": _matrix_to_arrow(total)})


def _fit_ridge(
    train_df: DataFrame, features: FourierFeatures, ridge: float
) -> np.ndarray:
    num_tasks = min(-(-train_df.count() // _EXAMPLES_PER_TASK), _MAX_TASKS)
    if not num_tasks:
        return np.append(np.zeros(features.width - 1), 0.5)
    schema = "row long, terms array<double>"
    partial_df = train_df.coalesce(num_tasks).mapInArrow(
        partial(_partial_normal_equations, features=features), schema
    )
    totals = (
        partial_df.groupBy("row")
        .applyInArrow(_sum_normal_equations, schema)
        .toArrow()
        .sort_by("row")
    )
    equations = _arrow_to_matrix(totals["terms"].combine_chunks())
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    return eigenvectors @ (
        eigenvectors.T @ equations[:, -1] / (np.maximum(eigenvalues, 0) + ridge)
    )


def _calibrate(
    calibration_df: DataFrame, model: QualityModel
) -> IsotonicCalibrator | None:
    @F.arrow_udf("double")
    def raw_score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw_scores(_arrow_to_matrix(statistics)))

    bins_df = calibration_df.groupBy(score_bin(raw_score("features"))).agg(
        *bin_counts()
    )
    return IsotonicCalibrator.fit([tuple(row) for row in bins_df.collect()])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    frequencies: int = 192,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all ``docs`` (``doc_id``, ``text``) that have a row in ``labels`` (``doc_id``, ``label``; 1 is good).

    The rows are split 75/25 into training and calibration sets. Invalid labels are dropped (``clean_labels``),
    duplicate documents count once per occurrence, and other columns are ignored. If the calibration set is missing
    a class, ridge scores are left uncalibrated. With no training data, every text with words scores 0.5.
    """
    stats_col = map_texts(
        lambda texts: _matrix_to_arrow(text_statistics(texts)),
        "text",
        "array<double>",
        _CHUNK_BYTES,
    )
    examples_df = labelled_features(docs, clean_labels(labels), stats_col)
    train_df = examples_df.filter(~F.col("calibrates")).select("features", "label")
    features = _sample_fourier_features(train_df, frequencies, bandwidth, seed)
    uncalibrated = IsotonicCalibrator.ramp(
        *np.interp((0, 1), (_LOWEST, _HIGHEST), (0, 1))
    )
    model = QualityModel(features, _fit_ridge(train_df, features, ridge), uncalibrated)
    return replace(
        model,
        calibration=_calibrate(examples_df.filter("calibrates"), model) or uncalibrated,
    )
