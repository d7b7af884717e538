"""Shared utilities for the document classifiers: joining documents to labels and calibrating raw scores."""

from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.scratch import materialize
from clickloom.settings import ThresholdSetting

# Maximum number of labels (about 16 bytes each) to broadcast before falling back to a shuffle join.
SHUFFLE_LABELS_ABOVE = ThresholdSetting("spark.clickloom.shuffleLabelsAbove", 1_000_000)

_CALIBRATION_FOLDS = 4
_SCORE_BINS = 1000
_TIE_BREAK = 0.001


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, with a ``calibrates`` flag marking the calibration split.

    Null ids, non-binary labels and ids with conflicting labels are dropped. A deterministic 25% of the remaining
    rows is reserved for calibration instead of training.
    """
    non_null_df = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("doc_id").isNotNull()
    )
    consistent_df = (
        non_null_df.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    return materialize(
        consistent_df.select("doc_id", "label", is_calibration.alias("calibrates")),
        "labels",
    )


def labelled_features(
    docs: DataFrame, labels: DataFrame, features: Column
) -> DataFrame:
    """Return the label columns and ``features`` of each labelled document, without shuffling the text.

    Small label tables are broadcast, so features are computed only for labelled documents. Otherwise, features are
    computed for all documents before the join. Both strategies return the same rows.
    """
    if labels.count() > SHUFFLE_LABELS_ABOVE.of(docs.sparkSession):
        joined_df = docs.select("doc_id", features.alias("features")).join(
            labels, "doc_id"
        )
    else:
        joined_df = (
            docs.select("doc_id", "text")
            .join(F.broadcast(labels), "doc_id")
            .withColumn("features", features)
        )
    return materialize(joined_df.select(*labels.columns, "features"), "examples")


def score_bin(raw_score: Column) -> Column:
    """Return the fixed-width bin index for a raw score in [0, 1]."""
    return F.round(raw_score * _SCORE_BINS).cast("int")


def bin_counts() -> list[Column]:
    """Return the per-bin aggregates over labelled rows required by ``IsotonicCalibrator.fit``."""
    return [F.count("*").alias("rows"), F.sum("label").alias("positives")]


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear map from raw scores to probabilities, with the squared error of its fit."""

    raw: np.ndarray
    probability: np.ndarray
    error: float

    @classmethod
    def fit(cls, bins: list[tuple[int, int, int]]) -> Self | None:
        """Fit (bin, rows, positives) tuples by pool adjacent violators. Return None unless both classes occur."""
        pools: list[tuple[int, int, int, int]] = []
        for last_bin, n_rows, n_positives in sorted(bins):
            first_bin = last_bin
            while pools and pools[-1][3] * n_rows >= n_positives * pools[-1][2]:
                first_bin, _, prev_rows, prev_positives = pools.pop()
                n_rows = n_rows + prev_rows
                n_positives = n_positives + prev_positives
            pools.append((first_bin, last_bin, n_rows, n_positives))
        pool_stats = np.array(pools, np.float64).reshape(-1, 4)
        n_rows = pool_stats[:, 2]
        n_positives = pool_stats[:, 3]
        if not 0 < n_positives.sum() < n_rows.sum():
            return None
        probs = n_positives / n_rows
        return cls(
            pool_stats[:, :2].ravel() / _SCORE_BINS,
            np.repeat(probs, 2),
            float(n_positives @ (1 - probs)),
        )

    @classmethod
    def ramp(cls, low: float, high: float) -> Self:
        """Return a linear ramp from 0 at ``low`` to 1 at ``high``, for use when there is no calibration data."""
        return cls(np.array([low, high]), np.array([0.0, 1.0]), float("inf"))

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        """Calibrate scores, blending in a small fraction of the raw score to preserve ranking within a pool."""
        return (1 - _TIE_BREAK) * np.interp(
            raw_scores, self.raw, self.probability
        ) + _TIE_BREAK * raw_scores


def add_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 when ``score >= threshold``."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
