"""Tests for the quality and toxicity classifiers. The insults and low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.quality import FourierFeatures, fit_quality
from clickloom.llm.supervision import (
    SHUFFLE_LABELS_ABOVE,
    IsotonicCalibrator,
    clean_labels,
    add_predictions,
)
from clickloom.llm.tables import read_table, training_labels
from clickloom.llm.toxicity import fit_toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

INSULTS = ["grok", "blurfwit", "snarp", "quibblenob"]


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def make_labelled_data(spark, examples):
    texts, labels = zip(*examples)
    return with_conflicting_columns(
        documents(spark, enumerate(texts)), "label", "features"
    ), make_labels(spark, enumerate(labels))


def scores(spark, model, texts) -> list[float]:
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "predicted"
    ).coalesce(2)
    return [row.score for row in add_predictions(docs, model.score(), 0.5).collect()]


def insulting(rng, words):
    tokens = prose(rng, words).split(" ")
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def junk(rng, words):
    tokens = prose(rng, words).split()
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "\n".join([" ".join(tokens[:6])] * 20),
        ]
    )


def test_isotonic_calibrator_pools_adjacent_violators():
    calibrator = IsotonicCalibrator.fit(
        [(900, 4, 4), (100, 10, 1), (300, 2, 2), (500, 6, 2)]
    )
    assert calibrator(np.array([0, 0.2, 0.3, 0.5, 1])) == pytest.approx(
        [0.1, 0.3, 0.5, 0.5, 1], abs=0.001
    )
    assert (
        IsotonicCalibrator.fit([]) is None
        and IsotonicCalibrator.fit([(1, 5, 0), (2, 5, 0)]) is None
    )


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
    ]
    assert_rows_equal(
        clean_labels(make_labels(spark, rows)).drop("calibrates"), [(1, 1), (2, 0)]
    )


def test_fourier_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3)) / 2
    features = FourierFeatures(
        points.min(axis=0), points.max(axis=0), rng.standard_normal((3, 20_000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_quality_model_separates_prose_from_junk_with_either_join_strategy(spark):
    rng = random.Random(0)
    examples = [
        ((prose if is_good else junk)(rng, rng.randint(30, 900)), is_good)
        for is_good in [1, 1, 0] * 100
    ]
    texts = [prose(rng, 200), junk(rng, 200), LONG_TEXT, *EDGE_CASE_TEXTS]
    shuffle_spark = spark.newSession()
    shuffle_spark.conf.set(SHUFFLE_LABELS_ABOVE.key, "1")
    actual, shuffle_scores = (
        scores(session, fit_quality(*make_labelled_data(session, examples)), texts)
        for session in (spark, shuffle_spark)
    )
    assert actual == pytest.approx(shuffle_scores, abs=1e-6) and all(
        0 <= score <= 1 for score in actual
    )
    assert (
        actual[0] > 0.9 > 0.1 > actual[1] and actual[2] > 0.7 and actual[3:7] == [0] * 4
    )


def test_toxicity_model_detects_passages_at_any_position_and_is_robust_to_near_duplicates(
    spark,
):
    rng = random.Random(0)
    examples = [
        ((insulting if is_toxic else prose)(rng, rng.randint(30, 400)), is_toxic)
        for is_toxic in [0, 0, 0, 1] * 150
    ]
    duplicated_text = "Harmless xylophones quietly juggle. " + insulting(rng, 600)
    examples += [(f"{duplicated_text} {i}", 1) for i in range(60)] + [
        (None, 1),
        ("", 0),
    ]
    model = fit_toxicity(*make_labelled_data(spark, examples), max_examples=300)

    toxic = [
        insulting(rng, 100),
        "GROK! Snarp, you blurfwits.",
        f"{prose(rng, 5000)} {insulting(rng, 300)}",
    ]
    toxic.append(
        f"{prose(rng, 5000)} Grok snarp, blurfwit quibblenob! {prose(rng, 100)}"
    )
    clean = [
        prose(rng, 100),
        "Harmless xylophones quietly juggle.",
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(spark, model, toxic + clean)
    assert [score >= 0.3 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (4, 1), (5, 1)]])
@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_returns_valid_scores_with_insufficient_labels(spark, fit, labels):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS) if labels else [])
    model = fit(docs, make_labels(spark, labels))
    assert (
        all(0 <= score <= 1 for score in scores(spark, model, EDGE_CASE_TEXTS))
        and scores(spark, model, []) == []
    )


@pytest.mark.parametrize(
    ("query", "column", "rare", "threshold"),
    [
        (queries.quality_scores, "quality", 0, 0.7),
        (queries.toxicity_scores, "toxic", 1, 0.3),
    ],
)
def test_held_out_accuracy(spark, large_sample_dir, query, column, rare, threshold):
    scored = query(spark, large_sample_dir).cache()
    assert scored.count() == read_table(spark, large_sample_dir, "documents").count()
    assert scored.where(
        (F.col("score") >= threshold) != (F.col("predicted") == 1)
    ).isEmpty()
    held_out = scored.where("held_out")
    assert held_out.join(
        training_labels(spark, large_sample_dir, column), "doc_id"
    ).isEmpty()
    rows = held_out.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (rows[rows[column] == rare].predicted == rare).mean() > 0.9
    assert (rows[rows[column] != rare].predicted == rare).mean() < 0.01
