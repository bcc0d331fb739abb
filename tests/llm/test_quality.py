"""Tests for the quality classifier, using synthetic spam."""

import math

import numpy as np
import pytest

from cupel.llm.quality import (
    FourierFeatures,
    KernelRidgeConfig,
    QualityClassifier,
    fit_isotonic_curve,
)
from cupel.llm.text_statistics import compute_text_statistics
from cupel.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import frame, collect_sorted_rows


def make_labels_df(spark, *rows):
    return frame(spark, "doc_id bigint, quality int", *rows)


def test_random_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(6, 4))
    config = KernelRidgeConfig(20_000, bandwidth=2)
    features = FourierFeatures.drawn(np.zeros(4), np.ones(4), config)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(1, 0.1, 0), (1, 0.2, 1), (3, 0.9, 1), (2, 1.6, 2)]
    )
    assert knots == pytest.approx([0.1, 0.275, 0.8]) and probabilities == pytest.approx(
        [0, 0.5, 1]
    )


def test_text_statistics_match_hand_computed_values(spark):
    (row,) = compute_text_statistics(
        make_documents_df(spark, (1, "Go on.\n\nGo on.\n#1234"))
    ).collect()
    char_ratios = [2 / 20, 4 / 20, 5 / 20, 2 / 20, 1 / 20]
    word_stats = [math.log(6), math.log(4), 4 / 5, 3 / 5, 1 / 5]
    assert row[1:] == pytest.approx(
        [*char_ratios, *word_stats, math.log(8 / 3), 1 / 3, 2 / 3]
    )


def test_distributed_fit_matches_direct_ridge_solution_and_detects_spam(spark):
    texts = {n: generate_text(n, 20 + n) + "." for n in range(100, 220)}
    rows = [
        (n, text if n % 3 else text.upper().replace(" ", "!!! "))
        for n, text in texts.items()
    ]
    docs = make_documents_df(spark, *rows, *EDGE_CASE_DOCUMENTS).repartition(4)
    statistics = materialize(compute_text_statistics(docs))
    labels = [(n, int(n % 3 > 0)) for n in range(100, 200)]
    model = QualityClassifier.fit(
        statistics, make_labels_df(spark, *labels, *labels, (None, 1), (4, None))
    )

    train_rows = np.array(
        collect_sorted_rows(statistics.filter("doc_id BETWEEN 100 AND 199"))
    )
    features = model.features(train_rows[:, 1:])
    targets = train_rows[:, 0] % 3 > 0
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256), features.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)

    scores = model.score(statistics)
    held_out_predictions = collect_sorted_rows(
        scores.filter("doc_id >= 200"), "doc_id", "predicted"
    )
    assert held_out_predictions == [(n, int(n % 3 > 0)) for n in range(200, 220)]
    assert (
        collect_sorted_rows(scores.filter("doc_id <= 3"), "score", "predicted")
        == [(0, 0)] * 3
    )
    assert scores.filter("score BETWEEN 0 AND 1").count() == len(rows) + len(
        EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_input(spark):
    statistics = compute_text_statistics(make_documents_df(spark, (1, "Some words.")))
    model = QualityClassifier.fit(statistics, make_labels_df(spark))
    assert collect_sorted_rows(model.score(statistics)) == [(1, 0.5, 0)]
    assert model.score(compute_text_statistics(make_documents_df(spark))).isEmpty()
