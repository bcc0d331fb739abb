"""Tests for the log-bilinear model's gradient, normalisation and scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from cupel.llm.language_model import LanguageModel, ModelConfig
from cupel.llm.log_bilinear import LogBilinear, Predictor, build_contexts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    tokenize_text,
)
from tests.support import collect_sorted_rows

# Small enough that most words share a symbol and their counts are looked up with a join.
TINY_MODEL_SHAPE = ModelConfig(own_words=4, endings=8, common_words=6, passes=2)


def make_random_model(vocab_size=7, embedding_dim=3):
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.dirichlet(np.ones(vocab_size)), embedding_dim)
    model.vector[:] = rng.normal(0, 0.7, model.vector.size)
    return model


def test_contexts_do_not_cross_document_boundaries():
    prev1, prev2 = build_contexts(np.array([5, 6, 7, 0, 0, 8, 0]))
    assert prev1.tolist() == [0, 5, 6, 7, 0, 0, 8] and prev2.tolist() == [
        0,
        0,
        5,
        6,
        0,
        0,
        0,
    ]


def test_probabilities_sum_to_one_in_every_context():
    trigrams = np.indices((7, 7, 7)).reshape(3, -1)
    probabilities = np.exp(Predictor(make_random_model()).log_probabilities(*trigrams))
    assert probabilities.reshape(49, 7).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(1)
    (prev1, prev2, targets), noise = rng.integers(7, size=(3, 2, 4)), rng.integers(
        7, size=(2, 5)
    )

    def objective(params):
        perturbed = LogBilinear(model.prior, model.width, params)
        predicted = (
            perturbed.inputs[prev1] @ perturbed.near
            + perturbed.inputs[prev2] @ perturbed.far
        )
        logits = (
            predicted @ perturbed.outputs.T + perturbed.biases - math.log(5)
        ).astype(np.float64)
        target_logits = np.take_along_axis(logits, targets[..., None], axis=2)
        noise_logits = np.take_along_axis(logits, noise[:, None], axis=2)
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    steps = 0.01 * np.eye(model.vector.size)
    numerical_gradient = [
        (objective(model.vector + h) - objective(model.vector - h)) / 0.02
        for h in steps
    ]
    assert model.slope(prev1, prev2, targets, noise) == pytest.approx(
        numerical_gradient, abs=0.01
    )


def test_edge_case_counts_and_base_scores_match_brute_force(spark):
    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS for token in [*tokenize_text(text), ""]
    )
    rows = [*EDGE_CASE_DOCUMENTS, (8, "ONE unseen Row row")]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_text(text), ""]]
        base_score = math.fsum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                round(base_score, 5),
            )
        )

    model = LanguageModel.fit(
        make_documents_df(spark, *EDGE_CASE_DOCUMENTS), TINY_MODEL_SHAPE
    )
    result = model.score(make_documents_df(spark, *rows))
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "round(base_score, 5)"
    assert collect_sorted_rows(result, *columns) == sort_rows(expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(result, "score")
    )


def test_learns_word_order_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, *[(n, "the cat sat on a mat " * 30) for n in range(300)]
    )
    eval_df = make_documents_df(
        spark, (1, "the cat sat on a mat"), (2, "a sat the on cat mat")
    )
    config = ModelConfig(own_words=16, endings=4, passes=2, shard_tokens=20_000)
    scores, repartitioned_scores = (
        collect_sorted_rows(
            LanguageModel.fit(train_df, config).score(eval_df),
            "doc_id",
            "base_score",
            "score",
        )
        for train_df in (docs, docs.repartition(3))
    )
    (_, base_score, fluent_score), (_, shuffled_base_score, shuffled_score) = scores
    assert (
        base_score == pytest.approx(shuffled_base_score)
        and fluent_score > base_score + 2
        and shuffled_score < base_score
    )
    assert np.array(scores) == pytest.approx(np.array(repartitioned_scores), rel=1e-5)


def test_handles_empty_input(spark):
    model = LanguageModel.fit(make_documents_df(spark), TINY_MODEL_SHAPE)
    (row,) = model.score(make_documents_df(spark, (1, "two words"))).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(TINY_MODEL_SHAPE.endings + 1)
    assert model.score(make_documents_df(spark)).isEmpty()
