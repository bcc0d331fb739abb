"""A calibrated quality classifier based on text statistics.

Random Fourier features (Rahimi and Recht, 2007) turn ridge regression with a Gaussian kernel into
a fixed-size linear problem, whose normal equations are accumulated per partition. Isotonic
regression then maps the scores to probabilities. Both steps use every labelled row.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.model_files import load_arrays, save_arrays
from cupel.llm.tasks import (
    Batches,
    make_batch_udf,
    map_batches,
    sum_vectors_by_key,
    make_vector_row,
)
from cupel.llm.text_statistics import STATISTICS
from cupel.scratch import materialize, scratch_folder

_FOLDS = 5
# Bin width and clipping range of the ridge scores used for calibration.
_SCORE_STEP, _SCORE_ENDS = 0.001, (-1.0, 2.0)
# Minimum standard deviation and maximum absolute z-score when standardizing a statistic.
_LEAST_SPREAD, _FARTHEST = 0.02, 4.0


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Hyperparameters for kernel ridge regression.

    Attributes:
        features: the number of random features used to approximate the kernel.
        bandwidth: the kernel bandwidth, in standard deviations of the statistics.
        ridge: the L2 regularization strength.
        seed: the seed for sampling the random features.
    """

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map from statistics to vectors whose dot products approximate a Gaussian kernel."""

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, means: np.ndarray, stddevs: np.ndarray, config: KernelRidgeConfig
    ) -> FourierFeatures:
        """Sample random features for statistics with the given means and standard deviations."""
        rng = np.random.default_rng(config.seed)
        frequencies = rng.normal(size=(len(means), config.features)) / config.bandwidth
        phases = rng.uniform(0, 2 * np.pi, config.features)
        return cls(means, np.maximum(stddevs, _LEAST_SPREAD), frequencies, phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        z_scores = np.clip(
            (statistics - self.means) / self.spreads, -_FARTHEST, _FARTHEST
        )
        return np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model. Its calibration curve maps ``knots`` to the probabilities in ``chances``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels_df: DataFrame,
        config: KernelRidgeConfig = KernelRidgeConfig(),
    ) -> QualityClassifier:
        """Fit on the output of ``compute_text_statistics`` and binary (0/1) ``quality`` labels.

        Null labels and ids are ignored, and labels are averaged per id. The calibration curve is
        fitted on out-of-fold scores, so it does not reward overfitting. There is no intercept:
        a text unlike all labelled examples gets a low score.
        """
        mean_labels_df = (
            labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
        )
        fold = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)).alias("fold")
        with scratch_folder(statistics_df.sparkSession) as scratch_dir:
            joined_df = statistics_df.select("doc_id", *STATISTICS).join(
                mean_labels_df, "doc_id"
            )
            train_df = materialize(
                joined_df.select(fold, "label", *STATISTICS), scratch_dir
            )
            moments = train_df.agg(
                *map(F.avg, STATISTICS), *map(F.stddev_pop, STATISTICS)
            ).first()
            means, stddevs = np.reshape([value or 0.0 for value in moments], (2, -1))
            features = FourierFeatures.drawn(means, stddevs, config)
            weights, *fold_weights = _fit_ridge_weights(train_df, features, config)
            curve = fit_isotonic_curve(
                _bin_out_of_fold_scores(train_df, features, np.array(fold_weights))
            )
        return cls(features, weights, *curve)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityClassifier:
        """Load a saved classifier from ``model_dir``."""
        arrays = load_arrays(spark, model_dir, "quality")
        model_params = [arrays.pop(name) for name in ("weights", "knots", "chances")]
        return cls(FourierFeatures(**arrays), *model_params)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier and its random features to a directory with no saved classifier."""
        model_params = {
            "weights": self.weights,
            "knots": self.knots,
            "chances": self.chances,
        }
        save_arrays(spark, model_dir, "quality", **model_params, **vars(self.features))

    def score(self, statistics_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for each ``compute_text_statistics`` row.

        The score is the probability of label 1. Null texts and texts without words score 0. If the
        model was fitted without labels, all other texts score 0.5. Ids pass through unchanged.
        """
        probability = make_batch_udf(
            statistics_df.sparkSession, self._chances, "double"
        )(*STATISTICS)
        scored_df = statistics_df.select("doc_id", probability.alias("score"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _chances(self, *columns: pa.Array) -> pa.Array:
        statistics = np.column_stack(columns)
        probabilities = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.chances
        )
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return pa.array(np.clip(probabilities, 0, 1) * has_words)


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each block's mean score and mean label.

    Each bin is a (row count, score sum, label sum) tuple, and bins must be sorted by score. With
    no bins, the curve is constant at 0.5.
    """
    blocks: list[np.ndarray] = []
    for block in np.array(bins or [(1, 0, 0.5)], np.float64):
        while blocks and blocks[-1][2] * block[0] > block[2] * blocks[-1][0]:
            block = block + blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.transpose(blocks)
    return score_sums / counts, label_sums / counts


def _fit_ridge_weights(
    train_df: DataFrame, features: FourierFeatures, config: KernelRidgeConfig
) -> list[np.ndarray]:
    """Return the weights fitted on all examples, followed by those with each fold held out."""
    n_features = config.features
    partial_sums_df = map_batches(
        train_df,
        partial(_accumulate_normal_equations, features),
        "key long, vector array<double>",
    )
    fold_systems = np.zeros((_FOLDS, n_features, n_features + 1))
    for fold, total in sum_vectors_by_key(
        partial_sums_df, n_features * (n_features + 1)
    ).items():
        fold_systems[fold] = total.reshape(n_features, n_features + 1)
    full_system = fold_systems.sum(axis=0) + config.ridge * np.eye(
        n_features, n_features + 1
    )
    return [
        np.linalg.solve(system[:, :-1], system[:, -1])
        for system in (full_system, *(full_system - fold_systems))
    ]


def _accumulate_normal_equations(
    features: FourierFeatures, batches: Batches
) -> Batches:
    """Yield a partition's normal equations per fold, with the right-hand side as last column."""
    sums = defaultdict(float)
    for batch in batches:
        design_matrix = features(
            np.column_stack(batch.select(list(STATISTICS)).columns)
        )
        augmented = np.column_stack([design_matrix, batch["label"]])
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            fold_rows = augmented[folds == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    for fold, total in sums.items():
        yield make_vector_row(fold, total)


def _bin_out_of_fold_scores(
    train_df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> list[tuple]:
    """Aggregate out-of-fold scores and labels into a bounded number of bins."""

    def score_out_of_fold(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        scores = np.vecdot(
            features(np.column_stack(columns)), fold_weights[folds.to_numpy()]
        )
        return pa.array(np.clip(scores, *_SCORE_ENDS))

    score = make_batch_udf(train_df.sparkSession, score_out_of_fold, "double")(
        "fold", *STATISTICS
    )
    grouped = train_df.select(score.alias("score"), "label").groupBy(
        F.floor(F.col("score") / _SCORE_STEP)
    )
    bins = grouped.agg(F.count("*"), F.sum("score"), F.sum("label")).collect()
    return [row[1:] for row in sorted(bins)]
