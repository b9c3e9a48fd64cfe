"""A quality classifier over text statistics: kernel ridge regression with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to normal
equations whose size does not depend on the number of labels. Every labelled row is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, stddev_pop, xxhash64

from claimloom.functions.columns import alias_columns
from claimloom.llm.tasks import sum_batches, text_udf, sanitize_text
from claimloom.llm.text_statistics import RATIO_FIELDS, compute_ratios, text_ratios
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import temporary_stage

_NUM_FOLDS = 4
_NUM_SCORE_BINS = 400
_MATMUL_BATCH_ROWS = 4096
_MIN_SCALE = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate `exp(-|x - y|^2 / (2 * bandwidth^2))`."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, feature_count: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample `feature_count` random features, normalizing each statistic by its entry in `scales`."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(scales), feature_count // 2)
        )
        return cls(normal_samples / (bandwidth * scales[:, None]))

    @property
    def count(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.count)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: ridge `weights` (intercept last) and an isotonic calibration from `scores` to `probabilities`."""

    examples: int
    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self) -> Column:
        """Return the probability that `text` has label 1. Null is treated as empty; equal texts get equal scores."""
        return text_udf(self._probabilities, "double")(sanitize_text())

    def classify(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add the columns `score` and `predicted`, which is 1 if the score is at least `threshold` and 0 otherwise.

        All rows are kept, no shuffle is needed, and existing columns with these names are replaced. Very long texts
        are processed in chunks, with the same result, and need about five times their size in memory.
        """
        scored = documents.withColumn("score", self.score())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        statistics = compute_ratios(texts)
        raw_scores = [
            _build_design_matrix(self.features, statistics[row_slice]) @ self.weights
            for row_slice in _batch_slices(len(statistics))
        ]
        return pa.array(
            np.interp(
                np.concatenate(raw_scores), self.scores, self.probabilities
            ).round(9)
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    feature_count: int = 384,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on `documents` (doc_id, text) and `labels` (doc_id and a 0 or 1 in `label_column`).

    Each partition accumulates the normal equations of four folds. The weights are solved from the sum over all folds.
    Holding out one fold at a time gives every labelled row an out-of-fold score, and the calibration is fitted to
    these scores.

    Rows with a null id and labels other than 0 and 1 are ignored. Multiple labels for one id are averaged, and each
    document row with that id is one training example. If there are no examples, every score is 0.5.
    """
    valid_labels = labels.filter(col(label_column).cast("double").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col(label_column).cast("double")).alias("target")
    )
    joined = join_dimension(
        documents.select("doc_id", text_ratios().alias("ratios")),
        targets,
        "doc_id",
        "inner",
    )
    # Duplicate texts have equal statistics, so they hash to the same fold.
    fold = pmod(xxhash64("ratios"), lit(_NUM_FOLDS))
    with temporary_stage(
        joined.select("ratios", "target", *alias_columns(fold=fold)).hint("rebalance")
    ) as examples:
        stddevs = examples.agg(
            *(stddev_pop(col("ratios")[i]) for i in range(len(RATIO_FIELDS)))
        ).first()
        scales = np.array(
            [max(round(stddev or 0, 6), _MIN_SCALE) for stddev in stddevs]
        )
        features = FourierFeatures.draw(scales, feature_count, bandwidth, seed)
        if stddevs[0] is None:
            return QualityClassifier(
                0, features, np.zeros(features.count + 1), np.zeros(1), np.full(1, 0.5)
            )
        equations = _compute_normal_equations(examples, features)
        total = equations.sum(axis=0)
        weights_by_fold = np.stack(
            [_solve_ridge(total - fold, ridge_penalty) for fold in equations]
        )
        scores, probabilities = fit_isotonic(
            *_compute_score_histogram(examples, features, weights_by_fold)
        )
    return QualityClassifier(
        round(total[-1, -2]),
        features,
        _solve_ridge(total, ridge_penalty),
        scores,
        probabilities,
    )


def fit_isotonic(
    counts: np.ndarray, score_sums: np.ndarray, target_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators over bins in ascending score order; return each pool's mean score and mean target."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, target_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.transpose(pools)
    return score_sums / counts, target_sums / counts


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z^T Z | Z^T y] of each fold."""
    shape = (_NUM_FOLDS, features.count + 1, features.count + 2)

    def compute_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for design, targets, folds in _iter_design_matrices(batch, features):
            for fold in range(_NUM_FOLDS):
                rows = design[folds == fold]
                sums[fold] += np.column_stack(
                    [rows.T @ rows, rows.T @ targets[folds == fold]]
                )
        return sums

    return sum_batches(examples, compute_batch_equations, shape)


def _solve_ridge(equations: np.ndarray, ridge_penalty: float) -> np.ndarray:
    # Penalize the intercept just enough to keep the system solvable when a fold has no training rows.
    penalties = np.append(np.full(len(equations) - 1, ridge_penalty), 1e-9)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _compute_score_histogram(
    examples: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> np.ndarray:
    """Return the row count, score sum and target sum per equal-width bin of the out-of-fold score.

    The first and last bins are unbounded.
    """
    bin_edges = np.linspace(-0.5, 1.5, _NUM_SCORE_BINS - 1)

    def compute_batch_histogram(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((3, _NUM_SCORE_BINS))
        for design, targets, folds in _iter_design_matrices(batch, features):
            scores = np.einsum("ij,ij->i", design, weights_by_fold[folds])
            sums += [
                np.bincount(np.digitize(scores, bin_edges), values, _NUM_SCORE_BINS)
                for values in (None, scores, targets)
            ]
        return sums

    return sum_batches(examples, compute_batch_histogram, (3, _NUM_SCORE_BINS))


def _iter_design_matrices(
    batch: pa.RecordBatch, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    statistics = batch["ratios"].flatten().to_numpy().reshape(-1, len(RATIO_FIELDS))
    for row_slice in _batch_slices(len(batch)):
        yield _build_design_matrix(features, statistics[row_slice]), batch[
            "target"
        ].to_numpy()[row_slice], batch["fold"].to_numpy()[row_slice]


def _build_design_matrix(
    features: FourierFeatures, statistics: np.ndarray
) -> np.ndarray:
    return np.column_stack([features(statistics), np.ones(len(statistics))])


def _batch_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _MATMUL_BATCH_ROWS)
        for start in range(0, n_rows, _MATMUL_BATCH_ROWS)
    ]
