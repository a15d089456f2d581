"""Fit Gaussian mixtures from multiple initialisations, with one data pass per EM iteration.

`GaussianMixture.fit` produces the same models, but scans the data separately for each
initialisation, one point at a time. Here tasks aggregate blocks of points into sufficient
statistics, and only those are sent to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.workers import ship_library
from casework.session import concurrently

# Points per block, small enough for the arrays to fit in the CPU cache.
BLOCK_POINTS = 2_000

# Added to every density, so that a point far from all components gets equal responsibilities.
_EPSILON = np.finfo(float).eps
# Log density floor: smaller densities are negligible relative to `_EPSILON` and slow to compute.
_MIN_LOG_PROB = -80.0


@dataclass(frozen=True)
class _MixtureState:
    """The current mixture parameters and the log likelihood history of the EM iterations."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    likelihoods: tuple[float, ...] = ()

    @classmethod
    def of(cls, model: GaussianMixtureModel) -> _MixtureState:
        gaussians = model.gaussiansDF.collect()
        means = np.array([row.mean.toArray() for row in gaussians])
        return cls(
            np.array(model.weights),
            means,
            np.array([row.cov.toArray() for row in gaussians]),
        )

    def is_finished(self, estimator: GaussianMixture) -> bool:
        history = self.likelihoods
        has_converged = (
            len(history) > 1 and abs(history[-1] - history[-2]) <= estimator.getTol()
        )
        return has_converged or len(history) >= estimator.getMaxIter()

    def densities(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the affine transform and log coefficient of each component.

        The weighted log density is `log_coeff - ||transform @ [*point, 1]||^2`. Axes along which
        a component has numerically zero variance are ignored.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariances)
        dim = eigenvalues.shape[1]
        has_variance = eigenvalues > _EPSILON * dim * eigenvalues.max(
            axis=1, keepdims=True
        )
        eigenvalues = np.where(has_variance, eigenvalues, 1.0)
        linear = (has_variance / np.sqrt(2 * eigenvalues))[
            :, :, None
        ] * eigenvectors.transpose(0, 2, 1)
        transforms = np.concatenate([linear, -linear @ self.means[:, :, None]], axis=2)
        log_coeffs = (
            np.log(self.weights)
            - (dim * math.log(math.tau) + np.log(eigenvalues).sum(axis=1)) / 2
        )
        return transforms, log_coeffs

    def improved(self, stats: np.ndarray) -> _MixtureState:
        """Run the M-step on this mixture's `_compute_sufficient_stats` row, summed over blocks."""
        k, dim = self.means.shape
        moments = stats[1:].reshape(k, dim + 1, dim + 1)
        soft_counts = moments[:, -1, -1]
        # Symmetrise, because Spark rejects a covariance matrix left asymmetric by rounding error.
        moments = (moments + moments.transpose(0, 2, 1)) / (
            2 * soft_counts[:, None, None]
        )
        means = moments[:, -1, :-1]
        covariances = moments[:, :-1, :-1] - means[:, :, None] * means[:, None, :]
        return _MixtureState(
            soft_counts / soft_counts.sum(),
            means,
            covariances,
            (*self.likelihoods, stats[0]),
        )

    def as_model(
        self, spark: SparkSession, estimator: GaussianMixture
    ) -> GaussianMixtureModel:
        """Build the Spark model through the JVM, as PySpark cannot construct it from parameters."""
        new_obj = estimator._new_java_obj
        new_array = estimator._new_java_array
        dim = self.means.shape[1]
        gaussian_class = "org.apache.spark.ml.stat.distribution.MultivariateGaussian"
        gaussians = [
            new_obj(
                gaussian_class,
                Vectors.dense(mean),
                Matrices.dense(dim, dim, covariance.ravel()),
            )
            for mean, covariance in zip(self.means, self.covariances)
        ]
        java_model = new_obj(
            "org.apache.spark.ml.clustering.GaussianMixtureModel",
            estimator.uid,
            new_array(self.weights.tolist(), spark._jvm.double),
            new_array(gaussians, getattr(spark._jvm, gaussian_class)),
        )
        return estimator._copyValues(GaussianMixtureModel(java_model))


def fit_mixtures(
    points: DataFrame, estimators: Sequence[GaussianMixture], weight: str
) -> list[GaussianMixtureModel]:
    """Fit each estimator on `features`, using the `weight` column as frequency weights."""
    spark = points.sparkSession

    def init_state(estimator: GaussianMixture) -> _MixtureState:
        return _MixtureState.of(
            estimator.setWeightCol(weight).fit(points, {estimator.maxIter: 0})
        )

    states = dict(zip(estimators, concurrently(spark, init_state, estimators)))
    blocks = _to_point_blocks(points, weight).cache()
    try:
        while active := [est for est in estimators if not states[est].is_finished(est)]:
            compute_stats = partial(
                _compute_sufficient_stats, [states[est].densities() for est in active]
            )
            for est, stats in zip(active, blocks.map(compute_stats).reduce(np.add)):
                states[est] = states[est].improved(stats)
    finally:
        blocks.unpersist()
    return [state.as_model(spark, estimator) for estimator, state in states.items()]


def _to_point_blocks(points: DataFrame, weight: str) -> RDD[np.ndarray]:
    """Pack points into NumPy blocks with one column per point: its features, then its weight."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_POINTS):
                rows = batch.column(0).slice(start, BLOCK_POINTS)
                values = rows.flatten().to_numpy().reshape(len(rows), -1).T
                yield pa.RecordBatch.from_pydict(
                    {"size": [len(rows)], "data": [values.tobytes()]}
                )

    ship_library(points.sparkSession)
    point_arrays = points.select(
        F.array_append(vector_to_array("features"), F.col(weight).cast("double"))
    )
    packed = point_arrays.mapInArrow(pack_blocks, "size long, data binary")
    return packed.rdd.map(
        lambda block: np.frombuffer(block.data).reshape(-1, block.size)
    )


def _compute_sufficient_stats(
    density_params: Sequence[tuple[np.ndarray, np.ndarray]], block: np.ndarray
) -> np.ndarray:
    """Run the E-step on a block of points.

    Returns one row per mixture: the log likelihood, then each component's weighted moment sums.
    """
    weights = block[-1]
    points = np.vstack([block[:-1], np.ones_like(weights)])
    outer_products = (points[:, None] * points).reshape(-1, len(weights))
    stats = []
    for transforms, log_coeffs in density_params:
        offsets = transforms @ points
        resp = np.einsum("cap,cap->cp", offsets, offsets)
        np.subtract(log_coeffs[:, None], resp, out=resp)
        np.exp(np.maximum(resp, _MIN_LOG_PROB, out=resp), out=resp)
        resp += _EPSILON
        likelihoods = resp.sum(axis=0)
        resp *= weights / likelihoods
        stats.append(np.append(np.log(likelihoods) @ weights, resp @ outer_products.T))
    return np.array(stats)
