"""Fit, save and apply three clustering models that group incident locations into regions."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    GaussianMixture,
    GaussianMixtureModel,
    KMeans,
    KMeansModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.incidents.locations import (
    POINT_COUNT,
    SCALED_COORDINATES,
    WeightedLocations,
    CoordinateScaler,
    has_valid_coordinates,
)
from casework.incidents.mixtures import fit_mixtures
from casework.operators.silhouette import best_position, silhouette_scores
from casework.session import concurrently
from casework.sources.storage import checkpoint, exists

log = logging.getLogger(__name__)

NUM_REGIONS = 16
SEED = 42
# Gaussian mixtures are sensitive to initialisation, so fit with several seeds.
MIXTURE_SEEDS = (0, 1, 42, 99)
MIXTURE_ITERATIONS = 100
MIXTURE_TOLERANCE = 1e-4

_LAPACK_LOCK = threading.Lock()


def _fit_estimators(
    points: DataFrame, estimators: Sequence[Estimator], weight: str
) -> list[Model]:
    spark = points.sparkSession
    return concurrently(
        spark, lambda est: est.setWeightCol(weight).fit(points), estimators
    )


@dataclass(frozen=True)
class ClusteringMethod:
    """A clustering algorithm's names, candidate estimator factory, model class and fit function."""

    title: str
    folder: str
    label: str
    estimators: Callable[[int], Sequence[Estimator]]
    model_class: type[Model]
    fit: Callable[[DataFrame, Sequence[Estimator], str], Sequence[Model]] = (
        _fit_estimators
    )


# The block solver has no benefit with two features, and fails on a single distinct location.
KMEANS = ClusteringMethod(
    "KMeans",
    "kmeans",
    "kmeans_cluster",
    lambda k: [KMeans(k=k, seed=SEED, solver="row")],
    KMeansModel,
)
BISECTING_KMEANS = ClusteringMethod(
    "BisectingKMeans",
    "bisecting_kmeans",
    "bkm_cluster",
    lambda k: [BisectingKMeans(k=k, seed=SEED)],
    BisectingKMeansModel,
)
GAUSSIAN_MIXTURE = ClusteringMethod(
    "GMM",
    "gmm",
    "gmm_cluster",
    lambda k: [
        GaussianMixture(
            k=k, seed=seed, maxIter=MIXTURE_ITERATIONS, tol=MIXTURE_TOLERANCE
        )
        for seed in MIXTURE_SEEDS
    ],
    GaussianMixtureModel,
    fit_mixtures,
)
CLUSTERING_METHODS = (KMEANS, BISECTING_KMEANS, GAUSSIAN_MIXTURE)


@dataclass(frozen=True)
class RegionModel:
    """A scaler and clustering model. With no training data, `model` is None and labels are null."""

    method: ClusteringMethod
    scale: CoordinateScaler
    model: Model | None

    @property
    def is_fitted(self) -> bool:
        return self.model is not None

    def label(self, rows: DataFrame, into: str = "cluster") -> DataFrame:
        """Add each row's region, null for invalid coordinates. Uses no join, so keeps every row."""
        return self._predict(rows, into).select(*rows.columns, into)

    def label_with_centres(self, rows: DataFrame) -> DataFrame:
        """Add the `cluster` and its centroid in degrees, for either k-means variant."""
        scaled_centres = self.model.clusterCenters() if self.model else []
        centres = F.lit([self.scale.in_degrees(centre) for centre in scaled_centres])
        centre = F.get(centres.cast("array<array<double>>"), "cluster")
        return self.label(rows).withColumns(
            {"centre_latitude": centre[0], "centre_longitude": centre[1]}
        )

    def label_with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the most probable Gaussian mixture `cluster` and its membership `probability`."""
        cluster_probs = (
            vector_to_array(F.col("probability")) if self.is_fitted else F.lit([0.0])
        )
        probability = F.when(F.isnotnull("cluster"), F.array_max(cluster_probs)).alias(
            "probability"
        )
        return self._predict(rows, "cluster").select(
            *rows.columns, "cluster", probability
        )

    def _predict(self, rows: DataFrame, into: str) -> DataFrame:
        if self.model is None:
            return rows.withColumn(into, F.lit(None).cast("int"))
        predictions = self.model.transform(
            rows.withColumn("features", self.scale.vector())
        )
        return predictions.withColumn(
            into, F.when(has_valid_coordinates(), F.col("prediction"))
        )

    def save(self, spark: SparkSession, models: str) -> None:
        """Save this method's scaler and model to the `models` folder, overwriting existing ones."""
        if self.model is None:
            log.warning(
                "no %s model to save: there were no located incidents",
                self.method.title,
            )
            return
        folder = f"{models}/{self.method.folder}"
        self.model.write().overwrite().save(f"{folder}/clusters")
        self.scale.save(spark, f"{folder}/scale.json")

    @classmethod
    def load(
        cls, spark: SparkSession, models: str, method: ClusteringMethod
    ) -> RegionModel:
        """Load a saved model and its scaler, so new rows are scaled like the training data."""
        folder = f"{models}/{method.folder}"
        if not exists(spark, folder):
            raise FileNotFoundError(f"no {method.title} model in {models}")
        scaler = CoordinateScaler.load(spark, f"{folder}/scale.json")
        return cls(method, scaler, method.model_class.load(f"{folder}/clusters"))


@dataclass(frozen=True)
class RegionFit:
    """The best model for a method, with its seed, silhouette score and point count per region."""

    regions: RegionModel
    seed: int | None
    silhouette: float | None
    sizes: dict[int, int]

    @property
    def point_count(self) -> int:
        return sum(self.sizes.values())


def fit_candidates(
    locations: WeightedLocations, method: ClusteringMethod, k: int = NUM_REGIONS
) -> list[RegionModel]:
    """Fit the method's candidate estimators concurrently on all points."""
    if locations.spots.isEmpty():
        return [RegionModel(method, locations.scale, None)]
    points = locations.spots.withColumn("features", locations.scale.vector())
    _initialise_lapack(points.sparkSession)
    models = method.fit(points, method.estimators(k), POINT_COUNT)
    return [RegionModel(method, locations.scale, model) for model in models]


def _initialise_lapack(spark: SparkSession) -> None:
    """Initialise this JVM's pure-Java LAPACK under a lock to avoid a race condition.

    The first call computes the machine constants and is not thread-safe. A Gaussian mixture fit
    on another thread that reads partially initialised values can hang in its eigendecomposition.
    """
    with _LAPACK_LOCK:
        spark._jvm.org.netlib.lapack.Dlamch.dlamch("E")


def fit_regions(
    locations: WeightedLocations, method: ClusteringMethod, k: int = NUM_REGIONS
) -> RegionFit:
    """Fit the candidates, select the best by silhouette, and log its score and cluster sizes."""
    candidates = fit_candidates(locations, method, k)
    if not candidates[0].is_fitted:
        return RegionFit(candidates[0], None, None, {})
    label_cols = [f"candidate_{index}" for index in range(len(candidates))]
    labelled = locations.spots.withColumns(locations.scale.columns())
    for candidate, label_col in zip(candidates, label_cols):
        labelled = candidate.label(labelled, label_col)
    labelled = checkpoint(labelled)

    scores = silhouette_scores(labelled, SCALED_COORDINATES, label_cols, POINT_COUNT)
    best_index = best_position(scores)
    sizes = dict(
        sorted(
            labelled.groupBy(label_cols[best_index]).agg(F.sum(POINT_COUNT)).collect()
        )
    )
    log.info("%s: silhouette=%s sizes=%s", method.title, scores[best_index], sizes)
    return RegionFit(
        candidates[best_index],
        candidates[best_index].model.getSeed(),
        scores[best_index],
        sizes,
    )
