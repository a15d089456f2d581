"""Tests comparing jointly fitted Gaussian mixtures with individual Spark ML fits."""

import numpy as np
import pytest

from casework.incidents import mixtures, regions
from casework.incidents.locations import (
    POINT_COUNT,
    WeightedLocations,
    CoordinateScaler,
)
from casework.sources.storage import checkpoint
from casework.sources.tables import create_small_df


@pytest.fixture(scope="module")
def locations(spark):
    """Build synthetic overlapping clusters with over one block of weighted points per partition."""
    rng = np.random.default_rng(7)
    size = 2 * mixtures.BLOCK_POINTS + 300
    coordinates = rng.normal(size=(size, 2)) @ [[1, 0.6], [0, 1]] + rng.choice(
        [48, 51], (size, 2)
    )
    rows = [(*point, 1 + i % 4) for i, point in enumerate(coordinates.tolist())]
    schema = f"latitude double, longitude double, {POINT_COUNT} long"
    locations_df = checkpoint(create_small_df(spark, rows, schema).repartition(2))
    return WeightedLocations(locations_df, CoordinateScaler.fit(locations_df))


def test_all_candidates_share_one_job_per_iteration(spark, locations, monkeypatch):
    sc = spark.sparkContext

    def count_jobs(iterations):
        monkeypatch.setattr(regions, "MIXTURE_ITERATIONS", iterations)
        job_group = f"mixtures of {iterations} iterations"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            regions.fit_candidates(locations, regions.GAUSSIAN_MIXTURE, k=4)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(7) - count_jobs(2) == 5


@pytest.mark.parametrize(
    "tolerance", [1e-4, 20.0], ids=["all iterations", "settling early"]
)
def test_each_candidate_matches_spark_gaussian_mixture(
    locations, monkeypatch, tolerance
):
    monkeypatch.setattr(regions, "MIXTURE_ITERATIONS", 12)
    monkeypatch.setattr(regions, "MIXTURE_TOLERANCE", tolerance)
    features_df = locations.spots.withColumn("features", locations.scale.vector())
    candidates = regions.fit_candidates(locations, regions.GAUSSIAN_MIXTURE, k=4)
    iteration_counts = []
    for candidate, estimator in zip(
        candidates, regions.GAUSSIAN_MIXTURE.estimators(4), strict=True
    ):
        actual = candidate.model
        expected = estimator.setWeightCol(POINT_COUNT).fit(features_df)
        iteration_counts.append(expected.summary.numIter)
        assert actual.getSeed() == expected.getSeed()
        assert actual.weights == pytest.approx(expected.weights, rel=1e-8)
        for component, expected_component in zip(
            actual.gaussiansDF.collect(), expected.gaussiansDF.collect()
        ):
            assert component.mean.toArray() == pytest.approx(
                expected_component.mean.toArray(), rel=1e-8
            )
            assert component.cov.toArray() == pytest.approx(
                expected_component.cov.toArray(), abs=1e-8
            )
    assert (min(iteration_counts) < 12) == (tolerance > 1)
