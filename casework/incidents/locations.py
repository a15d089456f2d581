"""Deduplicate, weight and scale incident locations as input features for the region models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.numbers import is_finite
from casework.operators.resolve import deduplicate_and_select
from casework.operators.silhouette import silhouettes
from casework.sources.storage import checkpoint, write_text

COORDINATES = ("latitude", "longitude")
SCALED_COORDINATES = ("scaled_latitude", "scaled_longitude")
POINT_COUNT = "point_count"


def has_valid_coordinates() -> Column:
    """Return a predicate that is true when both coordinates are finite."""
    return is_finite("latitude") & is_finite("longitude")


def get_geolocated_incidents(extract: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the coordinates from deduplicated rows with valid coordinates."""
    return deduplicate_and_select(
        extract.where(has_valid_coordinates()), *columns, *COORDINATES
    )


@dataclass(frozen=True)
class CoordinateScaler:
    """Feature scaler holding the mean and sample standard deviation of latitude and longitude."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, locations: DataFrame) -> CoordinateScaler:
        """Fit on rows weighted by `POINT_COUNT`, using two passes for numerical stability."""
        weight = F.col(POINT_COUNT)

        def weighted_mean(name: str) -> Column:
            mean = F.sum(F.col(name) * weight) / F.sum(weight)
            return F.coalesce(
                F.when(F.min(name) == F.max(name), F.min(name)), mean, F.lit(0.0)
            )

        def weighted_stddev(name: str, mean: float) -> Column:
            sum_of_squares = F.sum((F.col(name) - mean) ** 2 * weight)
            return F.coalesce(
                F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)), F.lit(0.0)
            )

        means = locations.agg(*map(weighted_mean, COORDINATES)).first()
        return cls(
            list(means),
            list(locations.agg(*map(weighted_stddev, COORDINATES, means)).first()),
        )

    def columns(self) -> dict[str, Column]:
        """Scale each coordinate to unit variance without centring; constant ones become 0."""
        return {
            scaled_name: F.col(name) / stddev if stddev else F.lit(0.0)
            for scaled_name, name, stddev in zip(
                SCALED_COORDINATES, COORDINATES, self.deviations
            )
        }

    def vector(self) -> Column:
        """Return the scaled coordinates as a feature vector, or zeros if they are invalid."""
        scaled = F.when(has_valid_coordinates(), F.array(*self.columns().values()))
        return array_to_vector(scaled.otherwise(F.lit([0.0, 0.0])))

    def in_degrees(self, scaled_point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to latitude and longitude."""
        return [
            float(value * stddev) if stddev else mean
            for value, mean, stddev in zip(scaled_point, self.means, self.deviations)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CoordinateScaler:
        return cls(**json.loads(spark.read.text(path).first().value))


@dataclass(frozen=True)
class WeightedLocations:
    """Distinct coordinate pairs weighted by `POINT_COUNT`, and a scaler fitted on all points.

    A location with millions of incidents is a single weighted row in each training iteration.
    """

    spots: DataFrame
    scale: CoordinateScaler

    @classmethod
    def of(cls, incidents: DataFrame, *label_cols: str) -> WeightedLocations:
        """Count geolocated incidents by coordinates and `label_cols`, and fit the scaler."""
        location_counts = checkpoint(
            incidents.where(has_valid_coordinates())
            .groupBy(*COORDINATES, *label_cols)
            .agg(F.count("*").alias(POINT_COUNT))
            .sortWithinPartitions(*COORDINATES)
        )
        return cls(location_counts, CoordinateScaler.fit(location_counts))


def scale_incident_coordinates(extract: DataFrame) -> DataFrame:
    """Return geolocated incidents with coordinates both in degrees and scaled to unit variance."""
    points = checkpoint(get_geolocated_incidents(extract, "crime_id"))
    return points.withColumns(
        CoordinateScaler.fit(points.withColumn(POINT_COUNT, F.lit(1))).columns()
    )


def compute_label_silhouettes(
    extract: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Compute the silhouette score of each string label column over the scaled coordinates."""
    locations = WeightedLocations.of(
        get_geolocated_incidents(extract, *label_cols), *label_cols
    )
    scaled = locations.spots.withColumns(locations.scale.columns())
    return silhouettes(scaled, SCALED_COORDINATES, label_cols, POINT_COUNT)
