"""Density-based detection of incident hotspots of any shape, such as a town square or a street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.incidents.locations import get_geolocated_incidents
from casework.operators.density import CORE, assign_density_clusters

MICRODEGREES_PER_DEGREE = 1_000_000
# In microdegrees: about 55 metres north to south.
RADIUS = 500
MIN_POINTS = 5

_SOUTH = -90 * MICRODEGREES_PER_DEGREE
_WEST = -180 * MICRODEGREES_PER_DEGREE
_IDS_PER_LATITUDE = 1_000_000_000


def find_hotspots(
    extract_df: DataFrame, radius: int = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return each distinct position in microdegrees with its incident count, role and hotspot ID.

    Hotspot IDs are deterministic: each encodes the position of the hotspot's southernmost core
    point, with ties broken by the westernmost.
    """

    def to_microdegrees(column: str) -> Column:
        return F.round(F.col(column) * MICRODEGREES_PER_DEGREE).cast("long")

    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    positions_df = (
        get_geolocated_incidents(extract_df.where(has_valid_coordinates))
        .groupBy(
            (to_microdegrees("longitude") - _WEST).alias("x"),
            (to_microdegrees("latitude") - _SOUTH).alias("y"),
        )
        .agg(F.count("*").alias("points"))
        .withColumn("id", F.col("y") * _IDS_PER_LATITUDE + F.col("x"))
    )
    return assign_density_clusters(positions_df, radius, min_points).select(
        (F.col("y") + _SOUTH).alias("lat_micro"),
        (F.col("x") + _WEST).alias("lon_micro"),
        F.col("points").alias("point_count"),
        "role",
        F.col("cluster").alias("hotspot_id"),
    )


def summarise_hotspots(positions_df: DataFrame) -> DataFrame:
    """Aggregate `find_hotspots` output per hotspot: counts, centroid and bounding box in degrees."""
    point_count = F.col("point_count")

    def weighted_mean_degrees(column: str) -> Column:
        return F.sum(F.col(column) / MICRODEGREES_PER_DEGREE * point_count) / F.sum(
            point_count
        )

    return (
        positions_df.where(F.isnotnull("hotspot_id"))
        .groupBy("hotspot_id")
        .agg(
            F.sum(point_count).alias("incidents"),
            F.sum(F.when(F.col("role") == CORE, point_count)).alias("core_incidents"),
            weighted_mean_degrees("lat_micro").alias("centre_latitude"),
            weighted_mean_degrees("lon_micro").alias("centre_longitude"),
            (F.min("lat_micro") / MICRODEGREES_PER_DEGREE).alias("south"),
            (F.max("lat_micro") / MICRODEGREES_PER_DEGREE).alias("north"),
            (F.min("lon_micro") / MICRODEGREES_PER_DEGREE).alias("west"),
            (F.max("lon_micro") / MICRODEGREES_PER_DEGREE).alias("east"),
        )
    )
