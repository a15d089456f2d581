"""Brute-force pairwise reference implementations used to verify the distributed versions."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    distances = squared_distances(points, points)
    scores = []
    for row, label in zip(distances, labels):
        n_other_members = (labels == label).sum() - 1
        intra_distance = row[labels == label].sum() / max(n_other_members, 1)
        inter_distance = min(
            row[labels == other].mean() for other in set(labels) - {label}
        )
        is_defined = n_other_members and max(intra_distance, inter_distance)
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if is_defined
            else 0.0
        )
    return float(np.mean(scores))


def compute_density_clusters(
    locations: list[tuple], radius: int, min_points: int
) -> list[tuple]:
    """Run DBSCAN on (id, x, y, point count) tuples and return sorted (id, role, cluster) tuples."""
    table = np.array(sorted(locations))
    ids = table[:, 0]
    is_neighbor = squared_distances(table[:, 1:3], table[:, 1:3]) <= radius**2
    is_core = is_neighbor @ table[:, 3] >= min_points
    noise_label = ids.max() + 1
    clusters, previous = ids, None
    while not np.array_equal(clusters, previous):
        previous, clusters = clusters, np.where(
            is_neighbor & is_core, clusters, noise_label
        ).min(axis=1)
    return [
        (
            (location_id, "noise", None)
            if cluster == noise_label
            else (location_id, "core" if core else "border", cluster)
        )
        for location_id, core, cluster in zip(ids.tolist(), is_core, clusters.tolist())
    ]
