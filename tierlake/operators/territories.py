"""Deterministic spherical k-means.

Hubs are initialised on a coarse grid summary of bounded size, where restarts and iterations are
cheap. They are then refined on the full table until they converge on their cluster centroids,
usually in one pass. Vectors are summed as integers, so the order of summation does not matter.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.geo import EARTH_RADIUS_KM, distance_km
from tierlake.operators.cells import (
    AXES,
    FINEST_SIDE_KM,
    POSITION,
    as_probes,
    cell_index,
)
from tierlake.session import materialise

# The Earth's surface intersects fewer than 50,000 cubes with this side length.
SUMMARY_SIDE_KM = 128.0
# The grid is refined only below this many cells per hub; each step gives up to 4**3 times as many.
MIN_CELLS_PER_HUB = 40
RESTARTS = 5
UNITS_PER_KM = 10**9


def _project_to_surface(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return EARTH_RADIUS_KM * vectors / np.where(norms > 0, norms, 1)


def _compute_centroids(
    points: DataFrame, *keys: Column
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the sorted group keys, their centroids projected to the surface, and row counts."""
    sums = [
        F.sum(F.floor(F.col(axis) * UNITS_PER_KM).cast("decimal(28,0)"))
        for axis in AXES
    ]
    groups = sorted(
        map(tuple, points.groupBy(*keys).agg(*sums, F.count("*")).collect())
    )
    totals = np.array([group[len(keys) :] for group in groups], float).reshape(
        -1, len(AXES) + 1
    )
    return (
        [group[: len(keys)] for group in groups],
        _project_to_surface(totals[:, :-1]),
        totals[:, -1],
    )


def _grid_summary(points: DataFrame, num_hubs: int) -> tuple[np.ndarray, np.ndarray]:
    side_km = SUMMARY_SIDE_KM
    while True:
        _, centroids, counts = _compute_centroids(
            points, *(cell_index(F.col(axis), side_km) for axis in AXES)
        )
        is_fine_enough = len(counts) >= MIN_CELLS_PER_HUB * num_hubs or all(counts == 1)
        if is_fine_enough or side_km < FINEST_SIDE_KM:
            return centroids, counts
        side_km /= 4


def _squared_distances(points: np.ndarray, hubs: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(*coords) ** 2 for coords in zip(points.T, hubs.T))


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_hubs: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ seeding and Lloyd's algorithm, and return the cost and the hubs."""
    rng = np.random.default_rng(seed)
    hubs, scores = np.empty((0, len(AXES))), weights
    while len(hubs) < num_hubs and scores.any():
        hubs = np.vstack([hubs, cells[rng.choice(len(cells), p=scores / scores.sum())]])
        scores = weights * _squared_distances(cells, hubs).min(axis=1)
    previous_cost = math.inf
    while True:
        sq_distances = _squared_distances(cells, hubs)
        cost = float(weights @ sq_distances.min(axis=1))
        if cost >= previous_cost:
            return cost, hubs
        sums, previous_cost = np.zeros_like(hubs), cost
        np.add.at(sums, sq_distances.argmin(axis=1), cells * weights[:, None])
        hubs = np.where(
            sums.any(axis=1, keepdims=True), _project_to_surface(sums), hubs
        )


def _nearest_hub(hubs: np.ndarray) -> Column:
    """Return a struct of the nearest hub's squared distance (`apart`) and index (`hub`)."""

    def find_nearest(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        sq_distances = _squared_distances(np.column_stack([x, y, z]), hubs)
        arrays = [
            sq_distances.min(axis=1),
            sq_distances.argmin(axis=1).astype(np.int32),
        ]
        return pa.StructArray.from_arrays(arrays, ["apart", "hub"])

    return F.arrow_udf(find_nearest, "apart double, hub int")(*AXES)


def _refine_hubs(
    points: DataFrame, hubs: np.ndarray, tolerance_km: float
) -> np.ndarray:
    """Run Lloyd's algorithm on all rows, reseeding an empty cluster at the farthest point."""
    while True:
        nearest = _nearest_hub(hubs)
        assigned_hubs, centroids, _ = _compute_centroids(points, nearest["hub"])
        if empty_hubs := set(range(len(hubs))) - {hub for (hub,) in assigned_hubs}:
            hubs = hubs.copy()
            hubs[min(empty_hubs)] = points.agg(
                F.max(F.struct(nearest["apart"], *AXES))
            ).first()[0][1:]
            continue
        centroids = np.where(centroids.any(axis=1, keepdims=True), centroids, hubs)
        if np.linalg.norm(centroids - hubs, axis=1).max() <= tolerance_km:
            return hubs
        hubs = centroids


def place_hubs(
    points: DataFrame, row_id: str, num_hubs: int, tolerance_km: float = 5.0
) -> DataFrame:
    """Assign each row to the nearest of `num_hubs` hubs, capped at one per distinct position.

    Each hub converges to within `tolerance_km` of its cluster centroid.
    """
    probes = materialise(as_probes(points.select(row_id, *POSITION)))
    cells, weights = _grid_summary(probes, num_hubs)
    hubs = np.zeros((1, len(AXES)))
    if len(cells):
        trials = (
            _weighted_kmeans(cells, weights, num_hubs, seed) for seed in range(RESTARTS)
        )
        hubs = _refine_hubs(
            probes, min(trials, key=lambda trial: trial[0])[1], tolerance_km
        )

    x, y, z = hubs.T
    latitudes, longitudes = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    ).tolist()
    hub = F.col("hub")
    hub_position = [F.lit(latitudes)[hub], F.lit(longitudes)[hub]]
    return probes.withColumn("hub", _nearest_hub(hubs)["hub"]).select(
        row_id,
        (hub + 1).alias("hub_no"),
        hub_position[0].alias("hub_latitude"),
        hub_position[1].alias("hub_longitude"),
        distance_km(*map(F.col, POSITION), *hub_position).alias("distance_km"),
    )
