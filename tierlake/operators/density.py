"""Density-based clustering (DBSCAN) on the sphere.

Follows the grid method of Gan and Tao (SIGMOD 2015). A block is a grid cell small enough that all
its points are within the radius of each other. Points in a dense block are therefore core without
a neighbour search, and clusters are connected components of blocks rather than of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.geo import arc_to_chord_km
from tierlake.operators.cells import (
    AXES,
    DEFAULT_SPLIT_THRESHOLDS,
    POSITION,
    CellSearch,
    SplitThresholds,
    as_probes,
    as_targets,
    cell_index,
    norm,
)
from tierlake.operators.graphs import connected_components
from tierlake.operators.joins import skew_join
from tierlake.session import materialise


class _BlockSearch(CellSearch):
    """Finds the blocks adjacent to each node; one pair within the radius proves adjacency."""

    def part(self, side: Column) -> Column:
        return F.col("block")

    def summary(self) -> list[Column]:
        return [
            F.min_by(f"target_{axis}", "site").alias(f"sample_{axis}") for axis in AXES
        ]

    def assess(self, visits: DataFrame) -> DataFrame:
        sample_distance = norm(F.col(f"sample_{axis}") - F.col(axis) for axis in AXES)
        return (
            visits.filter(~F.col("core") | (F.col("node") < F.col("part")))
            .withColumn("settled", sample_distance <= F.col("reach"))
            .drop(*(f"sample_{axis}" for axis in AXES))
        )

    def still_open(self, visits: DataFrame) -> DataFrame:
        known_edges = visits.filter("settled").select("node", "part").distinct()
        return skew_join(
            visits.filter(~F.col("settled")), known_edges, ["node", "part"], "anti"
        )


def _classify_sites(
    df: DataFrame,
    row_id: str,
    chord_km: float,
    min_points: int,
    thresholds: SplitThresholds,
) -> DataFrame:
    """Return each distinct position with its `site` (minimum row ID), `cube` and `core` flag."""
    side = 0.999 * chord_km / math.sqrt(len(AXES))
    cell = F.struct(*(cell_index(F.col(axis), side).alias(axis) for axis in AXES))
    sites = df.groupBy(*POSITION).agg(
        F.min(row_id).alias("site"), F.count("*").alias("rows")
    )
    sites = materialise(as_probes(sites).withColumn("cube", cell))

    sparse_cells = (
        sites.groupBy("cube")
        .agg(F.sum("rows").alias("n"))
        .filter(F.col("n") < min_points)
    )
    _, pairs = CellSearch(crowding=thresholds).run_within(
        skew_join(sites, sparse_cells, ["cube"], "semi").select("site", *AXES),
        as_targets(sites.select(*POSITION, "rows")),
        chord_km,
    )
    core_flags = pairs.groupBy("site").agg((F.sum("rows") >= min_points).alias("core"))
    return materialise(sites.join(core_flags, "site", "left").fillna({"core": True}))


def density_clusters(
    points: DataFrame,
    row_id: str,
    radius_km: float,
    min_points: int,
    thresholds: SplitThresholds = DEFAULT_SPLIT_THRESHOLDS,
) -> DataFrame:
    """Return each point's `point_role` and `cluster` (the cluster's minimum core `row_id`).

    A core point has at least `min_points` points within the radius, including itself. Any other
    point within the radius of a core point is a border point and takes the lowest cluster ID among
    its core neighbours. All remaining points are noise.
    """
    df = points.select(row_id, *POSITION)
    chord_km = arc_to_chord_km(radius_km)
    sites = _classify_sites(df, row_id, chord_km, min_points, thresholds)
    blocks = sites.filter("core").groupBy("cube").agg(F.min("site").alias("block"))
    node = F.when(F.col("core"), F.col("block")).otherwise(F.col("site"))
    sites = materialise(
        skew_join(sites, blocks, ["cube"], "left").withColumn("node", node)
    )

    resolved, pairs = _BlockSearch(crowding=thresholds).run_within(
        sites.select("node", "core", *AXES),
        as_targets(sites.filter("core").select(*POSITION, "site", "block")),
        chord_km,
    )
    edge_cols = ["node", "core", "part"]
    edges = materialise(
        resolved.select(*edge_cols).union(pairs.select(*edge_cols)).distinct()
    )
    components = connected_components(edges.filter("core").select("node", "part"))

    border_edges = edges.filter(~F.col("core")).select("node", "part")
    node_blocks = border_edges.union(blocks.select("block", "block"))
    clusters = (
        skew_join(node_blocks, components.toDF("part", "component"), ["part"], "left")
        .groupBy("node")
        .agg(F.min(F.coalesce("component", "part")).alias("cluster"))
    )
    role = F.when(F.col("core"), "core").when(F.col("cluster").isNull(), "noise")
    labelled = skew_join(sites, clusters, ["node"], "left").select(
        *POSITION, role.otherwise("border").alias("point_role"), "cluster"
    )
    return skew_join(df, labelled, POSITION).drop(*POSITION)
