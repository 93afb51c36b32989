"""Exact radius search on an adaptive grid that handles any point density.

Space is partitioned into cubic cells. Each probe (query point) is joined to summaries of the cells
within its radius: their target count and bounding box. Such a probe-cell pair is called a visit.
The summary is often enough to prune the cell or resolve it as a whole. Dense unresolved cells are
subdivided and their children visited in turn. Probes are therefore compared with individual targets
only in sparse cells, and a dense area costs a few extra passes rather than a cross join.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from tierlake.operators.clean import union_batches
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join
from tierlake.session import materialise_measured

AXES = ("x", "y", "z")
POSITION = ("latitude", "longitude")
CELL = ("side", "cell_x", "cell_y", "cell_z")

# Side lengths are powers of two in km, so points map to nested cells without rounding errors.
SPLIT_BITS = 2
FINEST_SIDE_KM = 2.0**-20


class SplitThresholds(NamedTuple):
    """Thresholds for subdividing dense cells.

    Cells with more than `targets` targets are split, unless together they yield at most `pairs`
    candidate pairs.
    """

    targets: int = 128
    pairs: int = 5_000_000


DEFAULT_SPLIT_THRESHOLDS = SplitThresholds()


def as_probes(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian_km(*map(F.col, POSITION)))


def as_targets(points: DataFrame) -> DataFrame:
    return as_probes(points).withColumnsRenamed(
        {name: f"target_{name}" for name in (*AXES, *POSITION)}
    )


def norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))


def cell_side_for_radius(radius_km: float) -> float:
    """Return the smallest side length at which a search sphere spans at most two cells per axis."""
    return max(2.0 ** math.ceil(math.log2(2 * radius_km)), FINEST_SIDE_KM)


def cell_index(coordinate: Column, side: Column | float) -> Column:
    return F.floor(coordinate / side)


class CellSearch:
    """Grid-based radius search, with hooks for resolving queries from cell summaries."""

    def __init__(
        self,
        join_keys: Sequence[str] = (),
        crowding: SplitThresholds = DEFAULT_SPLIT_THRESHOLDS,
    ) -> None:
        """Configure the search to pair only probes and targets that match on `join_keys`."""
        self.matched = list(join_keys)
        self.crowding = crowding

    def part(self, side: Column) -> Column:
        """Return a non-null key that divides a cell's targets into separately summarised groups."""
        return F.lit(0)

    def summary(self) -> list[Column]:
        """Return additional aggregates to compute over the targets in each `part`."""
        return []

    def assess(self, visits: DataFrame) -> DataFrame:
        """Add the `settled` flag. `nearest` and `farthest` bound the distance to a cell's targets."""
        return visits.withColumn("settled", F.lit(False))

    def still_open(self, visits: DataFrame) -> DataFrame:
        return visits.filter(~F.col("settled"))

    def with_axes(self, probes: DataFrame) -> DataFrame:
        """Hook for adding the `AXES` columns to probes that lack them."""
        return probes

    def is_in_reach(self) -> Column:
        """Return whether the paired target is within the probe's search radius."""
        return norm(F.col(axis) - F.col(f"target_{axis}") for axis in AXES) <= F.col(
            "reach"
        )

    def near_visits(self, indexed_targets: DataFrame, visits: DataFrame) -> DataFrame:
        """Hook for pre-filtering targets. It must retain every target in a visited cell."""
        return indexed_targets

    def first_visits(
        self, probes: DataFrame, targets: DataFrame, sides: Sequence[float]
    ) -> DataFrame:
        """Join probes to their initial cells, returning visits with `part`, `size` and `settled`."""
        summaries = self._summaries(self._placed(targets, sides)).hint("merge")
        visits = skew_join(self._start(probes), summaries, [*CELL, *self.matched])
        return self.assess(self._in_reach(visits))

    def run(
        self, probes: DataFrame, targets: DataFrame, sides: Sequence[float]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the resolved visits, and the in-range probe-target pairs for all other visits.

        Each probe needs a Euclidean radius, `reach`, and an initial cell `side` from `sides`.
        `targets` is scanned once per pass, so it should be materialised.
        """
        probe_columns = [name for name in probes.columns if name != "side"]
        join_keys = [*CELL, *self.matched]
        side = F.col("side")
        is_unresolved = ~F.col("settled")
        needs_split = (
            is_unresolved
            & (F.col("size") > self.crowding.targets)
            & (side > FINEST_SIDE_KM)
        )

        visits = self.first_visits(probes, targets, sides)
        resolved_visits = []
        leaf_visits = []
        used_sides = set()
        while True:
            visits, metrics = materialise_measured(
                visits,
                pairs=total(F.when(needs_split, F.col("size"))),
                to_split=F.collect_set(F.when(needs_split, side)),
                sides=F.collect_set(F.when(is_unresolved, side)),
            )
            used_sides.update(metrics["sides"])
            resolved_visits.append(visits.filter("settled"))
            visits = self.still_open(visits)
            if metrics["pairs"] <= self.crowding.pairs:
                leaf_visits.append(visits)
                break
            leaf_visits.append(visits.filter(~needs_split))
            visits = self._split(
                visits.filter(needs_split), probe_columns, targets, metrics["to_split"]
            )

        visits = union_batches(*leaf_visits).select(*probe_columns, *CELL, "part")
        # Sort-merge join hints distribute the comparisons even when the probes fit in one file.
        indexed_targets = self.near_visits(
            self._placed(targets, sorted(used_sides)), visits
        ).hint("merge")
        candidate_pairs = visits.join(indexed_targets, [*join_keys, "part"])
        return union_batches(*resolved_visits), candidate_pairs.filter(
            self.is_in_reach()
        )

    def run_within(
        self, probes: DataFrame, targets: DataFrame, radius_km: float
    ) -> tuple[DataFrame, DataFrame]:
        """Run the search with the same radius for all probes."""
        side = cell_side_for_radius(radius_km)
        probes = probes.withColumns({"reach": F.lit(radius_km), "side": F.lit(side)})
        return self.run(probes, targets, [side])

    def _start(self, probes: DataFrame) -> DataFrame:
        probes = self.with_axes(probes)
        for axis in AXES:
            low = F.greatest(F.col(axis) - F.col("reach"), F.lit(-EARTH_RADIUS_KM))
            high = F.least(F.col(axis) + F.col("reach"), F.lit(EARTH_RADIUS_KM))
            cell_indices = F.sequence(
                cell_index(low, F.col("side")), cell_index(high, F.col("side"))
            )
            probes = probes.withColumn(f"cell_{axis}", F.explode(cell_indices))
        return probes

    def _placed(self, targets: DataFrame, sides: Sequence[float]) -> DataFrame:
        return self._in_cubes(
            targets, F.explode(F.lit(list(sides)).cast("array<double>"))
        )

    def _in_cubes(self, targets: DataFrame, new_side: Column) -> DataFrame:
        side = F.col("side")
        cell_columns = {
            f"cell_{axis}": cell_index(F.col(f"target_{axis}"), side) for axis in AXES
        }
        return targets.withColumn("side", new_side).withColumns(
            {**cell_columns, "part": self.part(side)}
        )

    def _summaries(self, indexed_targets: DataFrame) -> DataFrame:
        parent_part = self.part(F.col("side") * 2**SPLIT_BITS).alias("outer_part")
        return indexed_targets.groupBy(*CELL, *self.matched, "part", parent_part).agg(
            F.count("*").alias("size"),
            *(F.min(f"target_{axis}").alias(f"low_{axis}") for axis in AXES),
            *(F.max(f"target_{axis}").alias(f"high_{axis}") for axis in AXES),
            *self.summary(),
        )

    def _in_reach(self, visits: DataFrame) -> DataFrame:
        lower_gaps = [F.col(f"low_{axis}") - F.col(axis) for axis in AXES]
        upper_gaps = [F.col(axis) - F.col(f"high_{axis}") for axis in AXES]
        distance_bounds = {
            "nearest": norm(
                F.greatest(*gaps, F.lit(0.0)) for gaps in zip(lower_gaps, upper_gaps)
            ),
            "farthest": norm(F.least(*gaps) for gaps in zip(lower_gaps, upper_gaps)),
        }
        bbox_columns = [f"{bound}_{axis}" for bound in ("low", "high") for axis in AXES]
        in_range = F.col("nearest") <= F.col("reach")
        return (
            self.with_axes(visits)
            .withColumns(distance_bounds)
            .filter(in_range)
            .drop("outer_part", *bbox_columns)
        )

    def _split(
        self,
        visits: DataFrame,
        probe_columns: Sequence[str],
        targets: DataFrame,
        sides: Sequence[float],
    ) -> DataFrame:
        parent_key = F.struct(
            (F.col("side") * 2**SPLIT_BITS).alias("side"),
            *(F.shiftright(name, SPLIT_BITS).alias(name) for name in CELL[1:]),
            F.col("outer_part").alias("part"),
        )
        indexed_targets = self.near_visits(self._placed(targets, sides), visits)
        child_summaries = self._summaries(
            self._in_cubes(indexed_targets, F.col("side") / 2**SPLIT_BITS)
        )
        child_visits = (
            visits.select(*probe_columns, F.struct(*CELL, "part").alias("outer"))
            .join(
                child_summaries.withColumn("outer", parent_key).hint("merge"),
                ["outer", *self.matched],
            )
            .drop("outer")
        )
        return self.assess(self._in_reach(child_visits))
