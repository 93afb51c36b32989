"""Exact k-nearest-neighbour search and radius counts on the sphere."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    distance_km,
    chord_distance_km,
)
from tierlake.operators.cells import (
    AXES,
    CELL,
    DEFAULT_SPLIT_THRESHOLDS,
    POSITION,
    CellSearch,
    SplitThresholds,
    as_probes,
    as_targets,
    cell_index,
    norm,
)
from tierlake.operators.joins import skew_join
from tierlake.session import materialise

MILLIMETRES_PER_KM = 1e6
# Distances are compared to the millimetre, so the search radius is padded to include ties.
TIE_MARGIN_KM = 2 / MILLIMETRES_PER_KM
# Cell side lengths, from 250 m up to a cell larger than the Earth.
STARTING_SIDES = [4.0**power for power in range(-1, 8)]
# The Earth's surface intersects only about 12,000 cells of this size.
REGION_SIDE_KM = 256.0
PROBE_COLUMNS = (*POSITION, "owner")
PAIR_POSITION_COLUMNS = (*POSITION, "target_latitude", "target_longitude")
# Shift-then-mask steps that insert a zero between adjacent bits of a 32-bit integer.
BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


class _NearestSearch(CellSearch):
    """Prunes cells whose targets all share the probe's owner and narrows the radius as it goes.

    Rows are shuffled with only their position; Cartesian coordinates are recomputed as needed.
    """

    def __init__(self, wanted: int, crowding: SplitThresholds) -> None:
        super().__init__(crowding=crowding)
        self.wanted = wanted

    def summary(self) -> list[Column]:
        owner = F.col("target_owner")
        has_one_owner = (F.count(owner) == F.count("*")) & (
            F.min(owner) == F.max(owner)
        )
        return [F.when(has_one_owner, F.min(owner)).alias("sole_owner")]

    def assess(self, visits: DataFrame) -> DataFrame:
        distance_window = (
            Window.partitionBy(*PROBE_COLUMNS)
            .orderBy("farthest")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        radius_bound = (
            F.nth_value("farthest", self.wanted).over(distance_window) + TIE_MARGIN_KM
        )
        return (
            visits.filter(_owners_differ(F.col("sole_owner"), F.col("owner")))
            .withColumns(
                {"reach": F.least("reach", radius_bound), "settled": F.lit(False)}
            )
            .filter(F.col("nearest") <= F.col("reach"))
            .drop("sole_owner", "nearest", "farthest", *AXES)
        )

    def with_axes(self, probes: DataFrame) -> DataFrame:
        return as_probes(probes)

    def is_in_reach(self) -> Column:
        return chord_distance_km(*map(F.col, PAIR_POSITION_COLUMNS)) <= F.col("reach")

    def near_visits(self, target_cells: DataFrame, visits: DataFrame) -> DataFrame:
        """Keep each target only for the cell sizes at which its region is visited.

        The regions are safe to broadcast: the Earth's size bounds their number at any row count.
        """
        cells_across = F.greatest(REGION_SIDE_KM / F.col("side"), F.lit(1.0))
        region_cols = {
            f"region_{name}": cell_index(F.col(name), cells_across) for name in CELL[1:]
        }
        visited = (
            visits.withColumns(region_cols).select("side", *region_cols).distinct()
        )
        candidates = target_cells.withColumns(region_cols).join(
            F.broadcast(visited), visited.columns, "semi"
        )
        return candidates.drop(*region_cols)

    def first_visits(
        self, probes: DataFrame, targets: DataFrame, sides: Sequence[float]
    ) -> DataFrame:
        """Build the initial visits, with the target count as `size` for hot cells and 0 otherwise.

        This search never resolves a cell from its summary, so computing one here would cost more
        than the few pairs it would prune.
        """
        target_counts = (
            self._placed(targets, sides).groupBy(*CELL).agg(F.count("*").alias("size"))
        )
        hot_cells = materialise(
            target_counts.filter(F.col("size") > self.crowding.targets)
        )
        return (
            skew_join(self._start(probes).drop(*AXES), hot_cells, CELL, "left")
            .fillna({"size": 0})
            .withColumns({"part": self.part(F.col("side")), "settled": F.lit(False)})
        )


def _owners_differ(owner: Column, other: Column) -> Column:
    return F.coalesce(owner != other, F.lit(True))


def _with_numbered_owners(df: DataFrame) -> DataFrame:
    """Replace each `owner` with a numeric surrogate key, or with null if it has only one row."""
    owner_ids = materialise(
        df.filter(F.col("owner").isNotNull())
        .groupBy("owner")
        .count()
        .filter(F.col("count") > 1)
        .select("owner", F.monotonically_increasing_id().alias("number"))
    )
    numbered = skew_join(df, owner_ids, ["owner"], "left")
    return numbered.drop("owner").withColumnRenamed("number", "owner")


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add `curve`, a Z-order key of interleaved coordinate bits that mostly preserves locality."""
    bits = {f"{name}_bits": F.floor((F.col(name) + 180) * 2**21) for name in POSITION}
    points = points.withColumns(bits)
    for shift, mask in BIT_INTERLEAVE_MASKS.items():
        spread_bits = {
            name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
            for name in bits
        }
        points = points.withColumns(spread_bits)
    z_order = 2 * F.col("longitude_bits") + F.col("latitude_bits")
    return points.withColumn("curve", z_order).drop(*bits)


def _with_initial_radius(probes: DataFrame, k: int) -> DataFrame:
    """Give each probe a search radius covering `k` neighbours, based on nearby rows in Z-order."""
    z_order_window = Window.partitionBy("stretch").orderBy("curve")
    offsets = [offset for offset in range(-k - 2, k + 3) if offset]
    neighbour_cols = {
        f"other_{index}": F.lag(F.struct(*AXES, "owner"), offset).over(z_order_window)
        for index, offset in enumerate(offsets)
    }

    def distance_to(neighbour: Column) -> Column:
        distance = norm(neighbour[axis] - F.col(axis) for axis in AXES)
        is_eligible = neighbour.isNotNull() & _owners_differ(
            neighbour["owner"], F.col("owner")
        )
        return F.when(is_eligible, distance).otherwise(2 * EARTH_RADIUS_KM)

    kth_distance = F.sort_array(
        F.array(*(distance_to(F.col(name)) for name in neighbour_cols))
    )[k - 1]
    side = F.greatest(
        F.pow(4, F.ceil(F.log(4.0, 2 * F.col("reach")))), F.lit(STARTING_SIDES[0])
    )
    return (
        _with_z_order(probes)
        .repartitionByRange("curve", "owner")
        .withColumn("stretch", F.spark_partition_id())
        .repartition("stretch")
        .transform(as_probes)
        .withColumns(neighbour_cols)
        .select(*probes.columns, (kth_distance + TIE_MARGIN_KM).alias("reach"))
        .withColumn("side", F.least(side, F.lit(STARTING_SIDES[-1])))
    )


def nearest_neighbours(
    points: DataFrame,
    row_id: str,
    owner: str,
    k: int,
    crowding: SplitThresholds = DEFAULT_SPLIT_THRESHOLDS,
) -> DataFrame:
    """Return each row's `k` nearest neighbours, excluding rows with the same non-null `owner`.

    Ties at millimetre precision are broken by `row_id`. Rows with the same position and owner share
    one probe, and only the first few rows at each position can ever be selected as neighbours.
    """
    rows = materialise(
        points.select(row_id, *POSITION, owner).toDF("row", *PROBE_COLUMNS)
    )
    rows = materialise(_with_numbered_owners(rows))
    # A probe with a null owner also matches its own row, which is filtered out at the end.
    num_candidates = k + 1

    def limit_per_group(
        limit: int, df: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
        return (
            df.withColumn("place", row_number)
            .filter(F.col("place") <= limit)
            .drop("place")
        )

    eligible = limit_per_group(
        2 * num_candidates,
        limit_per_group(num_candidates, rows, PROBE_COLUMNS, "row"),
        POSITION,
        "row",
    )
    targets = materialise(
        as_targets(eligible).withColumnRenamed("owner", "target_owner")
    )
    probes = materialise(
        _with_initial_radius(rows.select(*PROBE_COLUMNS).distinct(), k)
    )
    _, pairs = _NearestSearch(num_candidates, crowding).run(
        probes, targets, STARTING_SIDES
    )

    distance = distance_km(*map(F.col, PAIR_POSITION_COLUMNS))
    rank_window = Window.partitionBy(*PROBE_COLUMNS).orderBy("millimetres", "row", "km")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Collect over a second window, since grouping by coordinates would add another shuffle.
    nearest = (
        pairs.filter(_owners_differ(F.col("owner"), F.col("target_owner")))
        .select(*PROBE_COLUMNS, "row", distance.alias("km"))
        .withColumn("millimetres", F.floor(F.col("km") * MILLIMETRES_PER_KM + 0.5))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= num_candidates)
        .withColumn(
            "nearest", F.collect_list(F.struct("row", "km")).over(unbounded_window)
        )
        .filter(F.col("place") == 1)
        .select(*PROBE_COLUMNS, "nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["row"] != F.col("row")), 1, k
    )
    return (
        skew_join(rows, nearest, PROBE_COLUMNS)
        .select("row", F.posexplode(neighbours).alias("at", "neighbour"))
        .select(
            F.col("row").alias(row_id),
            (F.col("at") + 1).alias("neighbour_rank"),
            F.col("neighbour.row").alias("neighbour_no"),
            F.col("neighbour.km").alias("distance_km"),
        )
    )


class _CountingSearch(CellSearch):
    """Counts a cell that lies entirely within the radius using its pre-aggregated weight.

    This is exact for members whose positions all lie in the cell. A member that spans several
    cells gets its own `part`, so that it can be deduplicated by ID.
    """

    def part(self, side: Column) -> Column:
        extent = F.col("extent")
        spans_cells = (
            cell_index(extent[f"from_{axis}"], side)
            != cell_index(extent[f"to_{axis}"], side)
            for axis in AXES
        )
        return F.struct(
            F.when(reduce(or_, spans_cells), F.col("member")).alias("member")
        )

    def summary(self) -> list[Column]:
        return [F.sum("weight").alias("weight")]

    def assess(self, visits: DataFrame) -> DataFrame:
        return visits.withColumn("settled", F.col("farthest") <= F.col("reach"))


def _split_distant_positions(
    positions: DataFrame, group_cols: Sequence[str], chord_km: float
) -> DataFrame:
    """Split a member into separate members where no probe's radius can cover both positions.

    Positions are binned along each axis with a bin width of over twice the radius, and are split
    at empty bins. The Earth's size bounds the number of bins, however many positions a member has.
    """
    bins = {
        axis: cell_index(F.col(f"target_{axis}"), 2 * chord_km + TIE_MARGIN_KM)
        for axis in AXES
    }

    def find_run_starts(occupied_bins: Column) -> Column:
        return F.array_except(
            occupied_bins, F.transform(occupied_bins, lambda index: index + 1)
        )

    def find_containing_run(axis: str) -> Column:
        return F.array_max(
            F.filter(f"runs_{axis}", lambda start: start <= bins[axis])
        ).alias(axis)

    runs = (
        positions.groupBy(*group_cols, "member")
        .agg(
            *(
                find_run_starts(F.collect_set(bins[axis])).alias(f"runs_{axis}")
                for axis in AXES
            )
        )
        .filter(F.greatest(*(F.size(f"runs_{axis}") for axis in AXES)) > 1)
    )
    with_runs = skew_join(positions, runs, [*group_cols, "member"], "left")
    member_key = F.struct("member", *map(find_containing_run, AXES))
    return with_runs.withColumn("member", member_key).select(positions.columns)


def _weighted_targets(
    members: DataFrame, group_cols: Sequence[str], chord_km: float
) -> DataFrame:
    """Aggregate single-position members by position; weight the rest at one position each."""
    coord_cols = [f"target_{axis}" for axis in AXES]
    positions = (
        as_targets(members).select(*group_cols, "member", *coord_cols).distinct()
    )
    positions = materialise(_split_distant_positions(positions, group_cols, chord_km))
    extent = F.struct(
        *(F.min(f"target_{axis}").alias(f"from_{axis}") for axis in AXES),
        *(F.max(f"target_{axis}").alias(f"to_{axis}") for axis in AXES),
    )
    anchor = F.min(F.struct(*coord_cols)).alias("anchor")
    multi_position_members = (
        positions.groupBy(*group_cols, "member")
        .agg(extent.alias("extent"), anchor, F.count("*").alias("places"))
        .filter(F.col("places") > 1)
    )
    is_counted = F.col("anchor").isNull() | (F.col("anchor") == F.struct(*coord_cols))
    return (
        skew_join(positions, multi_position_members, [*group_cols, "member"], "left")
        .withColumn("member", F.when(F.col("anchor").isNotNull(), F.col("member")))
        .groupBy(*group_cols, *coord_cols, "member", "extent")
        .agg(F.count_if(is_counted).alias("weight"))
    )


def count_distinct_within(
    points: DataFrame,
    members: DataFrame,
    radius_km: float,
    group_cols: Sequence[str] = (),
    crowding: SplitThresholds = DEFAULT_SPLIT_THRESHOLDS,
) -> DataFrame:
    """Count distinct `member`s within the radius of each distinct position and group in `points`.

    Only members with matching, non-null `group_cols` are counted. Points with none are omitted.
    """
    keys = [*POSITION, *group_cols]
    resolved, pairs = _CountingSearch(group_cols, crowding).run_within(
        as_probes(points.select(*keys).distinct()),
        materialise(_weighted_targets(members, group_cols, arc_to_chord_km(radius_km))),
        arc_to_chord_km(radius_km),
    )
    return (
        resolved.select(*keys, "part.member", "weight")
        .union(pairs.select(*keys, "member", "weight"))
        .groupBy(*keys, "member")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("member").isNull(), F.col("weight")).otherwise(1)).alias(
                "members"
            )
        )
    )
