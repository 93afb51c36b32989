"""Point-in-time end-of-day counts, as known at the time and as corrected by late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.dates import utc_date
from tierlake.listings import STATE_COLUMN, silver_state
from tierlake.operators.changes import VERSION, is_delete
from tierlake.operators.clean import union_batches
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join
from tierlake.operators.snapshots import Calendar
from tierlake.session import materialise
from tierlake.sources.inputs import read_input

COUNT_COLUMNS = ("known_count", "true_count")


def _steps(changes: DataFrame) -> DataFrame:
    """Return the daily transitions of the latest change per view and id, from `before` to `now`."""
    changed_date = utc_date(F.col("changed_at"))
    received_date = utc_date(F.col("received_at"))
    effective_dates = F.create_map(
        F.lit("known_count"),
        F.greatest(changed_date, received_date),
        F.lit("true_count"),
        changed_date,
    )
    change = F.struct(
        *VERSION, (~is_delete()).cast("long").alias("rows"), silver_state()
    )
    running_window = Window.partitionBy("view", "id").orderBy("day")
    return (
        changes.filter(F.col("id").isNotNull())
        .select(
            "id",
            change.alias("change"),
            F.explode(effective_dates).alias("view", "day"),
        )
        .groupBy("view", "id", "day")
        .agg(F.max("change").alias("change"))
        .select("view", "id", "day", F.max("change").over(running_window).alias("now"))
        .withColumn("before", F.lag("now").over(running_window))
        .filter(~F.col("now").eqNullSafe(F.col("before")))
    )


def state_counts_over_time(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Count listings per state after each day with changes, with and without late arrivals.

    To avoid rebuilding the directory for each day, every transition of an id's latest change
    becomes a signed delta, and the counts are cumulative sums of those deltas.
    """
    transitions = materialise(_steps(changes))
    baseline = listings.filter(F.col("id").isNotNull()).select("id", silver_state())

    def build_deltas(side: str, sign: int) -> DataFrame:
        delta = (sign * F.col(side)["rows"]).alias("delta")
        return transitions.select(
            "view", "day", F.col(side)[STATE_COLUMN].alias(STATE_COLUMN), delta
        )

    first_changes = transitions.filter(F.col("before").isNull()).select(
        "view", "id", "day"
    )
    superseded = skew_join(baseline, first_changes, ["id"])
    deltas = union_batches(
        baseline.groupBy(STATE_COLUMN).agg(F.count("*").alias("delta")),
        superseded.select("view", "day", STATE_COLUMN, F.lit(-1).alias("delta")),
        build_deltas("now", 1),
        build_deltas("before", -1),
    )

    def sum_deltas(view: str) -> Column:
        return total(
            F.when(F.coalesce("view", F.lit(view)) == view, F.col("delta"))
        ).alias(view)

    def count_on_date(view: str) -> Column:
        as_of = F.col("as_of_date")
        history = F.filter("days", lambda day: F.coalesce(day["day"], as_of) <= as_of)
        return F.aggregate(
            history[view], F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias(view)

    return (
        deltas.groupBy(STATE_COLUMN, "day")
        .agg(*map(sum_deltas, COUNT_COLUMNS))
        .groupBy(STATE_COLUMN)
        .agg(F.collect_list(F.struct("day", *COUNT_COLUMNS)).alias("days"))
        .withColumn(
            "as_of_date",
            F.explode(Calendar(changes, utc_date(F.col("changed_at"))).all),
        )
        .select("as_of_date", STATE_COLUMN, *map(count_on_date, COUNT_COLUMNS))
        .filter(F.col("known_count") + F.col("true_count") > 0)
    )


def counts_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day brewery counts per state, as known then and corrected for late changes."""
    return state_counts_over_time(
        read_input(spark, data_dir, "breweries"),
        read_input(spark, data_dir, "brewery_changes"),
    )
