"""Volume checks, late-arriving row detection and a quality gate for daily snapshots."""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.dates import utc_date
from tierlake.listings import STATE_COLUMN, silver_state
from tierlake.operators.joins import skew_join
from tierlake.operators.snapshots import DATE, Calendar, distinct_records
from tierlake.session import create_local_dataframe
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

ACCEPTED = "accepted"
MAX_NULL_ID_RATIO = 0.1
MIN_ROW_COUNT_RATIO = 0.75
MAX_ROW_COUNT_RATIO = 1.5
VERDICT_SCHEMA = (
    f"{DATE} date, row_count long, null_ids long, verdict string, serving_date date"
)

BASELINE_DATES = 7
MIN_BASELINE_DATES = 3
MIN_ANOMALY_ROWS = 5
MIN_ANOMALY_RATIO = 0.25


def snapshot_verdicts(daily_counts: Iterable[tuple[date, int, int]]) -> Iterator[tuple]:
    """In date order, check the null ID ratio and compare row counts with the last accepted date."""
    serving_date, baseline_count = None, None
    for day, row_count, null_ids in sorted(daily_counts):
        if null_ids / row_count > MAX_NULL_ID_RATIO:
            verdict = "too_many_null_ids"
        elif baseline_count and row_count < MIN_ROW_COUNT_RATIO * baseline_count:
            verdict = "too_small"
        elif baseline_count and row_count > MAX_ROW_COUNT_RATIO * baseline_count:
            verdict = "too_large"
        else:
            verdict = ACCEPTED
            serving_date = day
            baseline_count = row_count
        yield day, row_count, null_ids, verdict, serving_date


def validate_snapshots(snapshots: DataFrame) -> list[tuple]:
    """Return a verdict per date, computed on the driver because each depends on earlier ones."""
    daily_counts = (
        distinct_records(snapshots, F.col("id").isNull().alias("lacks_id"))
        .groupBy(DATE)
        .agg(F.count("*"), F.count_if("lacks_id"))
    )
    return list(snapshot_verdicts(map(tuple, daily_counts.collect())))


def gate_snapshots(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Publish accepted snapshots to silver, quarantine the rest and return the verdicts."""
    results = validate_snapshots(snapshots)
    verdicts = create_local_dataframe(lake.spark, results, VERDICT_SCHEMA)
    is_accepted = F.col(DATE).isin(
        [day for day, _, _, verdict, _ in results if verdict == ACCEPTED]
    )

    lake.save(
        "silver", "accepted_snapshots", snapshots.filter(is_accepted).distinct(), DATE
    )
    rejected = snapshots.filter(~is_accepted).distinct()
    quarantined = skew_join(rejected, verdicts.select(DATE, "verdict"), [DATE])
    lake.audit("held_snapshots", quarantined.schema, DATE).replace(quarantined)
    return verdicts


def volume_anomalies(snapshots: DataFrame) -> DataFrame:
    """Compare each state's daily row count with its rolling median over preceding dates."""
    counts = (
        distinct_records(snapshots, silver_state())
        .groupBy(STATE_COLUMN, DATE)
        .count()
        .groupBy(STATE_COLUMN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(DATE, "count"))).alias("per_day")
        )
        .withColumn(DATE, F.explode(Calendar(snapshots).all))
        .select(
            DATE,
            STATE_COLUMN,
            F.coalesce(F.col("per_day")[F.col(DATE)], F.lit(0)).alias("row_count"),
        )
    )
    window = (
        Window.partitionBy(STATE_COLUMN).orderBy(DATE).rowsBetween(-BASELINE_DATES, -1)
    )
    baseline = F.when(
        F.count("*").over(window) >= MIN_BASELINE_DATES,
        F.percentile("row_count", 0.5).over(window),
    )
    deviation = F.abs(F.col("row_count") - F.col("baseline"))
    is_anomalous = (deviation >= MIN_ANOMALY_ROWS) & (
        deviation > MIN_ANOMALY_RATIO * F.col("baseline")
    )
    return counts.withColumn("baseline", baseline).withColumn(
        "anomalous", F.coalesce(is_anomalous, F.lit(False))
    )


def late_row_restatements(snapshots: DataFrame) -> DataFrame:
    """Return on-time and final counts for each date and state with late-arriving rows.

    A row is late if it landed on a UTC day after its snapshot date.
    """
    days_late = F.datediff(utc_date(F.col("landed_at")), DATE).alias("days_late")
    has_id = F.col("has_id")
    is_late = F.col("days_late") > 0
    flagged = snapshots.withColumn("has_id", F.col("id").isNotNull())
    return (
        distinct_records(flagged, silver_state(), days_late, has_id)
        .groupBy(DATE, STATE_COLUMN)
        .agg(
            F.count_if(is_late).alias("late_rows"),
            F.count_if(has_id & ~is_late).alias("on_time_count"),
            F.count_if(has_id).alias("final_count"),
            F.max("days_late").alias("max_days_late"),
        )
        .filter(F.col("late_rows") > 0)
    )


def gate_snapshot_publication(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish only the daily snapshots that pass the row count and null ID checks."""
    return gate_snapshots(
        read_input(spark, data_dir, "brewery_snapshots"), Lake(spark, lake_root)
    )


def flag_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates on which a state's row count deviates from its recent baseline."""
    return volume_anomalies(read_input(spark, data_dir, "brewery_snapshots"))


def restate_counts_for_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily counts that were published before all their rows had arrived."""
    return late_row_restatements(read_input(spark, data_dir, "brewery_snapshots"))
