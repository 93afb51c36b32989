"""Track each listing's type transitions and presence gaps across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.listings import DETAILS
from tierlake.operators.snapshots import (
    DATE,
    Calendar,
    fingerprint,
    latest_records_per_date,
    id_window,
)
from tierlake.sources.inputs import read_input


def transitions(snapshots: DataFrame) -> DataFrame:
    """Count transitions between types, with the mean number of days spent in the previous type."""
    record, window = F.col("record"), id_window()
    run_starts = (
        latest_records_per_date(snapshots, "brewery_type")
        .withColumn("before", F.lag(record).over(window))
        .filter(~F.col("before").eqNullSafe(record))
    )
    return (
        run_starts.withColumn("stay", F.datediff(DATE, F.lag(DATE).over(window)))
        .filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.brewery_type").alias("from_type"),
            record["brewery_type"].alias("to_type"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("id").alias("listings"),
            F.avg("stay").alias("mean_stay_days"),
        )
    )


def presence_gaps(snapshots: DataFrame) -> DataFrame:
    """Return each gap between an id's appearances, and whether its record changed across the gap."""
    date_no = Calendar(snapshots).number_of(DATE)
    window = id_window()
    gaps = latest_records_per_date(snapshots, fingerprint(DETAILS)).select(
        "id",
        F.lag(DATE).over(window).alias("last_seen"),
        F.col(DATE).alias("back_on"),
        (date_no - F.lag(date_no).over(window) - 1).alias("missed_snapshots"),
        (F.lag("record").over(window) != F.col("record")).alias("came_back_changed"),
    )
    return gaps.filter(F.col("missed_snapshots") > 0)


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to micro."""
    return transitions(read_input(spark, data_dir, "brewery_snapshots"))


def find_presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that disappeared and reappeared, which suggests missed pages, not closures."""
    return presence_gaps(read_input(spark, data_dir, "brewery_snapshots"))
