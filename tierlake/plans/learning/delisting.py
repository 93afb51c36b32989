"""Predict from historical snapshots which listings will be delisted within a week."""

import bisect
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import folded, is_blank
from tierlake.operators.joins import skew_join
from tierlake.operators.snapshots import DATE, Calendar, latest_records_per_date
from tierlake.plans.learning import models
from tierlake.plans.quality.loads import ACCEPTED, validate_snapshots
from tierlake.session import materialise, create_local_dataframe
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

HORIZON = timedelta(days=7)
OPTIONAL_FIELDS = ("address_1", "longitude", "phone", "website_url")
FEATURES = ("kind", *(f"lacks_{field}" for field in OPTIONAL_FIELDS))
REG_PARAM = 0.0002
RESULT_SCHEMA = "id string, cutoff_date date, delisted boolean, risk double"


def snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Build one feature row per id and snapshot date."""
    brewery_type = F.coalesce(folded(F.col("brewery_type")), F.lit("")).alias("kind")
    blank_flags = [
        is_blank(F.col(c)).cast("double").alias(f"lacks_{c}") for c in OPTIONAL_FIELDS
    ]
    return latest_records_per_date(snapshots, brewery_type, *blank_flags).select(
        "id", DATE, "record.*"
    )


def training_examples(features: DataFrame, statuses: Mapping[date, str]) -> DataFrame:
    """Label rows by whether the id is absent in the first accepted snapshot 7+ days later."""
    accepted_dates = sorted(
        day for day, status in statuses.items() if status == ACCEPTED
    )
    outcome_dates = [
        (day, accepted_dates[idx])
        for day in statuses
        if (idx := bisect.bisect_left(accepted_dates, day + HORIZON))
        < len(accepted_dates)
    ]
    date_lookup = create_local_dataframe(
        features.sparkSession, outcome_dates, f"{DATE} date, outcome_date date"
    )
    still_listed = features.select(
        "id", F.col(DATE).alias("outcome_date"), F.lit(False).alias("label")
    )
    return (
        skew_join(features, date_lookup, [DATE])
        .join(still_listed, ["id", "outcome_date"], "left")
        .fillna({"label": True})
    )


def delisting_risks(snapshots: DataFrame, lake: Lake, cutoff: date) -> DataFrame:
    """Train on snapshots up to `cutoff` and predict the `risk` of each id listed on that date.

    Absence from a snapshot that fails validation is not evidence of delisting, so the label comes
    from the next accepted one. Rejected dates and their statuses go to `audit/delisting_labels`.
    """
    history = snapshots.filter(F.col(DATE) <= cutoff)
    statuses = {day: status for day, _, _, status, _ in validate_snapshots(history)}
    rejected = {
        str(day): status for day, status in statuses.items() if status != ACCEPTED
    }
    lake.report_figures("delisting_labels", dates_left_out=rejected)
    features = materialise(snapshot_features(history))
    path = models.new_model_path(lake, "delisting")
    models.fit_logistic(
        training_examples(features, statuses), FEATURES, path, REG_PARAM
    )
    return models.with_probability(
        features.filter(F.col(DATE) == cutoff), path, "risk"
    ).select("id", "risk")


def backtest(snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Predict as of at least a week before the last snapshot and evaluate on actual outcomes."""
    dates = Calendar(snapshots).dates
    cutoff = max((day for day in dates if dates[-1] - day >= HORIZON), default=None)
    if cutoff is None:
        return create_local_dataframe(lake.spark, [], RESULT_SCHEMA)

    active_ids = snapshots.filter(F.col(DATE) == dates[-1]).select("id").distinct()
    scored = materialise(
        delisting_risks(snapshots, lake, cutoff)
        .join(active_ids.withColumn("delisted", F.lit(False)), "id", "left")
        .fillna({"delisted": True})
        .select("id", F.lit(cutoff).alias("cutoff_date"), "delisted", "risk")
    )
    outcomes = scored.select("risk", F.col("delisted").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(outcomes)
    lake.report_figures("delisting_model", cutoff_date=str(cutoff), area_under_roc=auc)
    return scored


def predict_delisting(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Score listings by delisting risk to prioritise verification."""
    return backtest(
        read_input(spark, data_dir, "brewery_snapshots"), Lake(spark, lake_root)
    )
