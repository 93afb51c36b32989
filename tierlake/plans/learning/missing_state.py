"""Predict a listing's state from its coordinates, postal code, city and country.

Location and state cardinality is too high for an in-memory model, so the model is a lookup table.
Each feature, such as a city or grid cell, votes for its most frequent state, weighted by how
reliably it predicts that state. Training is an aggregation and scoring is a join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import folded
from tierlake.listings import STATE_COLUMN, with_coordinates
from tierlake.operators.counts import most_frequent
from tierlake.operators.joins import skew_join
from tierlake.plans.learning import models
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

POSTAL_AREA_LENGTHS = (2, 3, 5)
CELLS_PER_DEGREE = (0.25, 1, 4, 16)
# Scale votes to integers so that their sum does not depend on summation order.
VOTE_SCALE = 1000
# Added to every training row; provides the default prediction when no other feature matches.
FALLBACK_FEATURE = "anywhere"


def clues() -> Column:
    """Build an array of a listing's location features at several granularities."""
    country, city, postal_code = map(
        folded, map(F.col, ("country", "city", "postal_code"))
    )

    def encode(prefix: str, *cols: Column) -> Column:
        return F.concat(
            F.lit(prefix), *(F.concat(F.lit("|"), col.cast("string")) for col in cols)
        )

    def encode_grid_cell(resolution: float) -> Column:
        indices = [
            F.floor(F.col(name) * resolution) for name in ("latitude", "longitude")
        ]
        return F.when(F.col("located"), encode(f"cell{resolution}", *indices))

    features = F.array(
        encode("country", country),
        encode("city", city),
        encode("city_in", country, city),
        *(
            encode(f"postal{n}", country, F.substring(postal_code, 1, n))
            for n in POSTAL_AREA_LENGTHS
        ),
        *map(encode_grid_cell, CELLS_PER_DEGREE),
    )
    return F.array_compact(features)


def train(train_df: DataFrame) -> DataFrame:
    """Compute each feature's most frequent `state` and `vote` (scaled negative log error rate)."""
    reliability = F.max("count") / (F.sum("count") + 1)
    return (
        train_df.select(
            F.explode(F.array_append("clues", FALLBACK_FEATURE)).alias("clue"), "label"
        )
        .groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            most_frequent(F.col("label"), F.col("count")).alias("state"),
            F.ceil(-VOTE_SCALE * F.log(1 - reliability)).alias("vote"),
        )
    )


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_state`, the state with the highest total vote weight."""
    fallback = model.filter(F.col("clue") == FALLBACK_FEATURE).first()
    predictions = (
        skew_join(
            df.select("record_no", F.explode("clues").alias("clue")), model, ["clue"]
        )
        .groupBy("record_no", "state")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("record_no")
        .agg(most_frequent(F.col("state"), F.col("votes")).alias("predicted_state"))
    )
    default_state = fallback["state"] if fallback else "unknown"
    return df.join(predictions, "record_no", "left").fillna(
        {"predicted_state": default_state}
    )


def infer_states(listings: DataFrame, lake: Lake) -> DataFrame:
    """Train the model and predict the state of held-out and unlabelled rows."""
    dataset = materialise(
        with_coordinates(listings)
        .select(
            "record_no",
            folded(F.col(STATE_COLUMN)).alias("label"),
            clues().alias("clues"),
        )
        .withColumn("row_kind", models.row_kind(F.col("label"), "record_no"))
    )
    is_training = models.is_kind(models.TRAINING)
    path = models.new_model_path(lake, "state")
    train(dataset.filter(is_training)).write.parquet(path)

    scored = score(dataset.filter(~is_training), lake.spark.read.parquet(path))
    scored = materialise(
        scored.select("record_no", "row_kind", "label", "predicted_state")
    )
    metrics = models.held_out_accuracy(scored, accuracy=F.col("predicted_state"))
    lake.report_figures("state_model", model=path, **metrics)
    return scored.drop("label")


def predict_missing_state(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Impute the state from other location fields for listings that would default to UNKNOWN."""
    return infer_states(
        read_input(spark, data_dir, "breweries"), Lake(spark, lake_root)
    )
