"""Shared ML utilities for train/holdout splitting, model fitting, persistence and scoring."""

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.counts import most_frequent
from tierlake.session import materialise, create_local_dataframe
from tierlake.sources.lake import Lake

TRAINING = "training"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"
HOLD_OUT_ONE_IN = 5
PRIOR_WEIGHT = 0.01

# Round scores because the last digits of floating-point sums vary between runs.
SCORE_DIGITS = 6


def row_kind(label: Column, id_col: str) -> Column:
    """Assign a deterministic split, holding out labelled rows whose id is a multiple of five."""
    is_held_out = F.col(id_col) % HOLD_OUT_ONE_IN == 0
    return (
        F.when(label.isNull(), UNLABELLED)
        .when(is_held_out, HELD_OUT)
        .otherwise(TRAINING)
    )


def is_kind(split: str) -> Column:
    return F.col("row_kind") == split


def new_model_path(lake: Lake, name: str) -> str:
    return f"{lake.root}/models/{name}/{time.time_ns()}"


def most_frequent_label(train_df: DataFrame) -> str | None:
    counts = train_df.groupBy("label").count()
    return counts.agg(most_frequent(F.col("label"), F.col("count"))).first()[0]


def held_out_accuracy(
    scored: DataFrame, **predictions: Column
) -> dict[str, float | None]:
    """Return the held-out row count and the accuracy of each prediction column on those rows."""
    accuracies = [
        F.avg((col == F.col("label")).cast("int")).alias(name)
        for name, col in predictions.items()
    ]
    metrics = scored.filter(is_kind(HELD_OUT)).agg(
        F.count("*").alias("held_out"), *accuracies
    )
    return metrics.first().asDict()


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], path: str, reg_param: float
) -> None:
    """Fit and save a logistic regression for a boolean `label` on numeric and string features.

    Identical examples are aggregated into one weighted row to keep iterations cheap. A low-weight
    pseudo-example per class keeps the model defined when the input is single-class or empty.
    """
    weighted = df.groupBy(
        *feature_cols, F.col("label").cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    prior_rows = [(0.0, PRIOR_WEIGHT), (1.0, PRIOR_WEIGHT)]
    prior = create_local_dataframe(
        df.sparkSession, prior_rows, "label double, weight double"
    )
    train_df = weighted.unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=2**14
        ),
        LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False
        ),
    ]
    Pipeline(stages=stages).fit(materialise(train_df.orderBy(*train_df.columns))).save(
        path
    )


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from the logistic regression model saved at `path`."""
    probability = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    renamed = df.withColumnRenamed("label", "known_label")
    scored = (
        PipelineModel.load(path)
        .transform(renamed)
        .withColumnRenamed("known_label", "label")
    )
    return scored.select(*df.columns, probability.alias(output_col))
