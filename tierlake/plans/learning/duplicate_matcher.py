"""Train a duplicate classifier on manually labelled record pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.contacts import phone_digits, site_key, website_host
from tierlake.functions.geo import distance_km
from tierlake.functions.text import folded, jaccard, name_key, trigrams, words
from tierlake.listings import STATE_COLUMN, with_coordinates
from tierlake.plans.learning import models
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

MATCH_THRESHOLD = 0.5
SAME_LOCATION_KM = 0.2
REG_PARAM = 0.001


def _exact_keys() -> dict[str, Column]:
    return {
        "id": F.col("id"),
        "phone": phone_digits(F.col("phone")),
        "site": site_key(F.col("website_url")),
        "host": website_host(F.col("website_url")),
        "postal_code": folded(F.col("postal_code")),
        "city": folded(F.col("city")),
        "state": folded(F.col(STATE_COLUMN)),
    }


def _token_sets() -> dict[str, Column]:
    return {
        "name_trigrams": trigrams(name_key(F.col("name"))),
        "name_words": words(F.col("name")),
        "address_trigrams": trigrams(name_key(F.coalesce("address_1", "street"))),
    }


def _comparison_features(left: Column, right: Column) -> dict[str, Column]:
    """Build symmetric similarity features from -1 (mismatch) to 1 (match), with 0 for nulls."""
    distance = distance_km(left["north"], left["east"], right["north"], right["east"])
    similarities = {
        **{name: left[name] == right[name] for name in _exact_keys()},
        **{
            name: F.round(jaccard(left[name], right[name]), 2) for name in _token_sets()
        },
        "spot": distance <= SAME_LOCATION_KM,
    }
    return {
        f"same_{name}": F.coalesce(2 * value.cast("double") - 1, F.lit(0.0))
        for name, value in similarities.items()
    }


def compare_pairs(pairs: DataFrame, listings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return pairs with their features and the feature names; drop pairs with a missing record."""
    record_nos = pairs.select(
        F.explode(F.array("left_no", "right_no")).alias("record_no")
    ).distinct()
    fields = {
        **_exact_keys(),
        **_token_sets(),
        "north": F.when(F.col("located"), F.col("latitude")),
        "east": F.when(F.col("located"), F.col("longitude")),
    }
    record = F.struct(*(expr.alias(name) for name, expr in fields.items())).alias(
        "record"
    )
    paired_listings = with_coordinates(listings.join(record_nos, "record_no"))
    records = materialise(paired_listings.select("record_no", record))
    features = _comparison_features(F.col("left"), F.col("right"))
    pair_features = (
        pairs.join(records.toDF("left_no", "left"), "left_no")
        .join(records.toDF("right_no", "right"), "right_no")
        .withColumns(features)
    )
    return pair_features.drop("left", "right"), list(features)


def _held_out_metrics(scored: DataFrame) -> dict[str, float | None]:
    true_positives = F.count_if(F.col("predicted_same") & F.col("label"))
    predicted_positives = F.count_if("predicted_same")
    actual_positives = F.count_if("label")
    metrics = scored.filter(models.is_kind(models.HELD_OUT)).agg(
        F.count("*").alias("held_out"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )
    return metrics.first().asDict()


def match_pairs(match_labels: DataFrame, listings: DataFrame, lake: Lake) -> DataFrame:
    """Fit a logistic regression to `is_same` and score the held-out and unlabelled pairs."""
    pairs = match_labels.withColumnRenamed("is_same", "label")
    pairs = pairs.withColumn("row_kind", models.row_kind(F.col("label"), "pair_id"))
    pair_features, feature_cols = compare_pairs(pairs, listings)
    pair_features = materialise(pair_features)

    is_training = models.is_kind(models.TRAINING)
    path = models.new_model_path(lake, "matcher")
    models.fit_logistic(
        pair_features.filter(is_training), feature_cols, path, REG_PARAM
    )
    scored = materialise(
        models.with_probability(pair_features.filter(~is_training), path, "match_score")
        .select("pair_id", "left_no", "right_no", "row_kind", "label", "match_score")
        .withColumn("predicted_same", F.col("match_score") >= MATCH_THRESHOLD)
    )
    lake.report_figures("matcher_model", model=path, **_held_out_metrics(scored))
    return scored.drop("label")


def learn_duplicate_matcher(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Train on the labelled listing pairs to classify the unlabelled ones."""
    match_labels = read_input(spark, data_dir, "match_labels")
    return match_pairs(
        match_labels, read_input(spark, data_dir, "breweries"), Lake(spark, lake_root)
    )
