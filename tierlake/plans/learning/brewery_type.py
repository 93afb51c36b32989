"""Predict a listing's brewery type from its name tokens and missing fields."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import folded, is_blank, words
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join
from tierlake.plans.learning import models
from tierlake.session import materialise, materialise_measured, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.storage import literal_path

OPTIONAL_FIELDS = ("address_1", "longitude", "phone", "website_url")
# Terms below this frequency are mostly place names, which do not predict the type.
MIN_ROWS_PER_TERM = 5


def terms() -> Column:
    """Extract the name tokens, the final bigram and a presence flag for each optional field."""
    tokens = words(F.col("name"))
    suffix = F.concat(
        F.lit("ends:"), F.substring_index(F.array_join(tokens, " "), " ", -2)
    )
    presence_flags = [
        F.when(is_blank(F.col(field)), f"lacks:{field}").otherwise(f"has:{field}")
        for field in OPTIONAL_FIELDS
    ]
    return F.array_distinct(F.concat(tokens, F.array(suffix, *presence_flags)))


def _fit(train_df: DataFrame, path: str) -> dict[str, int]:
    """Write term and type counts to Parquet; return the vocabulary size and rare term count."""
    grouped = train_df.select("label", F.explode("terms").alias("term")).groupBy(
        "term", "label"
    )
    is_frequent = F.col("rows") >= MIN_ROWS_PER_TERM
    term_counts, stats = materialise_measured(
        grouped.count()
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("rows"),
        ),
        terms=F.count_if(is_frequent),
        rare_terms=F.count_if(~is_frequent),
    )
    vocabulary = term_counts.filter(is_frequent).drop("rows")
    vocabulary.write.parquet(f"{path}/terms")
    frequencies = vocabulary.select(F.explode("counts").alias("label", "uses"))
    (
        frequencies.unionByName(
            train_df.groupBy("label").count(), allowMissingColumns=True
        )
        .groupBy("label")
        .agg(
            total("count").alias("rows"), (total("uses") + stats["terms"]).alias("mass")
        )
        .write.parquet(f"{path}/types")
    )
    return stats


def _predict(df: DataFrame, path: str) -> DataFrame:
    """Replace `terms` with the most likely type and its probability, using Laplace smoothing."""
    read = df.sparkSession.read.parquet
    keys = df.drop("terms").columns

    def sum_sorted(values: Column) -> Column:
        return F.aggregate(F.sort_array(values), F.lit(0.0), lambda acc, x: acc + x)

    def compute_cost(stats: Column) -> Column:
        neg_log_likelihoods = F.transform(
            "evidence",
            lambda freqs: F.log(stats.mass / (F.nvl(freqs[stats.label], F.lit(0)) + 1)),
        )
        cost = sum_sorted(neg_log_likelihoods) - F.log(stats.rows)
        return F.struct(cost.alias("cost"), stats.label.alias("label"))

    def to_struct(row: Row) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in row.asDict().items())
        )

    class_stats = F.array(
        *map(to_struct, read(literal_path(f"{path}/types")).collect())
    )
    best = F.col("best")
    odds = F.transform("costs", lambda candidate: F.exp(best.cost - candidate.cost))
    exploded_terms = df.select(*keys, F.explode("terms").alias("term"))
    return (
        skew_join(exploded_terms, read(literal_path(f"{path}/terms")), ["term"], "left")
        .groupBy(*keys)
        .agg(F.collect_list("counts").alias("evidence"))
        .withColumn("costs", F.transform(class_stats, compute_cost))
        .withColumn("best", F.array_min("costs"))
        .select(
            *keys,
            best.label.alias("predicted_type"),
            F.round(1 / sum_sorted(odds), models.SCORE_DIGITS).alias("confidence"),
        )
    )


def classify_types(listings: DataFrame, lake: Lake) -> DataFrame:
    """Train a naive Bayes classifier and predict the type of held-out and unlabelled rows.

    The model is stored as count tables, so the vocabulary size is unbounded and training is
    deterministic.
    """
    label = folded(F.col("brewery_type"))
    is_training = models.is_kind(models.TRAINING)
    dataset = materialise(
        listings.select(
            "record_no",
            label.alias("label"),
            terms().alias("terms"),
            models.row_kind(label, "record_no").alias("row_kind"),
        )
    )
    train_df = dataset.filter(is_training)
    scoring_df = dataset.filter(~is_training)
    majority_class = models.most_frequent_label(train_df)
    if majority_class is None:
        defaults = {"predicted_type": F.lit("unknown"), "confidence": F.lit(0.0)}
        return scoring_df.select("record_no", "row_kind").withColumns(defaults)

    path = models.new_model_path(lake, "brewery_type")
    vocab_stats = _fit(train_df, path)
    scored = materialise(_predict(scoring_df, path))
    metrics = models.held_out_accuracy(
        scored, accuracy=F.col("predicted_type"), baseline=F.lit(majority_class)
    )
    lake.report_figures("brewery_type_model", model=path, **vocab_stats, **metrics)
    return scored.drop("label")


def predict_brewery_type(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Train a classifier on the other listing fields to predict missing brewery types."""
    return classify_types(
        repartition_small_scan(read_input(spark, data_dir, "breweries")),
        Lake(spark, lake_root),
    )
