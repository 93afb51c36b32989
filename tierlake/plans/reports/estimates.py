"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.listings import STATE_COLUMN, silver_state
from tierlake.operators.crawls import REQUEST
from tierlake.operators.snapshots import DATE
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The count error per city is at most 3.5 * total rows / MAX_TRACKED_CITIES.
MAX_TRACKED_CITIES = 10_000


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ids per state and day.

    Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("id"), SKETCH_PRECISION).alias("sketch")
    return (
        snapshots.filter(F.col("id").isNotNull())
        .groupBy(silver_state(), DATE)
        .agg(sketch)
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ids per state by day, by week and overall."""
    day = F.col(DATE)
    period_starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": F.lit(None).cast("date"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select(
            STATE_COLUMN,
            "sketch",
            F.explode(periods).alias("period_kind", "period_start"),
        )
        .groupBy(STATE_COLUMN, "period_kind", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listings"))
    )


def compute_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per run date and result class."""
    status = F.col("status")
    result_class = (
        F.when(status.isNull(), "timeout").when(status >= 400, "error").otherwise("ok")
    )
    probabilities = list(LATENCY_QUANTILES.values())
    quantiles = F.percentile_approx("elapsed_ms", probabilities, QUANTILE_ACCURACY)
    return (
        responses.filter(F.col("elapsed_ms").isNotNull())
        .select(*REQUEST, result_class.alias("result_class"), "elapsed_ms")
        .distinct()
        .groupBy("run_date", "result_class")
        .agg(
            F.count("*").alias("requests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def find_frequent_cities(df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return every city whose fraction of rows is at least `min_support`.

    False positives are possible, but none below `0.8 * min_support`. Runs in a single pass with a
    frequent-items sketch per task; no input rows are shuffled.
    """
    threshold = 0.9 * min_support
    city_key = F.to_json(F.array("country", "city"))
    frequent_items = F.call_function(
        "approx_top_k",
        city_key,
        F.lit(int(2 / threshold)),
        F.lit(max(MAX_TRACKED_CITIES, int(50 / min_support))),
    )
    location = F.from_json("item", "array<string>")
    return (
        df.dropna(subset=["country", "city"])
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent"), "total_rows")
        .filter(F.col("count") >= threshold * F.col("total_rows"))
        .select(
            location[0].alias("country"),
            location[1].alias("city"),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily sketches to gold and estimate distinct listings per period from the sketches."""
    sketches = build_daily_sketches(read_input(spark, data_dir, "brewery_snapshots"))
    return estimate_distinct_per_period(
        Lake(spark, lake_root).save("gold", "id_sketches", sketches).read()
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily source API latency percentiles, for tuning timeouts and spotting slow days."""
    return compute_latency_percentiles(read_input(spark, data_dir, "api_responses"))


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cities in the snapshots to detect skew before partitioning by city."""
    return find_frequent_cities(read_input(spark, data_dir, "brewery_snapshots"))
