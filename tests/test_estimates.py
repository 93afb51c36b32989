"""Tests that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from tests.comparison import row_multiset, read_raw_rows, run_sql
from tierlake.plans.quality.listings import state_sample
from tierlake.plans.reports import estimates
from tierlake.plans.sql import SILVER_LISTINGS, SILVER_SNAPSHOTS
from tierlake.sources.inputs import read_input


def query_as_dict(data_dir: str, sql: str) -> dict:
    """Run a query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_approx_distinct_listings_are_close_to_exact_counts(spark, data_dir):
    starts = {
        "day": "snapshot_date",
        "week": "date_trunc('week', snapshot_date)",
        "all": "NULL",
    }
    per_period_sql = " UNION ALL ".join(
        f"""SELECT state_province, '{kind}', CAST({start} AS DATE), count(DISTINCT id)
        FROM {SILVER_SNAPSHOTS} WHERE id IS NOT NULL GROUP BY 1, 2, 3"""
        for kind, start in starts.items()
    )
    exact = query_as_dict(data_dir, per_period_sql)
    actual = estimates.approx_distinct_listings(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(exact.keys())
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]]) for row in actual
    )


def test_daily_sketches_stay_small_and_merge_overlapping_ids(spark):
    snapshots_df = spark.range(200_000).select(
        (F.col("id") % 150_000).cast("string").alias("id"),
        F.lit("Marrowvale").alias("state_province"),
        F.date_from_unix_date((F.col("id") / 100_000).cast("int")).alias(
            "snapshot_date"
        ),
    )
    sketches_df = estimates.build_daily_sketches(snapshots_df)
    assert all(len(row["sketch"]) < 20_000 for row in sketches_df.collect())
    overall = (
        estimates.estimate_distinct_per_period(sketches_df)
        .filter("period_kind = 'all'")
        .first()
    )
    assert abs(overall["approx_listings"] - 150_000) <= 0.05 * 150_000


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies = query_as_dict(
        data_dir,
        """SELECT run_date, if(status IS NULL, 'timeout', if(status >= 400, 'error', 'ok')),
            list(elapsed_ms ORDER BY elapsed_ms)
        FROM (SELECT DISTINCT * FROM api_responses) WHERE elapsed_ms IS NOT NULL GROUP BY 1, 2""",
    )
    actual = estimates.approx_fetch_latency(spark, data_dir).collect()
    assert {row[:2]: row["requests"] for row in actual} == {
        k: len(v) for k, v in latencies.items()
    }
    for row in actual:
        values = latencies[row[:2]]
        for name, quantile in estimates.LATENCY_QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_busiest_cities_include_frequent_and_exclude_infrequent_cities(spark, data_dir):
    cities = [
        (row["country"], row["city"])
        for row in read_raw_rows(data_dir, "brewery_snapshots")
    ]
    exact = Counter(city for city in cities if None not in city)
    total = exact.total()
    actual = {
        row[:2]: row
        for row in estimates.approx_busiest_cities(spark, data_dir).collect()
    }
    assert {
        city for city, count in exact.items() if count >= 0.005 * total
    } <= actual.keys()
    for city, row in actual.items():
        assert exact[city] >= 0.004 * total
        assert abs(row["approx_rows"] - exact[city]) <= 0.001 * total
        assert row["total_rows"] == total


def test_frequent_city_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    city = F.when(F.col("id") % 200 == 0, "Portwick").otherwise(
        F.col("id").cast("string")
    )
    cities_df = spark.range(100_000).select(
        F.lit("Norland").alias("country"), city.alias("city")
    )
    (row,) = estimates.find_frequent_cities(cities_df).collect()
    assert row["city"] == "Portwick" and abs(row["approx_rows"] - 500) <= 100


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    listings_df = read_input(spark, data_dir, "breweries")
    sample = row_multiset(state_sample(listings_df))
    assert sample == row_multiset(state_sample(listings_df.repartition(5, "name")))

    members_sql = "list(record_no ORDER BY record_no)"
    strata = query_as_dict(
        data_dir,
        f"SELECT state_province, {members_sql} FROM {SILVER_LISTINGS} GROUP BY 1",
    )
    sample_sizes = Counter(state for _, state, _, _ in sample)
    for (state,), stratum in strata.items():
        assert sample_sizes[state] == min(
            len(stratum), max(5, math.ceil(len(stratum) / 50))
        )
    assert math.isclose(sum(weight for *_, weight in sample), listings_df.count())
    relative_ranks = [
        (strata[state,].index(record_no) + 0.5) / size
        for record_no, state, size, _ in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )
