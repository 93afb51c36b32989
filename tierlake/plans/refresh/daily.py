"""End-to-end refreshes for four source types. Stages pass data through the persisted layers."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.crawls import MAX_ATTEMPTS
from tierlake.plans.crawls.ingest import ingest, snapshot_records
from tierlake.plans.refresh.landing import land_lines, land_rows, landed_rows
from tierlake.plans.refresh.refine import refine, refine_files
from tierlake.plans.refresh.runs import Run, run_stages
from tierlake.plans.refresh.summarise import summarise
from tierlake.session import repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.rest import DEFAULT_POLICY, FetchPolicy, Transport, crawl_feeds


def _crawl_stages(
    responses: Callable[[], DataFrame],
    lake: Lake,
    spec: DatasetSpec,
    max_attempts: int = MAX_ATTEMPTS,
) -> dict[str, Callable[[], int]]:
    """Build the bronze, silver and gold stages for a request log.

    A feed retains its existing data if its crawl or a cast fails.
    """

    def ingest_bronze() -> int:
        return ingest(
            responses(), lake, spec, check_casts=True, attempts=max_attempts
        ).records

    return {
        "bronze": ingest_bronze,
        "silver": lambda: refine(snapshot_records(lake, spec), lake, spec),
        "gold": lambda: summarise(lake, spec).groups_written,
    }


def refresh_from_endpoints(
    feeds: DataFrame,
    run_date: date,
    lake: Lake,
    spec: DatasetSpec = LISTINGS,
    run: Run | None = None,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport | None = None,
) -> dict[str, int]:
    """Crawl each `feed_id` at its `endpoint` and refresh. A resumed run does not crawl again."""

    def crawl() -> DataFrame:
        return crawl_feeds(feeds, run_date, policy, transport)

    return run_stages(lake, _crawl_stages(crawl, lake, spec, policy.attempts), run)


def refresh_from_crawls(
    responses: DataFrame,
    lake: Lake,
    spec: DatasetSpec = LISTINGS,
    run: Run | None = None,
) -> dict[str, int]:
    """Refresh from a recorded request log."""
    return run_stages(lake, _crawl_stages(lambda: responses, lake, spec), run)


def refresh_from_lines(
    lines: DataFrame, lake: Lake, spec: DatasetSpec = LISTINGS, run: Run | None = None
) -> dict[str, int]:
    """Refresh from JSON Lines input, skipping any file that contains an invalid line."""
    stages = {
        "bronze": lambda: land_lines(lines, lake, spec),
        "silver": lambda: refine_files(lake, spec),
        "gold": lambda: summarise(lake, spec).groups_written,
    }
    return run_stages(lake, stages, run)


def refresh_from_rows(
    rows: DataFrame,
    lake: Lake,
    spec: DatasetSpec = LISTINGS,
    run: Run | None = None,
    strict: bool = True,
) -> dict[str, int]:
    """Refresh from any DataFrame. Unless `strict`, values that fail to cast become null."""
    stages = {
        "bronze": lambda: land_rows(rows, lake, spec),
        "silver": lambda: refine(landed_rows(lake, spec).read(), lake, spec, strict),
        "gold": lambda: summarise(lake, spec).groups_written,
    }
    return run_stages(lake, stages, run)


def full_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run the full daily pipeline on the recorded API responses and return the gold table."""
    lake = Lake(spark, lake_root)
    refresh_from_crawls(read_input(spark, data_dir, "api_responses"), lake)
    return lake.gold(LISTINGS).read()


def refresh_other_dataset(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the orders dataset and return its gold counts by status and priority."""
    orders = read_input(spark, data_dir, "orders")
    spec = DatasetSpec(
        name="orders",
        schema=orders.schema,
        partition_column="o_orderpriority",
        group_keys=("o_orderstatus", "o_orderpriority"),
        counted="o_custkey",
        measure="order_count",
        fills={"o_orderpriority": "UNKNOWN"},
    )
    lake = Lake(spark, lake_root)
    refresh_from_rows(repartition_small_scan(orders), lake, spec)
    return lake.gold(spec).read()
