"""Crawl monitoring: the run ledger, failure alerts, and duplicates caused by pagination drift."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators import crawls
from tierlake.operators.clean import to_silver
from tierlake.operators.counts import gold_counts, total
from tierlake.operators.crawls import CRAWL
from tierlake.session import materialise, repartition_small_scan
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake

log = logging.getLogger(__name__)


def run_ledger(responses: DataFrame, spec: DatasetSpec = LISTINGS) -> DataFrame:
    """Return each crawl's refresh outcome and its row count in each layer."""
    gold_fields = list(dict.fromkeys([spec.counted, *spec.group_keys]))
    classified = crawls.classify_responses(
        responses, list(dict.fromkeys(gold_fields + spec.typed_fields))
    )
    pages = materialise(
        crawls.first_successful_responses(
            classified, crawls.count_uncastable_records(spec), "records"
        )
    )
    runs = materialise(crawls.crawl_status(pages, crawls.ready_total("uncastable")))
    succeeded = F.col("complete") & (F.col("uncastable") == 0)

    raw = crawls.ready_pages(pages, runs.filter(succeeded)).select(
        *CRAWL, F.inline("records")
    )
    gold = (
        gold_counts(to_silver(raw, spec, keep=CRAWL), spec, per=CRAWL)
        .groupBy(*CRAWL)
        .agg(F.count("*").alias("groups"), F.sum(spec.measure).alias("counted"))
    )
    outcome = F.when(succeeded, "done").when(F.col("complete"), "refine_failed")
    return runs.join(gold, list(CRAWL), "left").select(
        *CRAWL,
        outcome.otherwise("ingest_failed").alias("outcome"),
        F.when(F.col("complete"), F.col("record_count")).alias("bronze_rows"),
        F.when(succeeded, F.col("record_count")).alias("silver_rows"),
        F.when(succeeded, F.coalesce("groups", F.lit(0))).alias("gold_rows"),
        F.when(succeeded, F.coalesce("counted", F.lit(0))).alias("gold_total"),
    )


def failed_crawls(responses: DataFrame) -> DataFrame:
    """Return each incomplete crawl, with its failed page and its feed's consecutive failures."""
    pages = materialise(
        crawls.first_successful_responses(crawls.classify_responses(responses))
    )
    # A feed has one crawl a day, so these windows stay small.
    running_window = Window.partitionBy("feed_id").orderBy("run_date")
    streak_window = Window.partitionBy("feed_id", "last_good_date").orderBy("run_date")
    success_date = F.when(F.col("complete"), F.col("run_date"))
    return (
        crawls.crawl_status(pages)
        .withColumn("last_good_date", F.max(success_date).over(running_window))
        .filter(~F.col("complete"))
        .select(
            *CRAWL,
            F.col("stop_page").alias("failed_page"),
            F.col("record_count").alias("records_before"),
            "last_good_date",
            F.row_number().over(streak_window).alias("failures_in_a_row"),
        )
    )


def raise_alerts(responses: DataFrame, lake: Lake) -> DataFrame:
    """Append failed crawls that have no alert yet to `audit/crawl_alerts`; return all alerts."""
    failures = failed_crawls(responses)
    alerts = lake.audit("crawl_alerts", failures.schema)
    if alert_count := alerts.append(
        failures.join(alerts.read_for_update(), list(CRAWL), "anti")
    ):
        log.error("%d crawls failed, listed in %s", alert_count, alerts.path)
    return alerts.read()


def page_overlap(responses: DataFrame, key: str = "id") -> DataFrame:
    """Count duplicate records by `key`, and keys on multiple pages, for each complete crawl."""
    classified = crawls.classify_responses(responses, [key])
    pages = materialise(
        crawls.first_successful_responses(
            classified, F.col("records")[key].alias("ids")
        )
    )
    # Keep the empty page as a row with a null position, so that empty crawls are reported too.
    records = crawls.ready_pages(
        pages, crawls.find_stop_pages(pages).filter("complete")
    ).select(*CRAWL, "stop_page", "page", F.posexplode_outer("ids").alias("at", "id"))
    id_counts = records.groupBy(*CRAWL, "stop_page", "id").agg(
        F.count("at").alias("copies"),
        (F.min("page") < F.max("page")).alias("several_pages"),
    )
    has_id = F.col("id").isNotNull()
    return id_counts.groupBy(
        *CRAWL, (F.col("stop_page") - 1).cast("long").alias("page_count")
    ).agg(
        total("copies").alias("records"),
        F.count("id").alias("distinct_ids"),
        total(F.when(has_id, F.col("copies") - 1)).alias("surplus_records"),
        F.count_if(has_id & F.col("several_pages")).alias("ids_on_several_pages"),
    )


def refresh_stage_counts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the ledger of all recorded daily runs to `audit/run_ledger`."""
    ledger = run_ledger(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )
    return Lake(spark, lake_root).report("run_ledger", ledger, logging.INFO).read()


def alert_failed_crawls(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Raise one alert for every recorded crawl that failed."""
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    return raise_alerts(responses, Lake(spark, lake_root))


def audit_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duplicates that pagination drift added to each complete crawl."""
    return page_overlap(
        repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    )
