"""Derive page and crawl status from a request log.

A crawl is one feed on one run date. Each page uses its first successful attempt: a status below
400 and a body that is a JSON array of objects. A crawl is complete when every page from 1 to its
first empty page has a successful response; anything logged beyond that page is ignored.

Response bodies are reduced to a few metrics at read time. All later steps are aggregations and
skew-tolerant joins, so no crawl is ever collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.dataset import DatasetSpec
from tierlake.functions.payloads import (
    parse_records,
    split_json_array,
    wrap_with_lineage,
)
from tierlake.operators.clean import fails_cast, with_column_no_pushdown
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join

CRAWL = ("feed_id", "run_date")
PAGE = (*CRAWL, "page")
REQUEST = (*PAGE, "attempt")
MAX_ATTEMPTS = 3


def classify_responses(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add `records` (`fields` as strings) and `record_count` on success, or `error` on failure."""
    status = F.col("status")
    records = F.when(status < 400, parse_records(F.col("body"), fields))
    error = (
        F.when(status.isNull(), "timeout")
        .when(status >= 400, "http")
        .when(F.col("records").isNull(), "bad_body")
    )
    return with_column_no_pushdown(responses, "records", records).withColumns(
        {"record_count": F.array_size("records"), "error": error}
    )


def first_success(*columns: Column | str, attempts: int = MAX_ATTEMPTS) -> Column:
    """Aggregate classified responses to a struct of the first success's `attempt` and `columns`."""
    succeeded = (
        F.col("attempt").between(1, attempts) & F.col("record_count").isNotNull()
    )
    return F.min_by(F.struct("attempt", *columns), F.when(succeeded, F.col("attempt")))


def first_successful_responses(
    classified: DataFrame, *columns: Column | str, attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each logged page's first successful `attempt`, with its `record_count` and `columns`.

    These are all null for a page with no successful attempt.
    """
    projected = classified.select(*REQUEST, "record_count", *columns)
    response = first_success(*projected.columns[len(REQUEST) :], attempts=attempts)
    return (
        projected.groupBy(*PAGE).agg(response.alias("answer")).select(*PAGE, "answer.*")
    )


def count_uncastable_records(spec: DatasetSpec) -> Column:
    """Count the records in a classified response with a value that cannot be cast to its type."""
    uncastable = F.filter("records", lambda record: fails_cast(record, spec))
    return F.array_size(uncastable).alias("uncastable")


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Return each crawl's `stop_page` (its first empty or unsuccessful page) and `complete` flag.

    The stop page may be missing from the log, but it is either page 1 or follows a logged page.
    """
    page = F.col("page").cast("long")
    null_int = F.lit(None).cast("int")

    def make_candidate(page_number: Column, record_count: Column) -> Column:
        return F.struct(page_number.alias("page"), record_count.alias("record_count"))

    candidates = F.array(
        make_candidate(page, F.col("record_count")),
        make_candidate(page + 1, null_int),
        make_candidate(F.lit(1), null_int),
    )
    return (
        pages.select(*CRAWL, F.inline(candidates))
        .filter(F.col("page") >= 1)
        .groupBy(*PAGE)
        .agg(F.max("record_count").alias("record_count"))
        .filter(F.coalesce("record_count", F.lit(0)) == 0)
        .groupBy(*CRAWL)
        .agg(
            F.min("page").cast("int").alias("stop_page"),
            F.min_by(F.col("record_count").isNotNull(), "page").alias("complete"),
        )
    )


def is_ready() -> Column:
    """Check that a page is in the contiguous run of successes from page 1. Requires `stop_page`."""
    return (
        F.col("page").between(1, F.col("stop_page")) & F.col("record_count").isNotNull()
    )


def ready_pages(pages: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Return the ready pages of the crawls in `stop_pages`, each with its crawl's `stop_page`."""
    return skew_join(pages, stop_pages.select(*CRAWL, "stop_page"), CRAWL).filter(
        is_ready()
    )


def ready_total(column: str) -> Column:
    return total(F.when(is_ready(), F.col(column))).alias(column)


def crawl_status(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each crawl's `stop_page`, `complete` flag, ready `record_count` and `aggregates`.

    `pages` is read twice, so it should be materialised.
    """
    return (
        skew_join(pages, find_stop_pages(pages), CRAWL)
        .groupBy(*CRAWL, "stop_page", "complete")
        .agg(ready_total("record_count"), *aggregates)
    )


def record_lines(
    responses: DataFrame, lineage_cols: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode successful responses to one JSON `line` per record, with lineage and `record_pos`."""
    records = responses.select(
        "*", F.posexplode(split_json_array(F.col("body"))).alias("at", "text")
    )
    numbered = records.withColumn("record_pos", F.col("at") + 1)
    return numbered.select(
        wrap_with_lineage(F.col("text"), [*lineage_cols, "record_pos"]).alias("line"),
        *keep_cols
    )
