"""Crawl paginated JSON endpoints from executors, with rate limiting.

An endpoint's pages are assigned round-robin to `lanes` parallel lanes: with four, the first fetches
pages 1, 5, 9 and so on. Each lane stops at its first empty or failed page, so the page count is not
needed up front. Wall-clock time slots are assigned the same way, and a lane only sends requests in
its own slots. This enforces the per-endpoint rate limit without coordination between tasks, even
after a task retry. It requires synchronised clocks and `spark.speculation` to be disabled.

Crawling and fetching return a request log with `LOG_SCHEMA` and one row per attempt. All downstream
processing reads this log, whether it comes from a live crawl or was recorded elsewhere.
"""

import datetime
import itertools
import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierlake.session import materialise
from tierlake.sources.http_session import REQUEST_ERRORS, HttpSession

ROWS_PER_BATCH = 128

LOG_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "run_date": pa.date32(),
        "page": pa.int32(),
        "attempt": pa.int32(),
        "lane": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "status": pa.int32(),
        "record_count": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
    }
)

Row = dict[str, Any]
# Takes a URL and a timeout, and returns the response status and body or raises `OSError`.
Transport = Callable[[str, float], tuple[int | None, str | None]]


@dataclass(frozen=True)
class FetchPolicy:
    """Pagination, retry and rate limit settings.

    Attributes:
        page_size: Number of records requested per page.
        timeout_seconds: Request timeout.
        attempts: Maximum attempts per page, including the first.
        first_wait_seconds: Backoff before the first retry. Doubles with each further retry.
        gap_seconds: Minimum interval between requests to the same endpoint.
        lanes: Maximum number of concurrent tasks per endpoint.
        slack_seconds: How long after the start of its time slot a lane may still send a request.
    """

    page_size: int = 200
    timeout_seconds: float = 30
    attempts: int = 3
    first_wait_seconds: int = 1
    gap_seconds: float = 0.1
    lanes: int = 1
    slack_seconds: float = 0.01

    def __post_init__(self) -> None:
        if (
            min(self.page_size, self.attempts, self.lanes) < 1
            or self.slack_seconds <= 0
        ):
            raise ValueError(
                "page_size, attempts, lanes and slack_seconds must be positive"
            )


DEFAULT_POLICY = FetchPolicy()


class Clock(Protocol):
    def time_ns(self) -> int: ...

    def sleep(self, seconds: float) -> None: ...


class FetchResult(NamedTuple):
    """Result of one attempt. `record_count` is set on success, `failure` if no response came."""

    status: int | None = None
    record_count: int | None = None
    body: str | None = None
    failure: str | None = None


# Sends one request, given the page number and the attempt number.
Sender = Callable[[int, int], FetchResult]


def build_page_url(
    endpoint: Column, page: Column, policy: FetchPolicy = DEFAULT_POLICY
) -> Column:
    separator = F.when(endpoint.contains("?"), "&").otherwise("?")
    return F.format_string(
        f"%s%spage=%d&per_page={policy.page_size}", endpoint, separator, page
    )


def assign_lane(page: Column, policy: FetchPolicy) -> Column:
    return F.pmod(page.cast("long") - 1, F.lit(policy.lanes)).cast("int")


def explode_lanes(policy: FetchPolicy) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(policy.lanes - 1)))


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def classify_response(status: int | None, body: str | None) -> FetchResult:
    """Classify a response. Success requires a status below 400 and a JSON array of objects."""
    if status is None or status >= 400 or body is None:
        return FetchResult(status, None, body)
    try:
        records = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return FetchResult(status, None, body)
    is_valid_page = isinstance(records, list) and all(
        isinstance(item, dict) for item in records
    )
    return FetchResult(status, len(records) if is_valid_page else None, body)


def request_page(url: str, policy: FetchPolicy, transport: Transport) -> FetchResult:
    try:
        return classify_response(*transport(url, policy.timeout_seconds))
    except REQUEST_ERRORS as error:
        return FetchResult(failure=f"{type(error).__name__}: {error}")


def make_endpoint_sender(
    endpoint: str, policy: FetchPolicy, transport: Transport
) -> Sender:
    prefix = endpoint + ("&" if "?" in endpoint else "?")

    def send(page: int, _: int) -> FetchResult:
        return request_page(
            f"{prefix}page={page}&per_page={policy.page_size}", policy, transport
        )

    return send


class FetchLane:
    """Rate-limited fetcher for one task's subset of an endpoint's pages."""

    def __init__(self, lane_id: int, policy: FetchPolicy, clock: Clock) -> None:
        self.number = lane_id
        self.policy = policy
        self.clock = clock
        self._pause = 0.0

    def fetch(self, context: Row, page: int, send: Sender) -> list[Row]:
        """Fetch a page with retries. Return one log row per attempt, including `context` fields."""
        log = []
        for attempt in range(1, self.policy.attempts + 1):
            if attempt > 1:
                self._pause = max(
                    self._pause, self.policy.first_wait_seconds * 2 ** (attempt - 2)
                )
            start_ns = self._wait_for_turn()
            result = send(page, attempt)
            log.append(
                {
                    **context,
                    "page": page,
                    "attempt": attempt,
                    "lane": self.number,
                    "requested_at": start_ns // 1_000,
                    "elapsed_ms": (self.clock.time_ns() - start_ns) // 1_000_000,
                    **result._asdict(),
                }
            )
            if result.record_count is not None:
                break
        return log

    def walk(self, context: Row, send: Sender) -> Iterator[Row]:
        """Fetch the lane's pages until one is empty or fails, continuing past partial pages."""
        for page in itertools.count(self.number + 1, self.policy.lanes):
            attempts = self.fetch(context, page, send)
            yield from attempts
            if not attempts[-1]["record_count"]:
                return

    def _wait_for_turn(self) -> int:
        if self._pause:
            self.clock.sleep(self._pause)
        self._pause = self.policy.gap_seconds
        slack_ns = round(self.policy.slack_seconds * 1e9)
        slot_ns = round(self.policy.gap_seconds * 1e9) + slack_ns
        cycle_ns = slot_ns * self.policy.lanes
        while True:
            now_ns = self.clock.time_ns()
            offset_ns = (now_ns - slot_ns * self.number) % cycle_ns
            if offset_ns <= slack_ns or self.policy.lanes == 1:
                return now_ns
            self.clock.sleep((cycle_ns - offset_ns) / 1e9)


def run_lanes(
    work_df: DataFrame,
    sort_cols: list[str],
    run_lane: Callable[[int, Iterator[Row]], Iterable[Row]],
) -> DataFrame:
    """Apply `run_lane` to each (`feed_id`, `lane`) group of `work_df`, sorted by `sort_cols`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        lanes = itertools.groupby(rows, lambda row: (row["feed_id"], row["lane"]))
        log = (
            entry
            for (_, lane_id), lane_rows in lanes
            for entry in run_lane(lane_id, lane_rows)
        )
        while entries := list(itertools.islice(log, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, LOG_SCHEMA)

    # The input is small but slow to process, so the partition count is fixed, not based on size.
    num_tasks = work_df.sparkSession.sparkContext.defaultParallelism
    task_id = F.pmod(
        F.hash("feed_id").cast("long") + F.col("lane"), F.lit(num_tasks)
    ).cast("int")
    return (
        work_df.repartitionById(num_tasks, task_id)
        .sortWithinPartitions("feed_id", "lane", *sort_cols)
        .mapInArrow(process_partition, from_arrow_schema(LOG_SCHEMA))
    )


def crawl_feeds(
    feeds: DataFrame,
    run_date: datetime.date,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport | None = None,
    clock: Clock = time,
) -> DataFrame:
    """Eagerly crawl each feed's `endpoint`. The log is materialised to avoid repeating requests."""

    def run_lane(lane_id: int, feed_rows: Iterator[Row]) -> Iterator[Row]:
        feed = next(feed_rows)
        with HttpSession() as session:
            send = make_endpoint_sender(
                feed["endpoint"], policy, transport or session.get
            )
            yield from FetchLane(lane_id, policy, clock).walk(feed, send)

    work_df = feeds.select(
        "feed_id",
        "endpoint",
        F.lit(run_date).alias("run_date"),
        explode_lanes(policy).alias("lane"),
    )
    return materialise(run_lanes(work_df, ["endpoint"], run_lane))


def fetch_pages(
    pages: DataFrame,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport | None = None,
    clock: Clock = time,
) -> DataFrame:
    """Eagerly fetch the `url` of each (`feed_id`, `run_date`, `page`), continuing on failure."""

    def run_lane(lane_id: int, page_rows: Iterator[Row]) -> Iterator[Row]:
        lane = FetchLane(lane_id, policy, clock)
        with HttpSession() as session:
            for row in page_rows:
                yield from lane.fetch(
                    row,
                    row["page"],
                    lambda *_, url=row["url"]: request_page(
                        url, policy, transport or session.get
                    ),
                )

    work_df = pages.select("feed_id", "run_date", "page", "url").distinct()
    work_df = work_df.withColumn("lane", assign_lane(F.col("page"), policy))
    return materialise(run_lanes(work_df, ["run_date", "page"], run_lane))
