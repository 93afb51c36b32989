"""Tests for pagination, retries, rate limiting and bronze snapshots, using synthetic endpoints."""

import io
import json
import math
import urllib.error
import urllib.request
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import chain, pairwise
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from tests.builders import (
    RESPONSE,
    crawl,
    list_data_files,
    read_audit_metrics,
    frame,
    create_file_endpoint,
)
from tests.comparison import row_multiset, run_sql
from tests.odd_tables import MALFORMED_BODIES, FIRST_DAY
from tierlake import LISTINGS
from tierlake.plans.crawls import sql
from tierlake.plans.crawls.ingest import (
    ingest,
    ingest_raw_snapshot,
    snapshot_records,
    snapshot_table,
)
from tierlake.plans.crawls.pages import (
    crawl_within_rate_limit,
    missing_pages,
    request_schedule,
)
from tierlake.plans.refresh.daily import refresh_from_endpoints
from tierlake.plans.sql import CRAWL_TABLES
from tierlake.session import create_local_dataframe
from tierlake.sources import http_session, rest
from tierlake.sources.paged_rest import PagedRestSource
from tierlake.sources.rest import FetchPolicy, FetchLane, FetchResult

CRAWL = {"feed_id": 1, "run_date": FIRST_DAY}


class FakeClock:
    """A clock whose sleep() advances the time without blocking."""

    def __init__(self) -> None:
        self.now_ns = 0

    def time_ns(self) -> int:
        return self.now_ns

    def sleep(self, seconds: float) -> None:
        self.now_ns += math.ceil(seconds * 1e9)


def make_fake_transport(page_count: int) -> rest.Transport:
    """Endpoints with one record on each page; the host `down.example` never answers."""

    def get(url, timeout_seconds):
        query = parse_qs(urlsplit(url).query)
        assert (query["per_page"], timeout_seconds) == (["200"], 30)
        if urlsplit(url).hostname == "down.example":
            return None, None
        page = int(query["page"][0])
        return 200, json.dumps(
            [{"id": page, "latitude": "1.5"}] if page <= page_count else []
        )

    return get


def walk(responses: dict) -> list[tuple]:
    """Crawl with one lane and return (page, attempt, time in seconds) for each request."""
    lane = FetchLane(0, FetchPolicy(), FakeClock())
    log = lane.walk(CRAWL, lambda *request: responses.get(request, FetchResult()))
    return [
        (row["page"], row["attempt"], round(row["requested_at"] / 1e6, 3))
        for row in log
    ]


def test_pagination_continues_until_empty_page():
    responses = {
        (1, 1): FetchResult(200, 200),
        (2, 1): FetchResult(200, 3),
        (3, 1): FetchResult(200, 0),
    }
    assert walk(responses) == [(1, 1, 0), (2, 1, 0.1), (3, 1, 0.2)]


def test_page_is_attempted_three_times_with_backoff():
    assert walk({(1, 2): FetchResult(404), (1, 4): FetchResult(200, 1)}) == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 3),
    ]


def test_crawl_continues_after_successful_retry():
    responses = {(1, 2): FetchResult(200, 1), (2, 1): FetchResult(200, 0)}
    assert walk(responses) == [(1, 1, 0), (1, 2, 1), (2, 1, 1.1)]


@pytest.mark.parametrize(
    ("status", "body"), [(503, "[]"), *((200, body) for body in MALFORMED_BODIES)]
)
def test_failed_response_is_not_classified_as_empty_page(status, body):
    assert rest.classify_response(status, body).record_count is None


@pytest.fixture
def connections(monkeypatch):
    """Stub HTTPS connections. Tests queue responses in `answers`; `made` records connections."""

    class FakeConnection:
        answers, made = [], []

        def __init__(self, host, timeout):
            self.sock, self.targets = None, []
            self.made.append((host, timeout, self.targets))

        def request(self, method, target, headers):
            assert headers == http_session.HEADERS
            self.sock = object()
            self.targets.append(target)

        def getresponse(self):
            response = self.answers.pop(0)
            if isinstance(response, Exception):
                raise response
            return addinfourl(io.BytesIO(response[1]), {}, "", response[0])

        def close(self):
            self.sock = None

    monkeypatch.setitem(http_session.CONNECTION_CLASSES, "https", FakeConnection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    return FakeConnection


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        ((200, b"[]"), FetchResult(200, 0, "[]")),
        ((200, b"\xff"), FetchResult(200)),
        (TimeoutError("timed out"), FetchResult(failure="TimeoutError: timed out")),
        (
            ConnectionRefusedError("refused"),
            FetchResult(failure="ConnectionRefusedError: refused"),
        ),
        ((404, b"[]"), FetchResult(404, None, "[]")),
    ],
)
def test_http_failures_are_returned_as_fetch_results(connections, answer, expected):
    connections.answers.append(answer)
    with http_session.HttpSession() as session:
        assert (
            rest.request_page("https://feed.example", FetchPolicy(), session.get)
            == expected
        )


def test_session_reuses_connection_and_reconnects_after_reset(connections):
    connections.answers += [(200, b"1"), ConnectionResetError(), (200, b"2")]
    with http_session.HttpSession() as session:
        responses = [
            session.get(f"https://feed.example/a?page={page}", 30) for page in (1, 2)
        ]
    assert responses == [(200, "1"), (200, "2")]
    assert connections.made == [
        ("feed.example", 30, ["/a?page=1", "/a?page=2", "/a?page=2"])
    ]


def test_session_follows_redirect(connections, monkeypatch):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 410, "gone", {}, None)

    connections.answers.append((301, b""))
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_session.HttpSession().get("https://feed.example", 30) == (410, "")


def test_failed_pages_are_logged_with_reason_and_do_not_block_other_pages(spark, lake):
    def get(url, timeout_seconds):
        if url == "slow":
            raise TimeoutError("no answer")
        return {"gone": (404, "[]"), "cut": (200, "[{"), "good": (200, "[{}]")}[url]

    rows = [
        (1, FIRST_DAY, *page) for page in enumerate(["gone", "slow", "cut", "good"], 1)
    ]
    pages_df = create_local_dataframe(
        spark, rows, "feed_id long, run_date date, page int, url string"
    )
    log_df = rest.fetch_pages(pages_df, transport=get, clock=FakeClock())
    assert row_multiset(log_df.select("page", "status", "record_count", "failure")) == {
        (1, 404, None, None): 3,
        (2, None, None, "TimeoutError: no answer"): 3,
        (3, 200, None, None): 3,
        (4, 200, 1, None): 1,
    }
    assert ingest(log_df, lake) == (0, 1)
    assert spark.read.parquet(f"{lake.root}/audit/failed_requests").count() == 3


def test_data_source_returns_complete_feed_or_raises(spark, tmp_path):
    spark.dataSource.register(PagedRestSource)
    reader = spark.read.format("paged_rest").options(lanes=2, first_wait_seconds=0)
    pages = [[{"id": "a", "extra": None}, {"id": "b"}], [{"id": "c"}], [{"id": "c"}]]
    rows = reader.load(
        create_file_endpoint(tmp_path / "whole", *pages, [], [])
    ).collect()
    assert [row[:2] for row in sorted(rows)] == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert [json.loads(row["record"]) for row in sorted(rows)] == list(chain(*pages))
    with pytest.raises(Exception, match="page [45] failed"):
        reader.load(create_file_endpoint(tmp_path / "cut", *pages)).collect()


def test_endpoint_refresh_loads_each_page_once_and_reports_unavailable_feed(
    spark, lake
):
    endpoints = [
        (1, "https://up.example/list?sort=id"),
        (2, "https://down.example/list"),
    ]
    feeds_df = create_local_dataframe(spark, endpoints, "feed_id long, endpoint string")
    policy = FetchPolicy(lanes=3, first_wait_seconds=0, gap_seconds=0.001)
    counts = refresh_from_endpoints(
        feeds_df, FIRST_DAY, lake, policy=policy, transport=make_fake_transport(7)
    )
    assert counts == {"bronze": 7, "silver": 7, "gold": 1}
    silver_df = lake.silver(LISTINGS).read().select("id", "latitude")
    assert row_multiset(silver_df) == Counter((str(page), 1.5) for page in range(1, 8))
    assert read_audit_metrics(lake, "ingest") == [{"records": 7, "failed_crawls": 1}]


def test_fetching_missing_pages_completes_partial_crawl(spark, lake):
    first, _, third = crawl(1, 0, [{"id": 1}], [{"id": 2}], [{"id": 3}])
    log_df = frame(spark, RESPONSE, [first, third])
    fetched_df = rest.fetch_pages(
        missing_pages(log_df), transport=make_fake_transport(3), clock=FakeClock()
    )
    assert sorted(row["page"] for row in fetched_df.collect()) == [2, 4]
    assert ingest(log_df.unionByName(fetched_df.select(log_df.columns)), lake) == (3, 0)


def test_lanes_respect_rate_limit_and_fetch_all_required_pages(spark, data_dir):
    log = crawl_within_rate_limit(spark, data_dir).toArrow().to_pylist()
    send_times = defaultdict(list)
    for request in log:
        send_times[request["feed_id"]].append(request["send_after_ms"])
    gaps = [
        curr - prev
        for times in send_times.values()
        for prev, curr in pairwise(sorted(times))
    ]
    assert min(gaps) >= 100

    columns = ["feed_id", "run_date", "page", "attempt", "record_count"]
    required = run_sql(
        data_dir, f"WITH {CRAWL_TABLES} SELECT {', '.join(columns)} FROM ready"
    )
    request_counts = Counter(tuple(map(request.get, columns)) for request in log)
    assert {request_counts[tuple(page.values())] for page in required.to_pylist()} == {
        1
    }


def test_retry_skips_enough_slots_to_cover_backoff(spark):
    first, second, third = crawl(1, 0, [{}], [{}], [])
    log_df = frame(spark, RESPONSE, [first | {"attempt": 2}, second, third])
    assert sorted(
        row[2:] for row in request_schedule(log_df, FetchPolicy(lanes=2)).collect()
    ) == [
        (1, 1, 0, 0, None),
        (1, 2, 0, 1100, 1),
        (2, 1, 1, 110, 1),
        (3, 1, 0, 1320, 0),
    ]


def test_bronze_preserves_numeric_precision(spark, tmp_path):
    record = '{"id":12345678.9,"a":45.123456789012345678901,"b":[12345678901234567890.5,1e999]}'
    first, last = crawl(1, 0, [], [])
    log_df = frame(spark, RESPONSE, [first | {"body": f"[\n {record}\n]"}, last])
    log_df.write.parquet(f"{tmp_path}/api_responses.parquet")
    bronze_df = ingest_raw_snapshot(spark, str(tmp_path)).select("id", "record_json")
    assert bronze_df.collect() == [("12345678.9", record)]


def test_ingesting_one_feed_does_not_rewrite_other_buckets(spark, lake):
    initial_rows = [
        row for feed in (1, 2, 17) for row in crawl(feed, 0, [{"id": feed}], [])
    ]
    ingest(frame(spark, RESPONSE, initial_rows), lake)
    files_before = list_data_files(snapshot_table(lake, LISTINGS).path)
    assert ingest(frame(spark, RESPONSE, crawl(1, 1, [{"id": "new"}], [])), lake) == (
        3,
        0,
    )
    changed_files = files_before ^ list_data_files(snapshot_table(lake, LISTINGS).path)
    assert {file.partition("/")[0] for file in changed_files} == {"feed_bucket=1"}
    ids = [row["id"] for row in snapshot_records(lake, LISTINGS).collect()]
    assert sorted(ids) == ["17", "2", "new"]


def test_bronze_preserves_raw_records(spark, data_dir):
    def index_by_position(table):
        return {
            (row["feed_id"], row["page"], row["record_pos"]): (
                row["run_date"],
                row["id"],
                json.loads(row["record_json"], parse_float=Decimal),
            )
            for row in table.to_pylist()
        }

    actual = ingest_raw_snapshot(spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.RAW_SNAPSHOTS)
    assert actual.num_rows == expected.num_rows
    assert index_by_position(actual) == index_by_position(expected)


def test_only_complete_and_newer_crawl_replaces_snapshot(spark, lake):
    initial_rows = [
        row for feed in range(4) for row in crawl(feed, 1, [{"id": f"old {feed}"}], [])
    ]
    ingest(frame(spark, RESPONSE, initial_rows), lake)
    newer = crawl(0, 2, [{"id": "new"}], [])
    incomplete = crawl(1, 2, [{"id": "cut"}])
    empty = crawl(2, 2, [])
    older = crawl(3, 0, [{"id": "older"}], [])
    assert ingest(frame(spark, RESPONSE, newer + incomplete + empty + older), lake) == (
        3,
        1,
    )
    ids = [row["id"] for row in snapshot_records(lake, LISTINGS).collect()]
    assert sorted(ids) == ["new", "old 1", "old 3"]
