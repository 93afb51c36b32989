"""A Spark data source for a single paginated JSON endpoint.

    spark.dataSource.register(PagedRestSource)
    records = spark.read.format("paged_rest").option("lanes", 4).load("https://feed.example/list")

The options are the fields of `FetchPolicy`. Every action on the result crawls the endpoint again,
and a page that exhausts its retries fails the job. To read multiple feeds, see `rest.crawl_feeds`.
"""

import dataclasses
import json
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tierlake.sources.http_session import HttpSession
from tierlake.sources.rest import FetchPolicy, FetchLane, make_endpoint_sender

RECORD_SCHEMA = pa.schema(
    {"page": pa.int32(), "record_pos": pa.int32(), "record": pa.string()}
)


class PageFetchError(OSError):
    """Raised when a page cannot be fetched, leaving the feed incomplete."""


def _extract_raw_records(body: str, record_count: int) -> list[str]:
    """Extract the raw text of each object in a valid JSON array, preserving numeric precision."""
    decoder, records, end = json.JSONDecoder(), [], 0
    for _ in range(record_count):
        start = body.index("{", end)
        _, end = decoder.raw_decode(body, start)
        records.append(body[start:end])
    return records


class PagedRestReader(DataSourceReader):
    """Reads the endpoint with one input partition per fetch lane and one batch per page."""

    def __init__(self, endpoint: str, policy: FetchPolicy) -> None:
        self.endpoint, self.policy = endpoint, policy

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(lane) for lane in range(self.policy.lanes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        lane = FetchLane(partition.value, self.policy, time)
        with HttpSession() as session:
            for request in lane.walk(
                {}, make_endpoint_sender(self.endpoint, self.policy, session.get)
            ):
                page, record_count = request["page"], request["record_count"]
                if record_count is None and request["attempt"] == self.policy.attempts:
                    reason = request["failure"] or f"status {request['status']}"
                    raise PageFetchError(f"page {page} failed, last with {reason}")
                if record_count:
                    columns = [
                        [page] * record_count,
                        range(1, record_count + 1),
                        _extract_raw_records(request["body"], record_count),
                    ]
                    yield pa.record_batch(columns, RECORD_SCHEMA)


class PagedRestSource(DataSource):
    """A data source that returns each record as a JSON string with its `page` and `record_pos`."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> PagedRestReader:
        configured_fields = [
            field
            for field in dataclasses.fields(FetchPolicy)
            if field.name in self.options
        ]
        policy = FetchPolicy(
            **{
                field.name: field.type(self.options[field.name])
                for field in configured_fields
            }
        )
        return PagedRestReader(self.options["path"], policy)
