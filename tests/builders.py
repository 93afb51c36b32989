"""Test data builders and helpers for lake inspection and fault injection."""

import io
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tests.odd_tables import make_timestamp
from tierlake import Lake
from tierlake.session import create_local_dataframe
from tierlake.sources.inputs import RAW_SCHEMAS
from tierlake.sources.storage import Storage

CHANGE = RAW_SCHEMAS["brewery_changes"]
RESPONSE = RAW_SCHEMAS["api_responses"]


def frame(spark: SparkSession, ddl: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts and a DDL schema, filling missing columns with null."""
    schema = StructType.fromDDL(ddl)
    return create_local_dataframe(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def listings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    numbered_rows = (
        {"record_no": record_no, **row} for record_no, row in enumerate(rows)
    )
    return frame(spark, RAW_SCHEMAS["breweries"], numbered_rows)


def change(change_id: int, op: str, listing_id: str, state: str | None = None) -> dict:
    """Build a change event timestamped `change_id` hours into the first day."""
    timestamps = {
        "changed_at": make_timestamp(0, change_id),
        "received_at": make_timestamp(1),
    }
    return {
        "change_id": change_id,
        "op": op,
        "id": listing_id,
        "state_province": state,
        **timestamps,
    }


def crawl(feed_id: int, day: int, *pages: list[dict]) -> list[dict]:
    """Build the API responses for a crawl in which every page succeeds on the first attempt."""
    request = {
        "feed_id": feed_id,
        "run_date": make_timestamp(day).date(),
        "requested_at": make_timestamp(day),
    }
    return [
        {
            **request,
            "page": page,
            "attempt": 1,
            "status": 200,
            "body": json.dumps(records),
        }
        for page, records in enumerate(pages, 1)
    ]


def create_file_endpoint(folder: Path, *pages: list[dict]) -> str:
    """Create a file-backed paginated endpoint that needs no server, and return its URI."""
    folder.mkdir()
    for page, records in enumerate(pages, 1):
        (folder / f"list?page={page}&per_page=200").write_text(json.dumps(records))
    return (folder / "list").as_uri()


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(folder: str) -> set[str]:
    return {
        str(path.relative_to(local(folder))) for path in local(folder).rglob("part-*")
    }


def read_audit_metrics(lake: Lake, name: str) -> list[dict]:
    """Read the metrics a job wrote under `audit/<name>`, oldest first."""
    audit_files = sorted(local(f"{lake.root}/audit/{name}").glob("*.json"))
    return [json.loads(path.read_text()) for path in audit_files]


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrameWriter:
        with redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan))
        yield plans


@contextmanager
def crash_before_moving_to(fragment: str) -> Iterator[None]:
    """Inject a failure before any move to a path containing `fragment`; expect the block to raise."""
    original_move = Storage.move

    def failing_move(
        storage: Storage, source: str, target: str, parts: list[str]
    ) -> None:
        if fragment in target:
            raise OSError("staged crash")
        original_move(storage, source, target, parts)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Storage, "move", failing_move)
        yield
