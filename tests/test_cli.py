"""End-to-end CLI tests, from argument parsing to the stored layers."""

import json
from pathlib import Path

import pytest

from tests.builders import RESPONSE, crawl, frame, listings, create_file_endpoint
from tests.comparison import row_multiset
from tierlake import LISTINGS, catalog
from tierlake.cli import main
from tierlake.operators.clean import to_silver
from tierlake.plans.refresh.runs import LakeBusy, sole_run
from tierlake.sources.objects import ObjectStore


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Run a CLI command against the test lake and session, and return its parsed JSON output."""
    monkeypatch.setattr("tierlake.cli.build_session", lambda: spark)

    def run_command(*args, status: int = 0) -> dict:
        assert main([*map(str, args), "--lake", lake.root]) == status
        return json.loads(capsys.readouterr().out)

    return run_command


def test_stages_run_as_separate_commands(spark, run, tmp_path):
    pages = crawl(1, 0, [{"id": "a", "city": "Elm"}, {"id": "b", "city": "Elm"}], [])
    frame(spark, RESPONSE, pages).write.parquet(str(tmp_path / "log"))
    assert run("ingest", "--responses", tmp_path / "log") == {
        "records": 2,
        "failed_crawls": 0,
    }
    assert run("refine") == {"rows_written": 2}
    assert run("summarise") == {"rows_read": 2, "groups_written": 1}
    assert run("reconcile")["mismatches"] == 0


def test_refresh_loads_endpoint_to_gold_and_reports_failed_crawl_in_exit_code(
    run, tmp_path
):
    complete_url = create_file_endpoint(
        tmp_path / "whole", [{"id": "a"}], [{"id": "b"}], []
    )
    truncated_url = create_file_endpoint(tmp_path / "cut", [{"id": "c"}])
    counts = {"bronze": 2, "silver": 2, "gold": 1}
    assert run("refresh", "--feed", 1, complete_url, "--lanes", 2) == counts | {
        "failed_crawls": 0
    }
    assert run("refresh", "--feed", 1, truncated_url, status=3) == counts | {
        "failed_crawls": 1
    }


def test_compaction_preserves_columns_not_in_spec(spark, run, lake):
    silver_df = to_silver(
        listings(spark, [{"id": "a"}, {"id": "b"}]), LISTINGS, keep=["record_no"]
    )
    table = lake.save("silver", LISTINGS.name, silver_df, LISTINGS.partition_column)
    assert run("compact") == {"rows": 2}
    assert row_multiset(table.read()) == row_multiset(silver_df)


def test_refresh_accepts_custom_dataset_spec(run, odd_dir, tmp_path):
    spec = {
        "name": "orders",
        "schema": "o_custkey bigint, o_orderpriority string",
        "partition_column": "o_orderpriority",
        "group_keys": ["o_orderpriority"],
        "counted": "o_custkey",
        "measure": "orders",
        "fills": {"o_orderpriority": "UNKNOWN"},
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    counts = run(
        "refresh",
        "--rows",
        f"{odd_dir}/orders.parquet",
        "--spec",
        tmp_path / "spec.json",
    )
    assert counts == {"bronze": 60, "silver": 60, "gold": 5}


def test_backfill_accepts_date_range(run, odd_dir):
    date_args = ["--first", "2024-02-29", "--last", "2024-03-01"]
    result = run(
        "backfill", "--snapshots", f"{odd_dir}/brewery_snapshots.parquet", *date_args
    )
    assert result == {"processed": ["2024-02-29"], "without_snapshot": ["2024-03-01"]}


def test_stream_processes_source_directory(spark, run, tmp_path):
    lines = [{"line_id": 1, "file_id": 1, "line": "{}"}]
    frame(spark, "line_id long, file_id long, line string", lines).write.parquet(
        f"{tmp_path}/in"
    )
    assert run("stream", "silver", "--source", tmp_path / "in") == {"last_batch": 0}
    assert run("compact", "--streamed") == {"rows": 1}


def test_job_writes_its_result(run, odd_dir):
    assert run("job", "profile_fields", "--data", odd_dir)["rows"] == 16


def test_job_acquires_lake_lock_and_allows_nested_runs(run, lake, odd_dir):
    with sole_run(lake), pytest.raises(LakeBusy):
        run("job", "lookup_by_location", "--data", odd_dir)
    assert run("job", "refresh_other_dataset", "--data", odd_dir)["rows"] > 0


def test_rebuild_lookup_and_inventory_from_bronze_json_array(run, lake, tmp_path):
    records = [
        {"id": "a", "city": "Elm"},
        {"id": "b"},
        {"id": "c", "state_province": "Tavu"},
    ]
    store = ObjectStore(lake.storage.root_uri)
    store.put("bronze/raw/all.json", json.dumps(records, indent=2).encode())
    store.put("bronze/raw/lone.json", b"{}")
    counts = {"bronze": 3, "silver": 3, "gold": 3}
    assert run("rebuild", status=3) == counts | {"refused_files": 1}
    assert run("rebuild", "--path", "raw/all.json") == counts | {"refused_files": 0}
    assert (
        run("lookup", "UNKNOWN", "--where", "city", "Elm", "--out", tmp_path / "a")[
            "rows"
        ]
        == 1
    )
    assert run("inventory", "--out", tmp_path / "b")["rows"] == 4


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    job_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert job_names == list(catalog.jobs())
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in job_names if f"`{name}`" not in readme] == []
