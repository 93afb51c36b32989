"""The command line: each command is one Spark application, to be started by any scheduler."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake import catalog
from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.plans.changes.incremental import IncrementalGold
from tierlake.plans.crawls.ingest import ingest, last_failures, snapshot_records
from tierlake.plans.objects.inventory import build_inventory
from tierlake.plans.quality.layers import reconcile
from tierlake.plans.refresh import daily
from tierlake.plans.refresh.arrays import refresh_from_arrays
from tierlake.plans.refresh.backfill import backfill
from tierlake.plans.refresh.compaction import ROWS_PER_FILE, compact
from tierlake.plans.refresh.evolution import append_evolving, column_added_dates
from tierlake.plans.refresh.quarantine import release_repaired
from tierlake.plans.refresh.refine import refine
from tierlake.plans.refresh.retention import RETENTION_DAYS, EXPIRED, expire_snapshots
from tierlake.plans.refresh.runs import Run, sole_run, sole_series
from tierlake.plans.refresh.summarise import lookup_rows, summarise
from tierlake.session import build_session, create_local_dataframe
from tierlake.sources.inputs import RAW_SCHEMAS
from tierlake.sources.lake import Lake
from tierlake.sources.rest import FetchPolicy, crawl_feeds
from tierlake.streaming import changes, crawls, layers
from tierlake.streaming.runner import AVAILABLE_NOW_TRIGGER, read_parquet_stream

Metrics = dict[str, Any]

# A command that finishes with one of these figures above 0 tells its scheduler by its exit status.
ERROR_METRICS = ("failed_crawls", "mismatches", "refused_files")
EXIT_PARTIAL_FAILURE = 3

# Each stream, and the raw table whose rows it takes.
STREAMS = {
    "pages": (crawls.start_page_ingest, "api_responses"),
    "fetch-health": (crawls.start_fetch_health, "api_responses"),
    "crawl-completion": (crawls.start_crawl_completion, "api_responses"),
    "silver": (layers.start_refining, "bronze_lines"),
    "daily-counts": (layers.start_daily_counts, "brewery_snapshots"),
    "latest-edits": (changes.start_applying_changes, "brewery_changes"),
    "live-gold": (changes.start_live_gold, "brewery_changes"),
    "change-activity": (changes.start_change_activity, "brewery_changes"),
}


def _load_spec(options: Namespace) -> DatasetSpec:
    return (
        DatasetSpec.from_json(options.spec.read_text("utf-8"))
        if options.spec
        else LISTINGS
    )


def _load_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    feeds = [(int(feed_id), endpoint) for feed_id, endpoint in options.feed]
    return create_local_dataframe(spark, feeds, "feed_id long, endpoint string")


def run_refresh(lake: Lake, options: Namespace) -> Metrics:
    """Replace bronze, silver and gold from endpoints, recorded answers, lines or a table."""
    spec = _load_spec(options)
    read = lake.spark.read.parquet
    run = Run(options.run_id) if options.run_id else Run()
    if options.rows:
        return daily.refresh_from_rows(read(options.rows), lake, spec, run)
    if options.lines:
        return daily.refresh_from_lines(read(options.lines), lake, spec, run)
    if options.responses:
        rows = daily.refresh_from_crawls(read(options.responses), lake, spec, run)
    else:
        feeds = _load_feeds(lake.spark, options)
        policy = FetchPolicy(lanes=options.lanes)
        rows = daily.refresh_from_endpoints(
            feeds, options.run_date, lake, spec, run, policy
        )
    return rows | {"failed_crawls": last_failures(lake).count()}


def run_ingest(lake: Lake, options: Namespace) -> Metrics:
    """Replace each feed's raw snapshot in bronze."""
    with sole_run(lake):
        if options.feed:
            policy = FetchPolicy(lanes=options.lanes)
            responses = crawl_feeds(
                _load_feeds(lake.spark, options), options.run_date, policy
            )
        else:
            responses = lake.spark.read.parquet(options.responses)
        return ingest(
            responses, lake, _load_spec(options), options.check_casts
        )._asdict()


def run_refine(lake: Lake, options: Namespace) -> Metrics:
    """Replace silver from the raw snapshots in bronze."""
    spec = _load_spec(options)
    with sole_run(lake):
        rows = refine(
            snapshot_records(lake, spec), lake, spec, strict=not options.lenient
        )
    return {"rows_written": rows}


def run_rebuild(lake: Lake, options: Namespace) -> Metrics:
    """Replace silver and gold from the JSON arrays that lie in bronze, whoever wrote them."""
    return refresh_from_arrays(lake, options.path, _load_spec(options))


def run_replay(lake: Lake, options: Namespace) -> Metrics:
    """Repair the quarantined lines, and move those that then pass into silver."""
    return {
        "released_lines": release_repaired(lake, _load_spec(options))
        .filter("released")
        .count()
    }


def run_evolve(lake: Lake, options: Namespace) -> Metrics:
    """Append raw lines to a silver table that gains the approved columns as they appear."""
    lines = lake.spark.read.parquet(options.lines)
    additions = StructType.fromDDL(options.approve)
    return {
        "joined": column_added_dates(
            append_evolving(lines, lake, additions, _load_spec(options))
        )
    }


def run_expire(lake: Lake, options: Namespace) -> Metrics:
    """Thin out dated silver to the recent days and one day of each older week."""
    verdicts = expire_snapshots(lake, options.days, _load_spec(options))
    return {EXPIRED: [day for day, verdict in verdicts.items() if verdict == EXPIRED]}


def run_lookup(lake: Lake, options: Namespace) -> Metrics:
    """Copy some partitions' matching silver rows to a new folder. The lake is only read."""
    found = lookup_rows(
        lake.silver(_load_spec(options)), options.partition, dict(options.where)
    )
    return _export_parquet(found, options.out)


def run_inventory(lake: Lake, options: Namespace) -> Metrics:
    """List the lake's tables and objects in a new folder. The lake is only read."""
    return _export_parquet(build_inventory(lake), options.out)


def _export_parquet(rows: DataFrame, folder: str) -> Metrics:
    rows.write.parquet(folder)
    return {"rows": rows.sparkSession.read.parquet(folder).count(), "stored_in": folder}


def run_summarise(lake: Lake, options: Namespace) -> Metrics:
    """Replace gold from silver."""
    with sole_run(lake):
        return summarise(lake, _load_spec(options))._asdict()


def run_reconcile(lake: Lake, options: Namespace) -> Metrics:
    """List the partitions in which the raw snapshots, silver and gold disagree."""
    spec = _load_spec(options)
    bronze = snapshot_records(lake, spec)
    silver = lake.silver(spec)
    gold = lake.gold(spec)
    figures = reconcile(bronze, silver.read(), gold.read(), spec)
    found = lake.report(
        "layer_mismatches", figures.filter("NOT (rows_match AND counts_match)")
    )
    return {"mismatches": found.rows, "listed_in": found.table.path}


def run_backfill(lake: Lake, options: Namespace) -> Metrics:
    """Build the dated silver and gold tables for a range of days."""
    snapshots = lake.spark.read.parquet(options.snapshots)
    spec = _load_spec(options)
    return backfill(
        snapshots, lake, options.first, options.last, options.redo, spec
    )._asdict()


def run_compact(lake: Lake, options: Namespace) -> Metrics:
    """Rewrite silver into few files. The table's stream, if it has one, must be stopped."""
    spec = _load_spec(options)
    table = (
        layers.get_streamed_silver_table(lake, spec)
        if options.streamed
        else lake.silver(spec)
    )
    with sole_run(lake):
        return {"rows": compact(table.with_stored_columns(), options.rows_per_file)}


def run_stream(lake: Lake, options: Namespace) -> Metrics:
    """Work off the Parquet files that have appeared in a folder since the last time."""
    spark = lake.spark
    if options.snapshot:
        IncrementalGold(lake).start_from(spark.read.parquet(options.snapshot))
    start, source = STREAMS[options.name]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    query = start(
        read_parquet_stream(spark, options.source, RAW_SCHEMAS[source]), lake, trigger
    )
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def run_job(lake: Lake, options: Namespace) -> Metrics:
    """Run a job on the raw tables of a folder, and store its result in gold under its name."""
    job = catalog.jobs()[options.name]
    place = {"lake_root": lake.root} if catalog.uses_lake(job) else {}
    with sole_series(lake):
        saved = lake.save("gold", options.name, job(lake.spark, options.data, **place))
    return {"rows": saved.rows, "stored_in": saved.table.path}


def _add_source_arguments(parser: ArgumentParser, **tables: str) -> None:
    parser.add_argument("--lanes", type=int, default=1, help="tasks per endpoint")
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed",
        nargs=2,
        action="append",
        metavar=("ID", "URL"),
        help="an endpoint; repeatable",
    )
    for name, meaning in {"responses": "a recorded request log", **tables}.items():
        source.add_argument(f"--{name}", metavar="PATH", help=meaning)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs and their purposes.")

    def command(
        handler: Callable[[Lake, Namespace], Metrics], spec: bool = True
    ) -> ArgumentParser:
        name = handler.__name__.removeprefix("run_")
        purpose = catalog.get_job_summary(handler)
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(handler=handler)
        added.add_argument(
            "--lake", required=True, metavar="ROOT", help="the lake's path or URI"
        )
        if spec:
            added.add_argument(
                "--spec", type=Path, help="a JSON file describing another dataset"
            )
        return added

    refresh = command(run_refresh)
    refresh.add_argument(
        "--run-id", help="names the run; give it again to resume the run"
    )
    _add_source_arguments(
        refresh, lines="a table of file_id and line", rows="a table of raw records"
    )

    landing = command(run_ingest)
    landing.add_argument(
        "--check-casts", action="store_true", help="refuse crawls with bad values"
    )
    _add_source_arguments(landing)

    command(run_refine).add_argument(
        "--lenient", action="store_true", help="null for bad values"
    )
    command(run_summarise)
    command(run_reconcile)
    command(run_rebuild).add_argument("--path", help="one file or folder in bronze")
    command(run_replay)
    command(run_expire).add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="to keep whole"
    )
    command(run_inventory, spec=False).add_argument(
        "--out", required=True, metavar="FOLDER"
    )

    evolution = command(run_evolve)
    evolution.add_argument("--lines", required=True, metavar="PATH")
    evolution.add_argument(
        "--approve", required=True, metavar="DDL", help="e.g. 'taps int'"
    )

    lookup = command(run_lookup)
    lookup.add_argument(
        "partition", nargs="+", help="the states, or other partition values"
    )
    lookup.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("FIELD", "VALUE")
    )
    lookup.add_argument("--out", required=True, metavar="FOLDER")

    dated = command(run_backfill)
    dated.add_argument("--snapshots", required=True, metavar="PATH")
    dated.add_argument("--first", type=date.fromisoformat)
    dated.add_argument("--last", type=date.fromisoformat)
    dated.add_argument(
        "--redo", action="store_true", help="also the days that are finished"
    )

    compaction = command(run_compact)
    compaction.add_argument(
        "--streamed", action="store_true", help="the silver of the stream"
    )
    compaction.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    stream = command(run_stream, spec=False)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--source", required=True, metavar="FOLDER")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream.add_argument(
        "--snapshot", metavar="PATH", help="the listings live-gold starts from"
    )

    job = command(run_job, spec=False)
    job.add_argument(
        "name", choices=catalog.jobs(), metavar="NAME", help="see `tierlake jobs`"
    )
    job.add_argument("--data", required=True, metavar="FOLDER")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command, print its figures as one line of JSON, and return the exit status."""
    options = build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in catalog.jobs().items():
            print(f"{name}: {catalog.get_job_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    figures = options.handler(Lake(build_session(), options.lake), options)
    print(json.dumps(figures, default=str))
    return EXIT_PARTIAL_FAILURE if any(map(figures.get, ERROR_METRICS)) else 0
