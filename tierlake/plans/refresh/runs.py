"""Run refresh stages in order, with retries, resume support and one active run per lake."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from tierlake.sources.lake import Lake

log = logging.getLogger(__name__)

LEASE_SECONDS = 300.0
_LEASED_LAKE: ContextVar[str | None] = ContextVar("lent_lake", default=None)


class LakeBusy(RuntimeError):
    """Raised when another run is active in the lake."""


@dataclass(frozen=True)
class Run:
    """Configuration for a refresh run. Reusing a `run_id` resumes that run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    retries: int = 2
    retry_wait_seconds: float = 60


@contextmanager
def sole_run(lake: Lake, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lease on the lake, or raise `LakeBusy`.

    Each run writes its lease file before checking for others, so two runs can never both proceed.
    A heartbeat thread renews the lease; if the run is killed, it expires after `lease_seconds`.
    """
    if _LEASED_LAKE.get() == lake.root:
        yield
        return
    storage = lake.storage
    lease_dir = f"{lake.root}/_claims"
    lease_id = uuid.uuid4().hex
    lease_path = f"{lease_dir}/held/{lease_id}"
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            storage.touch(lease_path)

    storage.touch(lease_path)
    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        expiry_cutoff = storage.modified(lease_path) - lease_seconds
        for other_id in storage.names(f"{lease_dir}/held"):
            if (
                other_id != lease_id
                and storage.modified(f"{lease_dir}/held/{other_id}") > expiry_cutoff
            ):
                raise LakeBusy(f"another run is active in {lake.root}")
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        storage.rename(lease_path, f"{lease_dir}/released/{lease_id}")


@contextmanager
def sole_series(lake: Lake) -> Iterator[None]:
    """Hold a single lease on the lake, reused by the sequential runs inside the block."""
    with sole_run(lake):
        token = _LEASED_LAKE.set(lake.root)
        try:
            yield
        finally:
            _LEASED_LAKE.reset(token)


def _run_with_retries(lake: Lake, run: Run, name: str, stage: Callable[[], int]) -> int:
    attempt = 1
    while True:
        try:
            return stage()
        except Exception as error:
            event = "retry" if attempt <= run.retries else "failure"
            log.error(
                "%s of stage %s after attempt %d: %s", event, name, attempt, error
            )
            lake.report_figures(
                "stage_failures",
                run_id=run.run_id,
                stage=name,
                attempt=attempt,
                event=event,
                error=str(error),
            )
            if event == "failure":
                raise
        time.sleep(run.retry_wait_seconds)
        attempt += 1


def run_stages(
    lake: Lake, stages: Mapping[str, Callable[[], int]], run: Run | None = None
) -> dict[str, int]:
    """Execute the run's unfinished stages and return the row count of every stage.

    A stage that exhausts its retries aborts the run. Every retry and failure is logged and
    recorded in `audit/stage_failures`.
    """
    run = run or Run()
    row_counts = {}
    with sole_run(lake):
        for name, stage in stages.items():
            marker_path = f"{lake.root}/_runs/{run.run_id}/{name}.json"
            if lake.storage.exists(marker_path):
                log.info("stage %s of run %s is already finished", name, run.run_id)
            else:
                lake.storage.write_note(
                    marker_path, {"rows": _run_with_retries(lake, run, name, stage)}
                )
            row_counts[name] = lake.storage.read_note(marker_path)["rows"]
        lake.report_figures("stage_rows", run_id=run.run_id, **row_counts)
    return row_counts
