"""Fingerprint snapshots to detect whether a table's baseline has changed."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierlake.sources.table import Table

START_TOKEN_PREFIX = "start-"


def row_hash() -> Column:
    return F.xxhash64(F.to_json(F.struct("*")))


def fingerprint(hashes: Column) -> list[Column]:
    """Return order-independent aggregates that identify a snapshot by its `row_hash` values."""
    return [
        F.count("*").alias("rows"),
        F.sum(hashes.cast("decimal(38, 0)")).alias("checksum"),
    ]


def start_token(
    table: Table, snapshot: DataFrame, observation: Observation | None = None
) -> str:
    """Return the table's last start token if the snapshot is unchanged, otherwise a new one.

    Scans the snapshot unless `observation` already holds its `fingerprint`.
    """
    metrics = (
        observation.get
        if observation
        else snapshot.agg(*fingerprint(row_hash())).first()
    )
    suffix = f"-{metrics['rows']}_{metrics['checksum']}"
    start_tokens = [
        token for token in table.tokens() if token.startswith(START_TOKEN_PREFIX)
    ]
    is_same = bool(start_tokens) and start_tokens[-1].endswith(suffix)
    return (
        start_tokens[-1]
        if is_same
        else f"{START_TOKEN_PREFIX}{len(start_tokens):09d}{suffix}"
    )
