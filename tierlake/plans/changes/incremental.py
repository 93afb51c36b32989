"""Update gold incrementally from batches of changes, without a full recount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.dataset import DatasetSpec
from tierlake.listings import LISTINGS
from tierlake.operators.changes import (
    BATCH_SEQUENCE_COLUMNS,
    VERSION,
    effective_changes,
    assign_daily_batches,
    is_delete,
    latest_change,
)
from tierlake.operators.clean import conform, to_silver, union_batches
from tierlake.operators.counts import add_counts
from tierlake.operators.joins import skew_join
from tierlake.plans.changes.starts import start_token
from tierlake.session import materialise
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.partitions import collect_partition_values
from tierlake.sources.table import Table

INITIAL = "initial"
ID_BUCKETS = 32


def _bucket() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int").alias("bucket")


class IncrementalGold:
    """Maintains gold counts, each id's current groups, and a ledger of count deltas.

    An effective change reverses its id's current entries and adds one to its new group. These
    deltas are written to the ledger first, in one `posting` per batch. The other tables then apply
    any pending postings, so each change is counted exactly once, even after replays or interrupted
    runs. A batch reads only the buckets of its ids and the gold files of its groups.
    """

    def __init__(self, lake: Lake, spec: DatasetSpec = LISTINGS) -> None:
        self.spec = spec
        self.keys = list(spec.group_keys)
        self.gold = lake.gold(spec)

        def build_entry_table(name: str, extra_ddl: str, rebalanced: bool) -> Table:
            ddl = f"id string, delta bigint, changed_at timestamp, change_id bigint, {extra_ddl}"
            schema = StructType([*spec.gold_schema[:-1], *StructType.fromDDL(ddl)])
            return lake.table(
                "silver", name, schema, schema.names[-1], rebalanced=rebalanced
            )

        self._current = build_entry_table(
            f"{spec.name}_counted_ids", "bucket int", rebalanced=True
        )
        self._ledger = build_entry_table(
            f"{spec.name}_count_ledger",
            "batch string, posting string",
            rebalanced=False,
        )

    def start_from(self, raw: DataFrame) -> None:
        """Count the baseline snapshot, resetting all state if it differs from the last one."""
        listings = to_silver(raw, self.spec).filter(F.col("id").isNotNull())
        entries = listings.groupBy("id", *self.keys).agg(F.count("*").alias("delta"))
        postings = self._postings(entries.withColumn("batch", F.lit(INITIAL)))
        self._ledger.replace(postings, start_token(self._ledger, raw))
        self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Apply each `batch` of changes to the counts, in order."""
        self._catch_up()
        buckets = collect_partition_values(changes.select(_bucket()), "bucket")
        entry_keys = ["id", *self.keys]
        current = self._current.read_for_update(buckets)
        effective = effective_changes(
            changes, current.dropna(subset="change_id"), *self.keys
        )
        typed = to_silver(
            effective, self.spec, ["op", *VERSION, *BATCH_SEQUENCE_COLUMNS]
        )
        # A delete adds a tombstone entry with a delta of 0 to record its version.
        delta = (~is_delete()).cast("long").alias("delta")
        additions = materialise(
            typed.select(*entry_keys, *VERSION, *BATCH_SEQUENCE_COLUMNS, delta)
        )

        first_changes = additions.filter("is_first").select("id", "batch")
        existing = skew_join(
            current.select(*entry_keys, "delta"), first_changes, ["id"]
        )
        intermediate = additions.select(
            *entry_keys, "delta", F.col("next_batch").alias("batch")
        )
        reversals = (
            existing.unionByName(intermediate.dropna(subset=["batch"]))
            .groupBy(*entry_keys, "batch")
            .agg((-F.sum("delta")).alias("delta"))
            .filter(F.col("delta") != 0)
        )
        self._ledger.append(self._postings(union_batches(reversals, additions)))
        self._catch_up()

    def movements(self) -> DataFrame:
        """Return the non-zero `delta` and the resulting count for each batch and group.

        Assumes that batches were applied in name order.
        """
        is_change = F.col("batch") != INITIAL
        running_window = Window.partitionBy(*self.keys).orderBy(is_change, "batch")
        return (
            self._ledger.read()
            .groupBy("batch", *self.keys)
            .agg(F.sum("delta").alias("delta"))
            .withColumn(self.spec.measure, F.sum("delta").over(running_window))
            .filter(is_change & (F.col("delta") != 0))
        )

    def _postings(self, entries: DataFrame) -> DataFrame:
        posting = F.concat(F.lit(f"{len(self._ledger.tokens()):09d}-"), "batch")
        return conform(entries.withColumn("posting", posting), self._ledger.schema)

    def _catch_up(self) -> None:
        self._ledger.recover()
        last_applied = max(self._current.tokens(), default="")
        pending = sorted(
            name for name in self._ledger.partition_labels() if name > last_applied
        )
        if not pending:
            return
        entries = self._ledger.read(only=pending)
        applied_to_gold = set(self.gold.tokens())
        for name in (name for name in pending if name not in applied_to_gold):
            self._move_counts(entries.filter(F.col("posting") == name), name)

        entries = entries.select("*", _bucket())
        if pending[-1].endswith(INITIAL):
            self._current.replace(entries, pending[-1])
            return
        latest = latest_change(*self.keys, "delta", "bucket").alias("last")
        updated = (
            entries.dropna(subset="change_id")
            .groupBy("id")
            .agg(latest)
            .select("id", "last.*")
        )
        existing = self._current.read_for_update(
            collect_partition_values(entries, "bucket")
        )
        unchanged = skew_join(existing, updated, ["id"], "anti")
        self._current.replace_partitions(
            unchanged.unionByName(updated), token=pending[-1]
        )

    def _move_counts(self, entries: DataFrame, posting: str) -> None:
        measure = self.spec.measure
        is_initial = posting.endswith(INITIAL)
        deltas = entries.select(*self.keys, F.col("delta").alias(measure))
        stale_files = [] if is_initial else self.gold.files_holding(deltas, self.keys)
        counts = add_counts(self.gold.read_files(stale_files), deltas, self.keys)
        if is_initial:
            self.gold.replace(counts, posting)
        else:
            self.gold.replace_files(
                counts.filter(F.col(measure) != 0), stale_files, posting
            )


def update_gold_incrementally(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply each day's changes to the gold table, and return the resulting count deltas."""
    gold = IncrementalGold(Lake(spark, lake_root))
    gold.start_from(read_input(spark, data_dir, "breweries"))
    gold.apply(assign_daily_batches(read_input(spark, data_dir, "brewery_changes")))
    deltas = gold.movements()
    return deltas.select(F.to_date("batch").alias("batch_date"), *deltas.columns[1:])
