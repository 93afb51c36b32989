"""Change stream jobs: the latest state of each listing, live gold counts, and hourly activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierlake.functions.dates import MICROS_PER_HOUR, utc_date, utc_hour
from tierlake.functions.payloads import build_string_schema
from tierlake.listings import DETAILS, FIELDS
from tierlake.operators.changes import VERSION, is_delete, latest_change
from tierlake.operators.counts import add_counts
from tierlake.plans.changes.incremental import IncrementalGold
from tierlake.sources.inputs import read_input
from tierlake.sources.lake import Lake
from tierlake.sources.table import Table
from tierlake.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_deduplication,
    replay_as_stream,
    start_batch_query,
    update_partitions,
)

COMPACTION_THRESHOLD_RATIO = 0.25
OVERDUE_HOURS = 24


class LatestEdits:
    """The latest change per id. Deletes are kept as tombstones so older changes cannot undo them.

    A batch's ids are spread across the table, so copy-on-write would rewrite nearly every file on
    each batch. The table uses merge-on-read instead: upserts go to a `recent` partition, which
    overrides the `settled` one and is compacted into it once it exceeds a set fraction of its size.
    """

    def __init__(
        self, lake: Lake, merge_at_share: float = COMPACTION_THRESHOLD_RATIO
    ) -> None:
        metadata_fields = StructType.fromDDL(
            "change_id bigint, deleted boolean, changes_seen bigint, changed_at timestamp, "
            "tier string"
        )
        schema = StructType([*build_string_schema(FIELDS), *metadata_fields])
        self.table = lake.table(
            "silver", "latest_edits", schema, "tier", rebalanced=False
        )
        self.merge_at_share = merge_at_share

    def upsert(self, changes: DataFrame, batch_token: str) -> None:
        """Upsert changes, which must already be deduplicated within and across batches."""
        edits_df = changes.select(
            "id",
            *(F.when(~is_delete(), F.col(name)).alias(name) for name in DETAILS),
            *VERSION,
            is_delete().alias("deleted"),
            F.lit(1).alias("changes_seen"),
        )
        self.table.append(self._one_per_id(edits_df, "recent"), batch_token)
        if self._size("recent") > self.merge_at_share * self._size("settled"):
            self.table.replace(self._one_per_id(self.table.read(), "settled"))

    def read(self) -> DataFrame:
        stored_df = self.table.read_for_update()
        latest_df = (
            self._one_per_id(stored_df, "settled")
            if self._size("recent")
            else stored_df
        )
        return latest_df.select(*FIELDS, "change_id", "deleted", "changes_seen")

    def _size(self, tier: str) -> int:
        return self.table.storage.size(f"{self.table.path}/tier={tier}")

    @staticmethod
    def _one_per_id(edits_df: DataFrame, tier: str) -> DataFrame:
        return (
            edits_df.groupBy("id")
            .agg(
                latest_change("deleted", *DETAILS).alias("winner"),
                F.sum("changes_seen").alias("changes_seen"),
            )
            .select("id", "winner.*", "changes_seen", F.lit(tier).alias("tier"))
        )


def start_applying_changes(
    changes: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert the latest change per id. Changes with a null id go to `audit/changes_without_id`."""
    latest_edits = LatestEdits(lake)
    audit_table = lake.audit("changes_without_id", changes.schema)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        audit_table.append(batch_df.filter(F.col("id").isNull()), batch_token)
        latest_edits.upsert(batch_df.filter(F.col("id").isNotNull()), batch_token)

    change_date = utc_date(F.col("changed_at"))
    handler = with_deduplication(
        process_batch, lake, "apply_changes", ["change_id"], change_date
    )
    return start_batch_query(changes, lake, "apply_changes", handler, trigger)


def start_live_gold(
    changes: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Update the stored gold counts on every batch. Call `IncrementalGold.start_from` first."""
    counts = IncrementalGold(lake)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        counts.apply(batch_df.withColumn("batch", F.lit(batch_token)))

    updates_df = changes.select("id", "op", *VERSION, *counts.keys)
    return start_batch_query(updates_df, lake, "live_gold", process_batch, trigger)


def get_activity_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        "window_start timestamp, op string, changes bigint, listings bigint, "
        "overdue_changes bigint, day date"
    )
    return lake.table("gold", "change_activity", schema, "day")


def start_change_activity(
    changes: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Count changes and listings per hour and op. Late changes also go to `audit/overdue_changes`.

    Each change emits up to two facts: the change itself, and that its listing was edited that hour.
    The facts are deduplicated, so even the distinct listing count can be computed as a sum.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    is_overdue = delay_micros > OVERDUE_HOURS * MICROS_PER_HOUR
    fact = F.col("fact")
    keys = ["day", "window_start", "op"]
    audit_table = lake.audit("overdue_changes", changes.schema)

    def build_fact(fact_type: Column, subject: Column) -> Column:
        return F.struct(
            fact_type.alias("fact"), subject.cast("string").alias("subject")
        )

    def add_facts(counts_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        metrics = [name for name in counts_df.columns if name not in keys]
        increments = [(fact == metric).cast("long").alias(metric) for metric in metrics]
        return add_counts(counts_df, facts_df.select(*keys, *increments), keys)

    def process_batch(batch_df: DataFrame, batch_token: str) -> None:
        audit_table.append(
            batch_df.filter(fact == "overdue_changes").select("whole.*"), batch_token
        )
        update_partitions(get_activity_table(lake), batch_df, batch_token, add_facts)

    fact_array = F.array(
        build_fact(
            F.when(is_overdue, "overdue_changes").otherwise("changes"),
            F.col("change_id"),
        ),
        build_fact(F.lit("listings"), F.when(~is_overdue, F.col("id"))),
    )
    changed_at = F.col("changed_at")
    overdue_record = F.when(is_overdue, F.struct(*changes.columns))
    facts_df = (
        changes.withColumns(
            {"day": utc_date(changed_at), "window_start": utc_hour(changed_at)}
        )
        .select(*keys, F.inline(fact_array), overdue_record.alias("whole"))
        .filter(F.col("subject").isNotNull())
    )
    dedup_keys = ["window_start", "op", "fact", "subject"]
    handler = with_deduplication(
        process_batch, lake, "change_activity", dedup_keys, F.col("day")
    )
    return start_batch_query(facts_df, lake, "change_activity", handler, trigger)


def stream_apply_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replay the changes in arrival order and return each edited listing's latest state."""
    changes = read_input(spark, data_dir, "brewery_changes")
    lake = Lake(spark, lake_root)
    replay_as_stream(changes, "received_at", lake, start_applying_changes)
    return LatestEdits(lake).read()


def stream_gold_from_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Initialise the gold counts from `breweries`, replay the changes, and return the result."""
    changes = read_input(spark, data_dir, "brewery_changes")
    lake = Lake(spark, lake_root)
    counts = IncrementalGold(lake)
    counts.start_from(read_input(spark, data_dir, "breweries"))
    replay_as_stream(changes, "received_at", lake, start_live_gold)
    return counts.gold.read_for_update()


def stream_change_activity(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replay the changes in arrival order and return the hourly change activity."""
    changes = read_input(spark, data_dir, "brewery_changes")
    lake = Lake(spark, lake_root)
    replay_as_stream(changes, "received_at", lake, start_change_activity)
    return get_activity_table(lake).read_for_update().drop("day")
