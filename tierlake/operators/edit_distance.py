"""An exact self-join of strings on edit distance.

If a string is split into k + 1 segments, at least one is unchanged by k edits and stays at nearly
the same offset (Pass-Join: Li, Deng, Wang and Feng, VLDB 2011). Only strings that share a segment
therefore need comparing. However, thousands of real names share segments such as "brewingcompany".
When that produces a hot bucket, the shared segment is removed and the remainder is segmented
recursively, until the buckets are small or the strings are too short to split.

Each string explodes to over a dozen segment rows, each carrying the full text. To limit shuffle
size, a block that fits in one task is repartitioned before it is segmented, and only larger blocks
are shuffled by segment.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.clean import union_batches
from tierlake.operators.counts import total
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured, session_settings

HOT_BUCKET_SIZE = 64
# Hot buckets are split only if their total number of candidate pairs exceeds this limit.
PAIR_BUDGET = 2_000_000
# Sorting the segments of this many names takes a few tens of MB.
STRINGS_PER_TASK = 20_000
# Allows rows partitioned by block to be joined on block and bucket without another shuffle.
CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into its segments' buckets, removing the segment from `rest`.

    Index entries are split at fixed offsets. Probe entries (`seeks`) look up the segments of
    strings `extra` characters shorter, at every shift that edits around the segment can cause.
    """
    segment = F.col("piece")
    length_diff = F.col("extra")
    is_probe = F.col("seeks")
    shifts = F.sequence(
        F.when(
            is_probe, F.greatest(-segment, length_diff - (max_edits - segment))
        ).otherwise(0),
        F.when(
            is_probe, F.least(segment, length_diff + (max_edits - segment))
        ).otherwise(0),
    )
    indexed_length = F.length("rest") - length_diff
    start = F.floor(indexed_length * segment / (max_edits + 1)) + F.col("shift")
    end = F.floor(indexed_length * (segment + 1) / (max_edits + 1)) + F.col("shift")
    return (
        entries.withColumn("piece", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("shift", F.explode(shifts))
        .withColumns({"start": start.cast("int"), "end": end.cast("int")})
        .withColumns(
            {
                "bucket": F.expr(
                    "xxhash64(bucket, piece, substr(rest, start + 1, end - start))"
                ),
                "rest": F.expr("concat(left(rest, start), substr(rest, end + 1))"),
            }
        )
        .select(*entries.columns)
    )


def _initial_segments(
    strings: DataFrame, block_cols: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Build first-level index and probe entries. Very short strings share an empty segment."""
    roles = [
        F.struct(F.lit(is_probe).alias("seeks"), F.lit(length_diff).alias("extra"))
        for is_probe, length_diff in [
            (False, 0),
            *((True, length_diff) for length_diff in range(max_edits + 1)),
        ]
    ]
    entries = strings.select(
        *block_cols, text, F.col(text).alias("rest"), F.inline(F.array(*roles))
    )
    bucket = F.xxhash64(*block_cols, F.length("rest") - F.col("extra"))
    return _split_into_segments(entries.withColumn("bucket", bucket), max_edits)


def _repartition_small_blocks(
    strings: DataFrame, block_cols: Sequence[str]
) -> list[DataFrame]:
    """Return the blocks that fit in one task, repartitioned by block, then any larger ones as is.

    The partition count is explicit, as Spark would otherwise size partitions by the input strings
    rather than by their exploded segments.
    """
    row_count = strings.count()
    shuffle_partitions = int(
        strings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(row_count / STRINGS_PER_TASK))
    block_sizes = strings.groupBy(*block_cols).agg(F.count("*").alias("_strings"))
    large_blocks, metrics = materialise_measured(
        block_sizes.filter(F.col("_strings") > row_count / num_partitions),
        blocks=F.count("*"),
    )
    if not metrics["blocks"]:
        return [strings.repartition(num_partitions, *block_cols)]
    small_block_rows = skew_join(strings, large_blocks, block_cols, "anti")
    return [
        small_block_rows.repartition(num_partitions, *block_cols),
        skew_join(strings, large_blocks, block_cols, "semi"),
    ]


def _find_buckets_to_split(
    entries: DataFrame, max_edits: int, crowded_bucket: int, affordable_pairs: int
) -> DataFrame | None:
    """Return the hot buckets, or None if their candidate pairs fit within the budget.

    Every indexed string also probes its own buckets, so the smaller index side is enough to
    identify the hot ones.
    """
    splittable = entries.filter(F.length("rest") - F.col("extra") > max_edits)
    bucket_sizes = (
        splittable.filter(~F.col("seeks"))
        .groupBy("bucket")
        .agg(F.count("*").alias("sought"))
    )
    hot_buckets, metrics = materialise_measured(
        bucket_sizes.filter(F.col("sought") > crowded_bucket),
        fewest_pairs=total(F.pow("sought", 2)),
    )
    pair_count = metrics["fewest_pairs"]
    if 0 < pair_count <= affordable_pairs:
        # Safe to broadcast: this few pairs implies at most a few hundred hot buckets.
        hot_probes = skew_join(
            splittable.filter("seeks"), F.broadcast(hot_buckets), ["bucket"]
        )
        (pair_count,) = hot_probes.agg(total(F.col("sought"))).first()
    return hot_buckets if pair_count > affordable_pairs else None


def _find_similar_pairs(
    entries: DataFrame, block_cols: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Return the string pairs within `max_edits` of each other, once per shared bucket."""
    is_probe = F.col("seeks")
    left = F.col("left")
    right = F.col("right")
    indexed = entries.filter(~is_probe).select(
        "bucket", *block_cols, F.col(text).alias("left")
    )
    probes = entries.filter(is_probe).select(
        "bucket", *block_cols, F.col(text).alias("right")
    )
    return (
        probes.join(indexed.hint("merge"), ["bucket", *block_cols])
        .filter((left < right) | (F.length(left) < F.length(right)))
        .select(
            *block_cols,
            left,
            right,
            F.levenshtein(left, right, max_edits).alias("distance"),
        )
        .filter(F.col("distance") > 0)
    )


def similar_strings(
    strings: DataFrame,
    block_cols: Sequence[str],
    text: str,
    max_edits: int,
    crowded_bucket: int = HOT_BUCKET_SIZE,
    affordable_pairs: int = PAIR_BUDGET,
) -> DataFrame:
    """Return the unique pairs of different strings in a block that are at most `max_edits` apart.

    `strings` must be distinct and is read more than once. The result contains `block_cols`,
    `left`, `right` and their `distance` in code points.
    """
    entries, final_batches = _initial_segments(strings, block_cols, text, max_edits), []
    string_batches = _repartition_small_blocks(
        strings.select(*block_cols, text), block_cols
    )
    batches = [
        _initial_segments(batch, block_cols, text, max_edits)
        for batch in string_batches
    ]
    while True:
        hot_buckets = _find_buckets_to_split(
            entries, max_edits, crowded_bucket, affordable_pairs
        )
        if hot_buckets is None:
            final_batches += batches
            break
        final_batches += [
            skew_join(batch, hot_buckets, ["bucket"], "anti") for batch in batches
        ]
        entries = _split_into_segments(
            materialise(skew_join(entries, hot_buckets, ["bucket"], "semi")), max_edits
        )
        batches = [entries]

    pairs = union_batches(
        *(
            _find_similar_pairs(batch, block_cols, text, max_edits)
            for batch in final_batches
        )
    )
    with session_settings(strings.sparkSession, CO_PARTITION_CONF):
        return materialise(pairs.distinct())
