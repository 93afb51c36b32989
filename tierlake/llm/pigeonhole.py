"""SimHash for short texts and Hamming-distance search, using built-in Spark functions.

By the pigeonhole principle, two fingerprints that differ in at most k bits match on at least one of
k + 1 bit blocks, so each is assigned to one bucket per block. Oversized buckets are split the same
way on their remaining bits, which bounds the work per fingerprint without missing any pair.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import evaluate_once
from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured

BITS = 64
BUCKET_SIZE = 512
COUNTER_BITS = 16
# The top bits of the three lower counters packed in a long. The highest counter uses the sign bit.
_COUNTER_GUARD_BITS = 0x0000_8000_8000_8000


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _majority_bits(hashes: Column) -> Column:
    """Return the strict bitwise majority of any number of hashes, computed one bit at a time."""

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        votes = F.size(F.filter(hashes, lambda value: F.getbit(value, bit) == 1))
        return F.shiftleft(acc, 1).bitwiseOR((votes > F.size(hashes) / 2).cast("long"))

    return F.aggregate(
        F.sequence(F.lit(BITS - 1), F.lit(0)), _long_literal(0), append_majority_bit
    )


def simhash_rows(df: DataFrame, features_col: str) -> DataFrame:
    """Replace an array column with `fingerprint`, the 64-bit SimHash of its distinct elements.

    The other columns must be flat and uniquely identify each row. Each element votes with its XXH64
    hash. Votes are plain sums over longs that pack four counters each, so Spark can use codegen.
    A row that would overflow a counter has its majority precomputed and cast as a single vote.
    """
    keys = df.drop(features_col).columns
    elements = F.col(features_col)
    fits_counter = F.size(elements) < 1 << COUNTER_BITS - 1
    precomputed = F.when(
        ~fits_counter,
        evaluate_once(
            F.transform(elements, lambda item: F.xxhash64(item)), _majority_bits
        ),
    )
    votes = (
        df.withColumn(features_col, F.array_distinct(elements))
        .withColumn("decided", precomputed)
        .select(
            *keys,
            "decided",
            F.explode_outer(F.when(fits_counter, elements)).alias("element"),
        )
        .select(
            *keys,
            F.nvl2("element", F.xxhash64("element"), F.col("decided")).alias("vote"),
        )
    )
    lsb_mask = _long_literal(sum(1 << bit for bit in range(0, BITS, COUNTER_BITS)))
    top_bit = COUNTER_BITS - 1
    packed_counts = [
        F.sum(F.shiftright("vote", offset).bitwiseAND(lsb_mask))
        for offset in range(COUNTER_BITS)
    ]
    # The subtraction borrows from a counter's top bit if and only if it has over half of the votes.
    thresholds = (F.shiftright(F.count("vote"), 1) * lsb_mask).bitwiseOR(
        _long_literal(_COUNTER_GUARD_BITS)
    )
    majority_flags = [
        F.shiftrightunsigned(
            (thresholds - counts).bitwiseXOR(_COUNTER_GUARD_BITS), top_bit
        )
        for counts in packed_counts
    ]
    bits = [
        F.shiftleft(flags.bitwiseAND(lsb_mask), offset)
        for offset, flags in enumerate(majority_flags)
    ]
    fingerprint = F.nvl(reduce(lambda acc, x: acc.bitwiseOR(x), bits), _long_literal(0))
    return votes.groupBy(*keys).agg(fingerprint.alias("fingerprint"))


def within_hamming_distance(left: Column, right: Column, max_distance: int) -> Column:
    return F.bit_count(left.bitwiseXOR(right)) <= max_distance


def _split_buckets(entries: DataFrame, num_blocks: int, block_bits: int) -> DataFrame:
    """Assign each entry to one bucket per block of its `unused` bits, compacting the other bits."""
    unused, sub_buckets = F.col("unused"), []
    for offset in range(0, num_blocks * block_bits, block_bits):
        low_mask = _long_literal((1 << offset) - 1)
        shifted = F.shiftrightunsigned(unused, block_bits)
        block = F.shiftleft(F.shiftrightunsigned(unused, offset), BITS - block_bits)
        remaining = unused.bitwiseAND(low_mask).bitwiseOR(
            shifted.bitwiseAND(F.bitwise_not(low_mask))
        )
        bucket = F.xxhash64("bucket", F.lit(offset), block)
        sub_buckets.append(F.struct(bucket.alias("bucket"), remaining.alias("unused")))
    return entries.select("fingerprint", F.inline(F.array(*sub_buckets)))


def build_hamming_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each distinct `fingerprint` with every `bucket` it shares with a near neighbour.

    Any two fingerprints within `max_distance` bits share a bucket. A bucket has at most
    `bucket_size` members, unless they vary in no more than `max_distance` bit positions.
    """
    entries = fingerprints.withColumns(
        {"bucket": _long_literal(0), "unused": F.col("fingerprint")}
    )
    num_blocks = max_distance + 1
    unused_bits = BITS
    finalised = []
    while unused_bits >= num_blocks:
        entries = _split_buckets(entries, num_blocks, unused_bits // num_blocks)
        unused_bits -= unused_bits // num_blocks
        sizes = entries.groupBy("bucket").count()
        oversized, metrics = materialise_measured(
            sizes.filter(F.col("count") > bucket_size).select("bucket"),
            buckets=F.count("*"),
        )
        if not metrics["buckets"]:
            break
        finalised.append(skew_join(entries, oversized, ["bucket"], "left_anti"))
        entries = materialise(skew_join(entries, oversized, ["bucket"], "left_semi"))
    members = reduce(DataFrame.union, finalised, entries).select(
        "fingerprint", "bucket"
    )
    left, right = F.col("fingerprint"), F.col("other")
    join_condition = (
        (F.col("bucket") == F.col("same"))
        & within_hamming_distance(left, right, max_distance)
        & (left != right)
    )
    return members.join(
        members.toDF("other", "same").hint("merge"), join_condition, "left_semi"
    )
