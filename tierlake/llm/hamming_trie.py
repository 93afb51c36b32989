"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed from the root in node pairs. A pair and its descendants are pruned once the
two prefixes differ by more than the maximum distance. Spark traverses the top levels until the
trie is partitioned into subtrees of bounded size, then tasks traverse the remaining subtree pairs.
Dense regions are split at a greater depth, so no task holds more than two subtrees.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured, create_local_dataframe

BITS = 64
BITS_PER_PASS = 4
SUBTREE_SIZE = 1 << 17
PAIR_BATCH_SIZE = 1 << 15


class _Trie:
    """Path-compressed tries over sorted runs of fingerprints. Node `i` is the root of run `i`.

    A node's `mask` selects the prefix bits it shares with its `first` leaf. Its children are
    `child` and `child + 1`. A leaf's mask has all bits set.
    """

    def __init__(self, leaves: np.ndarray, run_bounds: list[int]) -> None:
        lows = np.array(run_bounds[:-1])
        highs = np.array(run_bounds[1:])
        levels, num_nodes = [], 0
        while len(lows):
            suffix_mask = leaves[lows] ^ leaves[highs - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            is_internal = suffix_mask != 0
            num_nodes = num_nodes + len(lows)
            levels.append(
                (lows, ~suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            lows = lows[is_internal]
            highs = highs[is_internal]
            suffix_mask = suffix_mask[is_internal]
            split_keys = leaves[highs - 1] & ~(suffix_mask >> np.uint64(1))
            splits = np.empty_like(lows)
            for start, end in zip(run_bounds, run_bounds[1:]):
                in_run = (start <= lows) & (lows < end)
                splits[in_run] = start + leaves[start:end].searchsorted(
                    split_keys[in_run]
                )
            lows = np.ravel([lows, splits], "F")
            highs = np.ravel([splits, highs], "F")
        self.first, self.mask, self.child = map(np.concatenate, zip(*levels))
        self.prefix = leaves[self.first]

    def near_leaves(
        self, root_a: int, root_b: int, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of leaf pairs under two roots that differ by at most `max_distance` bits."""
        stack = [(np.array([root_a]), np.array([root_b]))]
        while stack:
            a, b = stack.pop()
            common_mask = self.mask[a] & self.mask[b]
            distances = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b]) & common_mask
            )
            a = a[distances <= max_distance]
            b = b[distances <= max_distance]
            shallower = np.where(self.mask[a] <= self.mask[b], a, b)
            a, b = shallower, a + b - shallower
            is_leaf, is_self_pair = ~self.mask[a] == 0, a == b
            yield self.first[
                np.stack([a[is_leaf & ~is_self_pair], b[is_leaf & ~is_self_pair]])
            ]
            child = self.child[a[~is_leaf & is_self_pair]]
            to_expand = a[~is_leaf & ~is_self_pair]
            b = b[~is_leaf & ~is_self_pair]
            a = np.concatenate(
                [
                    child,
                    child,
                    child + 1,
                    self.child[to_expand],
                    self.child[to_expand] + 1,
                ]
            )
            b = np.concatenate([child, child + 1, child + 1, b, b])
            for start in range(0, len(a), PAIR_BATCH_SIZE):
                stack.append(
                    (
                        a[start : start + PAIR_BATCH_SIZE],
                        b[start : start + PAIR_BATCH_SIZE],
                    )
                )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _find_spanning_edges(runs: list[np.ndarray], max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per leaf, preserving the connected components of matching pairs."""
    leaves = np.concatenate(runs)
    trie = _Trie(leaves.view(np.uint64), [0, *np.cumsum([len(run) for run in runs])])
    parents = np.arange(len(leaves))
    for pairs in trie.near_leaves(0, len(runs) - 1, max_distance):
        while pairs.size:
            pairs = _find_roots(parents, pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
    non_roots = np.flatnonzero(parents != np.arange(len(leaves)))
    return pa.record_batch(
        {"one": leaves[non_roots], "other": leaves[_find_roots(parents, non_roots)]}
    )


def _expand_node_pairs(
    pairs: DataFrame, children: DataFrame, mask: int, max_distance: int
) -> DataFrame:
    """Replace each node with its `children`, if any, and keep the pairs within `max_distance`."""
    for side in "ab":
        side_children = children.select(
            F.col("parent").alias(side), F.col("node").alias(f"{side}_child")
        )
        pairs = skew_join(pairs, side_children, [side], "left")
    a, b = (F.coalesce(f"{side}_child", side) for side in "ab")
    both_expanded = F.col("a_child").isNotNull() & F.col("b_child").isNotNull()
    diff_bits = a.bitwiseXOR(b).bitwiseAND(F.lit(mask).cast("long"))
    distance = F.col("errors") + F.when(
        both_expanded, F.bit_count(diff_bits)
    ).otherwise(0)
    return pairs.select(a.alias("a"), b.alias("b"), distance.alias("errors")).filter(
        (F.col("errors") <= max_distance) & (F.col("a") <= F.col("b"))
    )


def _traverse_top_levels(
    fingerprints: DataFrame, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprints with their subtree root `node`, and the candidate subtree pairs."""
    pairs = create_local_dataframe(
        fingerprints.sparkSession, [(0, 0, 0)], "a long, b long, errors int"
    )
    pending = fingerprints.withColumn("node", F.lit(0).cast("long"))
    completed = []
    for depth in range(BITS_PER_PASS, BITS + 1, BITS_PER_PASS):
        prefix_mask = -1 << (BITS - depth)
        prefix = F.col("fingerprint").bitwiseAND(F.lit(prefix_mask).cast("long"))
        assigned = pending.select(
            "fingerprint", F.col("node").alias("parent"), prefix.alias("node")
        )
        children, metrics = materialise_measured(
            assigned.groupBy("parent", "node").count(), largest=F.max("count")
        )
        parent_mask = prefix_mask << BITS_PER_PASS if depth > BITS_PER_PASS else 0
        pairs = _expand_node_pairs(
            pairs, children, prefix_mask ^ parent_mask, max_distance
        )
        if (metrics["largest"] or 0) <= subtree_size:
            return reduce(DataFrame.union, completed, assigned), pairs
        oversized = children.filter(F.col("count") > subtree_size).select("node")
        completed.append(skew_join(assigned, oversized, ["node"], "left_anti"))
        pending = materialise(skew_join(assigned, oversized, ["node"], "left_semi"))
        pairs = materialise(pairs)
    raise ValueError("the fingerprints must be distinct, and subtree_size at least 1")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) between the distinct values of the long column `fingerprint`.

    The edges form exactly the same connected components as the set of all pairs within Hamming
    distance `max_distance`, but are far fewer.
    """
    assigned, pairs = _traverse_top_levels(
        fingerprints.select("fingerprint"), max_distance, subtree_size
    )
    subtrees = assigned.groupBy("node").agg(F.sort_array(F.collect_list("fingerprint")))
    for side in "ab":
        pairs = skew_join(pairs, subtrees.toDF(side, f"{side}_leaves"), [side])

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["a_leaves"], batch["b_leaves"]):
                runs = [a] if a[0] == b[0] else [a, b]
                yield _find_spanning_edges(
                    [run.values.to_numpy() for run in runs], max_distance
                )

    return pairs.repartition("a", "b").mapInArrow(
        traverse_subtrees, "one long, other long"
    )
