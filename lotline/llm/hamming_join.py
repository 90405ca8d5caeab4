"""Link 64-bit fingerprints within a small Hamming distance using a self-join of their binary trie.

Trie nodes are traversed in pairs. Each bit in which their paths differ uses one unit of the error budget, and a pair
over budget is pruned along with its descendants. Spark expands the upper levels, several bits at a time, until each
pair of subtries fits in a task; oversized pairs are expanded further. The tasks traverse the rest (``trie_walk``).

For any two fingerprints, one of the two halves holds at most half of the differing bits. The join therefore runs on two
tries, the second with the halves swapped, and allows only half the budget in the upper 32 levels (Mihov and Schulz,
2004). No edge is lost, and at distance 3 a node at depth d is paired with d nodes instead of about d^3 / 6.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline import settings
from lotline.llm.frames import numeric_array_literal
from lotline.llm.trie_walk import BITS, error_budget, find_spanning_edges
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize, materialize_with_stats

_STRIDE_BITS = 6
_HALF_BITS = BITS // 2
# A node pair is identified by its trie, its depth, the smaller of its two prefixes, and the XOR of the prefixes.
_NODE_PAIR_KEYS = ["swapped", "depth", "node", "difference"]


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct, non-null values of the bigint column ``fingerprint``.

    Two values are in the same connected component if and only if a path links them with each step at most
    ``max_distance`` bits apart. The edge count is linear in the size of a component; not all pairs are emitted.
    """

    def find_group_edges(group_key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, depth, _, xor_mask = (scalar.as_py() for scalar in group_key)
        keys = np.sort(group["key"].to_numpy().view(np.uint64))
        a, b = find_spanning_edges(
            keys, depth, (xor_mask % 2**BITS).bit_count(), max_distance
        )
        return pa.table(
            {
                "swapped": pa.repeat(group_key[0], len(a)),
                "a": a.view(np.int64),
                "b": b.view(np.int64),
            }
        )

    both_tries = fingerprints.select(
        "fingerprint", F.explode(F.lit([False, True])).alias("swapped")
    )
    frontier_df = both_tries.select(
        "swapped",
        _to_trie_key("fingerprint").alias("key"),
        F.lit(0).cast("long").alias("difference"),
    )
    max_keys_per_task = max(2, settings.task_rows(fingerprints.sparkSession))
    total_keys = fingerprints.count()
    task_sized_dfs = []
    for depth, next_depth in pairwise([*range(0, BITS, _STRIDE_BITS), BITS]):
        frontier_df = _expand_node_pairs(frontier_df, depth, next_depth, max_distance)
        # While even the average node is too large for a task, expand all pairs without counting or materializing them.
        if total_keys > max_keys_per_task * 2**next_depth:
            continue
        oversized_pairs = materialize_with_stats(
            frontier_df.groupBy(*_NODE_PAIR_KEYS)
            .count()
            .filter(F.col("count") > max_keys_per_task)
        )
        if not oversized_pairs.rows:
            break
        task_sized_dfs.append(
            lookup_join(frontier_df, oversized_pairs, _NODE_PAIR_KEYS, "left_anti")
        )
        frontier_df = materialize(
            lookup_join(frontier_df, oversized_pairs, _NODE_PAIR_KEYS, "left_semi")
        )

    edges = (
        reduce(DataFrame.union, task_sized_dfs, frontier_df)
        .groupBy(*_NODE_PAIR_KEYS)
        .applyInArrow(find_group_edges, "swapped boolean, a long, b long")
    )
    return edges.select(_to_trie_key("a").alias("a"), _to_trie_key("b").alias("b"))


def _to_trie_key(column: str) -> Column:
    """Convert a fingerprint to its key in the row's trie. The conversion is its own inverse."""
    rotated = F.shiftleft(column, _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned(column, _HALF_BITS)
    )
    return F.when(F.col("swapped"), rotated).otherwise(F.col(column))


def _expand_node_pairs(
    frontier_df: DataFrame, depth: int, next_depth: int, max_distance: int
) -> DataFrame:
    """Replicate each key to the descendant pairs at ``next_depth`` that include its node and are within budget."""
    step_masks = [
        mask
        for mask in range(2 ** (next_depth - depth))
        if mask.bit_count() <= error_budget(next_depth, max_distance)
    ]
    xor_mask = F.col("difference").bitwiseOR(F.shiftleft("step", BITS - next_depth))
    prefix = F.shiftleft(F.shiftright("key", BITS - next_depth), BITS - next_depth)
    return (
        frontier_df.withColumn(
            "step", F.explode(numeric_array_literal(step_masks, "long"))
        )
        .filter(F.bit_count(xor_mask) <= max_distance)
        .filter(
            F.bit_count(F.shiftrightunsigned(xor_mask, _HALF_BITS))
            <= error_budget(_HALF_BITS, max_distance)
        )
        .select(
            "swapped",
            F.lit(next_depth).alias("depth"),
            F.least(prefix, prefix.bitwiseXOR(xor_mask)).alias("node"),
            xor_mask.alias("difference"),
            "key",
        )
    )
