"""Traverse the lower levels of the trie self-join for a pair of subtries that fits in a single task.

The trie is implicit in the sorted keys. A node is the range of keys sharing a prefix, and its children split that
range in two, so a whole batch of node pairs can descend one level with a few vectorised operations.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from lotline.llm.frames import pickle_module_by_value

pickle_module_by_value(__name__)

BITS = 64
# Maximum node pairs per batch. Batches are traversed depth first, which bounds memory regardless of key density.
_BLOCK_PAIRS = 2**15


def error_budget(depth: int, max_distance: int) -> int:
    """Return the Hamming distance allowed in the first ``depth`` bits, halved within the upper half of the key."""
    return max_distance // 2 if depth <= BITS // 2 else max_distance


def find_near_pairs(
    keys: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
    group_ids: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for keys within the error budget, as two-row arrays.

    ``keys`` are the sorted, distinct, unsigned keys under two nodes at ``depth`` whose prefixes differ in
    ``prefix_distance`` bits; zero means they are the same node. Node pairs whose keys all share one group are skipped,
    which avoids enumerating every pair in a dense cluster. The caller may update ``group_ids`` between batches.
    """

    @cache
    def bit_prefix_sums(level: int) -> np.ndarray:
        return np.concatenate(
            [
                [0],
                np.cumsum(
                    (keys >> np.uint64(BITS - 1 - level)) & np.uint64(1), dtype=np.int32
                ),
            ]
        )

    prefixes = keys >> np.uint64(BITS - depth)
    boundary = np.count_nonzero(prefixes == prefixes[0])
    stack = [
        (
            depth,
            np.array(
                [
                    [0],
                    [boundary],
                    [boundary if prefix_distance else 0],
                    [len(keys)],
                    [prefix_distance],
                ]
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        a_start, a_end, b_start, b_end, distance = pairs
        is_candidate = (
            (a_start < a_end)
            & (b_start < b_end)
            & (a_start <= b_start)
            & (distance <= error_budget(level, max_distance))
        )
        pairs = pairs[:, is_candidate]
        a_start, a_end, b_start, b_end, _ = pairs
        run_ids = np.cumsum(np.diff(group_ids, prepend=-1) != 0)
        spans_groups = (
            (group_ids[a_start] != group_ids[b_start])
            | (run_ids[a_start] != run_ids[a_end - 1])
            | (run_ids[b_start] != run_ids[b_end - 1])
        )

        # When both nodes hold a single key, compute the Hamming distance directly instead of descending.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        edges = pairs[[0, 2]][:, spans_groups & is_leaf_pair]
        yield edges[
            :, np.bitwise_count(keys[edges[0]] ^ keys[edges[1]]) <= max_distance
        ]

        a_start, a_end, b_start, b_end, distance = pairs[
            :, spans_groups & ~is_leaf_pair
        ]
        if len(distance):
            bit_sums = bit_prefix_sums(level)
            a_split = a_end - (bit_sums[a_end] - bit_sums[a_start])
            b_split = b_end - (bit_sums[b_end] - bit_sums[b_start])
            children = np.hstack(
                [
                    [a_start, a_split, b_start, b_split, distance],
                    [a_split, a_end, b_split, b_end, distance],
                    [a_start, a_split, b_split, b_end, distance + 1],
                    [a_split, a_end, b_start, b_split, distance + 1],
                ]
            )
            batch_offsets = range(_BLOCK_PAIRS, children.shape[1], _BLOCK_PAIRS)
            stack += [
                (level + 1, batch)
                for batch in np.split(children, batch_offsets, axis=1)
            ]


def find_spanning_edges(
    keys: np.ndarray, depth: int, prefix_distance: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce :func:`find_near_pairs` to fewer edges than keys using union-find, preserving connected components."""
    roots = np.arange(len(keys))
    for edges in find_near_pairs(keys, depth, prefix_distance, max_distance, roots):
        while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]
    has_parent = roots != np.arange(len(keys))
    return keys[has_parent], keys[roots[has_parent]]
