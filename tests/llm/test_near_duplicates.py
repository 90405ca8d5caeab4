"""Tests that the trie join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import trie_walk
from lotline.llm.hamming_join import find_hamming_edges
from tests.brute_force import components
from tests.comparing import to_sorted_rows
from tests.llm import brute_force


def flip_bits(key: int, bits) -> int:
    return key ^ sum(1 << bit for bit in set(bits))


def signed(key: int) -> int:
    return (key + 2**63) % 2**64 - 2**63


def assert_components_match_brute_force(edges, keys, max_distance: int) -> None:
    expected = [
        group
        for group in brute_force.hamming_groups(keys, max_distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, components(edges))) == sorted(map(sorted, expected))


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(26, 38), max_size=4), min_size=1, max_size=40),
    st.integers(0, 5),
    st.booleans(),
)
def test_trie_walk_finds_pairs_within_budget_without_duplicates_or_false_positives(
    bit_flips, max_distance, two_nodes
):
    keys = sorted(
        {
            flip_bits(0xABCD << 24, bits) | (two_nodes and i % 2) << 63
            for i, bits in enumerate(bit_flips)
        }
    )
    blocks = trie_walk.find_near_pairs(
        np.array(keys, np.uint64), 6, int(two_nodes), max_distance, np.arange(len(keys))
    )
    actual_pairs = [(keys[a], keys[b]) for block in blocks for a, b in block.T]
    candidate_pairs = [
        (a, b) for a, b in combinations(keys, 2) if (a ^ b) >> 63 == two_nodes
    ]
    near_pairs = {
        (a, b) for a, b in candidate_pairs if (a ^ b).bit_count() <= max_distance
    }
    required_pairs = {
        (a, b)
        for a, b in near_pairs
        if ((a ^ b) >> 32).bit_count() <= max_distance // 2
    }
    assert required_pairs <= set(actual_pairs) <= near_pairs and len(
        actual_pairs
    ) == len(set(actual_pairs))


@settings(max_examples=100)
@given(st.sets(st.integers(0, 2**13), min_size=1, max_size=150), st.integers(1, 3))
def test_skipping_connected_nodes_preserves_components(keys, max_distance):
    edges = trie_walk.find_spanning_edges(
        np.array(sorted(keys), np.uint64), 6, 0, max_distance
    )
    assert_components_match_brute_force(zip(*edges), keys, max_distance)


def test_dense_cluster_yields_spanning_tree_instead_of_all_pairs():
    nodes, roots = trie_walk.find_spanning_edges(
        np.arange(2048, dtype=np.uint64), 6, 0, 3
    )
    assert list(nodes) == list(range(1, 2048)) and not roots.any()


@pytest.mark.parametrize("max_distance", [0, 3])
def test_hamming_edges_match_brute_force_components(table, tiny_limits, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    pairs = [
        key
        for centre in centres
        for key in (centre, flip_bits(centre, rng.sample(range(64), rng.randint(1, 5))))
    ]
    chain = [flip_bits(centres[2], range(3 * steps)) for steps in range(21)]
    dense_cluster = [
        flip_bits(centres[3], rng.sample(range(40, 64), max_distance))
        for _ in range(60)
    ]
    keys = list(set(map(signed, pairs + chain + dense_cluster)))

    edges = to_sorted_rows(
        find_hamming_edges(table("fingerprint bigint", *keys), max_distance)
    )
    assert_components_match_brute_force(edges, keys, max_distance)


def test_keys_sharing_32_bit_prefix_are_split_across_tasks(table, tiny_limits):
    rng = random.Random(1)
    keys = list({flip_bits(0, rng.sample(range(12, 30), 4)) for _ in range(60)})
    edges = to_sorted_rows(find_hamming_edges(table("fingerprint bigint", *keys), 3))
    assert_components_match_brute_force(edges, keys, 3)


def test_skipping_levels_with_only_oversized_nodes_preserves_components(
    table, tiny_limits
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(700)]
    keys = [
        signed(key)
        for centre in centres
        for key in (centre, flip_bits(centre, rng.sample(range(64), 3)))
    ]
    edges = to_sorted_rows(find_hamming_edges(table("fingerprint bigint", *keys), 3))
    assert_components_match_brute_force(edges, keys, 3)
