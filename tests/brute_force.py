"""Naive single-machine reference implementations of some distributed operators."""

import statistics
from collections.abc import Iterable


def components(groups: Iterable[Iterable[int]]) -> list[set[int]]:
    """Compute connected components by merging groups that share a node."""
    merged: list[set[int]] = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def clip(values: list[float]) -> tuple[int, int, float, float]:
    """Apply iterative 3-sigma clipping.

    Returns the inlier count, the number of passes that removed outliers, and the final mean and standard deviation.
    """
    passes = 0
    while True:
        mean, stddev = statistics.fmean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev + 1e-9]
        if len(inliers) == len(values):
            return len(inliers), passes, mean, stddev
        values, passes = inliers, passes + 1
