"""Tests for the shared test helpers."""

from concurrent.futures import ThreadPoolExecutor

from tests.comparing import plan_of


def test_plan_capture_is_thread_safe(spark):
    dfs = {f"column_{i}": spark.range(3).toDF(f"column_{i}") for i in range(40)}
    with ThreadPoolExecutor(4) as pool:
        plans = list(pool.map(plan_of, dfs.values()))
    assert [[name for name in dfs if f"{name}#" in plan] for plan in plans] == [
        [name] for name in dfs
    ]
