"""Skew-aware operators match the equivalent plain window, join or loop and distribute hot keys across tasks."""

import random
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline import settings
from lotline.operators.clipping import sigma_clip
from lotline.operators.components import connected_components
from lotline.operators.dimensions import build_dimension_table, find_new_members
from lotline.operators.frequencies import value_counts
from lotline.operators.joins import (
    join_on,
    lookup_join,
    build_data_skipping_filter,
    apply_bloom_filter,
    tiled_join,
)
from lotline.operators.least_squares import (
    matrix_term,
    solve_normal_equations,
    target_term,
)
from lotline.operators.numbering import add_file_row_ids, number_rows, add_unique_ids
from lotline.operators.ordered import Running, with_neighbours, with_running_aggregates
from lotline.operators.quantiles import median, quantile, compute_value_ranks
from lotline.operators.ranking import top_n_per_group
from lotline.scratch import materialize_with_stats
from lotline.session import configured
from tests import brute_force
from tests.comparing import assert_rows, column, plan_of, to_sorted_rows


@pytest.fixture
def series(table):
    """Two large groups, one of them the null key, and many small ones."""
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 70 + [f"cold{n % 20}" for n in range(80)]
    rows = [
        (key, rng.choice([None, 1, 2, 3]), n, rng.choice([None, n % 17]))
        for n, key in enumerate(keys)
    ]
    return table(
        "key string, day int, serial int, value int", *rng.sample(rows, len(rows))
    )


@pytest.fixture
def skewed(spark):
    """60,000 rows, half of them sharing one key, with AQE disabled so that small partitions are not coalesced."""
    conf = {
        settings.TASK_ROWS: "1000",
        settings.BROADCAST_BYTES: "0",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield spark.range(0, 60_000, numPartitions=16).withColumn(
            "key", F.col("id") * (F.col("id") % 2)
        )


def largest_task_share(df) -> float:
    # Collect all columns, since Spark would prune a window or join whose result is unused.
    counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(counts) / sum(counts)


def test_running_aggregates_match_plain_window(series, tiny_limits):
    window = Window.partitionBy("key")
    earlier = window.orderBy("day", "serial").rowsBetween(Window.unboundedPreceding, -1)
    later = window.orderBy("day", "serial").rowsBetween(1, Window.unboundedFollowing)
    cases = list(
        product(
            (F.sum, F.min, F.max),
            {"earlier": earlier, "later": later, "all": window}.items(),
        )
    )
    aggregates = {
        f"{func.__name__}_{span}": Running(func, "value", span)
        for func, (span, _) in cases
    }
    expected = series.select(
        "*", *(func("value").over(frame) for func, (_, frame) in cases)
    )
    assert_rows(
        with_running_aggregates(series, ["key"], ["day", "serial"], **aggregates),
        to_sorted_rows(expected),
    )


@pytest.mark.parametrize("first, last", [(-7, -1), (-2, 3), (1, 25)])
def test_neighbours_match_plain_window(series, tiny_limits, first, last):
    frame = Window.partitionBy("key").orderBy("day", "serial").rowsBetween(first, last)
    actual = with_neighbours(
        series, ["key"], ["day", "serial"], "value", first, last, "near"
    )
    assert_rows(
        actual,
        to_sorted_rows(series.withColumn("near", F.collect_list("value").over(frame))),
    )


@given(
    st.lists(st.one_of(st.none(), st.integers(-40, 40)), min_size=60, max_size=120),
    st.floats(0, 1),
)
def test_quantiles_are_exact(table, tiny_limits, values, q):
    non_null = [value for value in values if value is not None]
    ranks = compute_value_ranks(table("value int", *values), [], "value")
    expected = (
        (float(np.quantile(non_null, q)), float(statistics.median(non_null)))
        if non_null
        else (None, None)
    )
    assert_rows(ranks.agg(quantile("value", q), median("value")), [expected])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_plain_join(series, table, tiny_limits, how, match_nulls):
    labels = table(
        "key string, label int", ("hot", 1), (None, 2), ("cold3", 3), ("unused", 4)
    )
    actual = lookup_join(series, labels, "key", how, match_nulls)
    assert "_salt" in plan_of(actual)
    assert_rows(
        actual, to_sorted_rows(join_on(series, labels, ["key"], how, match_nulls))
    )


KEYS = st.sampled_from([0, 0, 0, 0, None, None, 1, 2])
SKEWED_ROWS = st.lists(
    st.tuples(KEYS, st.one_of(st.none(), st.integers(-5, 5))), min_size=45, max_size=120
)


@examples(max_examples=20)
@given(
    SKEWED_ROWS,
    st.sampled_from([F.sum, F.min, F.max]),
    st.sampled_from(["earlier", "later", "all"]),
)
def test_running_aggregates_match_python_reference(
    table, tiny_limits, rows, func, span
):
    def compute_expected(serial: int, key: int | None) -> int | None:
        frame_rows = {
            "earlier": rows[:serial],
            "later": rows[serial + 1 :],
            "all": rows,
        }[span]
        values = [
            value
            for row_key, value in frame_rows
            if row_key == key and value is not None
        ]
        return {F.sum: sum, F.min: min, F.max: max}[func](values) if values else None

    df = table(
        "serial int, key int, value int",
        *((serial, *row) for serial, row in enumerate(rows)),
    )
    actual = with_running_aggregates(
        df, ["key"], ["serial"], result=Running(func, "value", span)
    )
    assert_rows(
        actual.select("serial", "result"),
        [(i, compute_expected(i, key)) for i, (key, _) in enumerate(rows)],
    )


@examples(max_examples=20)
@given(SKEWED_ROWS, st.dictionaries(KEYS, st.integers(0, 9)), st.booleans())
def test_lookup_join_matches_dict_lookup(table, tiny_limits, rows, labels, match_nulls):
    join_inputs = table("key int, value int", *rows), table(
        "key int, label int", *labels.items()
    )
    expected = [
        (key, value, labels.get(key) if match_nulls or key is not None else None)
        for key, value in rows
    ]
    assert_rows(lookup_join(*join_inputs, "key", "left", match_nulls), expected)


def test_lookup_join_distributes_hot_key_from_single_partition_or_duplicate_rows(
    skewed,
):
    for df in (skewed.coalesce(1), skewed.select("key")):
        assert (
            largest_task_share(lookup_join(df, skewed.select("key").distinct(), "key"))
            < 0.25
        )


def test_data_skipping_filter_selects_ranges_covering_values(spark, table):
    predicate = build_data_skipping_filter(table("id bigint", 3, 5, 9000, None), "id")
    assert sorted(column(spark.range(10_000).filter(predicate), "id")) == [
        3,
        4,
        5,
        9000,
    ]


def test_file_row_ids_are_unique_and_deterministic(spark, tmp_path):
    path = str(tmp_path / "a b%é")
    spark.range(30).withColumn(
        "part", F.concat(F.lit("é 100%/"), F.col("id") % 3)
    ).write.parquet(path, None, "part")
    numbered = add_file_row_ids(spark.read.parquet(path), "row_id")
    assert len(set(column(numbered, "row_id"))) == 30
    assert_rows(
        add_file_row_ids(spark.read.parquet(path), "row_id").repartition(2),
        to_sorted_rows(numbered),
    )


def test_salted_lookup_matches_int_and_bigint_keys(spark, table, tiny_limits):
    df = spark.range(0, 200, numPartitions=4).select(F.lit(7).alias("key"))
    assert lookup_join(df, table("key bigint", 7), "key").count() == 200


def test_lookup_join_broadcasts_only_below_size_threshold(spark, table):
    df = spark.range(10)
    with configured(
        spark,
        {
            settings.BROADCAST_BYTES: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "Broadcast" in plan_of(
            lookup_join(df, table("id bigint, text string", (1, "x")), "id")
        )
        assert "Broadcast" not in plan_of(
            lookup_join(df, table("id bigint, text string", (1, "x" * 2000)), "id")
        )


def test_hot_key_is_distributed_across_tasks(skewed):
    running = with_running_aggregates(
        skewed, ["key"], ["id"], before=Running(F.sum, "id")
    )
    neighbours = with_neighbours(skewed, ["key"], ["id"], "id", -1, 1, "near")
    joined = lookup_join(skewed, skewed.select("key").distinct(), "key")
    assert max(map(largest_task_share, (running, neighbours, joined))) < 0.25


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, skewed):
    left = spark.range(300).select(
        (F.col("id") % 100 == 0).alias("key"), F.col("id").alias("a")
    )
    right = left.toDF("key", "b")
    tiled = tiled_join(left, right, ["key"], "b")
    assert_rows(tiled, to_sorted_rows(left.join(right, "key")))
    assert largest_task_share(tiled) < 0.5


def test_top_n_applies_partial_limit_before_shuffle(series):
    top = top_n_per_group(series, ["key"], [F.desc("serial")], 2, "rank")
    assert "Partial" in plan_of(top).split("Exchange")[1]
    assert_rows(
        top.filter("key = 'hot'").select("serial", "rank"), [(149, 1), (148, 2)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_for_any_partitioning(
    table, tiny_limits, partitions
):
    values = [5] * 100 + list(range(60))
    numbered = number_rows(
        table("value int", *values).repartition(partitions),
        [F.desc("value")],
        "id",
        start=10,
    )
    assert_rows(numbered, enumerate(sorted(values, reverse=True), start=10))


def test_unique_ids_are_stable_after_repartition(spark):
    numbered = add_unique_ids(spark.range(50).orderBy(F.rand()), "row_id")
    assert len(set(column(numbered, "row_id"))) == 50
    assert_rows(numbered.repartition(3), to_sorted_rows(numbered))


def test_dimension_ids_follow_label_order(table):
    labels = table("label string", "b", None, "é", "B", "b", "")
    assert_rows(
        build_dimension_table(labels, "label", "id"),
        enumerate([None, "", "B", "b", "é"], start=1),
    )


def test_new_member_ids_start_after_max_existing_id(table):
    existing = table("id bigint, label string", (7, "b"), (2, None))
    assert_rows(
        find_new_members(
            existing, table("label string", "c", "b", None, "a", "c"), "id"
        ),
        [(8, "a"), (9, "c")],
    )


def test_value_counts_distinguish_struct_values(table):
    df = table(
        "a string, b string, n int",
        ("x, y", "z", 1),
        ("x", "y, z", 1),
        (None, "z", None),
        ("null", "z", None),
    )
    counts = value_counts(df, {"pair": F.struct("a", "b"), "n": F.col("n")})
    assert_rows(counts.select("label", "rows"), [("pair", 1)] * 4 + [("n", 2)])


@pytest.mark.parametrize("task_rows", ["15", "100000"])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, table, task_rows
):
    chain = random.Random(5).sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, n) for n in range(2000, 2100)),
        (5000, 5001),
        (5001, 5000),
        (6000, 6000),
    ]
    with configured(spark, {settings.TASK_ROWS: task_rows}):
        labelled = connected_components(table("a bigint, b bigint", *edges))
        actual = column(
            labelled.groupBy("component").agg(F.collect_list("node").alias("nodes")),
            "nodes",
        )
    assert sorted(map(sorted, actual)) == sorted(
        sorted(ids) for ids in brute_force.components(edges) if len(ids) > 1
    )


@pytest.mark.parametrize("task_rows", ["20", "100000"])
def test_sigma_clip_iterates_until_convergence(spark, table, task_rows):
    groups = {
        "tail": [n / 10 for n in range(30)] + [10.0, 1e2, 1e4],
        "flat": [0.1] * 25,
        "one": [3.0],
    }
    df = table(
        "key string, x double",
        *((key, value) for key, values in groups.items() for value in values),
    )
    with configured(spark, {settings.TASK_ROWS: task_rows}):
        clipped = sigma_clip(df, ["key"], "x").select(
            "key", "count", "kept", "passes", "mean", "deviation"
        )
        assert_rows(
            clipped,
            [
                (key, len(values), *brute_force.clip(values))
                for key, values in groups.items()
            ],
        )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_normal_equations_are_solved_exactly(spark, table, broadcast_bytes):
    matrix = np.array([[4.0, -4.0, 0.0], [-4.0, 5.0, -1.0], [0.0, -1.0, 1.0]])
    target = [1.0, -3.0, 2.0]
    half_entries = [
        (i, j, matrix[i, j] / 2, (i == j) * target[i] / 2)
        for i in range(3)
        for j in range(i, 3)
    ] * 2
    terms = [
        matrix_term(F.col("i"), F.col("j"), F.col("a")),
        target_term(F.col("i"), F.col("b")),
    ]
    with configured(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        solution = solve_normal_equations(
            table("i int, j int, a double, b double", *half_entries), terms, 0.001
        )
    assert_rows(
        solution,
        zip(
            range(3),
            [4.0, 5.0, 1.0],
            np.linalg.solve(matrix + 0.001 * np.eye(3), target).tolist(),
        ),
    )


def test_bloom_filter_prunes_unmatched_rows_when_keys_exceed_broadcast_threshold(spark):
    df = spark.range(50_000).selectExpr("CAST(nullif(id, 0) AS int) AS key")
    lookup = materialize_with_stats(
        spark.range(0, 50_000, 25).selectExpr("nullif(id, 0) AS key")
    )
    lookup_keys = set(column(lookup.table, "key"))
    with configured(spark, {settings.BROADCAST_BYTES: "8192"}):
        candidates = set(
            column(
                apply_bloom_filter(df, lookup, "key", spare=F.col("key") == 7), "key"
            )
        )
        assert (
            not lookup.is_small
            and lookup_keys | {7} <= candidates
            and len(candidates - lookup_keys) < 0.02 * 50_000
        )
        assert_rows(
            lookup_join(df, lookup, "key", "left_semi", match_nulls=True),
            to_sorted_rows(lookup.table),
        )
        assert apply_bloom_filter(
            df, materialize_with_stats(lookup.table.limit(0)), "key"
        ).isEmpty()
    with configured(spark, {settings.BROADCAST_BYTES: "0"}):
        assert apply_bloom_filter(df, lookup, "key") is df


@pytest.mark.parametrize("match_nulls", [False, True])
def test_large_anti_join_avoids_shuffling_most_rows(spark, match_nulls):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "nullif(id div 2, 0) AS key"
    )
    excluded_keys = materialize_with_stats(
        spark.range(0, 10_000, 25).selectExpr("nullif(id, 0) AS key")
    )
    expected = [(key,) for key in range(10_000) if key % 25] + (
        [] if match_nulls else [(None,)]
    )
    with configured(
        spark,
        {
            settings.BROADCAST_BYTES: "8192",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        actual = lookup_join(df, excluded_keys, "key", "left_anti", match_nulls)
        assert not excluded_keys.is_small
        assert_rows(actual, expected * 2)
        # A shuffle would mix the keys of the two input partitions, which lie on either side of 5,000.
        is_mixed = F.count_distinct(F.col("key") < 5_000) > 1
        tasks = to_sorted_rows(
            actual.groupBy(F.spark_partition_id()).agg(
                is_mixed.alias("is_mixed"), F.count("*")
            )
        )
        assert sum(count for _, mixed, count in tasks if mixed) < 0.02 * 20_000
