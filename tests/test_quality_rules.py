import json

import pytest
from pyspark.sql import functions as F

from lotline.layers.silver import RAW_CHECKS
from lotline.quality.measures import OverRows
from lotline.quality.rules import RULES
from lotline.quality.suite import Check, evaluate
from lotline.tables import read_table
from tests.comparing import assert_rows, column, plan_of

SCHEMA = "serial int, id int, other int, zip string, day string, note string"
ROWS = [
    (1, 1, 1, "75001", "29/02/2024", '{"a": 1}'),
    (2, 1, 2, "75001 CEDEX", "1/3/2024", "[1] x"),
    (3, 4, 0, "750", "30/02/2024", "2024-01-02"),
    (4, None, 3, None, None, None),
    (5, None, None, None, None, None),
]
PAIR = {"column_A": "id", "column_B": "other"}
BOTH = {"column_list": ["id", "other"]}

# Each case is (rule, column, parameters, considered row count, unexpected row count).
ROW_CASES = [
    ("column_values_to_not_be_null", "id", {}, 5, 2),
    ("column_values_to_be_null", "id", {}, 5, 3),
    ("column_values_to_be_unique", "id", {}, 3, 2),
    ("column_values_to_be_unique", "id", {"row_condition": "serial > 1"}, 2, 0),
    ("column_values_to_be_in_set", "id", {"value_set": [1, None]}, 3, 1),
    ("column_values_to_be_in_set", "id", {"value_set": []}, 3, 3),
    (
        "column_values_to_not_be_in_set",
        "id",
        {"value_set": [1], "row_condition": "other > 1"},
        1,
        1,
    ),
    ("column_values_to_be_between", "id", {"min_value": 1, "max_value": 4}, 3, 0),
    (
        "column_values_to_be_between",
        "id",
        {"min_value": 1, "strict_min": True, "result_format": "BASIC"},
        3,
        2,
    ),
    ("column_values_to_be_between", "zip", {"min_value": 1000}, 3, 2),
    (
        "column_values_to_be_between",
        "note",
        {"min_value": "2024-01-01", "parse_strings_as_datetimes": True},
        3,
        2,
    ),
    ("column_values_to_be_in_set", "zip", {"value_set": [750, 75001]}, 3, 1),
    ("column_value_lengths_to_be_between", "zip", {"max_value": 5}, 3, 1),
    ("column_value_lengths_to_equal", "zip", {"value": 5}, 3, 2),
    ("column_values_to_match_regex", "zip", {"regex": r"^\d{5}"}, 3, 1),
    ("column_values_to_not_match_regex", "zip", {"regex": "CEDEX"}, 3, 1),
    ("column_values_to_match_regex_list", "zip", {"regex_list": ["1", "X"]}, 3, 1),
    (
        "column_values_to_match_regex_list",
        "zip",
        {"regex_list": ["1", "X"], "match_on": "all"},
        3,
        2,
    ),
    ("column_values_to_not_match_regex_list", "zip", {"regex_list": ["1$", "X"]}, 3, 2),
    (
        "column_values_to_match_strftime_format",
        "day",
        {"strftime_format": "%d/%m/%Y"},
        3,
        1,
    ),
    ("column_values_to_be_calendar_days", "note", {}, 3, 2),
    ("column_values_to_be_json_parseable", "note", {}, 3, 2),
    (
        "column_values_to_match_json_schema",
        "note",
        {"json_schema": {"required": ["a"]}},
        3,
        2,
    ),
    ("column_values_to_convert_to_type", "zip", {"type_": "decimal(3,0)"}, 3, 2),
    ("column_values_to_be_increasing", "id", {}, 3, 0),
    (
        "column_values_to_be_increasing",
        "id",
        {"order_by": ["serial"], "strictly": True},
        3,
        1,
    ),
    ("column_values_to_be_decreasing", "other", {"order_by": ["serial"]}, 4, 2),
    ("column_pair_values_to_be_equal", None, PAIR, 4, 3),
    (
        "column_pair_values_A_to_be_greater_than_B",
        None,
        {**PAIR, "ignore_row_if": "either_value_is_missing"},
        3,
        2,
    ),
    (
        "column_pair_values_to_be_in_set",
        None,
        {**PAIR, "value_pairs_set": [(1, 1), (None, 3)]},
        4,
        2,
    ),
    ("select_column_values_to_be_unique_within_record", None, BOTH, 4, 1),
    ("multicolumn_values_to_be_unique", None, {**BOTH, "ignore_row_if": "never"}, 5, 2),
    ("multicolumn_sum_to_equal", None, {**BOTH, "sum_total": 3}, 4, 2),
    ("compound_columns_to_be_unique", None, BOTH, 4, 0),
]
# Each case is (rule, column, passing parameters, failing parameters).
PASS_FAIL_CASES = [
    ("column_min_to_be_between", "id", {"min_value": 1}, {"min_value": 2}),
    ("column_max_to_be_between", "zip", {"max_value": "8"}, {"max_value": "7"}),
    (
        "column_sum_to_be_between",
        "id",
        {"max_value": 6},
        {"max_value": 6, "strict_max": True},
    ),
    ("column_mean_to_be_between", "id", {"min_value": 2}, {"min_value": 2.1}),
    ("column_mean_to_be_between", "zip", {"min_value": 37875.5}, {"min_value": 37876}),
    ("column_stdev_to_be_between", "id", {"max_value": 1.74}, {"max_value": 1.73}),
    (
        "column_median_to_be_between",
        "other",
        {"min_value": 1.5, "max_value": 1.5},
        {"max_value": 1},
    ),
    (
        "column_quantile_values_to_be_between",
        "id",
        {
            "quantile_ranges": {
                "quantiles": [0, 0.75],
                "value_ranges": [[1, 1], [2.5, None]],
            }
        },
        {
            "quantile_ranges": {
                "quantiles": [0, 0.75],
                "value_ranges": [[1, 1], [2.6, None]],
            }
        },
    ),
    (
        "column_unique_value_count_to_be_between",
        "id",
        {"max_value": 2},
        {"max_value": 1},
    ),
    (
        "column_proportion_of_unique_values_to_be_between",
        "id",
        {"min_value": 0.6},
        {"min_value": 0.7},
    ),
    (
        "column_distinct_values_to_be_in_set",
        "id",
        {"value_set": [1, 4, 9]},
        {"value_set": [1]},
    ),
    (
        "column_distinct_values_to_contain_set",
        "id",
        {"value_set": [4]},
        {"value_set": [4, 9]},
    ),
    (
        "column_distinct_values_to_equal_set",
        "id",
        {"value_set": [1, 4]},
        {"value_set": [1, 9]},
    ),
    (
        "column_most_common_value_to_be_in_set",
        "zip",
        {"value_set": ["750"], "ties_okay": True},
        {"value_set": ["750"]},
    ),
    (
        "column_kl_divergence_to_be_less_than",
        "other",
        {
            "partition_object": {"bins": [0, 1, 3], "weights": [0.5, 0.5]},
            "threshold": 0.131,
        },
        {
            "partition_object": {"bins": [0, 1, 3], "weights": [0.5, 0.5]},
            "threshold": 0.130,
        },
    ),
    (
        "column_kl_divergence_to_be_less_than",
        "id",
        {
            "partition_object": {"values": [4, 1], "weights": [0.3, 0.7]},
            "threshold": 0.01,
        },
        {"partition_object": {"values": [1], "weights": [1]}, "threshold": 1000},
    ),
    (
        "column_chisquare_test_p_value_to_be_greater_than",
        "id",
        {"partition_object": {"values": [1], "weights": [0.6]}},
        {"partition_object": {"values": [1], "weights": [0.01]}},
    ),
    ("column_to_exist", "id", {"column_index": 1}, {"column_index": 0}),
    (
        "column_values_to_be_of_type",
        "id",
        {"type_": "IntegerType"},
        {"type_": "bigint"},
    ),
    (
        "column_values_to_be_in_type_list",
        "id",
        {"type_list": ["int", "bigint"]},
        {"type_list": ["StringType"]},
    ),
    ("table_row_count_to_be_between", None, {"min_value": 5}, {"min_value": 6}),
    ("table_row_count_to_equal", None, {"value": 5}, {"value": 4}),
    ("table_column_count_to_be_between", None, {"max_value": 6}, {"max_value": 5}),
    ("table_column_count_to_equal", None, {"value": 6}, {"value": 5}),
    (
        "table_columns_to_match_ordered_list",
        None,
        {"column_list": ["serial", "id", "other", "zip", "day", "note"]},
        {"column_list": ["serial", "id"]},
    ),
    (
        "table_columns_to_match_set",
        None,
        {"column_set": ["id"], "exact_match": False},
        {"column_set": ["id"]},
    ),
]
TWO_TABLE_RULES = [
    "table_row_count_to_equal_other_table",
    "column_values_to_exist_in_other_table",
]


def test_every_rule_has_a_case():
    names = [case[0] for case in ROW_CASES + PASS_FAIL_CASES] + TWO_TABLE_RULES
    assert {f"expect_{name}" for name in names} == set(RULES)


def row_checks() -> list[Check]:
    return [
        Check(f"{index} {case[0]}", f"expect_{case[0]}", *case[1:3])
        for index, case in enumerate(ROW_CASES)
    ]


@pytest.mark.parametrize(
    "statistics", [[], [Check("sum", "expect_column_sum_to_be_between", "id")]]
)
def test_row_level_rules_report_expected_counts(table, statistics):
    results = evaluate(table(SCHEMA, *ROWS), row_checks() + statistics).filter(
        "check_name != 'sum'"
    )
    assert_rows(
        results.select(
            "check_name",
            "element_count",
            "considered_count",
            "unexpected_count",
            "unexpected_percent",
            "success",
        ),
        [
            (check.name, 5, n, bad, 100 * bad / n, bad == 0)
            for check, (*_, n, bad) in zip(row_checks(), ROW_CASES)
        ],
    )


def test_row_level_rules_pass_on_empty_table(table):
    results = evaluate(table(SCHEMA), row_checks(), sample_size=3)
    metrics = results.select(
        "element_count",
        "considered_count",
        "unexpected_count",
        "unexpected_percent",
        "success",
    )
    assert_rows(metrics, [(0, 0, 0, None, True)] * len(ROW_CASES))


def test_aggregate_and_schema_rules_pass_and_fail(table):
    checks = [
        Check(
            f"{rule} {column_name} {expected}",
            f"expect_{rule}",
            column_name,
            parameters,
        )
        for rule, column_name, passing_parameters, failing_parameters in PASS_FAIL_CASES
        for expected, parameters in (
            (True, passing_parameters),
            (False, failing_parameters),
        )
    ]
    results = evaluate(table(SCHEMA, *ROWS), checks).select("check_name", "success")
    assert_rows(
        results, [(check.name, check.name.endswith("True")) for check in checks]
    )


def test_cross_table_rules(table):
    tables = {
        "checked": table(SCHEMA, *ROWS),
        "other": table("key bigint", 4, 4, None, 8, 9),
    }
    count_rule, exists_rule = (f"expect_{name}" for name in TWO_TABLE_RULES)
    results = evaluate(
        tables,
        [
            Check("size", count_rule),
            Check("ids", exists_rule, "id", {"other_column": "key"}),
        ],
    )
    assert_rows(
        results.select("check_name", "unexpected_count", "success"),
        [("size", None, True), ("ids", 2, False)],
    )


def test_mostly_threshold_is_compared_exactly(spark):
    checks = [
        Check(
            str(mostly),
            "expect_column_values_to_be_between",
            "id",
            {"max_value": 54, "mostly": mostly},
        )
        for mostly in (0.55, 0.551)
    ]
    assert_rows(
        evaluate(spark.range(100), checks).select("check_name", "success"),
        [("0.55", True), ("0.551", False)],
    )


def test_supports_custom_aggregate_rules(table):
    def spread_at_most(table, column, limit):
        return OverRows(
            F.max(column) - F.min(column), F.max(column) - F.min(column) <= limit
        )

    results = evaluate(
        table(SCHEMA, *ROWS),
        [Check("spread", spread_at_most, ["id", "serial"], {"limit": 3})],
    )
    assert_rows(
        results.select("expectation_type", "observed", "success"),
        [("spread_at_most", 3.0, True), ("spread_at_most", 4.0, False)],
    )


def test_unknown_rule_raises(table):
    with pytest.raises(ValueError, match="unknown rule 'expect_miracles'"):
        evaluate(table(SCHEMA), [Check("hope", "expect_miracles")])


def test_raw_checks_run_in_single_scan(spark, small_data):
    results = evaluate(
        read_table(spark, small_data, "listings"), RAW_CHECKS, sample_size=20
    )
    assert len(results.collect()) == 23
    assert plan_of(results).split("Initial Plan")[0].count("FileScan") == 1
