"""The JSON Schema and chi-square rules match plain Python reference results."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotline.functions.statistics import chi_square_tail
from lotline.quality import queries
from lotline.quality.suite import Check, evaluate, build_pass_condition
from tests.comparing import assert_rows, column, records

CHI_SQUARE = "expect_column_chisquare_test_p_value_to_be_greater_than"


def schema_check(schema: dict) -> Check:
    return Check(
        "json",
        "expect_column_values_to_match_json_schema",
        "text",
        {"json_schema": schema},
    )


@pytest.mark.parametrize(
    "schema, valid, invalid",
    [
        (
            {},
            ["null", " {}\n"],
            ["", "{} {}", "{},{}", "{'a': 1}", "NaN", "[1,]", '{"a": 01}'],
        ),
        (
            {"type": "integer", "minimum": 1},
            ["1", "3.0", "1e2", "9" * 30],
            ["0", "1.5", '"3"', "true", "null"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^é"},
            ['"é😀"', "null"],
            ['"éab"', '"É"', "1"],
        ),
        (
            {"required": ["a"], "properties": {"a": {"const": None}}},
            ['{"a": 1, "a": null}', "1"],
            ['{"A": null}'],
        ),
        (
            {"properties": {"a.b": True}, "additionalProperties": False},
            ['{"a.b": 1}', "{}"],
            ['{"a": {"b": 1}}'],
        ),
        (
            {"items": {"enum": [1, "x"]}, "uniqueItems": True, "minItems": 1},
            ['[1.0, "x"]'],
            ["[]", "[1, 1]", "[null]"],
        ),
        (
            {"oneOf": [{"exclusiveMinimum": 0}, {"maximum": 5}], "not": {"const": 9}},
            ["0", "6"],
            ["3", "9"],
        ),
        (
            {"$defs": {"a/b": {"minimum": 1}}, "items": {"$ref": "#/$defs/a~1b"}},
            ["[1, 2]", "0"],
            ["[1, 0]"],
        ),
        ({"multipleOf": 0.1}, ["0.3", "-7", "3e-1", '"x"'], ["0.35", "1e-20"]),
        (
            {"prefixItems": [{"type": "null"}, True], "items": False},
            ["[]", "[null, 1]", "1"],
            ["[1]", "[null, 1, 2]"],
        ),
        (
            {"contains": {"const": 1}, "maxContains": 2},
            ["[2, 1]", "[1, 1]", "{}"],
            ["[]", "[2]", "[1, 1, 1]"],
        ),
        (
            {"dependentRequired": {"a": ["b"]}},
            ['{"a": 1, "b": null}', '{"b": 1}', "1"],
            ['{"a": null}'],
        ),
        (
            {"propertyNames": {"maxLength": 1}},
            ['{"é": 1}', "{}", '"ab"'],
            ['{"a": 1, "12": 1}'],
        ),
        (
            {
                "patternProperties": {"^n_": {"type": "integer"}},
                "additionalProperties": False,
            },
            ['{"n_a": 1}', "[]"],
            ['{"n_a": null}', '{"a": 1}'],
        ),
        (
            {"if": {"minimum": 5}, "then": {"const": 7}, "else": {"const": 2}},
            ["7", "2"],
            ["5", "4"],
        ),
    ],
)
def test_json_schema_keywords(table, schema, valid, invalid):
    df = table("text string", *valid, *invalid, None)
    results = column(df, build_pass_condition(df, schema_check(schema)))
    assert results == [True] * len(valid) + [False] * len(invalid) + [None]


def test_recursive_root_ref_raises(table):
    with pytest.raises(ValueError, match="ref"):
        evaluate(table("text string"), [schema_check({"items": {"$ref": "#"}})])


@pytest.mark.parametrize(
    "schema",
    [
        {"unevaluatedItems": False},
        {"$ref": "other.json"},
        {"$ref": "#/$defs/absent"},
        {"$ref": "#/$defs/a", "$defs": {"a": {"not": {"$ref": "#/$defs/a"}}}},
    ],
)
def test_unsupported_schema_raises(table, schema):
    with pytest.raises(ValueError):
        evaluate(table("text string"), [schema_check(schema)])


def exact_tail_probability(statistic: float, degrees: int) -> float:
    x, offset = statistic / 2, degrees % 2 / 2
    terms = (
        math.exp((offset + n) * math.log(x) - x - math.lgamma(offset + n + 1))
        for n in range(degrees // 2)
    )
    return sum(terms, math.erfc(math.sqrt(x)) if offset else 0.0) if x else 1.0


@pytest.mark.parametrize("degrees", [1, 2, 3, 10, 301])
def test_chi_square_tail_is_accurate_for_extreme_values(table, degrees):
    statistics = [0.0, 1e-9, 0.5, 2.99, 3.0, 3.85, 12.0, 300.0, 304.0, 450.0]
    actual = column(
        table("x double", *statistics), chi_square_tail(F.col("x"), degrees)
    )
    assert actual == pytest.approx(
        [exact_tail_probability(x, degrees) for x in statistics], rel=1e-10, abs=0
    )


def test_chi_square_handles_all_null_column_and_unexpected_category(table):
    parameters = {"partition_object": {"values": ["a", "b"], "weights": [0.5, 0.5]}}
    labels = table(
        "even string, none string, odd string", ("a", None, "a"), ("b", None, "c")
    )
    results = evaluate(labels, [Check("mix", CHI_SQUARE, labels.columns, parameters)])
    expected = [("even", 1.0, True), ("none", None, True), ("odd", 0.0, False)]
    assert_rows(results.select("column_name", "observed", "success"), expected)


def test_has_cellar_chi_square_per_export_matches_python_reference(spark, any_data):
    exports = records(any_data, "listing_exports")
    expected = []
    for day in {row["export_date"] for row in exports}:
        flags = [
            row["has_cellar"]
            for row in exports
            if row["export_date"] == day and row["has_cellar"] is not None
        ]
        statistic = (Counter(flags)["True"] - 0.45 * len(flags)) ** 2 / (
            0.45 * 0.55 * len(flags)
        )
        p_value = exact_tail_probability(statistic, 1)
        expected.append(
            (day, "has_cellar", len(flags), statistic, 1, p_value, p_value > 0.05)
        )
    assert_rows(
        queries.check_chi_square(spark, any_data).filter("column_name = 'has_cellar'"),
        expected,
    )
