"""Built-in data quality rules. Rule and parameter names match those used in job definitions.

Value-level rules skip nulls. Bounds are inclusive unless ``strict_min`` or ``strict_max`` is set, and either
bound is optional. Patterns are unanchored Java regular expressions. Strings compared with numbers are cast to
numbers; those that cannot be cast are outside every range and set and are excluded from statistics.
"""

import operator
from collections.abc import Callable, Iterable
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import all_of, any_of, as_list
from lotline.functions.dates import to_spark_datetime_pattern, real_day
from lotline.functions.json_schema import matches_schema, parse_strict_json
from lotline.functions.numbers import ratio, total, is_within_bounds
from lotline.functions.statistics import chi_square_tail
from lotline.operators.cleaning import try_cast_column, get_string_columns
from lotline.operators.ordered import Running, with_running_aggregates
from lotline.quality.comparison import compare_tables
from lotline.quality.measures import (
    EachRow,
    NoRepeats,
    OverQuantiles,
    OverRows,
    OverValues,
    OwnQuery,
)

RULES: dict[str, Callable] = {}
# Smaller p-values are reported as 0.
_MIN_P_VALUE = 1e-100


def rule(func: Callable) -> Callable:
    """Register a function under its name so that job definitions can reference it."""
    RULES[func.__name__] = func
    return func


def _when_not_null(column: str, expr: Column) -> Column:
    return F.when(F.col(column).isNotNull(), expr)


def _cast_for_comparison(
    table: DataFrame, column: str, operands: Iterable, as_datetime: bool = False
) -> Column:
    """Cast a string column, if needed, for comparison with ``operands``. Unparseable strings become null."""
    if column in get_string_columns(table):
        if as_datetime:
            return F.col(column).try_cast("timestamp_ntz")
        if any(
            isinstance(operand, Number) and not isinstance(operand, bool)
            for operand in operands
        ):
            return F.col(column).try_cast("double")
    return F.col(column)


def _constant_measure(observed: int | None, success: bool) -> OverRows:
    return OverRows(F.lit(observed), F.lit(success))


# Column values


@rule
def expect_column_values_to_not_be_null(table, column):
    return EachRow(F.col(column).isNotNull())


@rule
def expect_column_values_to_be_null(table, column):
    return F.col(column).isNull()


@rule
def expect_column_values_to_be_unique(table, column):
    return NoRepeats(F.col(column))


@rule
def expect_column_values_to_be_in_set(table, column, value_set):
    members = [value for value in value_set if value is not None]
    return _when_not_null(
        column,
        _cast_for_comparison(table, column, members).isin(members).eqNullSafe(True),
    )


@rule
def expect_column_values_to_not_be_in_set(table, column, value_set):
    return ~expect_column_values_to_be_in_set(table, column, value_set)


@rule
def expect_column_values_to_be_between(
    table, column, parse_strings_as_datetimes=False, **bounds
):
    value = _cast_for_comparison(
        table, column, bounds.values(), parse_strings_as_datetimes
    )
    return _when_not_null(column, is_within_bounds(value, **bounds).eqNullSafe(True))


# Strings


@rule
def expect_column_value_lengths_to_be_between(table, column, **bounds):
    return is_within_bounds(F.length(column), **bounds)


@rule
def expect_column_value_lengths_to_equal(table, column, value):
    return F.length(column) == value


@rule
def expect_column_values_to_match_regex(table, column, regex):
    return F.col(column).rlike(regex)


@rule
def expect_column_values_to_not_match_regex(table, column, regex):
    return ~F.col(column).rlike(regex)


@rule
def expect_column_values_to_match_regex_list(table, column, regex_list, match_on="any"):
    combine = {"any": any_of, "all": all_of}[match_on]
    return _when_not_null(
        column, combine(F.col(column).rlike(regex) for regex in regex_list)
    )


@rule
def expect_column_values_to_not_match_regex_list(table, column, regex_list):
    return ~expect_column_values_to_match_regex_list(table, column, regex_list)


@rule
def expect_column_values_to_match_strftime_format(table, column, strftime_format):
    return _when_not_null(
        column,
        F.try_to_timestamp(
            column, F.lit(to_spark_datetime_pattern(strftime_format))
        ).isNotNull(),
    )


@rule
def expect_column_values_to_be_calendar_days(table, column):
    """Expect valid dates. Unlike ``%Y-%m-%d``, this requires leading zeros, as the warehouse does."""
    return _when_not_null(column, real_day(column).isNotNull())


@rule
def expect_column_values_to_be_json_parseable(table, column):
    return _when_not_null(column, _json_values(table, column).isNotNull())


@rule
def expect_column_values_to_match_json_schema(table, column, json_schema):
    """Expect each string to be exactly one JSON value matching the schema. See :func:`matches_schema` for keywords."""
    return _when_not_null(
        column, matches_schema(_json_values(table, column), json_schema)
    )


def _json_values(table: DataFrame, column: str) -> Column:
    # JSON allows duplicate keys, with the last taking precedence. Spark only supports this via a session config.
    table.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return parse_strict_json(F.col(column))


# Ordering


def _expect_order(
    table: DataFrame, column: str, order_by: list[str] | None, comparator: Callable
) -> OwnQuery:
    sort_key = F.struct(*as_list(order_by), F.monotonically_increasing_id()).alias(
        "place"
    )
    values_df = table.select(sort_key, F.col(column).alias("value")).filter(
        F.col("value").isNotNull()
    )
    lagged_df = with_running_aggregates(
        values_df, [], ["place"], previous=Running(F.max, F.struct("place", "value"))
    )
    out_of_order = F.count_if(~comparator(F.col("value"), F.col("previous.value")))
    return OwnQuery(
        lagged_df.agg(
            F.count("*").alias("considered_count"),
            out_of_order.alias("unexpected_count"),
        )
    )


@rule
def expect_column_values_to_be_increasing(table, column, order_by=None, strictly=False):
    """Rows are ordered by ``order_by``, then by read order, which is only meaningful for a single input file."""
    return _expect_order(
        table, column, order_by, operator.gt if strictly else operator.ge
    )


@rule
def expect_column_values_to_be_decreasing(table, column, order_by=None, strictly=False):
    return _expect_order(
        table, column, order_by, operator.lt if strictly else operator.le
    )


# Multi-column rules


def _row_inclusion_condition(columns: list[str], ignore_row_if: str) -> Column:
    not_null_conditions = [F.col(column).isNotNull() for column in columns]
    match ignore_row_if:
        case "all_values_are_missing" | "both_values_are_missing":
            return any_of(not_null_conditions)
        case "any_value_is_missing" | "either_value_is_missing":
            return all_of(not_null_conditions)
        case "never" | "neither":
            return F.lit(True)
    raise ValueError(f"Unknown ignore_row_if {ignore_row_if!r}")


def _multicolumn_measure(
    columns: list[str], ignore_row_if: str, condition: Column
) -> EachRow:
    return EachRow(
        F.when(
            _row_inclusion_condition(columns, ignore_row_if), condition.eqNullSafe(True)
        ),
        F.struct(*columns),
    )


@rule
def expect_column_pair_values_to_be_equal(
    table, column_A, column_B, ignore_row_if="both_values_are_missing"
):
    return _multicolumn_measure(
        [column_A, column_B], ignore_row_if, F.col(column_A).eqNullSafe(F.col(column_B))
    )


@rule
def expect_column_pair_values_A_to_be_greater_than_B(
    table,
    column_A,
    column_B,
    or_equal=False,
    parse_strings_as_datetimes=False,
    ignore_row_if="both_values_are_missing",
):
    """With ``parse_strings_as_datetimes``, only rows where both strings are valid dates are evaluated."""
    to_column = real_day if parse_strings_as_datetimes else F.col
    is_greater = (
        to_column(column_A) >= to_column(column_B)
        if or_equal
        else to_column(column_A) > to_column(column_B)
    )
    if parse_strings_as_datetimes:
        return EachRow(is_greater, F.struct(column_A, column_B))
    return _multicolumn_measure([column_A, column_B], ignore_row_if, is_greater)


@rule
def expect_column_pair_values_to_be_in_set(
    table, column_A, column_B, value_pairs_set, ignore_row_if="both_values_are_missing"
):
    in_set = any_of(
        F.col(column_A).eqNullSafe(a) & F.col(column_B).eqNullSafe(b)
        for a, b in value_pairs_set
    )
    return _multicolumn_measure([column_A, column_B], ignore_row_if, in_set)


@rule
def expect_select_column_values_to_be_unique_within_record(
    table, column_list, ignore_row_if="all_values_are_missing"
):
    return _multicolumn_measure(
        column_list,
        ignore_row_if,
        F.size(F.array_distinct(F.array(*column_list))) == len(column_list),
    )


RULES["expect_multicolumn_values_to_be_unique"] = (
    expect_select_column_values_to_be_unique_within_record
)


@rule
def expect_multicolumn_sum_to_equal(
    table, column_list, sum_total, ignore_row_if="all_values_are_missing"
):
    return _multicolumn_measure(
        column_list,
        ignore_row_if,
        sum(F.zeroifnull(name) for name in column_list) == sum_total,
    )


@rule
def expect_compound_columns_to_be_unique(
    table, column_list, ignore_row_if="all_values_are_missing"
):
    return NoRepeats(
        F.when(
            _row_inclusion_condition(column_list, ignore_row_if), F.struct(*column_list)
        )
    )


# Statistics


def _bounded_statistic(agg_func: Callable[[Column], Column]) -> Callable:
    def expect_within_bounds(table, column, parse_strings_as_datetimes=False, **bounds):
        observed = agg_func(
            _cast_for_comparison(
                table, column, bounds.values(), parse_strings_as_datetimes
            )
        )
        return OverRows(observed, is_within_bounds(observed, **bounds))

    return expect_within_bounds


RULES.update(
    expect_column_min_to_be_between=_bounded_statistic(F.min),
    expect_column_max_to_be_between=_bounded_statistic(F.max),
    expect_column_sum_to_be_between=_bounded_statistic(F.sum),
    expect_column_mean_to_be_between=_bounded_statistic(
        lambda value: F.avg(value.cast("double"))
    ),
    expect_column_stdev_to_be_between=_bounded_statistic(F.stddev_samp),
)


@rule
def expect_column_median_to_be_between(table, column, **bounds):
    return OverQuantiles(
        F.col(column), [0.5], lambda median: is_within_bounds(median, **bounds)
    )


@rule
def expect_column_quantile_values_to_be_between(table, column, quantile_ranges):
    """``quantile_ranges`` is ``{"quantiles": [0.1, ...], "value_ranges": [[low, high], ...]}``."""

    def all_within_ranges(*quantiles: Column) -> Column:
        ranges = zip(quantiles, quantile_ranges["value_ranges"], strict=True)
        return all_of(
            is_within_bounds(quantile, low, high) for quantile, (low, high) in ranges
        )

    return OverQuantiles(F.col(column), quantile_ranges["quantiles"], all_within_ranges)


# Distinct values


def _in_value_set(table: DataFrame, column: str, value_set) -> Column:
    return (
        F.col("value")
        .try_cast(table.select(column).schema[0].dataType)
        .isin(list(value_set))
        .eqNullSafe(True)
    )


@rule
def expect_column_unique_value_count_to_be_between(table, column, **bounds):
    return OverValues(
        F.col(column), F.count("*"), is_within_bounds(F.count("*"), **bounds)
    )


@rule
def expect_column_proportion_of_unique_values_to_be_between(table, column, **bounds):
    distinct_ratio = ratio(F.count("*"), total("rows"))
    return OverValues(
        F.col(column), distinct_ratio, is_within_bounds(distinct_ratio, **bounds)
    )


@rule
def expect_column_distinct_values_to_be_in_set(table, column, value_set):
    unexpected_count = F.count_if(~_in_value_set(table, column, value_set))
    return OverValues(F.col(column), unexpected_count, unexpected_count == 0)


@rule
def expect_column_distinct_values_to_contain_set(table, column, value_set):
    missing_count = len(set(value_set)) - F.count_if(
        _in_value_set(table, column, value_set)
    )
    return OverValues(
        F.col(column), missing_count, missing_count == 0, if_empty=not value_set
    )


@rule
def expect_column_distinct_values_to_equal_set(table, column, value_set):
    mismatch_count = (
        len(set(value_set))
        + F.count("*")
        - 2 * F.count_if(_in_value_set(table, column, value_set))
    )
    return OverValues(
        F.col(column), mismatch_count, mismatch_count == 0, if_empty=not value_set
    )


@rule
def expect_column_most_common_value_to_be_in_set(
    table, column, value_set, ties_okay=False
):
    """With ``ties_okay``, a value outside the set may tie for most common."""
    in_set = _in_value_set(table, column, value_set)
    max_inside, max_outside = (
        F.max(F.when(condition, F.col("rows")).otherwise(0))
        for condition in (in_set, ~in_set)
    )
    return OverValues(
        F.col(column),
        F.max("rows"),
        max_inside >= max_outside if ties_okay else max_inside > max_outside,
    )


@rule
def expect_column_kl_divergence_to_be_less_than(
    table, column, partition_object, threshold
):
    """``partition_object`` holds the expected ``weights`` of either ``values`` or the bins with edges ``bins``.

    A value with no weight makes the divergence infinite.
    """
    value = F.col(column)
    if "bins" in partition_object:
        edges = partition_object["bins"]
        bucket = F.when(
            value.between(edges[0], edges[-1]),
            sum((value >= edge).cast("int") for edge in edges[1:-1]),
        )
    else:
        bucket = F.coalesce(
            *(
                F.when(value == category, i)
                for i, category in enumerate(partition_object["values"])
            )
        )
    expected = F.get(
        F.lit([float(weight) for weight in partition_object["weights"]]),
        F.col("value").try_cast("int"),
    )
    log_ratio = F.coalesce(F.log(ratio("rows", expected)), F.lit(float("inf")))
    divergence = F.sum(F.col("rows") * log_ratio) / F.sum("rows") - F.log(F.sum("rows"))
    return OverValues(
        _when_not_null(column, F.coalesce(bucket, F.lit(-1))),
        divergence,
        divergence <= threshold,
    )


@rule
def expect_column_chisquare_test_p_value_to_be_greater_than(
    table, column, partition_object, p=0.05
):
    """``partition_object`` holds the expected ``weights`` of ``values``. Unlisted values share the remaining weight.

    If the weights sum to 1, any unlisted value makes the statistic infinite.
    """
    value = F.col(column)
    considered_count = F.count(column)
    probs = [float(weight) for weight in partition_object["weights"]]
    counts = [F.count_if(value == category) for category in partition_object["values"]]
    other_count = considered_count - sum(counts)
    other_prob = round(1 - sum(probs), 12)
    if other_prob > 0:
        probs, counts = [*probs, other_prob], [*counts, other_count]
    if other_prob < 0 or min(probs) <= 0 or not 2 <= len(probs) == len(counts):
        raise ValueError(
            "The test needs two or more categories with positive weights that add up to at most 1"
        )

    chi_square = sum(
        ratio((count - prob * considered_count) ** 2, prob * considered_count)
        for count, prob in zip(counts, probs)
    )
    has_zero_prob_values = (other_count > 0) & F.lit(other_prob == 0)
    tail_prob = chi_square_tail(chi_square, len(probs) - 1)
    p_value = F.when(has_zero_prob_values | (tail_prob < _MIN_P_VALUE), 0.0).otherwise(
        tail_prob
    )
    details = {
        "considered_count": considered_count,
        "chi_square": F.when(has_zero_prob_values, float("inf")).otherwise(chi_square),
        "degrees_of_freedom": F.lit(len(probs) - 1),
    }
    return OverRows(p_value, p_value > p, details)


# Schema


@rule
def expect_column_to_exist(table, column, column_index=None):
    candidates = (
        table.columns
        if column_index is None
        else table.columns[column_index : column_index + 1]
    )
    return _constant_measure(None, column in candidates)


@rule
def expect_column_values_to_be_in_type_list(table, column, type_list):
    """Types are SQL type names, such as ``decimal(14,2)``, or Spark class names, such as ``DecimalType``."""
    if column not in table.columns:
        return _constant_measure(None, False)
    actual_type = table.schema[column].dataType
    return _constant_measure(
        None,
        actual_type.simpleString() in type_list
        or type(actual_type).__name__ in type_list,
    )


@rule
def expect_column_values_to_be_of_type(table, column, type_):
    return expect_column_values_to_be_in_type_list(table, column, [type_])


@rule
def expect_column_values_to_convert_to_type(table, column, type_):
    """Expect values to cast to ``type_`` without becoming null. A missing column fails the check."""
    if column not in table.columns:
        return _constant_measure(None, False)
    return _when_not_null(column, try_cast_column(table, column, type_).isNotNull())


# Table-level rules


@rule
def expect_table_row_count_to_be_between(table, **bounds):
    return OverRows(F.count("*"), is_within_bounds(F.count("*"), **bounds))


@rule
def expect_table_row_count_to_equal(table, value):
    return OverRows(F.count("*"), F.count("*") == value)


@rule
def expect_table_column_count_to_be_between(table, **bounds):
    return OverRows(
        F.lit(len(table.columns)), is_within_bounds(F.lit(len(table.columns)), **bounds)
    )


@rule
def expect_table_column_count_to_equal(table, value):
    return _constant_measure(len(table.columns), len(table.columns) == value)


@rule
def expect_table_columns_to_match_ordered_list(table, column_list):
    """The observed value is the number of positions at which the two lists differ."""
    match_count = sum(
        actual == expected for actual, expected in zip(table.columns, column_list)
    )
    mismatch_count = max(len(table.columns), len(column_list)) - match_count
    return _constant_measure(mismatch_count, mismatch_count == 0)


@rule
def expect_table_columns_to_match_set(table, column_set, exact_match=True):
    actual = set(table.columns)
    expected = set(column_set)
    differences = expected ^ actual if exact_match else expected - actual
    return _constant_measure(len(differences), not differences)


# Cross-table rules; the second table is passed to the check under the alias ``other``


@rule
def expect_table_row_count_to_equal_other_table(table, other):
    """The observed value is the row count of ``table`` minus the row count of ``other``."""
    signs_df = table.select(F.lit(1).alias("sign")).union(other.select(F.lit(-1)))
    return OwnQuery(
        signs_df.agg(
            total("sign").cast("double").alias("observed"),
            (total("sign") == 0).alias("success"),
        )
    )


@rule
def expect_column_values_to_exist_in_other_table(
    table, column, other, other_column=None
):
    comparison_df = compare_tables(table, other, column, other_column or column)
    return OwnQuery(comparison_df.select("considered_count", "unexpected_count"))
