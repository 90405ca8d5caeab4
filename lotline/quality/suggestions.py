"""Suggest a check suite by profiling historical batches and past check results.

Thresholds are based on the median day rather than the worst, so that one bad historical batch does not cause
the suite to accept future bad batches.
"""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotline.functions.columns import quoted
from lotline.functions.numbers import ratio
from lotline.functions.text import ZIPCODE_PREFIX_PATTERN
from lotline.operators.cleaning import get_string_columns, union_all
from lotline.operators.partitions import limit_partitions
from lotline.operators.quantiles import median, compute_value_ranks
from lotline.quality.estimates import find_frequent_values
from lotline.quality.history import deduplicate_events
from lotline.quality.suite import Check, build_pass_condition
from lotline.scratch import materialize
from lotline.tables import literal_table

# Much larger values make Spark generate a method too long for the JVM to compile. Each scan reads only its own columns.
_RULES_PER_SCAN = 30
# Minimum fraction of rows a value must appear in to be included in a value set. This also bounds the set's size.
_MIN_VALUE_FREQUENCY = 0.002
# Fraction of values excluded from each tail when computing bounds.
_TAIL_FRACTION = 0.01
# Candidates with a higher median daily failure rate do not fit the data and are dropped.
_MAX_FAILURE_RATE = 0.1
# Margin for sampling error added to the baseline failure rate, in standard errors.
_STANDARD_ERRORS = 6
# Lower and upper bounds on a batch's row count, as multiples of the median.
_VOLUME_FACTORS = (0.7, 1.5)


def suggest_checks(
    history_df: DataFrame,
    date_col: str,
    events_df: DataFrame,
    identifiers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per suggested check, with ``expectation_type``, ``column_name`` and ``rule_kwargs`` as JSON.

    Candidates are not-null rules, numeric bounds, and value sets and formats for strings; ``identifiers`` are not
    treated as numeric. Each candidate is evaluated on every historical day. ``usual_share`` is its median daily
    failure rate, and ``logged_share`` is the median rate in ``events_df`` for the same rule and column. ``mostly``
    is derived from the larger of the two, plus a margin for sampling error.
    """
    candidates = _build_candidate_checks(history_df.drop(date_col), identifiers)
    daily_df = materialize(
        _evaluate_candidates_by_day(history_df, date_col, candidates)
    )
    baseline_df = daily_df.groupBy("candidate").agg(
        F.median(ratio("failing", "considered")).alias("usual_share"),
        F.median("considered").alias("usual_rows"),
    )
    candidates_df = literal_table(
        history_df.sparkSession,
        [
            {
                "candidate": index,
                "rule": check.rule,
                "column_name": check.columns,
                "settings": check.parameters,
            }
            for index, check in enumerate(candidates)
        ],
        "candidate int, rule string, column_name string, settings map<string,variant>",
    )

    failure_rate = F.greatest("usual_share", "logged_share")
    row_count = F.greatest("usual_rows", F.lit(1))
    tolerance = failure_rate + _STANDARD_ERRORS * F.sqrt(
        (failure_rate * (1 - failure_rate) + 1 / row_count) / row_count
    )
    rule_kwargs = F.map_concat(
        "settings", F.create_map(F.lit("mostly"), F.col("mostly").cast("variant"))
    )
    row_rules_df = (
        baseline_df.filter(F.col("usual_share") <= _MAX_FAILURE_RATE)
        .join(candidates_df.withColumnRenamed("rule", "expectation_type"), "candidate")
        .join(
            _historical_failure_rates(events_df),
            ["expectation_type", "column_name"],
            "left",
        )
        .withColumn(
            "mostly", F.greatest(F.floor((1 - tolerance) * 1000) / 1000, F.lit(0.0))
        )
        .withColumn("rule_kwargs", F.to_json(rule_kwargs))
        .select(
            "expectation_type",
            "column_name",
            "rule_kwargs",
            "mostly",
            "usual_share",
            "logged_share",
        )
    )
    return union_all(
        [row_rules_df, _suggest_volume_rule(daily_df.filter(F.col("candidate") == 0))]
    )


def as_checks(suggestions_df: DataFrame) -> list[Check]:
    """Collect the suggestions (only a few per column) and convert them to runnable checks."""
    rows = suggestions_df.select(
        "expectation_type", "column_name", "rule_kwargs"
    ).collect()
    return [
        Check(f"{column or 'table'}_{rule}", rule, column, json.loads(kwargs_json))
        for rule, column, kwargs_json in rows
    ]


def _build_candidate_checks(df: DataFrame, identifiers: Sequence[str]) -> list[Check]:
    string_cols = get_string_columns(df)
    numeric_cols = [
        field.name
        for field in df.drop(*identifiers).schema
        if isinstance(field.dataType, NumericType)
    ]
    bounds = _compute_bounds(df, numeric_cols)
    value_sets = _collect_value_sets(df, string_cols)

    def iter_rules(name: str) -> Iterator[tuple[str, dict]]:
        yield "expect_column_values_to_not_be_null", {}
        if name in string_cols:
            yield "expect_column_values_to_be_calendar_days", {}
            yield "expect_column_values_to_match_regex", {
                "regex": ZIPCODE_PREFIX_PATTERN
            }
        if name in string_cols and name not in identifiers:
            yield "expect_column_values_to_convert_to_type", {"type_": "decimal(18,2)"}
        if name in value_sets:
            yield "expect_column_values_to_be_in_set", {"value_set": value_sets[name]}
        if name in bounds:
            yield "expect_column_values_to_be_between", dict(
                zip(["min_value", "max_value"], bounds[name])
            )

    return [
        Check("candidate", rule, name, parameters)
        for name in df.columns
        for rule, parameters in iter_rules(name)
    ]


def _evaluate_candidates_by_day(
    history_df: DataFrame, date_col: str, candidates: Sequence[Check]
) -> DataFrame:
    def evaluate_chunk(start: int) -> DataFrame:
        conditions = F.array(
            *(
                build_pass_condition(history_df, check)
                for check in candidates[start : start + _RULES_PER_SCAN]
            )
        )
        return history_df.select(date_col, F.posexplode(conditions)).select(
            date_col, F.col("pos") + start, "col"
        )

    scans = (
        evaluate_chunk(start) for start in range(0, len(candidates), _RULES_PER_SCAN)
    )
    return (
        union_all([scan.toDF(date_col, "candidate", "passes") for scan in scans])
        .groupBy(date_col, "candidate")
        .agg(
            F.count("*").alias("rows"),
            F.count("passes").alias("considered"),
            F.count_if(~F.col("passes")).alias("failing"),
        )
    )


def _compute_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    percentiles = (
        F.percentile_approx(
            quoted(name).cast("double"), [_TAIL_FRACTION, 1 - _TAIL_FRACTION]
        )
        for name in columns
    )
    bounds_row = limit_partitions(df).agg(*percentiles).first() if columns else []
    return {name: bounds for name, bounds in zip(columns, bounds_row) if bounds}


def _collect_value_sets(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    if not columns:
        return {}
    values_by_column = find_frequent_values(df, columns, _MIN_VALUE_FREQUENCY).groupBy(
        "column_name"
    )
    return dict(
        sorted(values_by_column.agg(F.sort_array(F.collect_list("value"))).collect())
    )


def _historical_failure_rates(events_df: DataFrame) -> DataFrame:
    group_keys = ["expectation_type", "column_name"]
    rates_df = deduplicate_events(
        events_df.filter(F.col("unexpected_percent").between(0, 100)),
        "unexpected_percent",
    )
    ranks_df = compute_value_ranks(rates_df, group_keys, "unexpected_percent")
    return ranks_df.groupBy(*group_keys).agg(
        (median("unexpected_percent") / 100).alias("logged_share")
    )


def _suggest_volume_rule(daily_df: DataFrame) -> DataFrame:
    low, high = (factor * F.median("rows") for factor in _VOLUME_FACTORS)
    bounds_df = daily_df.agg(
        F.floor(low).alias("min_value"), F.ceil(high).alias("max_value")
    ).dropna()
    rule = F.lit("expect_table_row_count_to_be_between").alias("expectation_type")
    return bounds_df.select(rule, F.to_json(F.struct("*")).alias("rule_kwargs"))
