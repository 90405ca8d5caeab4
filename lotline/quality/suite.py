"""Evaluate a suite of data quality checks on a table using shared scans.

Row-level, uniqueness and distinct-value rules share one scan, which also samples the failing values.
Aggregate statistics and exact quantiles each add at most one more. Every scan aggregates before shuffling.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.functions.columns import as_list
from lotline.functions.numbers import percent, total
from lotline.operators.cleaning import union_all
from lotline.operators.frequencies import value_counts
from lotline.operators.joins import lookup_join
from lotline.operators.quantiles import quantile, compute_value_ranks
from lotline.operators.ranking import top_n_per_group
from lotline.quality.measures import (
    EachRow,
    Measure,
    NoRepeats,
    OverQuantiles,
    OverRows,
    OverValues,
    OwnQuery,
)
from lotline.quality.rules import RULES
from lotline.tables import to_ddl, literal_table

# Result schema for one check on one column. Each scan populates a subset of the fields.
_RESULT_TYPES = {
    "check_no": "int",
    "check_name": "string",
    "expectation_type": "string",
    "column_name": "string",
    "mostly": "decimal(16,15)",
    "if_empty": "boolean",
    "element_count": "bigint",
    "considered_count": "bigint",
    "unexpected_count": "bigint",
    "distinct_count": "bigint",
    "observed": "double",
    "success": "boolean",
    "failing_values": "array<struct<value:string,count:bigint>>",
}
# Sentinel ID used to count encoded row outcomes. Real probes use their index as their ID.
_OUTCOMES_PROBE_ID = -1
# Parameters that job definitions may include for other tools. They do not affect results.
_METADATA_KWARGS = (
    "include_config",
    "catch_exceptions",
    "meta",
    "condition_parser",
    "allow_relative_error",
)
# Detail levels for logged results, from least to most verbose.
RESULT_FORMATS = ("BASIC", "SUMMARY", "COMPLETE")


@dataclass(frozen=True)
class Check:
    """A rule, given by name or as a function, applied to each of ``columns`` or, if omitted, once to the table.

    Three ``parameters`` are common to all rules: ``mostly`` is the fraction of evaluated rows that must pass, 1 by
    default; ``row_condition`` is a SQL predicate that filters the rows for a row-level or uniqueness rule; and
    ``result_format`` controls how much :func:`lotline.quality.events.run_checks` logs.
    """

    name: str
    rule: str | Callable
    columns: str | Sequence[str] | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.result_format not in RESULT_FORMATS:
            raise ValueError(
                f"Check {self.name!r} names the unknown result_format {self.result_format!r}"
            )

    @property
    def result_format(self) -> str:
        return self.parameters.get("result_format") or "SUMMARY"

    @property
    def rule_name(self) -> str:
        return self.rule if isinstance(self.rule, str) else self.rule.__name__

    @property
    def mostly(self) -> float:
        return 1 if self.parameters.get("mostly") is None else self.parameters["mostly"]


@dataclass(frozen=True)
class _Probe:
    """One check applied to one column (a probe). ``number`` is its ID in the ``probe`` column of partial results."""

    number: int
    check_no: int
    check: Check
    column: str | None
    measure: Measure


def evaluate(
    tables: DataFrame | Mapping[str, DataFrame],
    checks: Sequence[Check],
    sample_size: int = 0,
) -> DataFrame:
    """Evaluate checks and return one row per check and column. Failed checks are reported rather than raised.

    Given multiple tables, the first is validated and the others are passed to the rules under their aliases.

    The columns are ``check_name``, ``expectation_type`` and ``column_name``; ``element_count``, the total row count;
    ``considered_count``, ``unexpected_count`` and ``unexpected_percent`` for row-level rules;
    ``distinct_count`` for rules that count values; ``observed`` for rules that test a metric; ``success``;
    ``success_overall`` across all columns of the check; and the ``sample_size`` most frequent ``failing_values``.
    A rule with nothing to evaluate succeeds.
    """
    return evaluate_numbered(tables, checks, sample_size).drop("check_no")


def evaluate_numbered(
    tables: DataFrame | Mapping[str, DataFrame],
    checks: Sequence[Check],
    sample_size: int,
) -> DataFrame:
    """Like :func:`evaluate`, but include each check's index as ``check_no``, since names need not be unique."""
    if not checks:
        raise ValueError("There are no checks to evaluate")
    df, other_tables = _split_primary_table(tables)
    targets = [
        (i, check, column)
        for i, check in enumerate(checks)
        for column in as_list(check.columns) or [None]
    ]
    probes = [
        _Probe(
            probe_id,
            check_no,
            check,
            column,
            _build_measure(check, df, column, other_tables),
        )
        for probe_id, (check_no, check, column) in enumerate(targets)
    ]
    partial_results = [
        _default_results(df.sparkSession, probes),
        *_count(df, probes, sample_size),
        *_evaluate_quantiles(df, _filter_by_measure_type(probes, OverQuantiles)),
        *(
            probe.measure.result.withColumn("probe", F.lit(probe.number))
            for probe in _filter_by_measure_type(probes, OwnQuery)
        ),
    ]
    # ``mostly`` is a decimal so that exactly 99 passing rows out of 100 meet a threshold of 0.99.
    meets_threshold = F.expr(
        "considered_count - unexpected_count >= mostly * considered_count"
    )
    return (
        union_all(partial_results)
        # Only a few rows per probe remain, so use a single partition to avoid another shuffle.
        .coalesce(1)
        .groupBy("probe")
        .agg(*(F.max(name).alias(name) for name in _RESULT_TYPES))
        # Drop the row for the outcomes sentinel, which is not a real probe.
        .dropna(subset=["check_name"])
        .withColumn(
            "unexpected_percent", percent("unexpected_count", "considered_count")
        )
        .withColumn("success", F.coalesce("success", meets_threshold, "if_empty"))
        .withColumn(
            "success_overall",
            F.bool_and("success").over(Window.partitionBy("check_no")),
        )
        .drop("probe", "mostly", "if_empty")
    )


def evaluate_per_group(
    df: DataFrame, group_keys: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    """Evaluate aggregate checks for each group, such as a batch, in a single aggregation.

    Return one row per group, check and column, with ``observed``, ``success`` and any rule-specific metrics.
    """
    targets = [
        (check, column)
        for check in checks
        for column in as_list(check.columns) or [None]
    ]
    measures = [_build_measure(check, df, column, {}) for check, column in targets]
    if not all(isinstance(measure, OverRows) for measure in measures):
        raise ValueError("Only rules on statistics can be evaluated per group")
    detail_names = dict.fromkeys(
        name for measure in measures for name in measure.details
    )
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            _to_metric(measure.observed).alias("observed"),
            F.coalesce(measure.success, F.lit(True)).alias("success"),
            *(F.lit(measure.details.get(name)).alias(name) for name in detail_names),
        )
        for (check, column), measure in zip(targets, measures)
    ]
    return (
        df.groupBy(*group_keys)
        .agg(F.array(*results).alias("findings"))
        .select(*group_keys, F.inline("findings"))
    )


def get_unexpected_values(
    tables: DataFrame | Mapping[str, DataFrame], check: Check
) -> DataFrame:
    """Return ``column_name`` and ``value`` as strings for every row that fails a row-level or uniqueness check."""
    df, other_tables = _split_primary_table(tables)

    def get_failing_values(column: str | None) -> DataFrame:
        match _build_measure(check, df, column, other_tables):
            case EachRow(pass_condition, reported_value):
                return df.filter(~pass_condition).select(
                    F.lit(reported_value).alias("value")
                )
            case NoRepeats(value):
                values_df = df.select(value.alias("value"))
                return lookup_join(
                    values_df,
                    values_df.groupBy("value").count().filter("count > 1"),
                    "value",
                    "left_semi",
                )
        return literal_table(df.sparkSession, [], "value string")

    columns = as_list(check.columns) or [None]
    failing_dfs = [
        get_failing_values(name).select(
            F.lit(name).alias("column_name"), F.col("value").cast("string")
        )
        for name in columns
    ]
    return union_all(failing_dfs).withColumn(
        "column_name", F.col("column_name").cast("string")
    )


def build_pass_condition(df: DataFrame, check: Check) -> Column:
    """Return the pass condition of a row-level check on at most one column, for use in other aggregations."""
    (column,) = as_list(check.columns) or [None]
    measure = _build_measure(check, df, column, {})
    if not isinstance(measure, EachRow):
        raise ValueError(f"Check {check.name!r} does not judge single rows")
    return measure.passes


def _split_primary_table(
    tables: DataFrame | Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    (_, primary_df), *other_tables = (
        tables.items() if isinstance(tables, Mapping) else [("table", tables)]
    )
    return primary_df, dict(other_tables)


def _build_measure(
    check: Check,
    df: DataFrame,
    column: str | None,
    other_tables: Mapping[str, DataFrame],
) -> Measure:
    if isinstance(check.rule, str) and check.rule not in RULES:
        raise ValueError(f"Check {check.name!r} names the unknown rule {check.rule!r}")
    rule = RULES[check.rule] if isinstance(check.rule, str) else check.rule
    common_params = ("mostly", "row_condition", "result_format", *_METADATA_KWARGS)
    rule_kwargs = {
        name: value
        for name, value in check.parameters.items()
        if name not in common_params
    }
    measure = rule(
        df, **({"column": column} if column else {}), **other_tables, **rule_kwargs
    )
    if isinstance(measure, Column):
        measure = EachRow(measure, F.col(column) if column else None)

    match measure, check.parameters.get("row_condition"):
        case _, None:
            return measure
        case EachRow(pass_condition, reported_value), row_condition:
            return EachRow(
                F.when(F.expr(row_condition), pass_condition), reported_value
            )
        case NoRepeats(value), row_condition:
            return NoRepeats(F.when(F.expr(row_condition), value))
    raise ValueError(
        f"The rule of check {check.name!r} takes no row_condition; check a filtered table instead"
    )


def _filter_by_measure_type(
    probes: Sequence[_Probe], *measure_types: type
) -> list[_Probe]:
    return [probe for probe in probes if isinstance(probe.measure, measure_types)]


def _matches_probes(probes: Sequence[_Probe]) -> Column:
    return F.col("probe").isin([probe.number for probe in probes])


def _value_for_probe(values: Mapping[int, Column], data_type: str) -> Column:
    """Build a CASE expression that selects the value for the row's probe ID, or null if there is none."""
    case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
    for probe_id, value in values.items():
        case_expr = case_expr.when(F.expr(f"probe = {probe_id}"), value)
    return case_expr


def _to_metric(observed: Column) -> Column:
    # Cast via string so that non-numeric values, such as a minimum date, become null instead of raising an error.
    return observed.cast("string").try_cast("double")


def _default_results(spark: SparkSession, probes: Sequence[_Probe]) -> DataFrame:
    """Return each probe's metadata, with zero defaults for counts that an empty table or column would leave null."""
    zero_counts = {
        EachRow: ["considered_count", "unexpected_count"],
        NoRepeats: ["considered_count", "distinct_count", "unexpected_count"],
        OverValues: ["considered_count", "distinct_count"],
    }
    rows = [
        {
            "probe": probe.number,
            "check_no": probe.check_no,
            "check_name": probe.check.name,
            "expectation_type": probe.check.rule_name,
            "column_name": probe.column or probe.check.parameters.get("column"),
            "mostly": probe.check.mostly,
            "if_empty": getattr(probe.measure, "if_empty", True),
            "element_count": 0,
            **dict.fromkeys(zero_counts.get(type(probe.measure), []), 0),
        }
        for probe in probes
    ]
    return literal_table(spark, rows, to_ddl({"probe": "int", **_RESULT_TYPES}))


def _scan_rows(df: DataFrame, probes: Sequence[_Probe]) -> DataFrame:
    null = F.lit(None)

    def build_result(measure: Measure) -> Column:
        match measure:
            case EachRow(pass_condition):
                return F.struct(
                    F.count(pass_condition), F.count_if(~pass_condition), null, null
                )
            case OverRows(observed, success):
                return F.struct(
                    null, null, _to_metric(observed), success.cast("boolean")
                )
        return null

    results = F.array(*(build_result(probe.measure) for probe in probes))
    schema = "array<struct<considered_count bigint, unexpected_count bigint, observed double, success boolean>>"
    return (
        df.agg(
            F.count("*").alias("element_count"), results.cast(schema).alias("findings")
        )
        .select("element_count", F.posexplode("findings").alias("probe", "finding"))
        .select("probe", "element_count", "finding.*")
    )


def _count(
    df: DataFrame, probes: Sequence[_Probe], sample_size: int
) -> list[DataFrame]:
    sampled_probes = [
        probe
        for probe in _filter_by_measure_type(probes, EachRow)
        if sample_size and probe.measure.shown is not None
    ]
    values = {
        probe.number: probe.measure.value
        for probe in _filter_by_measure_type(probes, NoRepeats, OverValues)
    }
    values |= {
        probe.number: F.when(~probe.measure.passes, probe.measure.shown)
        for probe in sampled_probes
    }
    if not values:
        return [_scan_rows(df, probes)]

    # Unless aggregate rules already require a separate scan, count each row's encoded outcomes as an extra value.
    single_scan = not _filter_by_measure_type(probes, OverRows)
    if single_scan:
        values[_OUTCOMES_PROBE_ID] = F.concat(
            *(_encode_outcome(probe.measure) for probe in probes)
        )
    counts_df = value_counts(df, values).withColumnRenamed("label", "probe")
    results = [
        _aggregate_outcomes(counts_df) if single_scan else _scan_rows(df, probes),
        _evaluate_distinct_values(counts_df, probes),
    ]
    if sample_size:
        results.append(
            _top_failing_values(
                counts_df,
                sampled_probes,
                _filter_by_measure_type(probes, NoRepeats),
                sample_size,
            )
        )
    return results


def _encode_outcome(measure: Measure) -> Column:
    """Encode a row's outcome as one character: ``1`` if it passes, ``0`` if it fails, ``-`` if it is not evaluated."""
    if not isinstance(measure, EachRow):
        return F.lit("-")
    return F.coalesce(
        F.get(F.expr("array('0', '1')"), measure.passes.cast("int")), F.lit("-")
    )


def _aggregate_outcomes(counts_df: DataFrame) -> DataFrame:
    outcome_codes = F.split(
        F.when(F.col("probe") == _OUTCOMES_PROBE_ID, F.col("value")), ""
    )
    return (
        counts_df.select("rows", F.posexplode(outcome_codes).alias("probe", "mark"))
        .groupBy("probe")
        .agg(
            F.sum("rows").alias("element_count"),
            F.sum(F.when(F.col("mark") != "-", F.col("rows"))).alias(
                "considered_count"
            ),
            F.sum(F.when(F.col("mark") == "0", F.col("rows"))).alias(
                "unexpected_count"
            ),
        )
    )


def _evaluate_distinct_values(
    counts_df: DataFrame, probes: Sequence[_Probe]
) -> DataFrame:
    uniqueness_probes = _filter_by_measure_type(probes, NoRepeats)
    distinct_probes = _filter_by_measure_type(probes, OverValues)
    counts_all_values = _matches_probes(uniqueness_probes + distinct_probes)
    observed = {
        probe.number: _to_metric(probe.measure.observed) for probe in distinct_probes
    }
    return counts_df.groupBy("probe").agg(
        F.when(counts_all_values, total("rows")).alias("considered_count"),
        F.when(counts_all_values, F.count("*")).alias("distinct_count"),
        F.when(
            _matches_probes(uniqueness_probes), total("rows", F.col("rows") > 1)
        ).alias("unexpected_count"),
        _value_for_probe(observed, "double").alias("observed"),
        _value_for_probe(
            {probe.number: probe.measure.success for probe in distinct_probes},
            "boolean",
        ).alias("success"),
    )


def _top_failing_values(
    counts_df: DataFrame,
    sampled_probes: Sequence[_Probe],
    uniqueness_probes: Sequence[_Probe],
    limit: int,
) -> DataFrame:
    # A single predicate on the counts is not pushed below their shuffle, so all partial results can reuse that shuffle.
    max_allowed_count = F.when(_matches_probes(sampled_probes), 0).when(
        _matches_probes(uniqueness_probes), 1
    )
    failing_df = counts_df.filter(
        F.coalesce(F.col("rows") > max_allowed_count, F.lit(False))
    )
    top_df = top_n_per_group(
        failing_df, ["probe"], [F.desc("rows"), "value"], limit, "rank"
    )
    ranked_entries = F.collect_list(
        F.struct("rank", F.struct("value", F.col("rows").alias("count")).alias("entry"))
    )
    return top_df.groupBy("probe").agg(
        F.sort_array(ranked_entries)["entry"].alias("failing_values")
    )


def _evaluate_quantiles(df: DataFrame, probes: Sequence[_Probe]) -> list[DataFrame]:
    if not probes:
        return []
    value_structs = [
        F.struct(
            F.lit(probe.number).alias("probe"),
            probe.measure.value.try_cast("double").alias("value"),
        )
        for probe in probes
    ]
    quantiles = {
        probe.number: [quantile("value", fraction) for fraction in probe.measure.shares]
        for probe in probes
    }
    success_conditions = {
        probe.number: probe.measure.judge(*quantiles[probe.number]) for probe in probes
    }
    return [
        compute_value_ranks(
            df.select(F.inline(F.array(*value_structs))), ["probe"], "value"
        )
        .groupBy("probe")
        .agg(
            _value_for_probe(
                {probe_id: exprs[0] for probe_id, exprs in quantiles.items()}, "double"
            ).alias("observed"),
            _value_for_probe(success_conditions, "boolean").alias("success"),
        )
    ]
