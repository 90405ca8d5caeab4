"""Estimates stay within their error bounds, and suggested checks pass valid daily exports and fail corrupted ones."""

import math
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from lotline.quality import estimates, queries
from lotline.quality.suggestions import as_checks, suggest_checks
from lotline.quality.suite import evaluate
from lotline.session import configured
from lotline.tables import RAW_COLUMNS, SCHEMAS, read_table
from tests.comparing import assert_rows, column, records, to_sorted_rows


def near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates(spark, any_data):
    rows = records(any_data, "listings")
    results = to_sorted_rows(queries.approx_cardinality_check(spark, any_data))
    assert sorted(name for name, *_ in results) == sorted(RAW_COLUMNS)
    for name, non_null_count, estimate in results:
        values = [row[name] for row in rows if row[name] is not None]
        assert non_null_count == len(values) and near(estimate, len(set(values)))


def test_cardinality_counts_empty_strings_but_not_nulls(table):
    assert_rows(
        estimates.estimate_cardinalities(table("a string, b int", ("", None))),
        [("a", 1, 1), ("b", 0, 0)],
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, any_data):
    groups = defaultdict(list)
    for row in records(any_data, "listings"):
        if row["price"] and row["price"] > 0:
            groups[row["city"], row["transaction_type"]].append(row["price"])
    for city, transaction_type, count, *quantiles in to_sorted_rows(
        queries.approx_price_quantiles(spark, any_data)
    ):
        prices = groups.pop((city, transaction_type))
        assert count == len(prices) and quantiles == sorted(quantiles)
        for q, value in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                value in prices
                and sum(price < value for price in prices) <= (q + 0.01) * count
            )
            assert sum(price <= value for price in prices) >= (q - 0.01) * count
    assert not groups


def test_finds_all_frequent_values(spark, any_data):
    rows = records(any_data, "listings")
    columns = ["listing_id", "price", "city", "zipcode", "description_fr"]
    counts = Counter(
        (name, str(row[name]))
        for row in rows
        for name in columns
        if row[name] is not None
    )
    expected = [
        (*value, count) for value, count in counts.items() if count > 0.003 * len(rows)
    ]
    assert_rows(queries.approx_frequent_values(spark, any_data), expected)


def test_daily_weekly_and_cumulative_distinct_listing_estimates(spark, any_data):
    updates = [
        row
        for row in records(any_data, "listing_updates")
        if (row["listing_id"] or 0) > 0
    ]
    events = [(row["received_at"].date(), row["listing_id"]) for row in updates]
    results = to_sorted_rows(queries.approx_listings_seen_to_date(spark, any_data))
    assert {day: count for day, count, *_ in results} == Counter(
        day for day, _ in events
    )
    for day, _, *distinct_counts in results:
        for span, estimate in zip((1, 7, 9999), distinct_counts):
            assert near(
                estimate,
                len(
                    {
                        listing
                        for event_day, listing in events
                        if 0 <= (day - event_day).days < span
                    }
                ),
            )


def test_late_arriving_rows_merge_into_existing_daily_sketch(spark):
    day = date(2025, 9, 1)
    early, late = (
        estimates.daily_sketches(spark.range(n, n + 10), F.lit(day), "id")
        for n in (0, 5)
    )
    assert_rows(
        estimates.estimate_rolling_distinct(
            estimates.merge_sketches(early.union(late)), {"n": 1}
        ),
        [(day, 20, 15)],
    )


def test_sampled_failure_rates(spark, any_data):
    rows = records(any_data, "listings")
    results = to_sorted_rows(queries.sampled_quality_estimate(spark, any_data))
    assert len(results) == 5 and len({result[2] for result in results}) == 1
    for name, total, sampled, failures, rate in results:
        if name == "zipcode_pattern":
            codes = [row["zipcode"][:5] for row in rows if row["zipcode"] is not None]
            exact = (
                sum(
                    not (len(code) == 5 and code.isascii() and code.isdigit())
                    for code in codes
                )
                / total
            )
        else:
            exact = (
                sum(row[name.removesuffix("_not_null")] is None for row in rows) / total
            )
        assert (
            total == len(rows)
            and abs(sampled - total / 10) <= 2 * math.sqrt(total)
            and rate == failures / sampled
        )
        assert (
            abs(rate - exact)
            <= 6 * math.sqrt(exact * (1 - exact) / sampled) + 5 / sampled
        )


def test_sample_is_independent_of_file_splits(spark, odd_folder):
    def collect_sample():
        return to_sorted_rows(
            estimates.sample_rows(read_table(spark, odd_folder, "listings"), 0.1)
        )

    baseline = collect_sample()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert collect_sample() == baseline


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    df = spark.range(0, 3000, numPartitions=1).withColumn(
        "part", F.floor(F.col("id") / 100)
    )
    df.write.partitionBy("part").parquet(str(tmp_path / "rows"))
    sampled_ids = column(
        estimates.sample_rows(spark.read.parquet(str(tmp_path / "rows")), 0.1), "id"
    )
    assert (
        abs(len(sampled_ids) - 300) <= 2 * math.sqrt(3000)
        and len({row_id % 100 for row_id in sampled_ids}) > 60
    )


def test_suggests_value_set_for_column_with_many_categories(spark, small_data):
    exports = spark.range(3100).select(
        F.lit(1).alias("day"), F.concat(F.lit("x"), F.col("id") % 31).alias("label")
    )
    checks = as_checks(
        suggest_checks(exports, "day", read_table(spark, small_data, "quality_events"))
    )
    assert [
        len(check.parameters["value_set"])
        for check in checks
        if "value_set" in check.parameters
    ] == [31]


def test_suggested_checks_accept_held_out_day_and_reject_corrupted_day(
    spark, medium_data
):
    exports, events = (
        read_table(spark, medium_data, name)
        for name in ("listing_exports", "quality_events")
    )
    is_latest = F.col("export_date") == max(column(exports, "export_date"))
    checks = as_checks(
        suggest_checks(exports.filter(~is_latest), "export_date", events)
    )

    def get_failed_columns(df) -> set:
        return set(
            column(evaluate(df, checks).filter(~F.col("success")), "column_name")
        )

    latest = exports.filter(is_latest)
    assert get_failed_columns(latest) == set()
    # Inject synthetic faults: prices in cents, another date format, an unknown flag, a null column, duplicate rows.
    faults = {
        "price": "price * 100",
        "change_date": "'26/08/2025'",
        "has_garden": "'peut-être'",
        "city": "string(NULL)",
    }
    corrupted = latest.withColumns(
        {name: F.expr(fault) for name, fault in faults.items()}
    )
    assert get_failed_columns(corrupted.union(corrupted)) == {*faults, None}


def test_tolerance_widens_for_logged_failures_but_not_for_outlier_day(spark, table):
    day = F.date_add(F.lit(date(2025, 8, 1)), (F.col("id") % 5).cast("int"))
    null_on_first_day = F.when(F.col("id") % 5 > 0, F.lit(True))
    exports = spark.range(50_000).select(
        day.alias("day"), null_on_first_day.alias("a"), F.lit(True).alias("b")
    )
    event = {
        "expectation_type": "expect_column_values_to_not_be_null",
        "column_name": "b",
        "unexpected_percent": 20.0,
    }
    suggested = suggest_checks(exports, "day", table(SCHEMAS["quality_events"], event))
    mostly = dict(to_sorted_rows(suggested.select("column_name", "mostly")))
    assert mostly["a"] > 0.99 and 0.75 < mostly["b"] < 0.8


def test_checks_suggested_from_edge_case_data_can_be_evaluated(spark, odd_folder):
    checks = as_checks(queries.suggest_quality_rules(spark, odd_folder))
    assert (
        evaluate(read_table(spark, odd_folder, "listings"), checks).count()
        == len(checks)
        > 0
    )
