"""Data quality queries over a data directory: listing checks, profiles, estimates and check history reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import to_utc_date
from lotline.functions.numbers import PLAIN_DECIMAL_PATTERN, is_within_bounds
from lotline.functions.text import ZIPCODE_PREFIX_PATTERN
from lotline.layers.silver import RAW_DATASET, VERSION_COLUMNS, VERSION_KEY
from lotline.operators.cleaning import empty_to_null, stack_tables
from lotline.quality import estimates, history, profile
from lotline.quality.comparison import compare_named_tables
from lotline.quality.drift import compute_distribution_drift
from lotline.quality.suggestions import suggest_checks
from lotline.quality.suite import RESULT_FORMATS, Check, evaluate, evaluate_per_group
from lotline.scratch import allocate_scratch_folder
from lotline.sinks.versioned import VersionedTable
from lotline.tables import RAW_COLUMNS, read_table, table_path

__all__ = [
    "check_failing_values",
    "check_table_shape",
    "check_custom_rule",
    "check_cross_table",
    "check_schema_conformance",
    "check_cardinality",
    "check_value_domain",
    "check_string_format",
    "check_column_stats",
    "check_multi_column",
    "check_distributions",
    "check_chi_square",
    "column_profile",
    "technical_key_collisions",
    "export_distribution_drift",
    "quality_weekly_dashboard",
    "quality_failure_streaks",
    "quality_rate_spikes",
    "suggest_quality_rules",
    "approx_cardinality_check",
    "approx_price_quantiles",
    "approx_frequent_values",
    "approx_listings_seen_to_date",
    "sampled_quality_estimate",
]

ZIPCODE_CHECK = Check(
    "zipcode_pattern",
    "expect_column_values_to_match_regex",
    "zipcode",
    {"regex": ZIPCODE_PREFIX_PATTERN},
)
_ROW_METRICS = [
    "element_count",
    "considered_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]


def not_null_checks(*columns: str) -> list[Check]:
    """Build a not-null check named ``<column>_not_null`` for each column."""
    return [
        Check(f"{column}_not_null", "expect_column_values_to_not_be_null", column)
        for column in columns
    ]


def _read_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread)


def _range_kwargs(lower_bound: float, upper_bound: float, **others) -> dict:
    return {"min_value": lower_bound, "max_value": upper_bound, **others}


def check_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent duplicate ids, invalid zip codes and unparseable areas."""
    checks = [
        Check("listing_id_unique", "expect_column_values_to_be_unique", "listing_id"),
        ZIPCODE_CHECK,
        Check(
            "area_number",
            "expect_column_values_to_match_regex",
            "area",
            {"regex": PLAIN_DECIMAL_PATTERN},
        ),
    ]
    results_df = evaluate(_read_listings(spark, data_dir), checks, sample_size=20)
    return results_df.select(
        "*", F.posexplode("failing_values").alias("position", "failing")
    ).select(
        "check_name",
        (F.col("position") + 1).alias("value_rank"),
        F.col("failing.value").alias("failing_value"),
        F.col("failing.count").alias("value_count"),
        "unexpected_count",
    )


def check_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the row count, column count and column list of the three listing tables, as they are stored."""
    checks = [
        Check(
            "row_count_between",
            "expect_table_row_count_to_be_between",
            None,
            _range_kwargs(1_000, 10_000_000_000),
        ),
        Check(
            "column_count_equal",
            "expect_table_column_count_to_equal",
            None,
            {"value": len(RAW_COLUMNS)},
        ),
        Check(
            "columns_match_list",
            "expect_table_columns_to_match_ordered_list",
            None,
            {"column_list": RAW_COLUMNS},
        ),
    ]
    table_names = ["listings", "listing_exports", "listing_updates"]
    results = {
        name: evaluate(spark.read.parquet(table_path(data_dir, name)), checks)
        for name in table_names
    }
    return stack_tables("table_name", **results).select(
        "table_name",
        F.col("check_name").alias("rule_name"),
        F.col("observed").cast("long"),
        "success",
    )


def price_fits_deal(
    table: DataFrame, column: str, ranges: dict[str, tuple[int, int]]
) -> Column:
    """Custom rule: check that the price is in range for its transaction type. Types without a range are skipped."""
    txn_type = F.col("transaction_type")
    return F.coalesce(
        *(
            F.when(txn_type.endswith(name), F.col(column).between(*ranges[name]))
            for name in ranges
        )
    )


def at_most(table: DataFrame, column: str, limit_column: str) -> Column:
    """Custom rule: check that ``column`` does not exceed ``limit_column``."""
    return F.col(column) <= F.col(limit_column)


def check_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two custom rules: price range per transaction type, and balcony and terrace counts at most the room count."""
    price_ranges = {"SELL": (5_000, 20_000_000), "RENT": (20, 50_000)}
    checks = [
        Check(
            "price_fits_deal",
            price_fits_deal,
            "price",
            {"ranges": price_ranges, "mostly": 0.99},
        ),
        Check(
            "at_most_rooms",
            at_most,
            ["balcony_count", "terrace_count"],
            {"limit_column": "room_count", "mostly": 0.99},
        ),
    ]
    results_df = evaluate(_read_listings(spark, data_dir), checks)
    return results_df.select(
        F.col("check_name").alias("rule_name"), "column_name", *_ROW_METRICS
    )


def check_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pairs of tables for equal row counts and referential integrity of listing ids."""
    join_keys = {
        "listings": "listing_id",
        "listing_exports": "listing_id",
        "listing_updates": "listing_id",
        "stored_property": "id_property",
    }
    table_pairs = [
        {"left": "listing_updates", "right": "listings"},
        {"left": "listing_exports", "right": "listings"},
        {"left": "listings", "right": "stored_property"},
    ]
    tables = {name: read_table(spark, data_dir, name) for name in join_keys}
    return compare_named_tables(tables, join_keys, table_pairs).drop("considered_count")


def check_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required columns exist with the warehouse's types, and count the values a cast would lose."""
    expected_types = {
        "listing_id": "bigint",
        "start_date": "date",
        "change_date": "date",
        "price": "decimal(14,2)",
        "area": "decimal(10,2)",
        "floor": "int",
        "room_count": "int",
        "city": "string",
        "energy_class": "string",
    }
    return profile.schema_conformance(
        spark.read.parquet(table_path(data_dir, "listings")), expected_types
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the exact distinct count or distinct ratio of seven columns is within bounds."""
    count_rule = "expect_column_unique_value_count_to_be_between"
    ratio_rule = "expect_column_proportion_of_unique_values_to_be_between"
    checks = [
        Check("deals", count_rule, "transaction_type", _range_kwargs(2, 4)),
        Check("item_types", count_rule, "item_type", _range_kwargs(2, 20)),
        Check("item_subtypes", count_rule, "item_subtype", _range_kwargs(2, 100)),
        Check("cities", count_rule, "city", _range_kwargs(100, 40_000)),
        Check("zipcodes", count_rule, "zipcode", _range_kwargs(100, 7_000)),
        Check("listing_ids", ratio_rule, "listing_id", _range_kwargs(0.9, 1)),
        Check("descriptions", ratio_rule, "description_fr", _range_kwargs(0.2, 1)),
    ]
    return evaluate(_read_listings(spark, data_dir), checks).select(
        "column_name",
        F.col("considered_count").alias("non_null_count"),
        "distinct_count",
        F.try_divide("distinct_count", "considered_count").alias("distinct_share"),
        "success",
    )


def check_value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check allowed values, forbidden values, ranges and expected nulls, tolerating some failures."""
    txn_type_kwargs = {
        "value_set": ["TRANSACTION_TYPE.SELL", "TRANSACTION_TYPE.RENT"],
        "mostly": 0.9,
    }
    placeholder_kwargs = {"value_set": [-1, 0, 1, 9_999_999_999], "mostly": 0.98}
    checks = [
        Check(
            "deal_in_set",
            "expect_column_values_to_be_in_set",
            "transaction_type",
            txn_type_kwargs,
        ),
        Check(
            "garden_in_set",
            "expect_column_values_to_be_in_set",
            "has_garden",
            {"value_set": ["True", "False"]},
        ),
        Check(
            "price_not_in_set",
            "expect_column_values_to_not_be_in_set",
            "price",
            placeholder_kwargs,
        ),
        Check(
            "rooms_between",
            "expect_column_values_to_be_between",
            "room_count",
            _range_kwargs(1, 30, mostly=0.98),
        ),
        Check(
            "year_between",
            "expect_column_values_to_be_between",
            "build_year",
            _range_kwargs(1000, 2030),
        ),
        Check(
            "site_area_null",
            "expect_column_values_to_be_null",
            "site_area",
            {"mostly": 0.5},
        ),
    ]
    return evaluate(_read_listings(spark, data_dir), checks).select(
        "check_name", *_ROW_METRICS
    )


def check_string_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for length, forbidden and allowed patterns, and date format."""
    markup_kwargs = {"regex_list": ["<br>", "&nbsp;"]}
    zipcode_kwargs = {"regex_list": [r"\A\d{5}\z", r"\A\d{5} CEDEX\z"]}
    checks = [
        Check(
            "description_length",
            "expect_column_value_lengths_to_be_between",
            "description_fr",
            _range_kwargs(20, 2000),
        ),
        Check(
            "description_no_markup",
            "expect_column_values_to_not_match_regex_list",
            "description_fr",
            markup_kwargs,
        ),
        Check(
            "zipcode_any_pattern",
            "expect_column_values_to_match_regex_list",
            "zipcode",
            zipcode_kwargs,
        ),
        Check(
            "city_no_outer_space",
            "expect_column_values_to_not_match_regex",
            "city",
            {"regex": r"\A[ \t]|[ \t]\z"},
        ),
        Check(
            "start_date_format",
            "expect_column_values_to_be_calendar_days",
            "start_date",
        ),
        Check(
            "change_date_format",
            "expect_column_values_to_be_calendar_days",
            "change_date",
        ),
    ]
    return evaluate(_read_listings(spark, data_dir), checks).select(
        "check_name", *_ROW_METRICS
    )


def check_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quantiles of five numeric columns, and range-check one statistic per column."""
    conditions = {
        "price": is_within_bounds("p50", 50_000, 500_000),
        "site_area": is_within_bounds("mean_value", 100, 5_000),
        "floor": is_within_bounds("max_value", max_value=60),
        "room_count": is_within_bounds("stddev_value", max_value=3),
        "build_year": is_within_bounds("min_value", min_value=1000),
    }
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    success_exprs = (
        F.when(F.col("column_name") == name, condition)
        for name, condition in conditions.items()
    )
    stats_df = profile.compute_column_statistics(
        _read_listings(spark, data_dir), list(conditions), quantiles
    )
    return stats_df.withColumn("success", F.coalesce(*success_exprs, F.lit(True)))


def check_multi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order of two dates and of two areas, and the uniqueness of two compound keys."""
    gt_rule = "expect_column_pair_values_A_to_be_greater_than_B"
    unique_rule = "expect_compound_columns_to_be_unique"
    gte_kwargs = {"or_equal": True, "ignore_row_if": "either_value_is_missing"}
    date_kwargs = {
        "column_A": "change_date",
        "column_B": "start_date",
        "parse_strings_as_datetimes": True,
    }
    checks = [
        Check("change_not_before_start", gt_rule, None, {**date_kwargs, **gte_kwargs}),
        Check(
            "site_covers_terrace",
            gt_rule,
            None,
            {"column_A": "site_area", "column_B": "terrace_area", **gte_kwargs},
        ),
        Check(
            "listing_day_unique",
            unique_rule,
            None,
            {"column_list": ["listing_id", "change_date"]},
        ),
        Check("version_unique", unique_rule, None, {"column_list": VERSION_COLUMNS}),
    ]
    return evaluate(_read_listings(spark, data_dir), checks).select(
        "check_name", *_ROW_METRICS
    )


def check_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run built-in column-level checks on exact quantiles, categorical values and the room count distribution."""
    area_kwargs = {
        "quantile_ranges": {
            "quantiles": [0.1, 0.9],
            "value_ranges": [[50, 500], [500, 5_000]],
        }
    }
    item_type_kwargs = {
        "value_set": ["ITEM_TYPE.APARTMENT", "ITEM_TYPE.HOUSE", "ITEM_TYPE.LAND"]
    }
    room_distribution = {"bins": [-(2**31), 3, 5, 2**31], "weights": [0.3, 0.45, 0.25]}
    checks = [
        Check(
            "median_price",
            "expect_column_median_to_be_between",
            "price",
            _range_kwargs(50_000, 500_000),
        ),
        Check(
            "site_area_deciles",
            "expect_column_quantile_values_to_be_between",
            "site_area",
            area_kwargs,
        ),
        Check(
            "main_types_occur",
            "expect_column_distinct_values_to_contain_set",
            "item_type",
            item_type_kwargs,
        ),
        Check(
            "main_type_leads",
            "expect_column_most_common_value_to_be_in_set",
            "item_type",
            item_type_kwargs,
        ),
        Check(
            "room_mix",
            "expect_column_kl_divergence_to_be_less_than",
            "room_count",
            {"partition_object": room_distribution, "threshold": 0.1},
        ),
    ]
    return evaluate(_read_listings(spark, data_dir), checks).select(
        "check_name", "column_name", "observed", "success"
    )


def check_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square goodness-of-fit tests on each export's transaction types, item types and cellar flags."""
    expected = {
        "transaction_type": {
            "values": ["TRANSACTION_TYPE.SELL", "TRANSACTION_TYPE.RENT"],
            "weights": [0.69, 0.277],
        },
        "item_type": {
            "values": ["ITEM_TYPE.APARTMENT", "ITEM_TYPE.HOUSE", "ITEM_TYPE.LAND"],
            "weights": [0.51, 0.34, 0.04],
        },
        "has_cellar": {"values": ["True"], "weights": [0.45]},
    }
    rule = "expect_column_chisquare_test_p_value_to_be_greater_than"
    checks = [
        Check("label_mix", rule, name, {"partition_object": dist, "p": 0.05})
        for name, dist in expected.items()
    ]
    return evaluate_per_group(
        read_table(spark, data_dir, "listing_exports"), ["export_date"], checks
    ).select(
        "export_date",
        "column_name",
        "considered_count",
        "chi_square",
        "degrees_of_freedom",
        F.col("observed").alias("p_value"),
        "success",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: nulls, blanks, distinct values, lengths and the most frequent value."""
    return profile.profile_columns(_read_listings(spark, data_dir, spread=True))


def technical_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version keys shared by rows with different content."""
    return profile.find_key_collisions(
        _read_listings(spark, data_dir, spread=True), VERSION_COLUMNS, VERSION_KEY
    )


def export_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift in price magnitude, room count and zip code region between consecutive exports."""
    bins = {
        "price": F.when(F.col("price") <= 0, 0).otherwise(F.length("price")),
        "room_count": F.col("room_count"),
        "zipcode": F.substring("zipcode", 1, 1),
    }
    return compute_distribution_drift(
        read_table(spark, data_dir, "listing_exports"), "export_date", bins
    )


def quality_weekly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the logged quality events per week, dataset, rule and column."""
    return history.build_weekly_summary(read_table(spark, data_dir, "quality_events"))


def quality_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of a check into incidents, with start time, failed run count and recovery time."""
    return history.find_failure_streaks(read_table(spark, data_dir, "quality_events"))


def quality_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag check results whose failure rate is far above that check's rolling baseline."""
    return history.detect_rate_spikes(read_table(spark, data_dir, "quality_events"))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest checks for the next raw batch based on previous exports and logged raw data check results."""
    raw_events_df = read_table(spark, data_dir, "quality_events").filter(
        F.col("dataset").startswith(RAW_DATASET)
    )
    exports_df = read_table(spark, data_dir, "listing_exports")
    return suggest_checks(
        exports_df, "export_date", raw_events_df, identifiers=["listing_id", "zipcode"]
    )


def approx_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of every raw column in one scan."""
    return estimates.estimate_cardinalities(
        _read_listings(spark, data_dir, spread=True)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per city and transaction type, as a basis for range checks."""
    priced_df = _read_listings(spark, data_dir).filter(F.col("price") > 0)
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles_df = estimates.estimate_quantiles(
        priced_df, ["city", "transaction_type"], "price", quantiles
    )
    return quantiles_df.withColumnRenamed("count", "price_count")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in over 0.3% of rows, such as hot ids, placeholder prices and boilerplate descriptions."""
    columns = ["listing_id", "price", "city", "zipcode", "description_fr"]
    frequent_df = estimates.find_frequent_values(
        _read_listings(spark, data_dir), columns, min_share=0.003
    )
    return frequent_df.withColumnsRenamed(
        {"value": "frequent_value", "count": "count_estimate"}
    )


def approx_listings_seen_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of updated listings, and estimate distinct listings per day, trailing week and to date."""
    updates_df = read_table(spark, data_dir, "listing_updates").filter(
        F.col("listing_id") > 0
    )
    sketches = VersionedTable(
        spark,
        allocate_scratch_folder(spark, "daily_sketches"),
        merge=estimates.merge_sketches,
    )
    sketches.append(
        estimates.daily_sketches(updates_df, to_utc_date("received_at"), "listing_id")
    )
    window_days = {"listings_day": 1, "listings_week": 7, "listings_to_date": None}
    distinct_counts_df = estimates.estimate_rolling_distinct(
        sketches.read(), window_days
    )
    return distinct_counts_df.withColumnsRenamed(
        {"day": "arrival_date", "rows": "update_count"}
    )


def sampled_quality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five failure rates from a deterministic 10% sample, as a quick preview before the full checks."""
    checks = [
        *not_null_checks("listing_id", "price", "area", "build_year"),
        ZIPCODE_CHECK,
    ]
    return estimates.estimate_failure_shares(
        _read_listings(spark, data_dir), checks, fraction=0.1
    ).drop("column_name")
