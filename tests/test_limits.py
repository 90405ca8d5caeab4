"""Boundary and tie-breaking tests for reports, using small synthetic inputs and hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotline.layers import audits
from lotline.market import levels, lifetimes, matching, trends
from lotline.market.descriptions import check_stated_areas
from lotline.quality import history
from lotline.quality.drift import compute_distribution_drift
from lotline.tables import SCHEMAS, literal_table
from lotline.warehouse.labels import find_type_conflicts
from tests.comparing import to_sorted_rows

DEFAULT_VALUES = {
    "city": "Brest",
    "zipcode": "29200",
    "start_date": "2025-01-01",
    "room_count": 3,
    "transaction_type": "SELL",
    "id_transaction_type": 1,
    "id_item_type": 1,
    "dataset": "raw",
    "expectation_type": "rule",
}


@pytest.fixture
def rows(spark):
    """Return a factory that builds a table's DataFrame from the given columns, using defaults or nulls for the rest."""

    def build_df(table_name: str, columns: str, *values: tuple):
        records = [
            {**DEFAULT_VALUES, **dict(zip(columns.split(), row, strict=True))}
            for row in values
        ]
        return literal_table(spark, records, SCHEMAS[table_name])

    return build_df


def shown(df, columns: str) -> list[tuple]:
    """Collect the given columns with decimals as floats and dates as strings, sorting rows by their string form."""

    def normalize(value):
        return (
            float(value)
            if isinstance(value, Decimal)
            else str(value) if isinstance(value, date) else value
        )

    return sorted(
        (
            tuple(map(normalize, row))
            for row in to_sorted_rows(df.select(*columns.split()))
        ),
        key=str,
    )


def at(day: int, hour: int = 0) -> str:
    return datetime(2025, 6, day, hour, tzinfo=UTC).isoformat()


def test_duplicates_match_within_three_percent_area_and_five_percent_price(rows):
    offers = [
        (1, 100, 1000),
        (2, 103, 1050),
        (3, "97.08", 1000),
        (4, 103, "1102.51"),
        (5, "106.10", 1000),
    ]
    pairs_df = matching.find_duplicate_pairs(
        rows("stored_property", "id_property area price", *offers)
    )
    assert shown(pairs_df, "first_id second_id area_gap price_gap") == [(1, 2, 3, 50)]


def test_outliers_differ_from_median_by_more_than_factor_of_three(rows):
    prices = ["99.99", 100, 300, 300, 300, 900, "900.01"]
    market = [(i, 1, price, "Brest") for i, price in enumerate(prices)]
    small_market = [
        (10 + i, 1, price, "Sein") for i, price in enumerate([1, 300, 300, 300])
    ]
    outliers_df = levels.find_unit_price_outliers(
        rows("stored_property", "id_property area price city", *market, *small_market)
    )
    assert shown(outliers_df, "id_property peer_count peer_median direction") == [
        (0, 7, 300, "low"),
        (6, 7, 300, "high"),
    ]


def test_median_interpolates_for_even_row_count(rows):
    offers = [(1, 10, 10_000), (1, 10, 20_000), (1, 0, 5), (2, 10, 100), (3, 10, 7)]
    transaction_types_df = rows(
        "stored_transaction_type",
        "id_transaction_type libelle_transaction_type",
        (1, "SELL"),
        (2, "RENT"),
    )
    medians_df = levels.unit_prices_by_city(
        rows("stored_property", "id_transaction_type area price", *offers),
        transaction_types_df,
    )
    assert shown(
        medians_df, "sale_count rent_count sale_median rent_median gross_yield"
    ) == [(2, 1, 1500, 10, 0.08)]


def test_rollup_distinguishes_missing_labels_from_subtotals(rows):
    dimensions = {
        "transaction_type": rows(
            "stored_transaction_type", "libelle_transaction_type", ("SELL",)
        ),
        "item_type": rows("stored_item_type", "libelle_item_ty", ("HOUSE",)),
        "item_sub_type": rows("stored_item_sub_type", "id_item_sub_type"),
    }
    properties_df = rows(
        "stored_property", "id_property price", (1, 100), (2, 300), (3, 0)
    )
    report_df = levels.rollup_by_type(
        properties_df,
        rows("stored_price_history", "id_property", (1,), (1,), (9,)),
        dimensions,
    )
    expected = [
        (depth, "(none)" if depth == 3 else None, 3, 200, 2) for depth in range(4)
    ]
    assert (
        shown(report_df, "depth item_subtype property_count mean_price history_rows")
        == expected
    )


def test_inventory_retains_prices_for_180_days(rows):
    end = date(2025, 7, 31)
    prices = [
        (1, end - timedelta(180), 1),
        (2, end - timedelta(181), 20),
        (3, end, 300),
        (3, end, 4000),
    ]
    history_df = rows(
        "stored_price_history", "id_property change_date change_price", *prices
    )
    inventory_df = trends.compute_month_end_inventory(
        rows("stored_property", "id_property", (1,), (2,), (3,)), history_df
    )
    months = shown(inventory_df, "month_end property_count price_sum")
    assert [months[0], *months[-2:]] == [
        ("2025-01-31", 1, 20),
        ("2025-06-30", 2, 21),
        ("2025-07-31", 2, 301),
    ]


def test_counts_first_price_cuts_within_30_and_90_days(rows):
    start, delays = date(2025, 1, 1), [30, 31, 90, 91]
    prices = [
        (delay, start + timedelta(days), price)
        for delay in delays
        for days, price in ((0, 100), (delay, 99))
    ]
    pre_start_prices = [(5, start - timedelta(1), 100), (5, start, 50)]
    history_df = rows(
        "stored_price_history",
        "id_property change_date change_price",
        *prices,
        *pre_start_prices,
    )
    cohorts_df = trends.summarize_first_cuts_by_cohort(
        rows("stored_property", "id_property", *zip([5, *delays])), history_df
    )
    assert shown(
        cohorts_df, "property_count cut_count cut_within_30 cut_within_90 median_wait"
    ) == [(5, 4, 1, 3, 60.5)]


def test_price_cut_ranking_breaks_ties_by_listing_id(rows):
    price_changes = {
        3: (100, 50),
        2: (300, 150),
        9: (100, 49),
        4: (100, 100),
        5: (100, 1),
    }
    prices = [
        (key, f"2025-01-0{day}", price)
        for key, pair in price_changes.items()
        for day, price in enumerate(pair, 1)
    ]
    cuts_df = trends.find_largest_price_cuts(
        rows("listings", "listing_id change_date price", *prices), per_city=2
    )
    assert shown(cuts_df, "cut_rank listing_id cut_share days_between") == [
        (1, 9, 0.51, 1),
        (2, 2, 0.5, 1),
    ]


def test_trend_ratios_use_exact_one_and_twelve_month_lags(rows):
    prices = [
        (1, "2024-01-31", 100),
        (1, "2024-01-01", 900),
        (1, "2024-02-01", 150),
        (1, "2025-01-15", 200),
    ]
    trend_df = trends.compute_monthly_medians(
        rows("listings", "listing_id change_date price", *prices)
    )
    expected = [
        ("2024-01-01", 100, None, None),
        ("2024-02-01", 150, 1.5, None),
        ("2025-01-01", 200, None, 2),
    ]
    assert (
        shown(trend_df, "month_start median_price month_ratio year_ratio") == expected
    )


def test_nearest_comparables_break_ties_by_id(rows):
    offers_df = rows(
        "stored_property",
        "id_property area price",
        (5, 50, 1),
        (4, 49, 1),
        (3, 51, 1),
        (9, 50, 1),
    )
    nearest_df = matching.find_nearest_by_area(offers_df, count=2).filter(
        "id_property = 5"
    )
    assert shown(nearest_df, "comparable_rank comparable_id area_gap") == [
        (1, 9, 0),
        (2, 3, 1),
    ]


def test_same_start_matches_count_row_pairs(rows):
    raw_df = rows(
        "listings",
        "listing_id price city",
        (1, 10, "Brest"),
        (1, 30, "Brest"),
        (2, 20, "Brest"),
        (3, 5, None),
    )
    columns = "listing_id pair_count foreign_pair_count min_other_price max_other_price"
    expected = [(1, 6, 2, 20, 20), (2, 3, 2, 10, 30), (3, 1, 0, None, None)]
    assert shown(matching.summarize_same_start_matches(raw_df), columns) == expected


def test_stated_area_check_has_ten_percent_tolerance(rows):
    listings = [
        (i, area, "100 m² et 9 m2")
        for i, area in enumerate(["110", "110.01", "90", "n.c."], 1)
    ]
    verdicts_df = check_stated_areas(
        rows("listings", "listing_id area description_fr", *listings)
    )
    assert shown(verdicts_df, "listing_id verdict") == [
        (1, "agrees"),
        (2, "conflicts"),
        (3, "agrees"),
        (4, "recovered"),
    ]


def test_cluster_price_history_spans_relistings(rows):
    prices = [
        (4, None, None),
        (7, "2025-01-01", 100),
        (7, "2025-01-02", 90),
        (6, "2025-01-02", 90),
    ]
    prices += [(6, "2025-01-03", 90), (6, "2025-01-04", 0)]
    raw_df = rows(
        "listings",
        "listing_id change_date price description_fr",
        *((*row, "x" * 80) for row in prices),
    )
    columns = "home_id point_no listing_id change_price previous_price listing_changed listing_count"
    expected = [
        (4, 1, 7, 100, None, False, 3),
        (4, 2, 6, 90, 100, True, 3),
        (4, 3, 6, 90, 90, False, 3),
    ]
    assert shown(lifetimes.build_cluster_price_history(raw_df), columns) == expected


def test_listings_seen_in_last_week_are_censored(rows):
    sightings = [(1, 1), (1, 3), (2, 1), (2, 4), (3, 4), (3, 10)]
    sightings_df = rows(
        "listing_sightings",
        "listing_id export_date",
        *((key, date(2025, 1, day)) for key, day in sightings),
    )
    columns = "days_online at_risk ended_count censored_count share_online median_days"
    expected = [(10, 1, 0, 1, 0.5, 3), (3, 2, 1, 0, 0.5, 3), (4, 2, 0, 1, 0.5, 3)]
    assert shown(lifetimes.estimate_survival_curves(sightings_df), columns) == expected


def test_snapshot_diff_skips_missing_days(rows):
    prices = [(1, 1, 10), (1, 2, 10), (1, 4, None), (2, 1, 20), (2, 4, 20), (3, 4, 30)]
    exports_df = rows(
        "listing_exports",
        "listing_id export_date price",
        *((key, date(2025, 1, day), price) for key, day, price in prices),
    )
    assert shown(
        audits.diff_daily_snapshots(exports_df),
        "listing_id previous_date change_kind old_price new_price",
    ) == [
        (1, "2025-01-02", "repriced", 10, None),
        (2, "2025-01-01", "removed", 20, None),
        (2, "2025-01-02", "returned", None, 20),
        (3, "2025-01-02", "new", None, 30),
    ]


def test_counts_late_outdated_and_missing_updates(rows):
    updates = [
        (1, at(3, 5), "2025-06-03"),
        (2, at(3, 5), "2025-06-02"),
        (3, at(3, 6), "2025-06-03"),
        (6, at(3, 1), "?"),
    ]
    updates_df = rows(
        "listing_updates", "update_id received_at change_date", *updates
    ).withColumn("listing_id", F.lit(1))
    delay_columns = (
        "update_count undated_count late_count max_delay_days outdated_count"
    )
    assert shown(audits.summarize_arrival_delays(updates_df), delay_columns) == [
        (4, 1, 1, 1, 1)
    ]
    assert shown(
        audits.check_log_integrity(updates_df),
        "missing_count first_missing_id overtaking_count",
    ) == [(2, 4, 1)]


def test_reconciliation_counts_each_raw_row_once(rows):
    raw_rows = [(None, None, 1), (0, "2025-01-01", 1)]
    raw_rows += [(1, "2025-02-30", None), (1, "2025-01-01", None), (2, "2025-01-01", 0)]
    report_df = audits.reconcile_layers(
        rows("listings", "listing_id change_date price", *raw_rows)
    )
    assert to_sorted_rows(report_df) == [("Brest", 5, 1, 1, 3, 1, 1, 1, 2)]


def test_main_city_ties_are_broken_alphabetically(rows):
    raw_df = rows(
        "listings",
        "listing_id city",
        (1, "Sein"),
        (1, "Sein"),
        (2, " BREST "),
        (3, " "),
    )
    assert shown(
        audits.find_conflicting_cities(raw_df), "city listing_count main_city"
    ) == [("sein", 1, "brest")]


def test_type_conflicts_ignore_null_types_and_unknown_subtypes(rows):
    properties_df = rows(
        "stored_property",
        "id_item_sub_type id_item_type",
        (5, 1),
        (5, 2),
        (5, 2),
        (5, None),
        (6, 2),
    )
    conflicts_df = find_type_conflicts(
        properties_df, rows("stored_item_sub_type", "id_item_sub_type", (5,))
    )
    assert shown(
        conflicts_df, "id_item_sub_type id_item_type parent_id property_count"
    ) == [(5, 2, 1, 2)]


def test_spike_must_exceed_twice_rolling_median_plus_one(rows):
    rates = [
        (str(day), at(day), rate) for day, rate in enumerate([2, 2, 50, 2, 5, 5.01], 1)
    ]
    spikes_df = history.detect_rate_spikes(
        rows("quality_events", "run_id event_ts unexpected_percent", *rates, rates[2])
    )
    assert shown(spikes_df, "run_id baseline_percent") == [("6", 2)]


def test_failure_streaks_ignore_errored_checks_and_break_ties_by_run_id(rows):
    runs = [
        ("a", at(1), False),
        ("b", at(2), None),
        ("c", at(3), False),
        ("d", at(3), True),
        ("e", at(3), False),
    ]
    streaks_df = history.find_failure_streaks(
        rows("quality_events", "run_id event_ts success", *runs, runs[0])
    )
    assert shown(streaks_df, "first_run_id failed_runs recovered_at") == [
        ("a", 2, "2025-06-03 00:00:00"),
        ("e", 1, None),
    ]


def test_weekly_summary_starts_on_monday_and_breaks_top_value_ties_alphabetically(rows):
    def make_event(run_id: str, event_ts: str, value: str, element_count: int) -> tuple:
        return run_id, event_ts, 1, element_count, [{"value": value, "count": 1}]

    events = [
        make_event("a", at(1, 23), "x", 2),
        make_event("b", at(2), "z", 1),
        *[make_event("c", at(8, 23), "y", 7)] * 2,
    ]
    events_df = rows(
        "quality_events",
        "run_id event_ts unexpected_count element_count partial_unexpected_counts",
        *events,
    )
    weeks = shown(
        history.build_weekly_summary(events_df),
        "week_start event_count weighted_percent top_value",
    )
    assert weeks == [("2025-05-26", 1, 50, "x"), ("2025-06-02", 2, 25, "y")]


def test_drift_applies_add_one_smoothing(table):
    labels_df = table("day int, label string", *[(1, "a"), (2, "a"), (3, None)] * 2)
    drift = shown(
        compute_distribution_drift(labels_df, "day", {"label": F.col("label")}),
        "day bin_count stability_index drifted",
    )
    assert drift == [(2, 1, 0, False), (3, 2, pytest.approx(math.log(3)), True)]
