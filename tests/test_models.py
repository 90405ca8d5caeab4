"""Check that statistical fits match dense single-machine implementations and that ML models beat simple baselines."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.market.queries import relisting_clusters
from lotline.models import queries
from lotline.models.anomalies import compute_anomaly_scores
from lotline.models.estimates import impute_areas
from lotline.tables import read_table
from tests import brute_force
from tests.comparing import assert_rows, column, records, to_sorted_rows
from tests.odd_tables import generate_edge_case_tables, write_tables


def is_positive(value) -> bool:
    return value is not None and value > 0


def load_valid_offers(data_dir: str) -> list[dict]:
    return [
        row
        for row in records(data_dir, "stored_property")
        if is_positive(row["price"]) and is_positive(row["area"])
    ]


def sales(data_dir: str) -> list[dict]:
    labels = dict(
        tuple(row.values()) for row in records(data_dir, "stored_transaction_type")
    )
    return [
        row
        for row in load_valid_offers(data_dir)
        if labels.get(row["id_transaction_type"]) == "SELL"
    ]


def median_abs_log_error(pairs) -> float:
    return median(
        abs(math.log(float(estimate) / float(actual))) for estimate, actual in pairs
    )


def test_relisting_clusters_match_reference(spark, any_data):
    rows = [
        row for row in records(any_data, "listings") if is_positive(row["listing_id"])
    ]
    ids_by_match_key = defaultdict(set)
    for row in rows:
        description = (
            row["description_fr"] if len(row["description_fr"] or "") >= 80 else None
        )
        attributes = tuple(
            row[name]
            for name in ("zipcode", "item_type", "area", "room_count", "build_year")
        )
        for match_key in ((row["city"], description), attributes):
            if None not in match_key:
                ids_by_match_key[match_key].add(row["listing_id"])
    clusters = {row["listing_id"]: {row["listing_id"]} for row in rows}
    for cluster in brute_force.components(
        group for group in ids_by_match_key.values() if len(group) > 1
    ):
        clusters |= dict.fromkeys(cluster, cluster)
    assert_rows(
        relisting_clusters(spark, any_data),
        [
            (listing_id, min(cluster), len(cluster))
            for listing_id, cluster in clusters.items()
        ],
    )


def test_price_bounds_match_reference(spark, any_data):
    log_prices_by_market = defaultdict(list)
    expected = []
    for row in load_valid_offers(any_data):
        market = row["city"], row["id_transaction_type"], row["id_item_type"]
        log_prices_by_market[market].append(math.log(row["price"] / row["area"]))
    for market, values in log_prices_by_market.items():
        if None not in market and len(values) >= 5:
            inlier_count, passes, mean, stddev = brute_force.clip(values)
            expected.append(
                (
                    *market,
                    len(values),
                    inlier_count,
                    passes,
                    *(math.exp(mean + n * stddev) for n in (0, -3, 3)),
                )
            )
    assert_rows(queries.price_bounds_by_trimming(spark, any_data), expected)


def test_price_effects_match_reference(spark, any_data):
    def is_valid_sale(row: dict) -> bool:
        zipcode = row["zipcode"] or ""
        has_valid_zipcode = (
            len(zipcode) == 5 and zipcode.isascii() and zipcode.isdigit()
        )
        is_complete = None not in (row["start_date"], row["id_item_type"])
        return (
            has_valid_zipcode
            and is_complete
            and 10 <= row["price"] / row["area"] <= 100_000
        )

    rows = list(filter(is_valid_sale, sales(any_data)))
    levels_by_row = [
        {
            ("zipcode", row["zipcode"]),
            ("month", str(row["start_date"])[:7]),
            ("item_type", str(row["id_item_type"])),
        }
        for row in rows
    ]
    levels = sorted(set().union(*levels_by_row))
    design = np.array(
        [[level in row_levels for level in levels] for row_levels in levels_by_row],
        dtype=float,
    )
    log_prices = np.log([float(row["price"] / row["area"]) for row in rows])
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(levels)),
        design.T @ (log_prices - log_prices.mean()),
    )
    counts = design.sum(0)
    factor_means = Counter()
    for (factor, _), effect, count in zip(levels, effects, counts):
        factor_means[factor] += effect * count / len(rows)
    expected = [
        (*level, int(n), math.exp(effect - factor_means[level[0]]))
        for level, effect, n in zip(levels, effects, counts)
    ]
    assert_rows(queries.zipcode_month_price_effects(spark, any_data), expected)


def test_repeat_price_index_matches_reference(spark, any_data):
    prices = defaultdict(list)
    for row in records(any_data, "stored_price_history"):
        if None not in row.values() and row["change_price"] > 0:
            prices[row["id_property"], row["change_date"].replace(day=1)].append(
                row["change_price"]
            )
    pairs = [
        (a[1], b[1], min(prices[b]) / min(prices[a]))
        for a, b in pairwise(sorted(prices))
        if a[0] == b[0]
    ]
    pairs = [pair for pair in pairs if Decimal("0.5") <= pair[2] <= 2]
    months = sorted({month for pair in pairs for month in pair[:2]})
    design = np.array(
        [
            [(month == later) - (month == earlier) for month in months]
            for earlier, later, _ in pairs
        ]
    )
    log_ratios = np.log([float(ratio) for *_, ratio in pairs])
    log_index = np.linalg.solve(
        design.T @ design + 0.001 * np.eye(len(months)), design.T @ log_ratios
    )
    expected = zip(
        months,
        np.abs(design).sum(0).tolist(),
        (100 * np.exp(log_index - log_index[0])).tolist(),
    )
    assert_rows(queries.repeat_price_index(spark, any_data), expected)


def test_price_model_beats_transaction_type_median_baseline(spark, medium_data):
    offers_by_id = {row["id_property"]: row for row in load_valid_offers(medium_data)}
    train_prices = defaultdict(list)
    for property_id, row in offers_by_id.items():
        if property_id % 5:
            train_prices[row["id_transaction_type"]].append(row["price"])
    medians = {
        type_id: median(prices)
        for type_id, prices in train_prices.items()
        if type_id is not None
    }
    global_median = median(
        price for prices in train_prices.values() for price in prices
    )

    results = to_sorted_rows(queries.price_estimate_model(spark, medium_data))
    assert sorted(property_id for property_id, *_ in results) == sorted(
        property_id for property_id in offers_by_id if property_id % 5 == 0
    )
    baseline_error = median_abs_log_error(
        (
            medians.get(
                offers_by_id[property_id]["id_transaction_type"], global_median
            ),
            price,
        )
        for property_id, price, _ in results
    )
    assert (
        median_abs_log_error((estimate, price) for _, price, estimate in results)
        <= 0.6 * baseline_error
    )


def test_area_model_beats_median_baseline(spark, medium_data):
    rows = records(medium_data, "stored_property")
    train_areas = [
        row["area"]
        for row in rows
        if is_positive(row["area"]) and row["id_property"] % 5
    ]
    results = to_sorted_rows(queries.area_imputation_model(spark, medium_data))
    assert len(results) == len(rows) - len(train_areas)
    assert all(
        role == ("held_out" if is_positive(area) else "missing")
        for _, role, area, _ in results
    )
    held_out = [
        (estimate, area) for _, role, area, estimate in results if role == "held_out"
    ]
    assert median_abs_log_error(held_out) <= 0.5 * median_abs_log_error(
        (median(train_areas), area) for _, area in held_out
    )


def test_imputes_only_missing_areas(table):
    estimates_df = table(
        "area decimal(10,2), estimated_area double",
        (Decimal(30), 50.0),
        (Decimal(0), 50.5),
        (None, 1e12),
    )
    assert_rows(
        impute_areas(estimates_df),
        [
            (Decimal("30.00"), False),
            (Decimal("50.50"), True),
            (Decimal("99999999.00"), True),
        ],
    )


def test_classifier_beats_majority_class_baseline(spark, medium_data):
    results = to_sorted_rows(queries.item_type_classifier(spark, medium_data))
    held_out = [
        (label, predicted)
        for _, role, label, predicted in results
        if role == "held_out"
    ]
    assert all(
        (label is None) == (role == "unlabelled") and predicted
        for _, role, label, predicted in results
    )
    ((majority_class, _),) = Counter(label for label, _ in held_out).most_common(1)
    error_count = sum(label != predicted for label, predicted in held_out)
    assert error_count <= 0.5 * sum(label != majority_class for label, _ in held_out)


@pytest.mark.parametrize(
    "query, name, key, target, other",
    [
        (
            queries.price_estimate_model,
            "stored_property",
            "id_property",
            "price",
            Decimal(77),
        ),
        (
            queries.area_imputation_model,
            "stored_property",
            "id_property",
            "area",
            Decimal(77),
        ),
        (
            queries.item_type_classifier,
            "listings",
            "listing_id",
            "item_type",
            "ITEM_TYPE.CASTLE",
        ),
    ],
)
def test_edge_cases_get_valid_predictions_without_target_leakage(
    spark, odd_folder, tmp_path, query, name, key, target, other
):
    tables = generate_edge_case_tables()
    for row in tables[name]:
        if (
            row[key] is not None
            and row[key] % 5 == 0
            and (target == "item_type" or is_positive(row[target]))
        ):
            row[target] = other
    write_tables(str(tmp_path), tables)
    before, after = (
        {row[0]: row[-1] for row in to_sorted_rows(query(spark, data_dir))}
        for data_dir in (odd_folder, str(tmp_path))
    )
    assert before == after
    assert all(
        value in ("HOUSE", "APARTMENT") or 0 < value < math.inf
        for value in before.values()
    )


def test_segmentation_converges_to_compact_clusters(spark, medium_data):
    rows = [
        row
        for row in sales(medium_data)
        if 1_000 <= row["price"] <= 10**8 and 1 <= (row["room_count"] or 0) <= 30
    ]
    results = {
        property_id: (segment, size)
        for property_id, segment, size in to_sorted_rows(
            queries.property_segments(spark, medium_data)
        )
    }
    assert results.keys() == {row["id_property"] for row in rows}
    segments = np.array([results[row["id_property"]][0] for row in rows])
    assert dict(results.values()) == Counter(segments) and set(segments) == set(
        range(1, 9)
    )

    points = np.array(
        [
            [math.log(row["price"]), math.log(row["area"]), row["room_count"]]
            for row in rows
        ]
    )
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[segments == segment].mean(0) for segment in range(1, 9)]
    )
    assert ((points - centroids[segments - 1]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments - 1
    ).mean() >= 0.95


def test_segmentation_handles_fewer_points_than_clusters(spark, tmp_path):
    defaults = {"price": Decimal(90_000), "room_count": 2, "id_transaction_type": 1}
    properties = [
        {**defaults, "id_property": n, "area": Decimal(area)}
        for n, area in enumerate([40, 40, 90, 0])
    ]
    write_tables(
        str(tmp_path),
        {"stored_property": properties, "stored_transaction_type": [(1, "SELL")]},
    )
    assert_rows(
        queries.property_segments(spark, str(tmp_path)).drop("segment"),
        [(0, 2), (1, 2), (2, 1)],
    )


def test_injected_anomalies_rank_high(spark, medium_data):
    # Inject synthetic anomalies by relabelling a few sales as rentals: each value is common, but the combination is implausible.
    raw_df = read_table(spark, medium_data, "listings")
    is_sale = (F.col("transaction_type") == "TRANSACTION_TYPE.SELL") & (
        F.col("price") > 50_000
    )
    is_injected = is_sale & (F.col("listing_id") % 200 == 0)
    corrupted_df = raw_df.withColumn(
        "transaction_type",
        F.when(is_injected, "TRANSACTION_TYPE.RENT").otherwise(
            F.col("transaction_type")
        ),
    )
    ranks = dict(
        to_sorted_rows(
            compute_anomaly_scores(corrupted_df).select("listing_id", "anomaly_rank")
        )
    )
    injected_ranks = [
        ranks[listing_id]
        for listing_id in set(column(raw_df.filter(is_injected), "listing_id"))
        if listing_id > 0
    ]
    assert len(injected_ranks) >= 5 and median(injected_ranks) < 0.15 * len(ranks)


def test_each_listing_is_ranked_once_by_descending_score(spark, odd_data):
    ranked_df = queries.listing_anomaly_scores(spark, odd_data).orderBy("anomaly_rank")
    valid_ids = {
        row["listing_id"]
        for row in records(odd_data, "listings")
        if is_positive(row["listing_id"])
    }
    assert sorted(column(ranked_df, "listing_id")) == sorted(valid_ids)
    assert column(ranked_df, "anomaly_rank") == list(range(1, len(valid_ids) + 1))
    assert column(ranked_df, "anomaly_score") == sorted(
        column(ranked_df, "anomaly_score"), reverse=True
    )
