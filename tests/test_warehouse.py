"""Test that warehouse merges are idempotent, independent of batching and recoverable after a failure."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotline.layers import incremental
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable
from lotline.tables import read_table
from lotline.warehouse.prices import append_price_points, merge_price_periods
from lotline.warehouse.properties import (
    UPDATED_COLUMNS,
    delete_withdrawn,
    merge_updates,
    upsert_properties,
)
from lotline.warehouse.queries import read_star_tables
from lotline.warehouse.repair import repair_star
from tests.comparing import assert_rows, column, plan_of, to_sorted_rows


@pytest.fixture
def stored(spark, odd_folder, tmp_path):
    def copy_table(name: str) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path / name))
        table.replace(read_table(spark, odd_folder, f"stored_{name}"))
        return table

    return copy_table


@pytest.fixture
def updates(spark, odd_folder):
    return read_table(spark, odd_folder, "listing_updates")


def test_upsert_handles_out_of_order_and_overlapping_batches(
    spark, stored, updates, tmp_path
):
    original_df = stored("property").read()
    properties = RangeTable(spark, str(tmp_path / "ranges"), "id_property")
    properties.replace(original_df)
    for batch_df in (
        updates.filter("update_id > 600"),
        updates.filter("update_id <= 600"),
        updates.filter("update_id < 900"),
    ):
        upsert_properties(properties, batch_df)
    assert_rows(properties.read(), to_sorted_rows(merge_updates(original_df, updates)))

    unchanged_columns = [
        name for name in original_df.columns if name not in UPDATED_COLUMNS
    ]
    assert (
        original_df.select(*unchanged_columns)
        .exceptAll(properties.read().select(*unchanged_columns))
        .isEmpty()
    )


def test_upsert_rewrites_only_affected_range(
    spark, stored, updates, tiny_limits, tmp_path
):
    original_df = stored("property").read()
    properties = RangeTable(spark, str(tmp_path / "ranges"), "id_property")
    properties.replace(original_df)
    original_files = set(properties.read().inputFiles())
    update_df = updates.filter("listing_id = 7")
    upsert_properties(properties, update_df)
    assert (
        len(original_files) > 3
        and len(original_files - set(properties.read().inputFiles())) == 1
    )
    assert_rows(
        properties.read(), to_sorted_rows(merge_updates(original_df, update_df))
    )


def test_merging_small_batch_avoids_shuffle(stored, updates):
    assert "hashpartitioning" not in plan_of(
        merge_updates(stored("property").read(), updates)
    )


def test_append_price_points_is_idempotent_and_preserves_existing_files(
    stored, updates
):
    history = stored("price_history")
    original_files = set(history.read().inputFiles())
    append_price_points(history, updates)
    rows_after_first_append = to_sorted_rows(history.read())
    append_price_points(history, updates)
    assert_rows(history.read(), rows_after_first_append)
    assert original_files < set(history.read().inputFiles())


def test_failure_between_deletes_leaves_no_orphaned_history(spark, table, tmp_path):
    class UnwritableTable(VersionedTable):
        def replace(self, df):
            raise ConnectionError

    properties, history = (
        VersionedTable(spark, str(tmp_path / name))
        for name in ("properties", "history")
    )
    properties.replace(table("id_property bigint", 1, 2))
    history.replace(table("id_property bigint", 1, 2, 2, 3, None))
    active_listings_df = table("listing_id bigint", 1, 1, None)

    with pytest.raises(ConnectionError):
        delete_withdrawn(
            UnwritableTable(spark, properties.path), history, active_listings_df
        )
    assert_rows(history.read(), [(1,), (3,), (None,)])
    assert [
        delete_withdrawn(properties, history, active_listings_df) for _ in range(2)
    ] == [1, 0]
    assert column(properties.read(), "id_property") == [1]


def test_late_arriving_prices_split_and_merge_periods(spark, listings, tmp_path):
    periods = RangeTable(spark, str(tmp_path), "listing_id")

    def merge_prices(*prices: tuple[int, int]) -> list[tuple]:
        rows = (
            {
                "listing_id": 1,
                "change_date": str(date(2025, 1, day)),
                "price": Decimal(price),
            }
            for day, price in prices
        )
        merge_price_periods(periods, listings(*rows))
        return to_sorted_rows(
            periods.read().select(
                "period_no",
                F.day("valid_from"),
                F.day("valid_to"),
                F.col("price").cast("int"),
            )
        )

    assert merge_prices((1, 100), (20, 100)) == [(1, 1, None, 100)]
    assert (
        merge_prices((10, 120))
        == merge_prices((10, 120))
        == [(1, 1, 10, 100), (2, 10, 20, 120), (3, 20, None, 100)]
    )
    assert merge_prices((10, 100)) == [(1, 1, None, 100)]


def test_incremental_load_recovers_from_failure_and_is_idempotent(
    spark, odd_folder, updates, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError

    tables = incremental.get_star_schema_tables(spark, str(tmp_path))
    for name, df in read_star_tables(spark, odd_folder).items():
        tables[name].replace(df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "append_price_points", raise_connection_error)
        incremental.load_updates(updates, str(tmp_path))

    snapshots = [[to_sorted_rows(table.read()) for table in tables.values()]]
    for _ in range(2):
        incremental.load_updates(updates, str(tmp_path))
        snapshots.append([to_sorted_rows(table.read()) for table in tables.values()])
    after_failure, after_recovery, after_rerun = snapshots
    assert (
        after_failure[:-1] == after_recovery[:-1]
        and len(after_failure[-1]) < len(after_recovery[-1])
        and after_recovery == after_rerun
    )


def test_repair_star_accounts_for_every_row_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    star_tables = read_star_tables(spark, odd_folder)
    actions_df = repair_star(star_tables, str(tmp_path / "once")).filter(
        "table_name = 'historique_price'"
    )
    repaired_tables = {
        name: spark.read.parquet(str(tmp_path / "once" / name)) for name in star_tables
    }
    quarantined_df = spark.read.parquet(
        str(tmp_path / "once" / "quarantine" / "historique_price")
    )
    output_dfs = (
        repaired_tables["historique_price"],
        quarantined_df.dropna(subset=["reason"]),
        actions_df.filter("action = 'copy'"),
    )
    assert (
        sum(df.count() for df in output_dfs) == star_tables["historique_price"].count()
    )
    assert repair_star(repaired_tables, str(tmp_path / "twice")).isEmpty()
