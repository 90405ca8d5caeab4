from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from lotline.layers import backfill as backfill_module
from lotline.layers.backfill import backfill, completed_days
from lotline.layers.publishing import publish_daily_exports
from lotline.layers.quarantine import write_listings_by_status
from lotline.layers.queries import silver_rows
from lotline.layers.silver import clean_listings, read_silver, run_silver
from lotline.sinks.files import write_csv, write_days
from lotline.tables import RAW_COLUMNS, SCHEMAS, read_table
from tests.comparing import assert_rows, column, plan_of, to_sorted_rows

DAYS = [date(2025, 8, day) for day in (1, 2, 3)]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_data):
    plan = plan_of(silver_rows(spark, small_data))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and "GreaterThan(listing_id,0)" in plan
    )


def test_silver_job_logs_failed_checks_and_overwrites_only_its_partition(
    spark, listings, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    silver_dir = str(tmp_path / "silver")
    for day in DAYS[:2]:
        write_days(
            clean_listings(listings({"listing_id": 9})), f"{silver_dir}/listing", day
        )
    write_csv(
        listings({"listing_id": 1}, {"listing_id": 1}, {"listing_id": None}),
        f"{raw_dir}/listings.csv",
    )
    result = run_silver(spark, raw_dir, silver_dir, DAYS[1])

    assert_rows(
        read_silver(spark, silver_dir).select("eventdate", "listing_id"),
        [(DAYS[0], 9), (DAYS[1], 1), (DAYS[1], 1)],
    )
    assert_rows(
        result.checks.filter("column_name = 'listing_id'").select(
            "element_count", "unexpected_count"
        ),
        [(3, 1), (3, 2)],
    )
    assert len(list(tmp_path.glob("silver/quality_logs/listing_raw/*/*.json"))) == 3


def test_backfill_resumes_after_failure(spark, table, tmp_path, monkeypatch):
    exports_df = table(
        SCHEMAS["listing_exports"],
        *({"export_date": day, "listing_id": n} for day in DAYS for n in (1, 1, 2)),
    )

    def fail_during_second_write(df, path):
        if completed_days(spark, str(tmp_path)):
            write_days(df.limit(1), path, mode="append")
            raise ConnectionError
        write_days(df, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill_module, "write_days", fail_during_second_write)
        backfill(exports_df, str(tmp_path), days_per_write=1)
    assert backfill(exports_df, str(tmp_path)) == DAYS[1:]
    assert backfill(exports_df, str(tmp_path)) == []
    assert (
        backfill(
            exports_df.withColumn("listing_id", F.lit(0).cast("long")),
            str(tmp_path),
            reload=DAYS[:1],
        )
        == DAYS[:1]
    )
    loaded_df = read_silver(spark, str(tmp_path)).select("eventdate", "listing_id")
    assert_rows(loaded_df, [(day, n) for day in DAYS[1:] for n in (1, 1, 2)])


def test_blocked_partitions_are_not_published(spark, odd_folder, tmp_path):
    published_dir = str(tmp_path / "published")
    blocked_dir = str(tmp_path / "blocked")
    verdicts_df = publish_daily_exports(
        read_table(spark, odd_folder, "listing_exports"), published_dir, blocked_dir
    )
    assert set(column(verdicts_df, "verdict")) == {
        "missing",
        "too_small",
        "bad_zipcodes",
        "published",
    }
    published_df = spark.read.parquet(published_dir).withColumn(
        "verdict", F.lit("published")
    )
    counts_df = (
        published_df.unionByName(spark.read.parquet(blocked_dir))
        .groupBy("eventdate", "verdict")
        .count()
    )
    assert_rows(
        counts_df,
        to_sorted_rows(
            verdicts_df.filter("row_count > 0").select(
                "export_date", "verdict", "row_count"
            )
        ),
    )


def test_partition_moves_when_its_verdict_changes(spark, table, tmp_path):
    schema = "export_date date, zipcode string"
    output_dirs = [str(tmp_path / name) for name in ("published", "blocked")]

    def publish_and_list_partitions(zipcode: str | None) -> list[list[date]]:
        publish_daily_exports(
            table(schema, (DAYS[0], "29200"), (DAYS[1], zipcode)), *output_dirs
        )
        return [
            sorted(
                column(spark.read.schema("eventdate date").parquet(path), "eventdate")
            )
            for path in output_dirs
        ]

    assert publish_and_list_partitions("29200") == [DAYS[:2], []]
    assert publish_and_list_partitions(None) == [DAYS[:1], DAYS[1:2]]
    assert publish_and_list_partitions("29200") == [DAYS[:2], []]


def test_single_csv_is_parsed_once_and_cleaned_in_parallel(spark, tmp_path):
    description = F.concat(*(F.sha2(F.concat("id", F.lit(salt)), 512) for salt in "ab"))
    raw_df = (
        spark.range(1, 25_001, numPartitions=1)
        .select("id", *[F.lit("")] * 21, description)
        .toDF(*RAW_COLUMNS)
    )
    write_csv(raw_df, str(tmp_path / "listings.csv"))
    result = run_silver(spark, str(tmp_path), str(tmp_path), DAYS[0])
    assert (
        result.rows_written == {"listing": 25_000}
        and "csv" not in plan_of(result.tables["listing"]).lower()
    )
    assert len(list(tmp_path.glob("listing/*/*.parquet"))) > 1


def test_quarantine_split_preserves_all_input_rows(spark, odd_data, tmp_path):
    raw_df = read_table(spark, odd_data, "listings")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_listings_by_status(raw_df, str(tmp_path))
    assert_rows(
        write_listings_by_status(raw_df, str(tmp_path), "overwrite").select(
            *RAW_COLUMNS
        ),
        to_sorted_rows(raw_df),
    )
    assert {path.name for path in tmp_path.glob("status=*")} == {
        "status=valid",
        "status=quarantined",
    }
