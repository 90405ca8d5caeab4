"""Queries that read the inputs in a data directory using different formats and options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.numbers import decimal_sum
from lotline.operators.cleaning import blank_to_null, stack_tables
from lotline.scratch import materialize, allocate_scratch_folder
from lotline.sinks.files import write_files
from lotline.sinks.versioned import VersionedTable
from lotline.sources.csv_records import (
    archive_options,
    quarantine_records,
    read_restored_files,
    restore_csv_files,
)
from lotline.sources.inference import apply_kinds, infer_kinds
from lotline.sources.inputs import read_input
from lotline.sources.quality_logs import load_logs
from lotline.tables import RAW_COLUMNS, RAW_SCHEMA, read_table, table_path

__all__ = [
    "read_csv_declared_schema",
    "csv_reject_quarantine",
    "read_csv_inferred_schema",
    "read_many_folders",
    "read_other_formats",
    "load_quality_logs",
    "extract_include_filter",
    "extract_exclude_blank_to_null",
]


def _restore_deliveries(spark: SparkSession, data_dir: str) -> tuple[str, dict]:
    """Restore the archived CSV files to a scratch folder and return its path and the reader options."""
    records = read_table(spark, data_dir, "listing_csv")
    folder = allocate_scratch_folder(spark, "deliveries")
    restore_csv_files(records, folder, ",".join(RAW_COLUMNS))
    return folder, archive_options(records)


def read_csv_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dirty CSV files with the listing schema. Malformed fields become null and no records are dropped."""
    folder, options = _restore_deliveries(spark, data_dir)
    return read_restored_files(spark, folder, RAW_SCHEMA, options)


def csv_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV records that do not match the listing schema and return their rejection reasons."""
    accepted_path = allocate_scratch_folder(spark, "accepted")
    rejected_path = allocate_scratch_folder(spark, "rejected")
    quarantine_records(
        read_table(spark, data_dir, "listing_csv"),
        RAW_SCHEMA,
        accepted_path,
        rejected_path,
    )
    rejected_df = spark.read.parquet(rejected_path)
    return rejected_df.select(
        "record_id",
        "file_name",
        "record_no",
        "reason",
        "field_count",
        "first_bad_column",
    )


def read_csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the CSV files, write the typed data, and return each column's inferred type."""
    folder, options = _restore_deliveries(spark, data_dir)
    raw_df = read_input(
        spark, folder, "csv", {**options, "recursiveFileLookup": "true"}
    )
    inferred_types = materialize(infer_kinds(raw_df))
    write_files(
        apply_kinds(raw_df, inferred_types), allocate_scratch_folder(spark, "typed")
    )
    return inferred_types.drop("max_length")


def read_many_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily export partitions as a single input and aggregate by partition date and city."""
    exports = read_table(spark, data_dir, "listing_exports")
    root = allocate_scratch_folder(spark, "exports")
    write_files(exports, root, partition_by=["export_date"])
    folders = [
        f"{root}/export_date={row.export_date}"
        for row in exports.select("export_date").distinct().collect()
    ]
    partition_date = F.regexp_extract("_metadata.file_path", "=([^/]+)/[^/]+$", 1).cast(
        "date"
    )
    return (
        read_input(
            spark,
            folders or root,
            "parquet",
            ddl_schema=None if folders else RAW_SCHEMA,
        )
        .groupBy(partition_date.alias("export_date"), "city")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("listing_id").alias("listing_count"),
            decimal_sum("price", 0).alias("price_sum"),
        )
    )


def read_other_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listings through JSON Lines and ORC, reading both with ``read_input``."""
    listings = read_table(spark, data_dir, "listings", spread=True)
    dfs_by_format = {}
    for input_config in (
        {"format": "json", "ddl_schema": RAW_SCHEMA},
        {"format": "orc"},
    ):
        folder = allocate_scratch_folder(spark, input_config["format"])
        write_files(listings, folder, input_config["format"])
        dfs_by_format[input_config["format"]] = read_input(
            spark, folder, **input_config
        )
    return stack_tables("source_format", **dfs_by_format)


def load_quality_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON quality logs into a deduplicated events table and quarantine malformed lines."""
    events, quarantine = (
        VersionedTable(spark, allocate_scratch_folder(spark, name))
        for name in ("events", "broken_lines")
    )
    load_logs(read_table(spark, data_dir, "quality_log"), events, quarantine)
    return events.read().select(
        "line_id",
        "run_id",
        "event_ts",
        "dataset",
        "expectation_type",
        "column_name",
        "success",
        "success_overall",
        "unexpected_count",
        "unexpected_percent",
        "element_count",
        F.array_size("partial_unexpected_list").alias("sample_size"),
        F.get("partial_unexpected_counts", 0)["value"].alias("top_value"),
    )


def extract_include_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings with a configured projection of selected, renamed and derived columns, then filter it."""
    expressions = [
        "listing_id",
        "city",
        "price",
        "zipcode AS postal_code",
        "left(zipcode, 2) AS department",
        "IF(room_count > 0, double(price) / room_count, NULL) AS price_per_room",
    ]
    selector = {"type": "include", "list": expressions}
    path = table_path(data_dir, "listings")
    return read_input(
        spark, path, "parquet", columns=selector, filter_on="price_per_room > 0"
    )


def extract_exclude_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings with three columns excluded and convert blank strings to null."""
    selector = {
        "type": "exclude",
        "list": ["item_subtype", "is_furnished", "description_fr"],
    }
    return blank_to_null(
        read_input(spark, table_path(data_dir, "listings"), "parquet", columns=selector)
    )
