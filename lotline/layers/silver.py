"""The silver job: validate raw listings, add version keys, clean the rows and write a daily partition."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import ZIPCODE_PREFIX_PATTERN, extract_enum_label
from lotline.operators.cleaning import (
    add_technical_keys,
    fill_nulls,
    keep_valid_ids,
    strip_enum_prefixes,
)
from lotline.plans.gate import gate_entries
from lotline.plans.jobs import JobResult, run_job
from lotline.quality.suite import Check
from lotline.sinks.files import DAY_COLUMN
from lotline.sources.inputs import CSV_OPTIONS
from lotline.tables import RAW_COLUMNS, RAW_SCHEMA, RAW_TYPES

# The surrogate key and the columns that identify one version of a listing.
VERSION_KEY = "listing_tech_id"
VERSION_COLUMNS = ["listing_id", "start_date", "change_date", "price"]
# Placeholder for null strings. The area column is also a string, but it is a measure and stays null.
UNKNOWN = "unknown"
FILLED_COLUMNS = [
    name
    for name, data_type in RAW_TYPES.items()
    if data_type == "string" and name != "area"
]
LABEL_COLUMNS = ["transaction_type", "item_type", "item_subtype"]
REQUIRED_COLUMNS = [
    name for name in RAW_COLUMNS if name not in ("item_subtype", "description_fr")
]

SILVER_SCHEMA = f"{VERSION_KEY} string, {RAW_SCHEMA}, {DAY_COLUMN} date"

# Dashboards look up the events from these checks by dataset name and check name.
RAW_DATASET = "listing_raw"
RAW_CHECKS = [
    Check(
        "check_null_values_listing",
        "expect_column_values_to_not_be_null",
        REQUIRED_COLUMNS,
    ),
    Check(
        "check_duplicate_values_listing",
        "expect_column_values_to_be_unique",
        "listing_id",
    ),
    Check(
        "check_zip_code_values",
        "expect_column_values_to_match_regex",
        "zipcode",
        {"regex": ZIPCODE_PREFIX_PATTERN},
    ),
]

SILVER_JOB = {
    "name": "silver",
    "order": 1,
    "inputs": [
        {
            "name": "delivery",
            "uri": "${raw}/listings.csv",
            # The file is not splittable. One task parses it once, then validation and cleaning run in parallel.
            "parameters": {
                "format": "csv",
                "options": CSV_OPTIONS,
                "ddl_schema": RAW_SCHEMA,
                "cache": "storage",
            },
        }
    ],
    "quality_gate": gate_entries(RAW_CHECKS, "delivery", RAW_DATASET),
    "transforms": [
        {
            "name": "listing",
            "inputs": "delivery",
            "parameters": {"function_name": f"{__name__}:clean_listings"},
        }
    ],
    "outputs": [{"name": "listing", "loader": "parquet", "uri": "${silver}/listing"}],
}


def add_version_key(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid listing id and prepend the version key column."""
    return raw_df.transform(keep_valid_ids, "listing_id").transform(
        add_technical_keys, {VERSION_KEY: VERSION_COLUMNS}
    )


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Convert raw rows to silver without a shuffle. The key is computed first so filling nulls does not affect it."""
    filled_df = fill_nulls(
        add_version_key(raw_df), dict.fromkeys(FILLED_COLUMNS, UNKNOWN)
    )
    return strip_enum_prefixes(filled_df, LABEL_COLUMNS)


def clean_label(column: str) -> Column:
    """Extract the silver label from a raw enum column, defaulting to ``UNKNOWN``."""
    return F.coalesce(extract_enum_label(column), F.lit(UNKNOWN))


def run_silver(
    spark: SparkSession, raw_dir: str, silver_dir: str, day: date | str | None = None
) -> JobResult:
    """Load ``<raw>/listings.csv``, a file or a folder of files, as one day of ``<silver>/listing``.

    The checks only report. A rerun replaces its own day and no other.
    """
    return run_job(
        spark, SILVER_JOB, {"raw": raw_dir, "silver": silver_dir, "day": day}
    )


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Read all daily partitions of the silver layer."""
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{silver_dir}/listing")
