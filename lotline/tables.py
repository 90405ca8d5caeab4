"""Schemas and readers for the tables in a data directory, each a Parquet file or folder named ``<table>.parquet``."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.partitions import ensure_min_partitions

# Export date of the ``listings`` table.
LOAD_DAY = date(2025, 8, 26)

# Raw listing columns, in file order.
RAW_TYPES = {
    "listing_id": "bigint",
    "transaction_type": "string",
    "item_type": "string",
    "item_subtype": "string",
    "start_date": "string",
    "change_date": "string",
    "price": "decimal(10,0)",
    "area": "string",
    "site_area": "decimal(10,0)",
    "floor": "decimal(10,0)",
    "room_count": "int",
    "balcony_count": "int",
    "terrace_count": "int",
    "has_garden": "string",
    "city": "string",
    "zipcode": "string",
    "has_passenger_lift": "string",
    "is_new_construction": "string",
    "build_year": "int",
    "terrace_area": "decimal(10,0)",
    "has_cellar": "string",
    "is_furnished": "string",
    "description_fr": "string",
}
RAW_COLUMNS = list(RAW_TYPES)

# Property attributes in the warehouse, in table order.
PROPERTY_TYPES = {
    "start_date": "date",
    "price": "decimal(14,2)",
    "area": "decimal(10,2)",
    "site_area": "decimal(12,2)",
    "floor": "int",
    "room_count": "int",
    "balcony_count": "int",
    "terrace_count": "int",
    "has_garden": "string",
    "city": "string",
    "zipcode": "string",
    "has_passenger_lift": "string",
    "is_new_construction": "string",
    "build_year": "int",
    "terrace_area": "decimal(10,2)",
    "has_cellar": "string",
}
TYPE_IDS = ["id_transaction_type", "id_item_type", "id_item_sub_type"]


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


RAW_SCHEMA = to_ddl(RAW_TYPES)
_SIGHTING_COLUMNS = [
    "listing_id",
    "transaction_type",
    "item_type",
    "start_date",
    "price",
    "city",
    "zipcode",
]

SCHEMAS = {
    "listings": RAW_SCHEMA,
    "listing_exports": f"export_date date, {RAW_SCHEMA}",
    "listing_sightings": to_ddl(
        {"export_date": "date", **{name: RAW_TYPES[name] for name in _SIGHTING_COLUMNS}}
    ),
    "listing_updates": f"update_id bigint, received_at timestamp, {RAW_SCHEMA}",
    "listing_csv": "record_id bigint, file_name string, record_no int, record_text string",
    "quality_events": (
        "run_id string, event_ts timestamp, dataset string, success_overall boolean, expectation_type string,"
        " column_name string, success boolean, unexpected_count bigint, unexpected_percent double,"
        " element_count bigint, partial_unexpected_list array<string>,"
        " partial_unexpected_counts array<struct<value:string,count:bigint>>"
    ),
    "quality_log": "line_id bigint, file_path string, line_text string",
    "stored_property": to_ddl(
        {"id_property": "bigint", **PROPERTY_TYPES, **dict.fromkeys(TYPE_IDS, "bigint")}
    ),
    "stored_price_history": (
        "id_historique_price bigint, id_property bigint, change_date date, change_price decimal(14,2)"
    ),
    "stored_transaction_type": "id_transaction_type bigint, libelle_transaction_type string",
    "stored_item_type": "id_item_type bigint, libelle_item_ty string",
    "stored_item_sub_type": "id_item_sub_type bigint, libelle_item_sub_type string, id_item_type bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers.

    ``spread`` repartitions a small table across all cores, which helps before expensive per-row operations.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return ensure_min_partitions(df) if spread else df


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from config rows. Unlike ``createDataFrame``, this needs no Python workers."""
    records = F.from_json(
        F.lit(json.dumps(rows, default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))
