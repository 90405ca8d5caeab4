"""Step configurations and complete job definitions that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession
from lotline.layers.silver import SILVER_JOB, UNKNOWN, VERSION_COLUMNS, VERSION_KEY
from lotline.operators.cleaning import stack_tables
from lotline.scratch import allocate_scratch_folder
from lotline.sinks.files import read_day_partition, write_csv
from lotline.sources.archives import read_archives, write_archives
from lotline.tables import LOAD_DAY, RAW_SCHEMA, read_table

__all__ = []

_LISTINGS_INPUT = {
    "name": "listings",
    "uri": "${data}/listings.parquet",
    "parameters": {"format": "parquet"},
}

CITY_COUNTS_JOB = {
    "name": "city_counts",
    "inputs": [
        {
            "name": "listing",
            "uri": "${silver}/listing/eventdate=${day}",
            "parameters": {"format": "parquet"},
        }
    ],
    "transforms": [
        {
            "name": "city_counts",
            "inputs": "listing",
            "parameters": {
                "sql": "SELECT city, count(*) AS row_count FROM listing GROUP BY city"
            },
        }
    ],
    "outputs": [
        {"name": "city_counts", "loader": "parquet", "uri": "${gold}/city_counts"}
    ],
}

PREPROCESSING_STEP = {
    "name": "preprocessed",
    "inputs": "listing_updates",
    "parameters": {
        "function_name": "preprocessing",
        "function_parameters": {
            "audit_columns": {
                "city": "trim(city)",
                "load_date": "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))",
                "batch_label": "concat('listing/', load_date)",
            },
            "technical_keys": {
                VERSION_KEY: VERSION_COLUMNS,
                "place_key": ["city", "zipcode"],
                "delivery_key": ["listing_id", "batch_label"],
            },
            "filter_on": "listing_id > 0",
        },
    },
}

CONTROL_TOTALS_STEP = {
    "name": "control_totals",
    "inputs": {"history": "stored_price_history", "property": "stored_property"},
    "parameters": {"sql": """
            WITH per_property AS (
                SELECT id_property, count(*) AS history_rows, sum(change_price::DECIMAL(38,2)) AS price_sum
                FROM history GROUP BY id_property
            ), per_city AS (
                SELECT city, sum(history_rows) AS history_rows, count(*) AS property_count, sum(price_sum) AS price_sum
                FROM per_property JOIN property USING (id_property) GROUP BY city
            )
            SELECT false AS is_total, * FROM per_city
            UNION ALL
            SELECT true, NULL, zeroifnull(sum(history_rows)), zeroifnull(sum(property_count)), sum(price_sum)
            FROM per_city
        """},
}

VERSION_HISTOGRAMS_JOB = {
    "name": "version_histograms",
    "inputs": [_LISTINGS_INPUT],
    "transforms": [
        {
            "name": "per_listing",
            "inputs": "listings",
            "parameters": {
                "cache": True,
                "sql": """
                    SELECT count(*) AS row_count, count(DISTINCT price) AS price_count
                    FROM listings WHERE listing_id > 0 GROUP BY listing_id
                """,
            },
        },
        *(
            {
                "name": name,
                "inputs": "per_listing",
                "parameters": {"sql": f"""
                        SELECT {bucket} AS bucket, count(*) AS listing_count, sum(row_count) AS row_count
                        FROM per_listing GROUP BY 1
                    """},
            }
            for name, bucket in (("by_rows", "row_count"), ("by_prices", "price_count"))
        ),
    ],
    "outputs": [
        {"name": "by_rows", "loader": "files", "uri": "${gold}/by_rows"},
        {"name": "by_prices", "loader": "files", "uri": "${gold}/by_prices"},
    ],
}

ROOM_BAND_STEPS = [
    {
        "name": "bands",
        "parameters": {"sql": """
                VALUES (1, 'small'), (2, 'small'), (3, 'medium'), (4, 'medium'), (5, 'large') AS bands(rooms, band)
            """},
    },
    {
        "name": "stacked",
        "inputs": {"export": "listings", "update": "listing_updates"},
        "parameters": {
            "function_name": "stack_tables",
            "function_parameters": {"origin_column": "origin"},
        },
    },
    {
        "name": "filled",
        "inputs": "stacked",
        "parameters": {
            "function_name": "replace_nulls_values",
            "function_parameters": {"columns_to_clean": {"item_type": UNKNOWN}},
        },
    },
    {
        "name": "shortened",
        "inputs": "filled",
        "parameters": {
            "function_name": "clean_types_columns",
            "function_parameters": {"columns_to_clean": "item_type"},
        },
    },
    {
        "name": "per_band",
        "inputs": {"adverts": "shortened", "bands": "bands"},
        "parameters": {"sql": """
                SELECT /*+ BROADCAST(bands) */ origin, item_type, coalesce(band, 'none') AS band, count(*) AS row_count,
                       count(DISTINCT listing_id) AS listing_count, sum(price::DECIMAL(38,0)) AS price_sum
                FROM adverts LEFT JOIN bands ON rooms = IF(room_count > 5, 5, room_count)
                WHERE listing_id > 0 GROUP BY 1, 2, 3
            """},
    },
]

DEPARTMENT_SUPPLY_JOB = {
    "name": "department_supply",
    "inputs": [
        {
            "name": "listings",
            "uri": "${data}/listings.parquet",
            "parameters": {
                "format": "parquet",
                "columns": {
                    "type": "include",
                    "list": ["listing_id", "transaction_type", "zipcode", "price"],
                },
                "filter_on": "listing_id > 0",
            },
        }
    ],
    "quality_gate": [
        {
            "name": "positive_prices",
            "input": "listings",
            "parameters": {
                "rule": "expect_column_values_to_be_between",
                "columns": "price",
                "rule_kwargs": {"min_value": 1, "mostly": 0.95},
            },
        },
        {
            "name": "one_row_per_market",
            "input": "supply",
            "parameters": {
                "rule": "expect_compound_columns_to_be_unique",
                "rule_kwargs": {"column_list": ["department", "transaction_type"]},
                "blocking": True,
            },
        },
    ],
    "transforms": [
        {
            "name": "labelled",
            "inputs": "listings",
            "parameters": {
                "function_name": "clean_types_columns",
                "function_parameters": {"columns_to_clean": "transaction_type"},
            },
        },
        {
            "name": "supply",
            "inputs": "labelled",
            "parameters": {
                "cache": "storage",
                "sql": """
                    SELECT left(zipcode, 2) AS department, transaction_type,
                           count(DISTINCT listing_id) AS listing_count, max(price) AS highest_price
                    FROM labelled WHERE zipcode RLIKE '^[0-9]{5}' GROUP BY 1, 2
                """,
            },
        },
    ],
    "outputs": [{"name": "supply", "loader": "parquet", "uri": "${gold}/supply"}],
}

ARCHIVE_JOB = {
    "name": "unpack_deliveries",
    "inputs": [
        {
            "name": "exports",
            "extractor": "zip_archives",
            "uri": "${raw}",
            "parameters": {"member_suffix": ".jsonl", "ddl_schema": RAW_SCHEMA},
        }
    ],
    "outputs": [{"name": "exports", "loader": "files", "uri": "${silver}"}],
}
