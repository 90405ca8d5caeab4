"""Load JSON Lines logs from data quality checks into an events table.

Log lines have the columns ``line_id``, ``file_path`` and ``line_text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import all_of
from lotline.functions.dates import parse_iso_timestamp
from lotline.operators.joins import join_on
from lotline.operators.ranking import first_row_per_group
from lotline.quality.events import EVENT_SCHEMA
from lotline.scratch import materialize
from lotline.sinks.versioned import VersionedTable

EVENT_KEY = ["run_id", "expectation_type", "column_name"]
_REQUIRED_FIELDS = ["run_id", "dataset", "expectation_type", "event_ts"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all log lines under ``path``. ``line_id`` is a hash, so it is stable across reads."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines_with_path = lines.select(
        F.col("_metadata.file_path"), F.col("value").alias("line_text")
    )
    return lines_with_path.select(
        F.xxhash64("file_path", "line_text").alias("line_id"), "*"
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed event fields to each line, plus a rejection ``reason`` that is null for valid events."""
    # Spark's parser stops after the first JSON value, so wrap each line in an envelope to detect trailing text.
    # The sentinel is the line's own hash, so a line cannot forge it and close the envelope early.
    sentinel = F.md5("line_text")
    envelope = F.concat(
        F.lit('{"events":['),
        "line_text",
        F.lit(',{"run_id":"'),
        sentinel,
        F.lit('"}]}'),
    )
    schema = f"events array<struct<{EVENT_SCHEMA}>>, fault string"
    is_well_formed = F.col("json.fault").isNull() & (
        F.get("json.events", 1)["run_id"] == sentinel
    )
    is_complete = all_of(F.col(name).isNotNull() for name in _REQUIRED_FIELDS)
    return (
        lines.withColumn("json", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .select(
            *lines.columns,
            is_well_formed.alias("well_formed"),
            F.get("json.events", 0).alias("event"),
        )
        .select(*lines.columns, "well_formed", "event.*")
        .withColumnsRenamed({"@timestamp": "event_ts", "column": "column_name"})
        .withColumn("event_ts", parse_iso_timestamp("event_ts"))
        .withColumn(
            "reason",
            F.when(F.col("well_formed"), F.when(~is_complete, "incomplete")).otherwise(
                "malformed"
            ),
        )
        .drop("well_formed")
    )


def load_logs(
    lines: DataFrame, events: VersionedTable, quarantine: VersionedTable
) -> None:
    """Append valid events to ``events`` and invalid lines to ``quarantine``, skipping rows already loaded.

    Events are deduplicated by ``EVENT_KEY``, keeping the line with the smallest ``line_id``.
    """
    is_rejected = F.col("reason").isNotNull()
    parsed_df = materialize(
        parse_log_lines(lines).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    )
    valid_df = first_row_per_group(
        parsed_df.filter(~is_rejected).drop("line_text", "reason"),
        EVENT_KEY,
        ["line_id"],
    )
    _append_new_rows(events, valid_df, EVENT_KEY)
    _append_new_rows(
        quarantine,
        parsed_df.filter(is_rejected).select(*lines.columns, "reason").distinct(),
        lines.columns,
    )


def _append_new_rows(table: VersionedTable, df: DataFrame, key_cols: list[str]) -> None:
    table.append(
        join_on(df, table.read(), key_cols, "left_anti", match_nulls=True)
        if table.exists()
        else df
    )
