"""Restore and validate CSV deliveries archived as one row per record.

An archive has the columns ``file_name``, ``record_no`` (0 for the header) and ``record_text``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lotline import settings
from lotline.functions.text import null_if_blank
from lotline.operators.joins import lookup_join
from lotline.sources.inputs import CSV_FIELD_OPTIONS, CSV_OPTIONS, read_input

_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_fault"}
# The CSV parser's default ``maxColumns`` limit.
_PARSER_MAX_COLUMNS = 20_480


def restore_csv_files(records: DataFrame, path: str, default_header: str) -> None:
    """Write the records back to CSV files, with one subdirectory per ``file_name``.

    Multiline CSV files are not splittable, so large files are restored in parts that can be read in parallel.
    Each part starts with the file's header, or with ``default_header`` if the file has none.
    """
    part = F.floor(F.col("record_no") / settings.task_rows(records.sparkSession)).alias(
        "part"
    )
    data = records.filter(F.col("record_no") != 0).select(
        "file_name", part, "record_no", "record_text"
    )
    headers = (
        records.filter(F.col("record_no") == 0)
        .groupBy("file_name")
        .agg(F.max("record_text").alias("header"))
    )
    part_headers = lookup_join(
        records.select("file_name", part).distinct(), headers, "file_name", "left"
    ).select(
        "file_name",
        "part",
        F.coalesce(null_if_blank("header"), F.lit(default_header)).alias("record_text"),
    )
    (
        data.unionByName(part_headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("record_no"))
        .drop("record_no")
        .write.partitionBy("file_name", "part")
        .text(path)
    )


def archive_options(records: DataFrame) -> dict[str, object]:
    """Return CSV read options for the restored files, with ``maxColumns`` large enough for the widest record."""
    comma_count = F.octet_length("record_text") - F.octet_length(
        F.replace("record_text", F.lit(","))
    )
    return {
        **CSV_OPTIONS,
        "maxColumns": _PARSER_MAX_COLUMNS
        + (records.agg(F.max(comma_count)).first()[0] or 0),
    }


def read_restored_files(
    spark: SparkSession,
    path: str,
    ddl_schema: str,
    options: Mapping[str, object] = CSV_OPTIONS,
) -> DataFrame:
    """Read restored files with an explicit schema, including each row's source ``file_name``."""
    df = read_input(
        spark, path, "csv", options, f"{ddl_schema}, file_name string, part bigint"
    )
    data_cols = [name for name in df.columns if name not in ("file_name", "part")]
    return df.select(F.coalesce("file_name", F.lit("")).alias("file_name"), *data_cols)


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record as the number of unquoted commas plus one."""
    return F.regexp_count(F.regexp_replace(record, _QUOTED_FIELD, ""), F.lit(",")) + 1


def validate_records(records: DataFrame, ddl_schema: str) -> DataFrame:
    """Parse the data records into the ``fields`` struct and validate them against the schema.

    ``reason`` is ``field_count`` for too few or too many fields, ``bad_value`` for an unparseable or out-of-range
    number (``first_bad_column`` names the leftmost one), and null for a valid record.
    """
    schema = StructType.fromDDL(ddl_schema)
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    record = F.col("record_text")
    # Records long enough to exceed the parser's column limit are parsed only if they have no extra fields.
    parseable = F.when(
        (F.octet_length(record) < _PARSER_MAX_COLUMNS)
        | (field_count(record) <= len(schema)),
        record,
    )
    typed_fields = F.from_csv(
        parseable,
        f"{ddl_schema}, _fault string",
        {**CSV_FIELD_OPTIONS, **_CORRUPT_RECORD_OPTIONS},
    )
    # The parser flags corrupt records without a cause and does not flag blank ones. Reparse only those few records.
    needs_reparse = (
        F.col("fields").isNull()
        | F.col("fields._fault").isNotNull()
        | ~record.contains(",")
    )
    diagnostic_cols = {
        "field_count": F.when(needs_reparse, field_count(record)).otherwise(
            len(schema)
        ),
        "texts": F.when(
            needs_reparse,
            F.from_csv(parseable, string_schema.toDDL(), CSV_FIELD_OPTIONS),
        ),
        "fields": F.col("fields").dropFields("_fault"),
    }
    parsed_df = (
        records.filter(F.col("record_no") != 0)
        .withColumn("fields", typed_fields)
        .withColumns(diagnostic_cols)
    )
    cast_failures = [
        F.when(
            F.col("texts")[field.name].isNotNull()
            & F.col("fields")[field.name].isNull(),
            field.name,
        )
        for field in schema
        if field.dataType != StringType()
    ]
    field_count_matches = F.col("field_count") == len(schema)
    reason = F.when(~field_count_matches, "field_count").when(
        F.col("first_bad_column").isNotNull(), "bad_value"
    )
    return (
        parsed_df.withColumn(
            "first_bad_column",
            F.when(
                field_count_matches,
                F.coalesce(*cast_failures, F.lit(None).cast("string")),
            ),
        )
        .withColumn("reason", reason)
        .drop("texts")
    )


def quarantine_records(
    records: DataFrame,
    ddl_schema: str,
    accepted_path: str,
    rejected_path: str,
    mode: str = "errorifexists",
) -> None:
    """Write valid records as a typed table and quarantine the rest with their raw text and rejection reason."""
    validated_df = validate_records(records, ddl_schema)
    is_rejected = F.col("reason").isNotNull()
    # Parsing is expensive, so cache the result, keeping only the values that each record's output needs.
    output_cols = {
        "fields": F.when(~is_rejected, F.col("fields")),
        "record_text": F.when(is_rejected, F.col("record_text")),
    }
    validated_df = validated_df.withColumns(output_cols).persist()
    try:
        metadata_cols = [name for name in records.columns if name != "record_text"]
        validated_df.filter(~is_rejected).select(
            *metadata_cols, "fields.*"
        ).write.parquet(accepted_path, mode)
        validated_df.filter(is_rejected).drop("fields").write.parquet(
            rejected_path, mode
        )
    finally:
        validated_df.unpersist()
