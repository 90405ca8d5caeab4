"""File sinks, primarily Parquet datasets partitioned by load date."""

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotline import settings, storage
from lotline.functions.columns import as_list
from lotline.sources.inputs import CSV_OPTIONS

DAY_COLUMN = "eventdate"


def parse_day(day: date | str | None) -> date:
    """Parse a date or ``yyyy-MM-dd`` string, defaulting to today in UTC."""
    return datetime.now(UTC).date() if day is None else date.fromisoformat(str(day))


def day_partition_path(path: str, day: date | str) -> str:
    """Return the partition path for ``day``."""
    return f"{path}/{DAY_COLUMN}={parse_day(day)}"


def list_partition_days(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted dates of the day partitions directly under ``path``."""
    matches = (
        re.fullmatch(rf"{DAY_COLUMN}=(\d{{4}}-\d\d-\d\d)", name)
        for name in storage.list_names(spark, path)
    )
    return [parse_day(match[1]) for match in matches if match]


def read_day_partition(spark: SparkSession, path: str, day: date | str) -> DataFrame:
    """Read one day partition without listing the others. The result omits the day column."""
    return spark.read.parquet(day_partition_path(path, day))


def write_files(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
    constants: Mapping[str, Column] | None = None,
) -> int:
    """Write files and return the row count. Partition overwrite is dynamic: only partitions in ``df`` are replaced.

    ``constants`` are added in the final projection. Only there can Spark detect that a partition column is
    constant and skip sorting by it.
    """
    observation = Observation()
    output_df = df.observe(observation, F.count("*").alias("rows")).withColumns(
        dict(constants or {})
    )
    writer = output_df.write.format(format).mode(mode).partitionBy(*partition_by)
    writer.options(partitionOverwriteMode="dynamic").options(**(options or {})).save(
        path
    )
    return observation.get["rows"]


def write_csv(df: DataFrame, path: str) -> int:
    """Write CSV in the delivery dialect. The files are not splittable, so each is capped at the task row limit."""
    options = {**CSV_OPTIONS, "maxRecordsPerFile": settings.task_rows(df.sparkSession)}
    return write_files(df, path, "csv", options=options)


def write_days(
    df: DataFrame,
    path: str,
    day: date | str | None = None,
    partition_by: str | Sequence[str] | None = None,
    mode: str = "overwrite",
    columns: Sequence[str] | None = None,
    file_count: int | None = None,
    table_name: str | None = None,
) -> int:
    """Write Parquet partitioned by ``partition_by`` and then by day, and return the row count.

    ``day`` sets the ``eventdate`` column. If omitted, the existing column is used, falling back to today's date.
    ``columns`` selects the non-partition columns, ``file_count`` caps the files written per partition,
    and ``table_name`` registers the dataset in the catalog. An overwrite leaves other partitions untouched.
    """
    partition_cols = [*as_list(partition_by), DAY_COLUMN]
    constants = {}
    if day is not None or DAY_COLUMN not in df.columns:
        day = parse_day(day)
        constants = {DAY_COLUMN: F.lit(day.isoformat()).cast("date")}
    dynamic_cols = [name for name in partition_cols if name not in constants]
    if columns:
        df = df.select(
            *dict.fromkeys(
                name for name in [*columns, *dynamic_cols] if name not in constants
            )
        )
    if file_count:
        df = df.repartition(file_count)
    elif partition_by:
        # Rebalance so that each small partition is written as one file and AQE can split the large ones.
        df = df.hint("rebalance", *dynamic_cols)

    row_count = write_files(
        df, path, "parquet", mode, partition_cols, constants=constants
    )
    if row_count == 0 and not dynamic_cols and mode == "overwrite":
        # Dynamic overwrite skips partitions with no rows, but an empty delivery must still overwrite its day.
        write_files(
            df.drop(DAY_COLUMN).limit(0), day_partition_path(path, day), mode=mode
        )
    if table_name:
        register_table(
            df.sparkSession,
            table_name,
            path,
            df.withColumns(constants).schema,
            partition_cols,
        )
    return row_count


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str],
) -> None:
    """Register a partitioned Parquet dataset as an external table.

    An existing external table is recreated if its location or columns differ; its files are preserved. A managed
    table is never replaced, since dropping it would delete its data.
    """
    partition_list = ", ".join(f"`{column}`" for column in partition_cols)
    definition = f"({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({partition_list})"
    sql_args = {"name": name, "path": path, "origin": f"{path} {definition}"}
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        if table.description != sql_args["origin"]:
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition} COMMENT :origin LOCATION :path",
        sql_args,
    )
    spark.catalog.recoverPartitions(name)
