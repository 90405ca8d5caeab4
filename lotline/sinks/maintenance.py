"""Retention and compaction for day-partitioned Parquet datasets, such as the silver layer."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import storage
from lotline.scratch import allocate_folder, remove_own
from lotline.sinks.files import (
    DAY_COLUMN,
    day_partition_path,
    list_partition_days,
    write_days,
)
from lotline.sinks.versioned import VersionedTable
from lotline.tables import literal_table

# Readers ignore directories whose names start with an underscore.
_STAGING = "_compacting"
_FINISHED = "_FINISHED"
_REPORT_SCHEMA = (
    f"{DAY_COLUMN} date, rows_before bigint, files_before bigint, outcome string"
)


def compact_and_expire(
    spark: SparkSession,
    path: str,
    keep_days: int,
    discard: Callable[[str], object] | None = None,
    small_file_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Retain ``keep_days`` calendar days, ending at the latest partition, and compact their small files in place.

    Only partitions with an average file size below ``small_file_bytes`` are rewritten. They are staged under ``path``
    first, so if the overwrite is interrupted, rerunning the job before any other writer restores them.

    The library never deletes the caller's data. Each expired partition's path is passed to ``discard``, which may
    delete or archive it; without that callback, expired partitions are only reported.

    Returns one row per non-empty partition with ``rows_before``, ``files_before`` and ``outcome`` (kept or expired).
    """
    if keep_days < 1:
        raise ValueError("At least one day must be kept")
    _recover_interrupted_compaction(spark, path)
    stats = _collect_partition_stats(spark, path)
    latest_day = max(stats, default=None)
    outcomes = {
        day: "kept" if (latest_day - day).days < keep_days else "expired"
        for day in stats
    }

    def is_fragmented(day: date) -> bool:
        return (
            stats[day]["files_before"] > 1
            and stats[day]["file_bytes"] < small_file_bytes
        )

    if fragmented_days := [
        day for day in stats if outcomes[day] == "kept" and is_fragmented(day)
    ]:
        _compact(spark, path, fragmented_days)
    for day in sorted(stats):
        if discard and outcomes[day] == "expired":
            discard(day_partition_path(path, day))
    return literal_table(
        spark,
        [{**stats[day], "outcome": outcomes[day]} for day in stats],
        _REPORT_SCHEMA,
    )


def _read(
    spark: SparkSession, path: str, days: Sequence[date], **options: bool
) -> DataFrame:
    return spark.read.options(basePath=path, **options).parquet(
        *(day_partition_path(path, day) for day in days)
    )


def _collect_partition_stats(spark: SparkSession, path: str) -> dict[date, dict]:
    if not (days := list_partition_days(spark, path)):
        return {}
    files_df = (
        _read(spark, path, days)
        .groupBy(DAY_COLUMN, "_metadata.file_name", "_metadata.file_size")
        .count()
    )
    totals = F.sum("count").alias("rows_before"), F.count("*").alias("files_before")
    stats_df = files_df.groupBy(DAY_COLUMN).agg(
        *totals, F.avg("file_size").alias("file_bytes")
    )
    return {row[DAY_COLUMN]: row.asDict() for row in stats_df.collect()}


def _list_data_files(spark: SparkSession, path: str, day: date) -> set[str]:
    return {
        name
        for name in storage.list_names(spark, day_partition_path(path, day))
        if not name.startswith(("_", "."))
    }


def _original_files_manifest(spark: SparkSession, staging_path: str) -> VersionedTable:
    """Return the manifest of each partition's original files. It is written last, so it marks staging as complete."""
    return VersionedTable(
        spark, f"{staging_path}/originals", "day date, files array<string>"
    )


def _compact(spark: SparkSession, path: str, days: Sequence[date]) -> None:
    staging_path = allocate_folder(f"{path}/{_STAGING}", "days")
    write_days(
        _read(spark, path, days, mergeSchema=True),
        f"{staging_path}/rows",
        mode="errorifexists",
    )
    manifest = _original_files_manifest(spark, staging_path)
    entries = [
        {"day": day, "files": sorted(_list_data_files(spark, path, day))}
        for day in days
    ]
    manifest.replace(literal_table(spark, entries, manifest.schema))
    _replace_from(spark, staging_path, path, days)
    remove_own(spark, staging_path)


def _replace_from(
    spark: SparkSession, staging_path: str, path: str, days: Sequence[date]
) -> None:
    if days:
        write_days(
            _read(spark, f"{staging_path}/rows", days).hint("rebalance", DAY_COLUMN),
            path,
        )
    storage.touch(spark, f"{staging_path}/{_FINISHED}")


def _recover_interrupted_compaction(spark: SparkSession, path: str) -> None:
    """Restore partitions that an interrupted run left with missing original files and no new files."""
    for name in storage.list_names(spark, f"{path}/{_STAGING}"):
        staging_path = f"{path}/{_STAGING}/{name}"
        manifest = _original_files_manifest(spark, staging_path)
        if manifest.exists() and not storage.exists(
            spark, f"{staging_path}/{_FINISHED}"
        ):
            incomplete_days = [
                day
                for day, files in manifest.read().collect()
                if _list_data_files(spark, path, day) < set(files)
            ]
            _replace_from(spark, staging_path, path, incomplete_days)
