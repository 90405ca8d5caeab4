from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from lotline.scratch import remove_own, allocate_scratch_folder
from lotline.sinks import maintenance
from lotline.sinks.files import read_day_partition, write_days
from lotline.sinks.maintenance import compact_and_expire
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import Batch, VersionedTable
from tests.comparing import assert_rows, column, to_sorted_rows

FIRST, SECOND = date(2025, 8, 1), date(2025, 8, 2)


def test_reload_overwrites_only_target_day_partition(spark, table, tmp_path):
    path = str(tmp_path / "days")
    for n, day in ((1, FIRST), (2, SECOND), (3, "2025-08-02")):
        assert write_days(table("n int", n), path, day) == 1
    assert_rows(spark.read.parquet(path), [(1, FIRST), (3, SECOND)])
    assert_rows(read_day_partition(spark, path, SECOND), [(3,)])

    write_days(table("n int"), path, SECOND)
    assert_rows(spark.read.parquet(path), [(1, FIRST)])
    assert read_day_partition(spark, path, SECOND).columns == ["n"]


def test_failed_reload_preserves_existing_partition(spark, table, tmp_path):
    write_days(table("n int", 1), str(tmp_path), FIRST)
    with pytest.raises(Exception, match="stopped"):
        write_days(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("n")),
            str(tmp_path),
            FIRST,
        )
    assert_rows(spark.read.parquet(str(tmp_path)), [(1, FIRST)])


def test_partitions_by_column_then_current_date(table, tmp_path):
    start_date = datetime.now(UTC).date()
    write_days(
        table("kind string, n int, dropped int", ("a", 1, 0)),
        str(tmp_path),
        partition_by="kind",
        columns=["n"],
    )
    (file,) = tmp_path.glob("kind=a/eventdate=*/*.parquet")
    assert (
        start_date
        <= date.fromisoformat(file.parent.name.split("=")[1])
        <= datetime.now(UTC).date()
    )


def test_catalog_table_preserves_partitions_and_respects_file_count(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=7).withColumn("unwanted", F.lit(0))
    for day in (FIRST, SECOND, SECOND):
        write_days(
            df, str(tmp_path), day, columns=["id"], file_count=2, table_name="two_days"
        )
    assert (
        spark.table("two_days").columns == ["id", "eventdate"]
        and spark.table("two_days").count() == 200
    )
    assert len(list(tmp_path.glob("eventdate=2025-08-02/*.parquet"))) == 2


def test_managed_table_is_not_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        write_days(spark.range(1), str(tmp_path), FIRST, table_name="precious")
    assert spark.table("precious").count() == 3


def test_versioned_table_ignores_uncommitted_write(spark, tmp_path):
    sink = VersionedTable(spark, str(tmp_path))
    assert not sink.exists()
    sink.replace(spark.range(2))
    sink.append(spark.range(2, 3))
    uncommitted = spark.range(9, 10).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted.parquet(str(tmp_path / "0000000002-whole-00000000"))
    assert sorted(column(sink.read(), "id")) == [0, 1, 2]

    sink.replace(sink.read().filter("id > 0"))
    assert sorted(column(sink.read(), "id")) == [1, 2]
    assert sorted(column(sink.read(before=1), "id")) == [0, 1]
    assert len(sink.superseded_folders()) == 2


def test_merging_table_batch_replay_is_idempotent_across_compactions(
    spark, table, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    totals = VersionedTable(spark, str(tmp_path), merge=sum_by_key, fold_after=1)
    for batch_id in (0, 0, 1, 2, 2, 1, 3):
        totals.append(
            table("key string, n bigint", ("a", 1), ("a", 1)), Batch("stream", batch_id)
        )
    assert_rows(totals.read(), [("a", 8)])
    assert totals.superseded_folders()


def test_seeding_and_compaction_preserve_all_batches(spark, tmp_path):
    sink = VersionedTable(spark, str(tmp_path))
    sink.replace(spark.range(-1, 0))
    for batch_id in (0, 0, 1, 1):
        sink.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
        sink.replace(sink.read())
    assert sorted(column(sink.read(), "id")) == [-1, 0, 1]
    assert not any("batch-1" in folder for folder in sink.superseded_folders())
    with pytest.raises(ValueError, match="another checkpoint"):
        sink.append(spark.range(1), Batch("restarted", 0))


def test_range_table_reads_and_rewrites_only_affected_ranges(
    spark, table, tiny_limits, tmp_path
):
    sink = RangeTable(spark, str(tmp_path), "id")
    sink.replace(spark.range(200))
    files = set(sink.read().inputFiles())
    keys_df = table("id bigint", 0)
    (affected_file,) = sink.read(around=keys_df).inputFiles()
    sink.rewrite(keys_df, lambda df: df.filter("id > 0"))
    assert len(files) > 3 and files - set(sink.read().inputFiles()) == {affected_file}
    assert (
        sorted(column(sink.read(), "id")) == list(range(1, 200))
        and sink.read(before=1).count() == 200
    )
    assert [folder for folder in sink.superseded_folders() if folder in affected_file]

    with pytest.raises(ValueError, match="not given"):
        sink.rewrite(keys_df, lambda df: df.withColumn("id", F.col("id") + 100))
    sink.rewrite(keys_df, lambda df: df.limit(0))
    assert sink.read(around=keys_df).isEmpty() and 100 < sink.read().count() < 199


def test_append_and_overwrite_under_business_partitions(spark, table, tmp_path):
    def write(mode: str, day: date, *rows: tuple) -> None:
        write_days(
            table("n int, kind string", *rows),
            str(tmp_path),
            day,
            partition_by="kind",
            mode=mode,
        )

    write("overwrite", FIRST, (1, "flat"), (2, "house"))
    write("append", FIRST, (3, "house"))
    write("append", SECOND, (4, "flat"))
    write("overwrite", FIRST, (5, "flat"))
    expected = [
        (5, "flat", FIRST),
        (2, "house", FIRST),
        (3, "house", FIRST),
        (4, "flat", SECOND),
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), expected)


@pytest.fixture
def four_days(spark):
    """A DataFrame that is written as four daily partitions of four files each."""
    day = F.date_add(F.lit(FIRST), (F.col("id") % 4).cast("int"))
    return spark.range(0, 40, numPartitions=4).withColumn("eventdate", day)


def test_maintenance_expires_and_compacts_in_place_and_skips_compacted_partitions(
    spark, four_days
):
    path = allocate_scratch_folder(spark, "days")
    write_days(four_days, path)
    write_days(four_days.filter("id % 4 = 3"), path, file_count=1)
    (compacted_file,) = read_day_partition(spark, path, "2025-08-04").inputFiles()

    report = compact_and_expire(
        spark, path, 2, discard=partial(remove_own, spark)
    ).orderBy("eventdate")
    assert column(report, "outcome") == ["expired", "expired", "kept", "kept"]
    assert_rows(
        spark.read.parquet(path), to_sorted_rows(four_days.filter("id % 4 >= 2"))
    )
    files = set(spark.read.parquet(path).inputFiles())
    compact_and_expire(spark, path, 2)
    assert (
        len(files) == 2
        and compacted_file in files
        and set(spark.read.parquet(path).inputFiles()) == files
    )


def test_maintenance_recovers_partial_overwrite_and_keeps_data_by_default(
    spark, four_days, tmp_path, monkeypatch
):
    def fail_during_replace(*args):
        next(tmp_path.glob("eventdate=2025-08-04/*.parquet")).unlink()
        raise ConnectionError

    write_days(four_days, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(maintenance, "_replace_from", fail_during_replace)
        compact_and_expire(spark, str(tmp_path), keep_days=2)
    compact_and_expire(spark, str(tmp_path), keep_days=2)
    assert_rows(spark.read.parquet(str(tmp_path)), to_sorted_rows(four_days))
    assert len(list(tmp_path.glob("eventdate=*/*.parquet"))) == 4 + 4 + 1 + 1
