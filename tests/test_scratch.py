import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotline.scratch import (
    materialize,
    materialize_chain,
    remove_own,
    allocate_scratch_folder,
    scratch_root,
    materialize_with_stats,
    temporary_steps,
)
from lotline.storage import list_names
from tests.comparing import column


def session_without_checkpoint_folder(master: str):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(session_without_checkpoint_folder("yarn"))
    assert scratch_root(session_without_checkpoint_folder("local[2]")).startswith(
        "file:"
    )


def test_materialized_stats_report_uncompressed_size(spark):
    stats = materialize_with_stats(
        spark.range(100).select(
            F.lit("x" * 1000).alias("text"), F.array(F.lit("y" * 1000)).alias("texts")
        )
    )
    assert stats.rows == 100 and 200_000 < stats.bytes < 220_000
    assert materialize_with_stats(spark.range(0))[1:] == (0, 0)


def test_remove_own_rejects_paths_not_created_by_current_run(spark, tmp_path):
    for path in (
        str(tmp_path),
        scratch_root(spark),
        f"{allocate_scratch_folder(spark, 'own')}/..",
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            remove_own(spark, path)
    assert tmp_path.exists()


def test_materialize_chain_keeps_only_latest_result_and_preserves_input(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    preexisting = set(list_names(spark, scratch_root(spark)))
    folder_counts = []

    def list_new_folders() -> set[str]:
        return set(list_names(spark, scratch_root(spark))) - preexisting

    def double_ids(df):
        folder_counts.append(len(list_new_folders()))
        return materialize(df).withColumn("id", F.col("id") * 2)

    spark.range(3).write.parquet(source)
    with temporary_steps(spark):
        result = materialize_chain(spark.read.parquet(source), [double_ids] * 3)
        assert sorted(column(result, "id")) == [0, 8, 16]
        assert folder_counts == [0, 1, 1] and len(list_new_folders()) == 1
    assert not list_new_folders() and os.path.exists(source)
