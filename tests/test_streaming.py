"""Test that streaming results are unaffected by micro-batch boundaries or batch replays."""

from functools import partial
from pathlib import Path

import pytest

from lotline.expected import expand_includes, load_expected_sql, has_expected_sql
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable
from lotline.streaming import inbox, jobs, queries
from lotline.streaming.inbox import replay
from lotline.tables import read_table
from tests.comparing import assert_matches_sql, query_duckdb, to_sorted_rows


@pytest.fixture
def lost_commit(monkeypatch):
    """Simulate a crash between writing the second batch and committing it to the checkpoint, then restart the job."""
    original_catch_up = inbox.catch_up
    deleted_commit_files = []

    def catch_up_with_restart(spark, job, checkpoint):
        original_catch_up(spark, job, checkpoint)
        if not deleted_commit_files and Path(checkpoint, "commits", "1").exists():
            deleted_commit_files.extend(Path(checkpoint, "commits").glob("*1*"))
            for commit_file in deleted_commit_files:
                commit_file.unlink()
            original_catch_up(spark, job, checkpoint)

    monkeypatch.setattr(inbox, "catch_up", catch_up_with_restart)
    monkeypatch.setattr(queries, "replay", partial(replay, portions=2))
    yield
    assert deleted_commit_files


@pytest.mark.parametrize(
    "name", [name for name in queries.__all__ if has_expected_sql(name)]
)
def test_batch_replay_is_idempotent(spark, odd_folder, lost_commit, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_folder), load_expected_sql(name), odd_folder
    )


def test_deduplication_emits_each_version_exactly_once(spark, any_data, lost_commit):
    input_sql = expand_includes(
        "SELECT listing_tech_id, listing_id, update_id FROM ({{cleaned listing_updates}})"
    )
    input_rows = set(to_sorted_rows(query_duckdb(input_sql, any_data)))
    output_rows = to_sorted_rows(queries.stream_drop_resent_versions(spark, any_data))
    assert set(output_rows) <= input_rows
    assert sorted(key for key, *_ in output_rows) == sorted(
        {key for key, *_ in input_rows}
    )


def test_table_is_readable_after_each_batch(spark, small_data, tmp_path):
    updates_df = read_table(spark, small_data, "listing_updates")
    path = str(tmp_path / "current")
    replay(
        updates_df,
        partial(jobs.track_current_listings, path=path),
        str(tmp_path),
        portions=4,
    )
    current_listings = jobs.current_listings_table(spark, path)
    update_counts = [
        current_listings.read(before=batch_id + 1)
        .groupBy()
        .sum("update_count")
        .first()[0]
        for batch_id in range(4)
    ]
    assert (
        update_counts == sorted(set(update_counts))
        and update_counts[-1] == updates_df.filter("listing_id > 0").count()
    )


def test_stream_preserves_rows_across_compactions_and_cleans_up_temp_dirs(
    spark, small_data, tmp_path, monkeypatch
):
    def catch_up_and_compact(*args):
        original_catch_up(*args)
        for table in (
            VersionedTable(spark, f"{path}/alerts"),
            RangeTable(spark, f"{path}/known_prices", "listing_id"),
        ):
            table.replace(table.read())

    original_catch_up = inbox.catch_up
    path = str(tmp_path / "output")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    monkeypatch.setattr(inbox, "catch_up", catch_up_and_compact)
    job = partial(jobs.alert_on_price_drops, path=path)
    initial_step_dirs = set(checkpoint_dir.glob("step-*"))
    replay(read_table(spark, small_data, "listing_updates"), job, str(tmp_path))
    alerts_df = VersionedTable(spark, f"{path}/alerts").read()
    assert_matches_sql(
        alerts_df, load_expected_sql("stream_price_drop_alerts"), small_data
    )
    assert set(checkpoint_dir.glob("step-*")) == initial_step_dirs

    with pytest.raises(Exception, match="another checkpoint"):
        original_catch_up(
            spark,
            job(inbox.read_inbox(spark, str(tmp_path / "inbox"))),
            str(tmp_path / "new_checkpoint"),
        )


def test_deduplication_uses_single_state_store(spark, small_data, tmp_path):
    job = partial(jobs.drop_resent_versions, path=str(tmp_path / "output"))
    replay(
        read_table(spark, small_data, "listing_updates"), job, str(tmp_path), portions=1
    )
    assert len(list(tmp_path.glob("checkpoint/state/[0-9]*"))) == 1
