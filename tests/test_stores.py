"""Test the play store, keyed table and scratch tables used by the jobs."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from playtally.errors import InputError
from playtally.operators.cleaning import clean_plays, clean_users
from playtally.plans.entities import open_entity_table, load_dimensions, load_plays
from playtally.plans.maintenance import compact_plays, quarantine_plays
from playtally.schemas import USERS
from playtally.scratch import materialize, scratch_scope, get_shared_folder
from playtally.session import run_concurrently
from playtally.sources import keyed_table
from playtally.sources.play_store import PlayStore
from tests.builders import (
    utc_timestamp,
    row_counts,
    files_under,
    make_df,
    make_raw_plays_df,
    collect_row_counts,
    song,
    make_songs_df,
    make_stored_plays_df,
    user,
)


def make_cleaned_batch(spark, source_file: str, *days: int):
    return clean_plays(
        make_raw_plays_df(
            spark, [("1", "t", f"2024-06-{day}", source_file) for day in days]
        )
    )


def test_add_retry_completes_partially_written_batch(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path))
    store.add(make_cleaned_batch(spark, "a.csv", 25))
    for _ in range(2):
        assert store.add(make_cleaned_batch(spark, "a.csv", 25, 26)) == [
            "2024-06-25",
            "2024-06-26",
        ]
        assert store.read().count() == 2
    assert all(
        "day=2024-06-26" in path for path in store.read(["2024-06-26"]).inputFiles()
    )


def test_retry_discards_uncommitted_task_output_of_killed_run(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path / "plays"))
    store.add(make_cleaned_batch(spark, "a.csv", 25))
    PlayStore(spark, str(tmp_path / "killed")).add(
        make_cleaned_batch(spark, "b.csv", 25)
    )
    uncommitted_dir = (
        tmp_path / "plays/origin=delivered/_temporary/0/task_202407150000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "killed/origin=delivered", uncommitted_dir)

    store.add(make_cleaned_batch(spark, "b.csv", 25))
    assert collect_row_counts(store.read(), "source_file") == row_counts(
        ("a.csv",), ("b.csv",)
    )


def test_deduplicates_across_files_only_when_requested(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path))
    store.import_history(
        make_stored_plays_df(spark, [(1, "t", utc_timestamp("2024-06-25"))], "a.csv")
    )
    store.add(make_cleaned_batch(spark, "b.csv", 25))
    store.add(
        make_cleaned_batch(spark, "c.csv", 25, 26).union(
            make_cleaned_batch(spark, "d.csv", 26)
        ),
        once_across_files=True,
    )
    assert collect_row_counts(store.read(), "source_file") == row_counts(
        ("a.csv",), ("b.csv",), ("c.csv",)
    )


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, tmp_path):
    source, target = (
        PlayStore(spark, str(tmp_path / name)) for name in ("plays", "compacted")
    )
    for name in ("a.csv", "b.csv", "c.csv"):
        source.add(make_cleaned_batch(spark, name, 25, 26))
    files_before = files_under(tmp_path / "plays")
    for _ in range(2):
        assert len(compact_plays(spark, source.path, target.path).inputFiles()) == 2
    assert collect_row_counts(target.read()) == collect_row_counts(source.read())
    for overlapping_path in (source.path, source.path + "/inside", str(tmp_path)):
        with pytest.raises(InputError):
            compact_plays(spark, source.path, overlapping_path)
    assert files_under(tmp_path / "plays") == files_before


def test_quarantine_preserves_duplicate_rows_and_is_idempotent(spark, tmp_path):
    raw_df = make_raw_plays_df(spark, [("guest", "t", None, "a.csv")] * 2)
    assert [quarantine_plays(raw_df, str(tmp_path)).count() for _ in range(2)] == [2, 2]


@pytest.fixture(params=[None, 8], ids=["plain", "bucketed"])
def table(spark, tmp_path, request):
    return keyed_table.KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], buckets=request.param
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    expected = {}
    assert table.read().isEmpty()
    for step, (upserted_keys, deleted_key) in enumerate(
        [([1, 2, 3], 9), ([2, 4], 1), ([1], 4), ([5], 2), ([2, 5], 3)]
    ):
        changes = [
            (deleted_key, None, True),
            *[(key, step, False) for key in upserted_keys],
        ]
        table.upsert(make_df(spark, f"{table.schema}, deleted boolean", changes))
        expected.update(dict.fromkeys(upserted_keys, step))
        expected.pop(deleted_key, None)
        assert collect_row_counts(table.read()) == row_counts(*expected.items())
        matched_df = table.find(make_df(spark, "key int", [(1,), (2,), (2,)]))
        assert collect_row_counts(matched_df) == row_counts(
            *[item for item in expected.items() if item[0] in (1, 2)]
        )
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, tmp_path, table):
    for row in [(1, 1), (2, 2)]:
        table.upsert(make_df(spark, table.schema, [row]))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert collect_row_counts(table.read()) == row_counts((1, 1))
    table.upsert(make_df(spark, table.schema, [(3, 3)]))
    assert collect_row_counts(table.read()) == row_counts((1, 1), (3, 3))


def test_bucketed_table_avoids_shuffle_and_prunes_buckets_for_small_lookups(
    spark, tmp_path, capsys, without_broadcast
):
    table = keyed_table.KeyedTable(
        spark,
        str(tmp_path / "it's a table"),
        "key long, value long",
        ["key"],
        buckets=16,
    )
    table.upsert(spark.range(5_000).selectExpr("id AS key", "0 AS value"))
    table.upsert(spark.range(0, 5_000, 2).selectExpr("id AS key", "1 AS value"))
    many_keys_df, single_key_df = (
        table.find(spark.range(count).toDF("key")) for count in (2_000, 1)
    )

    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    assert "Exchange" not in get_plan(table.read())
    _, shuffle_subplan = get_plan(many_keys_df).split("Exchange")
    assert "Range" in shuffle_subplan and "FileScan" not in shuffle_subplan
    assert "SelectedBucketsCount: 1 out of 16" in get_plan(single_key_df)
    assert collect_row_counts(many_keys_df) == row_counts(
        *[(key, 1 - key % 2) for key in range(2_000)]
    ) and collect_row_counts(single_key_df) == row_counts((0, 1))


def test_interrupted_withdrawal_recovers_without_losing_other_plays(
    spark, tmp_path, monkeypatch
):
    store = PlayStore(spark, str(tmp_path))
    files_df = make_df(spark, "source_file string", [("a.csv",)])
    store.add(
        make_cleaned_batch(spark, "a.csv", 24, 25).union(
            make_cleaned_batch(spark, "b.csv", 25)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr("playtally.sources.play_store.write_by_day")
        store.withdraw(files_df, store.days_of(files_df))
    shutil.rmtree(tmp_path / "origin=delivered/day=2024-06-25")
    store.add(make_cleaned_batch(spark, "c.csv", 25))
    assert collect_row_counts(store.read(), "source_file") == row_counts(
        ("b.csv",), ("c.csv",)
    )


def test_entity_upsert_replaces_whole_rows_and_keeps_latest_play(spark, tmp_path):
    table = open_entity_table(spark, str(tmp_path))
    users_df = clean_users(make_df(spark, USERS.text_schema, [user("1")]))
    load_dimensions(table, make_songs_df(spark, song("t", "old", "rock")), users_df)
    load_plays(table, make_cleaned_batch(spark, "a.csv", 20, 25))
    load_dimensions(table, make_songs_df(spark, song("t", "new", None)), users_df)
    load_plays(table, make_cleaned_batch(spark, "late.csv", 22))
    assert collect_row_counts(
        table.read(), "uuid", "track_name", "track_genre", "listen_time"
    ) == row_counts(
        ("song_t", "new", None, None),
        ("user_1", None, None, None),
        ("stream_1_t", None, None, utc_timestamp("2024-06-25")),
    )


def test_scratch_scope_drops_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert run_concurrently(
            spark, lambda: materialize(spark.range(5)).count(), unscoped_df.count
        ) == [5, 3]
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
