"""Test the six KPIs and serving table reads and writes on a dataset small enough to verify by hand."""

import json
import uuid

import pytest

from playtally.operators.cleaning import clean_plays
from playtally.operators.enrichment import select_plays_with_day
from playtally.operators.kpis import compute_daily_kpis
from playtally.plans.maintenance import append_song_loads
from playtally.plans.publish import (
    audit,
    merge_batch,
    publish,
    publish_stale_days,
    restate_kpis,
    run_kpi_job,
)
from playtally.schemas import SONGS
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ServingTable, export_items, send_items
from playtally.sources.song_store import read_song_labels, replace_songs
from tests.builders import (
    utc_timestamp,
    row_counts,
    make_fake_kv_writer,
    files_under,
    make_df,
    june_date,
    make_raw_plays_df,
    read_recorded_requests,
    collect_row_counts,
    song,
    make_songs_df,
    make_stored_plays_df,
)

CATALOG = [
    song(" T1 ", "Alpha", "Rock"),
    song("t2", "Beta"),
    song("t3", "Gamma"),
    song("t4", "Delta"),
    song("t5", "ALPHA"),
    song("t6", "Echo", "pop"),
    song("t7", "Foxtrot", "jazz"),
    song("t8", "Golf", "blues"),
    song("t9", "Hotel", "folk"),
    song("t1", "Alpha", "metal", id=10),
]
PLAYS = [
    ("1", "T1", "2024-06-25 10:00:00"),
    ("1", " t1 ", "2024-06-25 10:00:00"),
    ("1", "t1", "2024-06-25 11:00:00"),
    ("2", "t5", "2024-06-25 12:00:00"),
    ("2", "t2", "2024-06-25 12:05:00"),
    ("3", "t3", "2024-06-25 13:00:00"),
    ("3", "t4", "2024-06-25 13:05:00"),
    ("1", "t6", "2024-06-25 14:00:00"),
    ("1", "t7", "2024-06-25 14:05:00"),
    ("1", "t8", "2024-06-25 14:10:00"),
    ("1", "t9", "2024-06-25 14:15:00"),
    ("4", "zz", "2024-06-25 23:59:59"),
    ("2.0", "t1", "2024-06-26 00:00:00"),
    ("abc", "t1", "2024-06-25 15:00:00"),
    ("5", "", "2024-06-25 15:00:00"),
    ("5", "t1", "not-a-time"),
]


@pytest.fixture(scope="module")
def songs(spark):
    return make_songs_df(spark, *CATALOG)


@pytest.fixture(scope="module")
def plays(spark):
    return clean_plays(make_raw_plays_df(spark, [(*play, "a.csv") for play in PLAYS]))


@pytest.fixture
def serving(spark, tmp_path, plays, songs):
    table = ServingTable(spark, str(tmp_path / "kpis"))
    publish(table, select_plays_with_day(plays), songs)
    return table


def test_daily_kpis_handle_ties_shared_titles_unknown_tracks_and_day_boundaries(
    plays, songs
):
    kpis = compute_daily_kpis(select_plays_with_day(plays), songs)
    rock_kpis = {
        name: collect_row_counts(
            kpi_df.filter("track_genre = 'rock'").drop("track_genre")
        )
        for name, kpi_df in kpis.items()
    }
    assert rock_kpis["listen_count"] == row_counts(
        (june_date(25), 6), (june_date(26), 1)
    )
    assert rock_kpis["unique_listeners"] == row_counts(
        (june_date(25), 3), (june_date(26), 1)
    )
    assert rock_kpis["total_listening_time_ms"] == row_counts(
        (june_date(25), 1_080_000), (june_date(26), 180_000)
    )
    assert rock_kpis["avg_listening_time_ms"] == row_counts(
        (june_date(25), 360_000.0), (june_date(26), 180_000.0)
    )
    assert rock_kpis["top_3_songs"] == row_counts(
        (june_date(25), "alpha", 3),
        (june_date(25), "beta", 1),
        (june_date(25), "delta", 1),
        (june_date(26), "alpha", 1),
    )
    assert (june_date(25), "unknown", "unknown_song", 1) in collect_row_counts(
        kpis["top_3_songs"]
    )
    top_genres = {
        genre
        for day, genre, _ in collect_row_counts(kpis["top_5_genres"])
        if day == june_date(25)
    }
    assert top_genres == {"rock", "blues", "folk", "jazz", "pop"}


def test_publish_is_idempotent(serving, plays, songs):
    initial_items = collect_row_counts(serving.read())
    publish(serving, select_plays_with_day(plays), songs)
    assert collect_row_counts(serving.read()) == initial_items
    assert len({item[0] for item in initial_items}) == initial_items.total() == 43


def test_all_lookup_filters_are_optional(serving):
    assert serving.lookup().count() == 43
    assert serving.lookup(first_day=june_date(26)).count() == 6
    assert serving.lookup(genre="Rock").count() == 0
    assert collect_row_counts(
        serving.lookup(["listen_count"], "rock", last_day=june_date(25)), "listen_count"
    ) == row_counts((6,))


def test_late_batch_merge_is_idempotent_and_updates_only_affected_partition(
    spark, tmp_path, serving, plays, songs
):
    store = PlayStore(spark, str(tmp_path / "plays"))
    store.add(plays)
    unaffected_files = files_under(tmp_path / "kpis" / "day=2024-06-26")
    late_plays_df = clean_plays(
        make_raw_plays_df(spark, [("3", "t3", "2024-06-25 20:00:00", "late.csv")])
    )

    changes_df = merge_batch(serving, store, songs, late_plays_df).filter(
        "kpi_type IN ('top_3_songs', 'listen_count')"
    )
    assert collect_row_counts(
        changes_df, "track_name", "change", "old_value", "new_value"
    ) == row_counts(
        ("gamma", "inserted", None, 2.0),
        ("delta", "deleted", 1.0, None),
        (None, "updated", 6.0, 7.0),
    )
    assert files_under(tmp_path / "kpis" / "day=2024-06-26") == unaffected_files
    assert merge_batch(serving, store, songs, late_plays_df).isEmpty()


def test_restatement_reassigns_plays_from_unknown_genre(
    spark, tmp_path, serving, plays, songs
):
    unaffected_files = files_under(tmp_path / "kpis" / "day=2024-06-26")
    restated_df = restate_kpis(
        serving,
        select_plays_with_day(plays),
        songs,
        make_songs_df(spark, *CATALOG, song("zz", "Zulu", "pop")),
    )
    assert collect_row_counts(restated_df) == row_counts(
        (june_date(25), "unknown", 1, 0, 1, 0), (june_date(25), "pop", 1, 2, 1, 2)
    )
    assert serving.lookup(genre="unknown").isEmpty()
    assert files_under(tmp_path / "kpis" / "day=2024-06-26") == unaffected_files


def test_appended_duplicate_songs_do_not_inflate_play_counts(spark, tmp_path):
    songs_path = str(tmp_path / "songs")
    plays_path = str(tmp_path / "plays")
    updated_song = song("t", "new", "pop") | {"loaded_at": utc_timestamp("2024-07-01")}
    later_load_df = make_df(
        spark, f"{SONGS.text_schema}, loaded_at timestamp", [updated_song]
    )
    append_song_loads(later_load_df, songs_path)
    append_song_loads(make_df(spark, SONGS.text_schema, [song("t", "old")]), songs_path)
    assert append_song_loads(later_load_df, songs_path).count() == 2

    make_stored_plays_df(spark, [(1, "t", utc_timestamp("2024-06-25"))]).write.parquet(
        plays_path
    )
    top_songs_df = run_kpi_job(
        spark, plays_path, songs_path, str(tmp_path / "kpis")
    ).lookup(["top_3_songs"])
    assert collect_row_counts(
        top_songs_df, "track_genre", "track_name", "play_count"
    ) == row_counts(("rock", "old", 1))


def test_song_snapshot_is_read_directly_until_rows_are_appended(spark, tmp_path, songs):
    replace_songs(songs, str(tmp_path))
    labels_df = read_song_labels(spark, str(tmp_path))
    assert all(tmp_path.name in path for path in labels_df.inputFiles())

    expected = collect_row_counts(labels_df)
    songs.write.mode("append").parquet(str(tmp_path))
    assert collect_row_counts(read_song_labels(spark, str(tmp_path))) == expected


def test_audit_detects_stale_items_after_play_is_removed(serving, plays, songs):
    assert audit(serving, select_plays_with_day(plays), songs).isEmpty()
    changes_df = audit(
        serving, select_plays_with_day(plays).filter("day < '2024-06-26'"), songs
    )
    assert collect_row_counts(changes_df, "day", "change") == {
        (june_date(26), "deleted"): 6
    }


def test_full_publish_clears_partitions_without_plays(serving, plays, songs):
    remaining_df = select_plays_with_day(plays).filter("day < '2024-06-26'")
    publish(serving, remaining_df, songs)
    assert audit(serving, remaining_df, songs).isEmpty()
    assert serving.lookup(first_day=june_date(26)).isEmpty()


def test_catalog_change_recomputes_only_affected_partitions(
    spark, tmp_path, monkeypatch, plays, songs
):
    store = PlayStore(spark, str(tmp_path / "plays"))
    serving = ServingTable(spark, str(tmp_path / "kpis"))
    publish_stale_days(serving, store, songs, store.add(plays))
    days_read, original_read = [], PlayStore.read
    monkeypatch.setattr(
        PlayStore,
        "read",
        lambda self, days=None: days_read.append(days) or original_read(self, days),
    )

    def publish_and_get_rewritten_partitions(*added_songs):
        files_before = set(tmp_path.glob("kpis/day=*/*"))
        publish_stale_days(
            serving, store, make_songs_df(spark, *CATALOG, *added_songs), []
        )
        return {
            path.parent.name
            for path in files_before.symmetric_difference(tmp_path.glob("kpis/day=*/*"))
        }

    assert (
        publish_and_get_rewritten_partitions(song("unplayed")) == set()
        and days_read == []
    )
    assert publish_and_get_rewritten_partitions(song("zz", "Zulu", "pop")) == {
        "day=2024-06-25"
    } and days_read == [{"2024-06-25"}]
    assert audit(
        serving,
        select_plays_with_day(plays),
        make_songs_df(spark, *CATALOG, song("zz", "Zulu", "pop")),
    ).isEmpty()


def test_catalog_rollback_after_interrupted_publish_recomputes_affected_partitions(
    spark, tmp_path, monkeypatch, plays, songs
):
    store = PlayStore(spark, str(tmp_path / "plays"))
    serving = ServingTable(spark, str(tmp_path / "kpis"))
    publish_stale_days(serving, store, songs, store.add(plays))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(
            "playtally.sources.publication_record.PublicationRecord.mark_current"
        )
        publish_stale_days(
            serving,
            store,
            make_songs_df(spark, *CATALOG, song("zz", "Zulu", "pop")),
            [],
        )
    publish_stale_days(serving, store, songs, [])
    assert audit(serving, select_plays_with_day(plays), songs).isEmpty()


def test_writer_receives_only_upserts_and_deletes(
    spark, tmp_path, serving, plays, songs
):
    store = PlayStore(spark, str(tmp_path / "plays"))
    requests_path = tmp_path / "sent"
    store.add(plays)
    (deleted_item_key,) = (
        serving.read().filter("track_name = 'delta'").select("uuid").first()
    )
    late_plays_df = clean_plays(
        make_raw_plays_df(spark, [("3", "t3", "2024-06-25 20:00:00", "late.csv")])
    )
    changes_df = merge_batch(
        ServingTable(spark, serving.path, make_fake_kv_writer(requests_path)),
        store,
        songs,
        late_plays_df,
    )
    put_items = [
        (item["kpi_type"]["S"], item["track_genre"]["S"])
        for item in read_recorded_requests(requests_path, "put")
    ]
    assert row_counts(*put_items) == collect_row_counts(
        changes_df.filter("change != 'deleted'"), "kpi_type", "track_genre"
    )
    assert read_recorded_requests(requests_path, "delete") == [deleted_item_key]


def test_exported_and_sent_items_omit_nulls_and_include_type_descriptors(
    tmp_path, serving
):
    exported_items = [
        json.loads(item)
        for (item,) in collect_row_counts(
            export_items(serving.read(), str(tmp_path / "items"))
        )
    ]
    (alpha_item,) = [
        item for item in exported_items if item.get("play_count") == {"N": "3"}
    ]
    assert alpha_item == {
        "uuid": {"S": alpha_item["uuid"]["S"]},
        "kpi_type": {"S": "top_3_songs"},
        "day": {"S": "2024-06-25"},
        "track_genre": {"S": "rock"},
        "track_name": {"S": "alpha"},
        "play_count": {"N": "3"},
    }

    send_items(
        serving.read(),
        lambda batch: (tmp_path / f"{uuid.uuid4()}.json").write_text(json.dumps(batch)),
        10,
    )
    batches = [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]
    assert max(map(len, batches)) == 10
    assert sorted(json.dumps(item) for batch in batches for item in batch) == sorted(
        map(json.dumps, exported_items)
    )
