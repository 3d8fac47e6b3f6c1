"""Test the streaming jobs across micro-batches, restarts and replays."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from playtally.plans.ingest import read_arrivals
from playtally.schemas import PLAYS, RAW_PLAY_SCHEMA, SONGS, STORED_PLAY_SCHEMA
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.lake import LakeLayout
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ServingTable
from playtally.streaming import genre_windows, inbox, plays, sessions, user_tracks
from playtally.streaming.micro_batches import (
    build_batch_date_filter,
    read_parquet_stream,
)
from tests.builders import (
    utc_timestamp,
    row_counts,
    to_csv_text,
    make_fake_kv_writer,
    files_under,
    june_date,
    write_file,
    write_plays_csv,
    make_raw_plays_df,
    read_recorded_requests,
    collect_row_counts,
    song,
    make_songs_df,
    make_stored_plays_df,
)


@pytest.fixture
def lake(spark, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    make_songs_df(spark, song("t")).write.parquet(lake.processed(SONGS))
    return lake


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes each DataFrame as one landing file and returns a stream of one file per micro-batch."""

    def write_and_stream(schema, *batch_dfs):
        for batch_df in batch_dfs:
            batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return read_parquet_stream(
            spark, str(tmp_path / "landing"), schema, files_per_batch=1
        )

    return write_and_stream


@pytest.fixture
def crash_after(monkeypatch):
    """Provide a helper that fails a job right after a write, before Spark commits the batch, then restarts it."""

    def crash_and_restart(target_cls, method_name, start_query):
        original_write = getattr(target_cls, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(target_cls, method_name, write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_deduplicates_across_batches_and_keeps_outlier_timestamps(
    spark, lake, deliver, crash_after
):
    first_batch_df = make_raw_plays_df(
        spark, [("1", "t", "2031-01-01", "a.csv"), ("1", "t", "2024-06-25", "a.csv")]
    )
    unnormalized_duplicate = ("1.0", "T", "2024-06-25", "a.csv")
    second_batch_df = make_raw_plays_df(
        spark,
        [
            unnormalized_duplicate,
            ("1", "t", "2024-06-25", "b.csv"),
            ("1", "t", "1970-01-01", "b.csv"),
        ],
    )
    stream_df = deliver(RAW_PLAY_SCHEMA, first_batch_df, second_batch_df)
    crash_after(
        PlayStore, "add", lambda: plays.start_cleaning_stream(stream_df, lake.root)
    )
    assert collect_row_counts(
        PlayStore(spark, lake.processed(PLAYS)).read(), "source_file", "listen_time"
    ) == row_counts(
        ("a.csv", utc_timestamp("2031-01-01")),
        ("a.csv", utc_timestamp("2024-06-25")),
        ("b.csv", utc_timestamp("2024-06-25")),
        ("b.csv", utc_timestamp("1970-01-01")),
    )


def test_day_stored_before_crash_is_published_after_restart(
    spark, lake, deliver, crash_after
):
    first_batch_df = make_raw_plays_df(
        spark, [("1", "t", f"2024-06-{day}", "a.csv") for day in (10, 25)]
    )
    stream_df = deliver(RAW_PLAY_SCHEMA, first_batch_df)
    plays.start_kpi_refresh(stream_df, lake.root).awaitTermination()
    deliver(
        RAW_PLAY_SCHEMA,
        make_raw_plays_df(spark, [("2", "t", "2024-06-10", "late.csv")]),
    )
    crash_after(PlayStore, "add", lambda: plays.start_kpi_refresh(stream_df, lake.root))
    listeners_df = ServingTable(spark, lake.serving()).lookup(["unique_listeners"])
    assert collect_row_counts(listeners_df, "day", "unique_listeners") == row_counts(
        (june_date(10), 2), (june_date(25), 1)
    )


@pytest.mark.parametrize(
    ("owner", "method"), [(PlayStore, "add"), (KeyedTable, "upsert")]
)
def test_redelivered_play_counts_once_per_user_and_track(
    spark, lake, deliver, crash_after, owner, method
):
    path = lake.serving("user_tracks")
    stream_df = deliver(
        RAW_PLAY_SCHEMA,
        make_raw_plays_df(
            spark, [("1", "t", "2024-06-25", source_file) for source_file in "ab"]
        ),
    )
    user_tracks.start_user_track_stream(stream_df, path).awaitTermination()
    deliver(
        RAW_PLAY_SCHEMA,
        make_raw_plays_df(
            spark, [("1", "t", f"2024-06-{day}", "c") for day in (10, 25)]
        ),
    )
    crash_after(
        owner, method, lambda: user_tracks.start_user_track_stream(stream_df, path)
    )
    assert collect_row_counts(
        user_tracks.user_track_table(spark, path).read()
    ) == row_counts(
        (
            "stream_1_t",
            1,
            "t",
            utc_timestamp("2024-06-10"),
            utc_timestamp("2024-06-25"),
            2,
        )
    )


def test_late_play_counts_once_in_each_of_its_six_sliding_windows(
    spark, lake, deliver, crash_after
):
    path = lake.serving("genre_windows")
    noon = "2024-06-25 12:00"
    stream_df = deliver(
        STORED_PLAY_SCHEMA,
        make_stored_plays_df(
            spark,
            [(1, "t", utc_timestamp(noon)), (1, "x", utc_timestamp("2031-01-01"))],
        ),
    )

    def start_query():
        return genre_windows.start_genre_window_stream(
            stream_df, lake.processed(SONGS), path
        )

    start_query().awaitTermination()
    deliver(
        STORED_PLAY_SCHEMA,
        make_stored_plays_df(spark, [(2, "t", utc_timestamp(noon, -0.000001))]),
    )
    crash_after(KeyedTable, "upsert", start_query)
    windows_df = genre_windows.genre_window_table(spark, path).read()
    assert windows_df.filter("track_genre = 'unknown'").count() == 6
    assert collect_row_counts(
        windows_df.filter("track_genre = 'rock'"), "window_start", "listen_count"
    ) == row_counts(
        *[
            (
                utc_timestamp(noon, -600 * slide_offset),
                1 if slide_offset in (0, 6) else 2,
            )
            for slide_offset in range(7)
        ]
    )


def test_late_plays_extend_and_merge_sessions(spark, lake, deliver, crash_after):
    path = lake.serving("sessions")

    def timestamp_at(offset_seconds):
        return utc_timestamp("2024-06-25 23:00", offset_seconds)

    def make_batch(*user_offsets):
        return make_stored_plays_df(
            spark,
            [
                (user_id, "t", timestamp_at(offset_seconds))
                for user_id, offset_seconds in user_offsets
            ],
        )

    first_batch_df = make_batch(
        (1, 0), (1, 3600), (1, 5400.000001), (2, 0), (2, 1500), (2, 3000), (3, 0)
    )
    stream_df = deliver(STORED_PLAY_SCHEMA, first_batch_df)
    sessions.start_session_stream(stream_df, path).awaitTermination()
    deliver(
        STORED_PLAY_SCHEMA,
        make_batch((1, 1800), (2, 10), (2, 4000)),
        make_batch((2, -60), (2, -60)),
    )
    crash_after(
        KeyedTable, "upsert", lambda: sessions.start_session_stream(stream_df, path)
    )
    assert collect_row_counts(sessions.session_table(spark, path).read()) == row_counts(
        (1, timestamp_at(0), timestamp_at(3600), 3),
        (1, timestamp_at(5400.000001), timestamp_at(5400.000001), 1),
        (2, timestamp_at(-60), timestamp_at(4000), 7),
        (3, timestamp_at(0), timestamp_at(0), 1),
    )


def test_multi_day_session_extends_from_either_end(spark, lake, deliver):
    path = lake.serving("sessions")
    start = utc_timestamp("2024-06-21 00:10")
    end = utc_timestamp("2024-06-24 23:40")
    session_plays_df = make_stored_plays_df(
        spark,
        [
            (1, "t", utc_timestamp("2024-06-21 00:10", 1800 * step))
            for step in range(192)
        ],
    )
    sessions.start_session_stream(
        deliver(STORED_PLAY_SCHEMA, session_plays_df), path
    ).awaitTermination()
    assert collect_row_counts(sessions.session_table(spark, path).read()) == row_counts(
        (1, start, end, 192)
    )

    new_end = utc_timestamp("2024-06-25 00:10")
    new_start = utc_timestamp("2024-06-20 23:40")
    batch_dfs = [
        make_stored_plays_df(spark, [(1, "t", listen_time)])
        for listen_time in (new_end, new_start, end)
    ]
    sessions.start_session_stream(
        deliver(STORED_PLAY_SCHEMA, *batch_dfs), path
    ).awaitTermination()
    assert collect_row_counts(sessions.session_table(spark, path).read()) == row_counts(
        (1, new_start, new_end, 195)
    )


def test_outlier_timestamps_do_not_cause_full_history_scan(spark):
    def make_batch(*days):
        return make_stored_plays_df(
            spark, [(1, "t", utc_timestamp(day)) for day in days]
        )

    batch_df = make_batch(
        "2024-06-25", "2031-01-01", *[f"1970-01-{day}" for day in range(10, 30)]
    )
    date_filter = build_batch_date_filter(batch_df, "listen_time", "listen_time")
    assert batch_df.filter(date_filter).count() == 22
    assert (
        make_batch("2000-01-01", "2024-06-23", "2024-06-27")
        .filter(date_filter)
        .isEmpty()
    )


def test_corrected_file_is_loaded_without_other_new_files(spark, tmp_path):
    write_plays_csv(tmp_path, "a.csv", "1,t", header="user_id,track_id")
    inbox.start_inbox_ingestion(spark, str(tmp_path)).awaitTermination()
    write_plays_csv(tmp_path, "a.csv", "1,t,2024-06-25", minute=1)
    inbox.start_inbox_ingestion(spark, str(tmp_path)).awaitTermination()
    arrivals_df = read_arrivals(spark, str(tmp_path))
    assert collect_row_counts(arrivals_df, "status", "plays_stored") == row_counts(
        ("rejected", 0), ("load", 1)
    )


def test_each_file_name_is_loaded_once_and_rejected_files_can_be_corrected(
    spark, tmp_path, crash_after
):
    write_file(tmp_path, "archive/streams/2024-06-01/known.csv", "")
    write_plays_csv(tmp_path, "known.csv", "1,t,2024-06-25")
    write_plays_csv(
        tmp_path, "b.csv", "1;t;2024-06-25", header="user_id;track_id;listen_time"
    )
    write_plays_csv(tmp_path, "z/a.csv", "9,t,2024-06-25", minute=1)
    write_plays_csv(tmp_path, "a.csv", "1,t,2024-06-25", "1,T,2024-06-25", minute=1)
    crash_after(
        PlayStore,
        "add",
        lambda: inbox.start_inbox_ingestion(spark, str(tmp_path), files_per_batch=3),
    )

    write_plays_csv(tmp_path, "b.csv", "2,t,2024-06-25", minute=2)
    write_plays_csv(tmp_path, "a.csv", "9,t,2024-06-25", minute=2)
    write_plays_csv(tmp_path, "header-only.csv", minute=3)
    write_plays_csv(tmp_path, "_hidden.csv", "guest,t,2024-06-25", minute=4)
    inbox.start_inbox_ingestion(spark, str(tmp_path)).awaitTermination()

    arrivals_df = read_arrivals(spark, str(tmp_path)).filter(
        "status IN ('load', 'rejected')"
    )
    assert collect_row_counts(
        arrivals_df, "object_key", "status", "records_read", "plays_stored"
    ) == row_counts(
        ("raw/streams/a.csv", "load", 2, 1),
        ("raw/streams/b.csv", "rejected", 0, 0),
        ("raw/streams/b.csv", "load", 1, 1),
        ("raw/streams/header-only.csv", "load", 0, 0),
        ("raw/streams/_hidden.csv", "load", 1, 0),
    )
    stored_df = PlayStore(spark, LakeLayout(str(tmp_path)).processed(PLAYS)).read()
    assert collect_row_counts(stored_df, "source_file", "user_id") == row_counts(
        ("a.csv", 1), ("b.csv", 2)
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_loads_only_first_file_per_name_regardless_of_batch_size(
    spark, tmp_path, files_per_batch
):
    for minute, file_name in enumerate(["_x.csv", "a.csv", "_retry/a.csv"]):
        write_plays_csv(tmp_path, file_name, f"{minute},t,2024-06-25", minute=minute)
    inbox.start_inbox_ingestion(
        spark, str(tmp_path), files_per_batch
    ).awaitTermination()
    assert collect_row_counts(
        read_arrivals(spark, str(tmp_path)), "object_key", "status", "plays_stored"
    ) == row_counts(
        ("raw/streams/_x.csv", "load", 1),
        ("raw/streams/a.csv", "load", 1),
        ("raw/streams/_retry/a.csv", "skipped", 0),
    )


def test_running_query_loads_single_hidden_file_corrected_in_place(spark, tmp_path):
    def wait_for_file(pattern):
        deadline = time.monotonic() + 180
        while not any(tmp_path.glob(pattern)):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    write_plays_csv(tmp_path, "_x.csv", "1,t", header="user_id,track_id")
    query = inbox.start_inbox_ingestion(spark, str(tmp_path), every="1 second")
    try:
        wait_for_file("reports/arrivals/_SUCCESS")
        write_plays_csv(tmp_path, "_x.csv", "1,t,2024-06-25", minute=1)
        wait_for_file("archive/streams/*/_x.csv")
    finally:
        query.stop()
    assert collect_row_counts(
        PlayStore(spark, LakeLayout(str(tmp_path)).processed(PLAYS)).read(),
        "source_file",
    ) == row_counts(("_x.csv",))


def test_incoming_file_is_published_exported_and_archived_across_restart(
    spark, tmp_path, crash_after
):
    write_file(tmp_path, "raw/songs/songs.csv", to_csv_text([song("t")]))
    write_plays_csv(tmp_path, "a.csv", "1,t,2024-06-25")
    writer = make_fake_kv_writer(tmp_path / "sent")
    serving_table = ServingTable(spark, LakeLayout(str(tmp_path)).serving())
    crash_after(
        ServingTable,
        "publish",
        lambda: inbox.start_inbox_ingestion(spark, str(tmp_path), writer=writer),
    )
    assert collect_row_counts(
        serving_table.lookup(["listen_count"]), "day", "track_genre", "listen_count"
    ) == row_counts((june_date(25), "rock", 1))
    exported_keys = {
        (item["uuid"]["S"],)
        for item in read_recorded_requests(tmp_path / "sent", "put")
    }
    assert exported_keys == set(collect_row_counts(serving_table.read(), "uuid"))
    assert (
        files_under(tmp_path / "raw/streams") == set()
        and len(files_under(tmp_path / "archive")) == 1
    )
