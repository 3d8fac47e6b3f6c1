"""Integration tests for ingestion on the local filesystem: file selection, loading and failure recovery."""

import datetime as dt

import pytest

from playtally.errors import ColumnError, EmptyInboxError
from playtally.functions.paths import ARCHIVE_PREFIX
from playtally.operators.inbox import check_column_presence
from playtally.plans.archive import archive_files, claim_files, run_archive
from playtally.plans.ingest import import_history, ingest_latest, run_ingest
from playtally.plans.validate import build_inbox_report
from playtally.schemas import PLAYS, SONGS
from playtally.sources.files import list_files
from playtally.sources.inbox import FolderInbox
from playtally.sources.journal import ClaimJournal
from playtally.sources.lake import LakeLayout
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ServingTable
from tests.builders import (
    PLAY_HEADER,
    RUN_DATE,
    utc_timestamp,
    row_counts,
    to_csv_text,
    files_under,
    june_date,
    write_file,
    write_plays_csv,
    collect_row_counts,
    song,
    make_stored_plays_df,
    user,
)


@pytest.fixture
def root(tmp_path):
    lake_root = tmp_path / "music lake"
    write_file(
        lake_root,
        "raw/songs/songs.csv",
        to_csv_text([song("t1"), song("t2", album_name="NA")]),
    )
    write_file(lake_root, "raw/users/users.csv", to_csv_text([user("1")]))
    return lake_root


def read_listen_counts(spark, root):
    items_df = ServingTable(spark, LakeLayout(str(root)).serving()).lookup(
        ["listen_count"]
    )
    return collect_row_counts(items_df, "day", "track_genre", "listen_count")


def test_only_new_valid_files_are_loaded_and_archived(spark, root):
    import_history(
        spark,
        str(root),
        make_stored_plays_df(spark, [(9, "t1", utc_timestamp("2024-06-01"))] * 2),
    )
    records = ["1,T1,2024-06-25", "1,t1,2024-06-25", "2,t2,2024-06-25"]
    content = write_plays_csv(root, "sub/a.csv", *records, minute=5).read_bytes()
    write_plays_csv(
        root, "b.csv", "2024-06-25,1,t1", header="listen_time,user_id,track_id"
    )
    write_plays_csv(root, "a.csv", "3,t1,2024-06-25", minute=1)
    write_plays_csv(root, "known.csv", "3,t1,2024-06-25")
    write_plays_csv(
        root, "extra.csv", "3,t1,2024-06-25,tv", header=f"{PLAY_HEADER},device"
    )
    write_plays_csv(root, "partial.csv.tmp", "3,t1,2024-06-25")
    write_file(root, "raw/streams/empty.csv", "")
    write_file(root, "archive/streams/2024-06-01/known.csv", "")

    expected = row_counts(
        (june_date(1), "rock", 2),
        (june_date(25), "rock", 2),
        (june_date(25), "unknown", 1),
    )
    assert run_ingest(spark, str(root), RUN_DATE) == 2
    assert read_listen_counts(spark, root) == expected
    assert files_under(root / "raw/streams") == {
        "a.csv",
        "known.csv",
        "extra.csv",
        "partial.csv.tmp",
        "empty.csv",
    }
    assert (root / "archive/streams/2024-07-15/a.csv").read_bytes() == content
    rejected_df = spark.read.parquet(str(root / "reports/inbox")).filter(
        "status = 'rejected'"
    )
    assert collect_row_counts(
        rejected_df, "file_name", "missing", "extras"
    ) == row_counts(
        ("extra.csv", "", "device"), ("empty.csv", "listen_time|track_id|user_id", "")
    )

    output_files = files_under(root / "serving") | files_under(root / "processed")
    assert run_ingest(spark, str(root), RUN_DATE) == 0
    assert (
        files_under(root / "serving") | files_under(root / "processed") == output_files
    )

    write_plays_csv(root, "extra.csv", "3,t1,2024-06-02", minute=9)
    assert run_ingest(spark, str(root), RUN_DATE) == 1
    assert read_listen_counts(spark, root) == expected + row_counts(
        (june_date(2), "rock", 1)
    )


def test_restart_resumes_with_originally_claimed_files(spark, root):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25")
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS], stop_after="store")
    assert read_listen_counts(spark, root) == row_counts()

    write_plays_csv(root, "retry/a.csv", "2,t1,2024-06-25", minute=5)
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS], stop_after="publish")
    assert files_under(root / "archive") == set()

    run_ingest(spark, str(root), RUN_DATE + dt.timedelta(days=1), dimensions=[SONGS])
    assert read_listen_counts(spark, root) == row_counts((june_date(25), "rock", 1))
    assert files_under(root / "archive/streams") == {"2024-07-15/a.csv"}
    assert files_under(root / "raw/streams") == {"retry/a.csv"}


def test_restart_skips_completed_stages(spark, root, monkeypatch):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25")
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS], stop_after="publish")
    monkeypatch.delattr(PlayStore, "add")
    monkeypatch.delattr(ServingTable, "publish")
    assert run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS]) == 1


def test_restart_recovers_from_truncated_progress_file(spark, root):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25")
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS], stop_after="store")
    progress_path = root / "state/progress.json"
    progress_path.write_text(progress_path.read_text()[:-5])
    assert run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS]) == 1
    assert read_listen_counts(spark, root) == row_counts((june_date(25), "rock", 1))


def test_invalid_catalog_fails_run_and_corrected_catalog_restates_history(spark, root):
    write_plays_csv(root, "a.csv", "1,t3,2024-06-01")
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS])

    write_plays_csv(root, "b.csv", "1,t3,2024-06-25")
    write_file(root, "raw/songs/songs.csv", "track_id\nt3\n", minute=1)
    with pytest.raises(ColumnError, match="track_genre"):
        run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS])
    assert read_listen_counts(spark, root) == row_counts((june_date(1), "unknown", 1))
    assert files_under(root / "raw/streams") == {"b.csv"}

    write_file(
        root,
        "raw/songs/songs.csv",
        to_csv_text([song("t3", track_genre="Dub")]),
        minute=2,
    )
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS])
    assert read_listen_counts(spark, root) == row_counts(
        (june_date(1), "dub", 1), (june_date(25), "dub", 1)
    )


def test_rerun_completes_interrupted_archive_moves(spark, root):
    names = ("a.csv", "b.csv", "c.csv")
    contents = {
        name: write_plays_csv(root, name, f"1,{name},2024-06-25").read_bytes()
        for name in names
    }
    claim_files(spark, LakeLayout(str(root)), RUN_DATE)
    write_file(root, "archive/streams/2024-07-15/a.csv", contents["a.csv"])
    write_file(root, "archive/streams/2024-07-15/b.csv", contents["b.csv"][:5])

    assert run_archive(spark, str(root)) == 3
    assert files_under(root / "raw/streams") == set()
    assert {
        path.name: path.read_bytes()
        for path in (root / "archive/streams/2024-07-15").iterdir()
    } == contents


def test_file_that_grew_after_claim_is_not_archived(spark, root):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25")
    claimed_files = claim_files(spark, LakeLayout(str(root)), RUN_DATE)
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25", "2,t1,2024-06-25")
    assert archive_files(LakeLayout(str(root)), claimed_files) == 0
    assert files_under(root / "raw/streams") == {"a.csv"}


def test_restart_removes_stale_plays_from_replaced_or_deleted_files(spark, root):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-20", "1,t1,2024-06-25")
    write_plays_csv(root, "b.csv", "2,t1,2024-06-25")
    deleted_path = write_plays_csv(root, "c.csv", "3,t1,2024-06-25")
    run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS], stop_after="publish")
    write_plays_csv(root, "a.csv", "4,t1,2024-06-25", "4,t1,2024-06-26", minute=1)
    deleted_path.unlink()

    assert run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS]) == 2
    stored_df = PlayStore(spark, LakeLayout(str(root)).processed(PLAYS)).read()
    assert collect_row_counts(stored_df, "source_file", "user_id") == row_counts(
        ("a.csv", 4), ("a.csv", 4), ("b.csv", 2)
    )
    assert read_listen_counts(spark, root) == row_counts(
        (june_date(25), "rock", 2), (june_date(26), "rock", 1)
    )


def test_restart_after_archive_move_keeps_plays_and_skips_duplicate_filename(
    spark, root, monkeypatch
):
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ClaimJournal, "settle")
        run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS])
    write_plays_csv(root, "a.csv", "2,t1,2024-06-26", minute=1)
    assert run_ingest(spark, str(root), RUN_DATE, dimensions=[SONGS]) == 0
    assert read_listen_counts(spark, root) == row_counts((june_date(25), "rock", 1))


def test_archive_is_scanned_once_and_rescanned_only_on_request(
    spark, root, monkeypatch
):
    archived_path = write_file(root, "archive/streams/2024-06-01/old.csv", "")
    write_plays_csv(root, "deeply/nested/folder/a.csv")
    assert run_archive(spark, str(root), RUN_DATE) == 1
    for name in ("old.csv", "a.csv", "b.csv"):
        write_plays_csv(root, name, minute=1)
    with monkeypatch.context() as patch:
        patch.delattr("playtally.sources.journal.list_files")
        assert run_archive(spark, str(root), RUN_DATE) == 1
    assert files_under(root / "raw/streams") == {"old.csv", "a.csv"}

    archived_path.unlink()
    ClaimJournal(spark, LakeLayout(str(root))).scan_archive()
    assert collect_row_counts(
        ClaimJournal(spark, LakeLayout(str(root))).archived_names()
    ) == row_counts(("a.csv",), ("b.csv",))


def test_required_column_check_ignores_bom_and_leading_blank_line(spark, root):
    write_plays_csv(root, "marked.csv", header=f"\ufeff{PLAY_HEADER},device")
    write_plays_csv(root, "late.csv", header=f"\r\n{PLAY_HEADER}")
    write_plays_csv(root, "recased.csv", header="User_ID,track_id,listen_time")
    write_file(root, "raw/streams/empty.csv", "")
    inbox = FolderInbox(spark, str(root))
    presence_df = check_column_presence(
        inbox.listing(), inbox.parse(inbox.listing()).headers(), PLAYS.columns
    )
    expected_missing = row_counts(
        ("raw/streams/recased.csv", "user_id"),
        *[("raw/streams/empty.csv", name) for name in PLAYS.columns],
    )
    assert (
        collect_row_counts(
            presence_df.filter("NOT present"), "object_key", "column_name"
        )
        == expected_missing
    )
    reported_missing_df = (
        build_inbox_report(inbox)
        .filter("missing != ''")
        .selectExpr("object_key", "explode(split(missing, '[|]'))")
    )
    assert collect_row_counts(reported_missing_df) == expected_missing


def test_ingest_latest_rejects_loads_or_skips_latest_file(spark, root):
    store = PlayStore(spark, LakeLayout(str(root)).processed(PLAYS))

    def run_ingest_latest():
        outcome_df = ingest_latest(
            FolderInbox(spark, str(root)),
            list_files(spark, str(root), ARCHIVE_PREFIX),
            store,
        )
        return tuple(
            outcome_df.select("outcome", "plays_loaded", "missing", "extras").first()
        )

    with pytest.raises(EmptyInboxError):
        run_ingest_latest()
    write_plays_csv(root, "a.csv", "1,t1,2024-06-25", header="\ufeff" + PLAY_HEADER)
    assert run_ingest_latest() == ("rejected", 0, "user_id", "\ufeffuser_id")
    write_plays_csv(root, "b.tmp", "1,t1,2024-06-25", "1,T1,2024-06-25", minute=1)
    assert run_ingest_latest() == ("loaded", 1, "", "")
    write_file(root, "archive/streams/2024-07-01/b.tmp", "")
    assert run_ingest_latest() == ("skipped", 0, "", "")
    assert store.read().count() == 1


def test_inbox_report_covers_all_three_datasets(spark, root):
    write_plays_csv(
        root,
        "a.csv",
        "1,t1,soon,",
        "NULL,t1,soon,tv",
        "1",
        header=f"\ufeff{PLAY_HEADER},device",
    )
    write_plays_csv(root, "b.csv", "1,t1,soon", header="User_ID,track_id,listen_time")
    write_file(root, "raw/streams/c.csv", "")
    assert collect_row_counts(
        build_inbox_report(FolderInbox(spark, str(root), "raw/"))
    ) == row_counts(
        ("raw/streams/a.csv", "streams", "", 3, 1),
        ("raw/streams/b.csv", "streams", "user_id", 1, None),
        ("raw/streams/c.csv", "streams", "listen_time|track_id|user_id", 0, None),
        ("raw/songs/songs.csv", "songs", "", 2, 1),
        ("raw/users/users.csv", "users", "", 1, 1),
    )
