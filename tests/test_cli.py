"""End-to-end tests for jobs run through the CLI."""

import pytest

from playtally.cli import main
from tests.builders import (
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
from tests.cross_check import get_data_folder

pytestmark = pytest.mark.usefixtures("spark")


def run(*words, **options) -> int:
    return main(
        [
            *words,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_missing_column_fails_validation_and_skips_remaining_datasets(tmp_path, caplog):
    streams_path = write_plays_csv(tmp_path, "a.csv", "1,t,2024-06-25")
    songs_path = write_file(
        tmp_path, "songs.csv", to_csv_text([song("t")]).replace("tempo", "Tempo")
    )
    users_path = write_file(tmp_path, "users.csv", to_csv_text([user("1")]))
    assert (
        run(
            "validate",
            streams=streams_path,
            songs=songs_path,
            users=users_path,
            validated=tmp_path / "validated",
        )
        == 1
    )
    assert "songs lacks required columns: tempo" in caplog.text
    assert [path.name for path in (tmp_path / "validated").iterdir()] == ["streams"]


def test_validation_overwrites_only_its_own_output(spark, tmp_path):
    for user_id in "12":
        streams_path = write_plays_csv(tmp_path, "a.csv", f"{user_id},t,2024-06-25")
        assert (
            run("validate", streams=streams_path, validated=tmp_path / "validated") == 0
        )
    assert collect_row_counts(
        spark.read.csv(str(tmp_path / "validated/streams"), header=True), "user_id"
    ) == row_counts(("2",))

    assert run("validate", streams=streams_path, validated=tmp_path / "raw") == 1
    assert files_under(tmp_path / "raw") == {"streams/a.csv"}


def test_standalone_jobs_run_in_sequence_publish_kpis(spark, tmp_path):
    plays_path = write_plays_csv(
        tmp_path, "a.csv", "1,T,2024-06-25", "2,t,2024-06-25", "guest,t,2024-06-25"
    )
    songs_path = write_file(tmp_path, "songs.csv", to_csv_text([song("t")]))
    users_path = write_file(
        tmp_path, "users.csv", to_csv_text([user("1", created_at="2024-07-05")])
    )
    serving_path = tmp_path / "serving/kpis"

    assert (
        run(
            "validate",
            songs=songs_path,
            users=users_path,
            validated=tmp_path / "validated",
        )
        == 0
    )
    for _ in range(2):
        assert (
            run("transform", plays=plays_path, root=tmp_path, run_date="2024-07-15")
            == 0
        )
    assert run("quarantine", plays=plays_path, root=tmp_path) == 0
    assert run("kpis", processed=tmp_path / "processed", serving=serving_path) == 0
    assert run("audit", root=tmp_path, output=tmp_path / "stale") == 0
    assert run("load-entities", root=tmp_path) == 0
    assert run("archive", root=tmp_path, run_date="2024-07-15") == 0
    assert (
        run(
            "lookup",
            serving=serving_path,
            kpi="listen_count",
            first_day="2024-06-25",
            output=tmp_path / "answer",
        )
        == 0
    )
    assert run("export-items", serving=serving_path, target=tmp_path / "items") == 0

    def read_row_counts(folder, *columns):
        return collect_row_counts(spark.read.parquet(str(tmp_path / folder)), *columns)

    assert read_row_counts("answer", "track_genre", "listen_count") == row_counts(
        ("rock", 2)
    )
    assert read_row_counts("stale") == row_counts()
    assert read_row_counts("processed/users", "account_age_days") == row_counts((10,))
    assert read_row_counts(
        "reports/quarantine", "source_file", "reasons"
    ) == row_counts(("a.csv", "bad_user_id"))
    assert read_row_counts("serving/entities", "uuid") == row_counts(
        ("song_t",), ("user_1",), ("stream_1_t",), ("stream_2_t",)
    )
    assert spark.read.text(str(tmp_path / "items")).count() == 6
    assert files_under(tmp_path / "archive") == {"streams/2024-07-15/a.csv"}
    assert run("ingest-latest", root=tmp_path) == 1


def test_reports_and_merges_run_on_ingested_data(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    write_file(root, "raw/songs/songs.csv", to_csv_text([song("t")]))
    write_file(root, "raw/users/users.csv", to_csv_text([user("1")]))
    write_plays_csv(root, "a.csv", "1,t,2024-06-25")
    assert run("ingest", root=root) == 0
    redelivered_path = write_plays_csv(
        root, "b.csv", "1,t,2024-06-25", "2,t,2024-06-25", "guest,t,2024-06-25"
    )

    def run_and_read_output(*words, **options):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert run(*words, output=output_path, **options) == 0
        return spark.read.parquet(str(output_path))

    def run_report(name, *columns, **options):
        return collect_row_counts(
            run_and_read_output("query", name, tables=root, **options), *columns
        )

    assert run_report(
        "top_genres_by_country", "user_country", "track_genre", "plays"
    ) == row_counts(("se", "rock", 1))
    assert run_report("reconcile_archive", "file_name", "status") == row_counts(
        ("a.csv", "ok")
    )
    assert run_report("triage_inbox_files", "file_name", "status") == row_counts(
        ("b.csv", "load")
    )
    assert run_report(
        "file_load_audit", "source_file", "rows_kept", "rows_rejected"
    ) == row_counts(("b.csv", 2, 1))
    assert run_report("song_change_history", "track_id", "version") == row_counts(
        ("t", 1)
    )
    assert min(run_report("forecast_genre_listens", "day", cutoff="2024-06-27")) == (
        june_date(27),
    )

    changes_df = run_and_read_output(
        "merge", "--once-across-files", plays=redelivered_path, root=root
    ).filter("kpi_type = 'listen_count'")
    assert collect_row_counts(changes_df, "old_value", "new_value") == row_counts(
        (1.0, 2.0)
    )


def test_catalog_loads_build_song_history(spark, tmp_path):
    for genre, day in [
        ("rock", "2024-07-01"),
        ("pop", "2024-07-03"),
        ("pop", "2024-07-03"),
    ]:
        write_file(
            tmp_path, "raw/songs/songs.csv", to_csv_text([song("t", track_genre=genre)])
        )
        assert run("record-catalog", root=tmp_path, loaded_at=day) == 0
    history_df = spark.read.parquet(str(tmp_path / "serving/song_history"))
    assert collect_row_counts(history_df, "track_genre", "valid_to") == row_counts(
        ("rock", utc_timestamp("2024-07-03")), ("pop", None)
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    make_stored_plays_df(spark, [(1, "t", utc_timestamp("2024-06-25"))]).write.parquet(
        str(tmp_path / "landing")
    )
    assert run("stream", "sessions", plays=tmp_path / "landing", root=tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / "serving/sessions")).count() == 1


def test_queries_are_listed_and_run_by_name(capsys):
    assert run("list") == 0
    assert "top_5_genres" in capsys.readouterr().out
    assert run("query", "top_5_genres", tables=get_data_folder("sf0.001")) == 0
    assert "genre_count" in capsys.readouterr().out
