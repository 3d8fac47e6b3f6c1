"""Test row validation, cleaning and deduplication."""

import datetime as dt

import pytest

from playtally.errors import ColumnError
from playtally.operators.cleaning import (
    clean_plays,
    clean_users,
    drop_incomplete_rows,
    get_rejected_plays,
)
from playtally.operators.columns import normalize_column_names
from playtally.schemas import USERS
from tests.builders import (
    RUN_DATE,
    utc_timestamp,
    row_counts,
    make_df,
    make_raw_plays_df,
    collect_row_counts,
    song,
    make_songs_df,
    user,
)


def test_deduplicates_plays_within_a_file_but_not_across_files(spark):
    raw_df = make_raw_plays_df(
        spark,
        [
            ("1", "T1", "2024-06-25 10:00:00", "a.csv"),
            ("01.0", " t1 ", "2024-06-25T12:00:00+02:00", "a.csv"),
            ("1", "t1", "2024-06-25 10:00:00", "b.csv"),
        ],
    ).toDF(" User_ID", "TRACK_ID ", "listen_time", "source_file")
    play = (1, "t1", utc_timestamp("2024-06-25 10:00"), "stream", "stream_1_t1")
    assert collect_row_counts(clean_plays(raw_df)) == row_counts(
        ("a.csv", *play), ("b.csv", *play)
    )


def test_every_row_is_either_cleaned_or_rejected_with_reasons(spark):
    invalid_row = ("NA", "", "soon", "a.csv")
    raw_df = make_raw_plays_df(
        spark,
        [
            invalid_row,
            invalid_row,
            (None, "t", "", "a.csv"),
            ("1", "  ", "2024-06-25", "a.csv"),
        ],
    )
    assert collect_row_counts(clean_plays(raw_df), "track_id") == row_counts(("",))
    assert collect_row_counts(get_rejected_plays(raw_df), "reasons") == {
        ("bad_user_id,null_track_id,bad_listen_time",): 2,
        ("null_user_id,null_listen_time",): 1,
    }


def test_deduplicates_songs_by_lowest_numeric_id_before_dropping_null_titles(spark):
    rows = [
        song("A", "ten", id="10"),
        song(" a", "nine", id="9"),
        song("a", "no id", id="x"),
        song("b", None, id="1"),
        song("b", "titled", id="2"),
        song("c", "tie", None),
        song("c", "tie", "pop"),
        song(None, "no track"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        actual = collect_row_counts(
            make_songs_df(spark, *ordered_rows), "track_id", "track_name", "track_genre"
        )
        assert actual == row_counts(("a", "nine", "rock"), ("c", "tie", "pop"))


def test_drops_invalid_user_rows_before_selecting_earliest(spark):
    rows = [
        user("1", None, created_at="2020-01-01"),
        user("1.0", "Late", created_at="2024-07-14"),
        user("001", "Early", "adult", "NA", "2024-07-05"),
        user("2", created_at="2024-07-16"),
    ]
    assert collect_row_counts(
        clean_users(make_df(spark, USERS.text_schema, rows), RUN_DATE)
    ) == row_counts(
        (1, "early", None, "na", dt.date(2024, 7, 5), 10, "user"),
        (2, "name", 30, "se", dt.date(2024, 7, 16), -1, "user"),
    )


def test_validation_requires_exact_column_names_and_ignores_extra_columns(spark):
    raw_df = make_df(
        spark,
        f"{USERS.text_schema}, device string",
        [user("1"), user("2", user_country="NA")],
    )
    assert collect_row_counts(
        drop_incomplete_rows(raw_df, USERS), "user_id", "device"
    ) == row_counts(("1", None))
    with pytest.raises(ColumnError, match="user_age"):
        drop_incomplete_rows(raw_df.withColumnRenamed("user_age", "User_Age"), USERS)


def test_duplicate_column_names_after_normalization_raise(spark):
    with pytest.raises(ColumnError, match="user_id"):
        normalize_column_names(
            spark.range(1).selectExpr("id AS user_id", "id AS ` USER_ID`")
        )
