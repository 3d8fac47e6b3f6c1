"""Test estimates against exact counts, frequent itemsets against brute force, and detectors on injected anomalies."""

import numpy as np
import pytest

from playtally.reports import (
    affinity,
    artificial,
    estimates,
    genres,
    quality,
    queries,
    royalties,
)
from playtally.schemas import USERS
from playtally.sql_text import load_sql
from tests.builders import (
    utc_timestamp,
    row_counts,
    make_df,
    june_date,
    collect_as_dict,
    make_plays_df,
    collect_row_counts,
    song,
    make_songs_df,
)
from tests.cross_check import get_data_folder, run_sql


@pytest.fixture(params=["exports", "odd rows"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else get_data_folder("sf0.01")


def query_exact_rows(folder: str, select_list: str, query_name: str) -> list[tuple]:
    rows = run_sql(
        folder, f"SELECT {select_list} FROM ({load_sql(query_name)}) GROUP BY ALL"
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_close_counts(estimated_rows, exact_rows):
    """Assert that key columns match exactly and the count in the last column is within tolerance."""
    estimates_by_key, exact_by_key = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimates_by_key.keys() == exact_by_key.keys()
    errors = [
        (abs(estimates_by_key[key] - count), count)
        for key, count in exact_by_key.items()
    ]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.99


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    plays_df = spark.range(600_000).selectExpr(
        "id DIV 2 AS user_id",
        "if(id % 2 = 0, 't', '') AS track_id",
        "DATE '2024-06-25' AS day",
    )
    sketches_df = estimates.build_listener_sketches(
        plays_df, make_songs_df(spark, song("t"))
    )
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_row_counts(sketches_df, "sketch")
    )
    reach = collect_as_dict(
        estimates.estimate_daily_reach(sketches_df), "track_genre", "approx_listeners"
    )
    assert reach == pytest.approx(
        dict.fromkeys(["rock", "unknown", "ALL"], 300_000), rel=0.03
    )


def test_heavy_hitters_are_exact_when_every_track_has_a_counter(spark, folder):
    counts = query_exact_rows(
        folder, "week_start, track_id, week_plays, plays", "weekly_track_plays"
    )
    expected = [
        (week, track_id, total, plays)
        for week, track_id, total, plays in counts
        if 1000 * plays >= total
    ]
    assert collect_row_counts(queries.heavy_hitter_tracks(spark, folder)) == row_counts(
        *expected
    )


@pytest.mark.parametrize("tasks", [1, 12])
def test_finds_heavy_hitters_when_tracks_far_outnumber_counters(spark, tasks):
    track_id_expr = """CASE WHEN id < 600 THEN 'early' WHEN id % 1000 = 999 THEN 'even' WHEN id % 2500 = 2498 THEN 'light'
        WHEN id % 4 = 0 THEN 'hit' ELSE string(id) END"""
    plays_df = spark.range(600_000, numPartitions=tasks).selectExpr(
        f"{track_id_expr} AS track_id", "DATE '2024-06-25' AS day"
    )
    approx_counts = collect_as_dict(
        estimates.find_heavy_hitters(plays_df), "track_id", "approx_plays"
    )
    exact_counts = {"early": 600, "even": 600, "hit": 149_850}
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        count <= approx_counts[track_id] <= count + 200
        for track_id, count in exact_counts.items()
    )


@pytest.mark.parametrize(
    ("rock", "pop", "expected"),
    [(4, 0, []), (5, 0, ["rock"]), (693, 7, ["pop", "rock"]), (694, 7, ["rock"])],
)
def test_frequent_itemsets_at_min_support_boundary(spark, rock, pop, expected):
    track_ids = ["r"] * rock + ["p"] * pop + ["unlisted"]
    plays_df = make_plays_df(
        spark,
        [
            (user_id, track_id, utc_timestamp("2024-06-25"))
            for user_id, track_id in enumerate(track_ids)
        ],
    )
    itemsets_df = affinity.find_frequent_genre_sets(
        plays_df, make_songs_df(spark, song("r"), song("p", track_genre="pop"))
    )
    assert (
        sorted(itemset for (itemset,) in collect_row_counts(itemsets_df, "genres"))
        == expected
    )


def test_flags_each_artificial_listening_pattern_but_not_heavy_listeners(spark):
    def make_user_plays(user_id, track_ids, interval_seconds):
        return [
            (user_id, track_id, utc_timestamp("2024-06-25", i * interval_seconds))
            for i, track_id in enumerate(track_ids)
        ]

    distinct_tracks = [f"t{i}" for i in range(100)]
    plays = [
        *make_user_plays(1, ["loop"] * 40 + distinct_tracks[:5], 60),
        *make_user_plays(2, distinct_tracks[:22], 3_600),
        *make_user_plays(3, ["epic"] * 13, 60),
        *make_user_plays(4, distinct_tracks + ["loop"] * 35, 200),
        *make_user_plays(5, ["loop"] * 50, 0),
        (1, "t1", utc_timestamp("2024-06-26")),
    ]
    songs_df = make_songs_df(
        spark, song("loop", "Again"), song("epic", duration_ms=7_200_000)
    )
    account_flags_df = artificial.flag_accounts(make_plays_df(spark, plays), songs_df)
    assert collect_row_counts(
        account_flags_df, "user_id", "flagged", "reasons", "plays", "suspect_plays"
    ) == row_counts(
        (1, True, "looping", 46, 45),
        (2, True, "sleepless", 22, 22),
        (3, True, "overlapping", 13, 13),
        (4, False, "", 135, 0),
        (5, False, "", 1, 0),
    )
    assert (1, "again", 40) in collect_row_counts(
        account_flags_df, "user_id", "peak_track_name", "peak_track_plays"
    )


def test_looped_plays_inflate_pro_rata_share_but_not_user_centric_share(spark):
    looped_plays = [
        (1, "loop", utc_timestamp("2024-06-25", 60 * minute)) for minute in range(97)
    ]
    duet_plays = [
        (user_id, "duet", utc_timestamp("2024-06-25")) for user_id in (2, 3, 4, 4)
    ]
    plays_df = make_plays_df(
        spark,
        [*looped_plays, *duet_plays, (5, "unlisted", utc_timestamp("2024-06-25"))],
    )
    songs_df = make_songs_df(
        spark, song("loop", artists="Bot"), song("duet", artists="Ann; Bo;ann")
    )
    shares_df = royalties.compute_artist_shares(plays_df, songs_df)
    assert collect_as_dict(shares_df, "artist", "pro_rata_share") == pytest.approx(
        {"bot": 0.97, "ann": 0.015, "bo": 0.015}
    )
    assert collect_as_dict(shares_df, "artist", "user_centric_share") == pytest.approx(
        {"bot": 0.25, "ann": 0.375, "bo": 0.375}
    )

    rock_metrics_df = artificial.compute_organic_metrics(plays_df, songs_df).filter(
        "track_genre = 'rock'"
    )
    assert collect_row_counts(
        rock_metrics_df, "listen_count", "organic_listen_count", "organic_listeners"
    ) == row_counts((101, 4, 3))


def test_profiles_every_column_of_empty_dataset(spark):
    profile_df = quality.profile_columns(make_df(spark, USERS.text_schema, []), USERS)
    assert collect_row_counts(profile_df) == row_counts(
        *[("users", column, 0, 0, 0, 0, 0, None) for column in USERS.columns]
    )


def test_flags_missing_and_doubled_volumes_as_anomalies(spark):
    volumes = [(day, track_id, 200) for day in (4, 11, 18) for track_id in "abc"] + [
        (25, "a", 210),
        (25, "b", 400),
    ]
    plays = [
        (user_id, track_id, utc_timestamp(str(june_date(day))))
        for day, track_id, count in volumes
        for user_id in range(count)
    ]
    songs_df = make_songs_df(
        spark, *[song(track_id, track_genre=track_id) for track_id in "abc"]
    )
    anomalies_df = genres.detect_volume_anomalies(make_plays_df(spark, plays), songs_df)
    assert collect_row_counts(anomalies_df, "track_genre", "verdict") == row_counts(
        ("a", "usual"), ("b", "spike"), ("c", "drop")
    )
