"""Test the audio models against brute-force implementations and simple baselines."""

import numpy as np
import pytest

from playtally.models import audio, neighbors, queries
from playtally.models.audio import AUDIO_FEATURES
from playtally.sql_text import load_sql
from tests.builders import (
    row_counts,
    collect_as_dict,
    collect_row_counts,
    song,
    make_songs_df,
)
from tests.cross_check import get_data_folder, run_sql

DATA_FOLDER = get_data_folder("sf0.1")


@pytest.fixture(scope="module")
def catalog():
    songs = run_sql(DATA_FOLDER, load_sql("clean_songs")).to_pandas()
    return songs.dropna(subset=list(AUDIO_FEATURES)).set_index("track_id").sort_index()


@pytest.fixture(scope="module")
def points(catalog):
    features = catalog[list(AUDIO_FEATURES)]
    return (features - features.mean()) / features.std(ddof=0)


def collect_by_track(result_df, catalog):
    rows = result_df.toArrow().to_pandas().set_index("track_id").sort_index()
    assert list(rows.index.unique()) == list(catalog.index)
    return rows


def pairwise_distances(points, centres) -> np.ndarray:
    return np.linalg.norm(points.to_numpy()[:, None] - centres.to_numpy(), axis=2)


@pytest.mark.parametrize(("songs", "each"), [(1, 0), (3, 2), (300, 5)])
def test_songs_with_identical_features_get_expected_neighbour_count(spark, songs, each):
    songs_df = make_songs_df(
        spark, *[song(f"t{n}") for n in range(songs)], song("silent", tempo=None)
    )
    similar_df = neighbors.similar_songs(songs_df, block_size=16)
    assert (
        similar_df.select("track_id", "similar_track_id").distinct().count()
        == songs * each
    )
    assert similar_df.where("distance = 0").count() == songs * each


@pytest.mark.parametrize("sounds", [1, 3, 8])
def test_each_distinct_feature_vector_gets_a_cluster_despite_skew(spark, sounds):
    rows = [song(f"copy{n}") for n in range(500)]
    rows += [song(f"t{n}", tempo=3**n) for n in range(sounds)]
    result = collect_row_counts(
        audio.cluster_songs(make_songs_df(spark, *rows)), "cluster_id", "distance"
    )
    assert len({cluster_id for cluster_id, _ in result}) == sounds
    assert max(distance for _, distance in result) < 1e-9


def test_genre_prediction_does_not_leak_own_label(spark):
    tempos = {"slow": 60, "fast": 160}
    rows = [
        song(f"{genre}{n}", track_genre=genre, tempo=base + n)
        for genre, base in tempos.items()
        for n in range(4)
    ]
    rows += [
        song("only", track_genre="unique", tempo=150),
        song("wrong", track_genre="fast", tempo=61),
    ]
    rows += [song("new", "x", None, tempo=62)]
    predictions_df = audio.predict_genres(make_songs_df(spark, *rows)).where(
        "track_id IN ('only', 'wrong', 'new')"
    )
    expected = row_counts(("only", "fast"), ("wrong", "slow"), ("new", "slow"))
    assert collect_row_counts(predictions_df, "track_id", "predicted_genre") == expected


def test_popularity_fit_handles_constant_and_collinear_features(spark):
    rows = [
        song(
            f"t{n}",
            popularity=10 * n if n < 4 else None,
            tempo=n,
            energy=n / 10,
            valence=0.1,
        )
        for n in range(5)
    ]
    fitted = collect_as_dict(
        audio.expected_popularity(make_songs_df(spark, *rows)),
        "track_id",
        "expected_popularity",
    )
    assert fitted == pytest.approx({f"t{n}": 10 * n for n in range(5)}, abs=1e-8)


def test_clustering_logs_failure_to_converge(spark, caplog):
    songs_df = make_songs_df(
        spark, *[song(f"t{n}", tempo=n**2, energy=n % 7) for n in range(60)]
    )
    audio.cluster_songs(songs_df, clusters=3)
    assert "settled" not in caplog.text
    audio.cluster_songs(songs_df, clusters=3, max_iterations=1)
    assert "settled" in caplog.text
