"""Test the graph and behaviour models against exact solutions, synthetic structure and held-out plays."""

import random

import numpy as np
import pytest

from playtally.models import (
    churn,
    communities,
    embeddings,
    forecast,
    pagerank,
    queries,
    recommender,
)
from playtally.operators.graphs import connected_components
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

DATA_FOLDER = get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def history():
    return run_sql(DATA_FOLDER, load_sql("enrich_plays")).to_pandas()


@pytest.fixture(scope="module")
def edges():
    return run_sql(DATA_FOLDER, load_sql("tracks_played_next")).to_pandas()


def table(df):
    return df.toArrow().to_pandas()


def make_session_plays_df(spark, *track_sequences):
    """Build a plays DataFrame with one user per track sequence and plays one minute apart."""
    plays = [
        (user_id, track_id, utc_timestamp("2024-06-01", 60 * minute))
        for user_id, track_ids in enumerate(track_sequences)
        for minute, track_id in enumerate(track_ids)
    ]
    return make_plays_df(spark, plays)


def reference_pagerank(track_ids, transitions) -> dict:
    index = {track_id: i for i, track_id in enumerate(track_ids)}
    transition_matrix = np.zeros((len(index), len(index)))
    for source, target, probability in transitions:
        transition_matrix[index[target], index[source]] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(index)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - 0.85 * transition_matrix,
                np.full(len(index), 0.15 / len(index)),
            ),
        )
    )


def test_pagerank_handles_sharded_hub_dangling_and_isolated_nodes(spark):
    plays_df = make_session_plays_df(spark, "hah", "hbah", "hch", "hd", "ee")
    transitions = [("h", track_id, 0.25) for track_id in "abcd"] + [
        ("a", "h", 1),
        ("b", "a", 1),
        ("c", "h", 1),
    ]
    scores = collect_as_dict(
        pagerank.track_pagerank(plays_df, edges_per_task=2), "track_id", "score"
    )
    assert scores == pytest.approx(reference_pagerank("habcde", transitions), rel=1e-7)


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edge_rows = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (501, 500)
    ]
    components_df = connected_components(
        make_df(spark, "node int, parent int", edge_rows)
    )
    assert collect_row_counts(components_df) == row_counts(
        *[(node, 0) for node in range(1, 300)], (501, 500)
    )


def test_separates_two_communities_joined_by_one_edge(spark, without_broadcast):
    plays_df = make_session_plays_df(spark, *["abca"] * 3, *["xyzx"] * 3, "cx", "ss")
    assignments = collect_row_counts(
        communities.track_communities(plays_df), "track_id", "community_id"
    )
    assert assignments == row_counts(*zip("abcxyz", "aaaxxx"))


@pytest.mark.parametrize("edges_per_task", [1, 100])
def test_embeddings_separate_communities_and_are_zero_for_isolated_tracks(
    spark, edges_per_task
):
    plays_df = make_session_plays_df(spark, "abcabc", "xyzxyz", "s")
    embeddings_pdf = table(
        embeddings.track_embeddings(plays_df, size=2, edges_per_task=edges_per_task)
    )
    vectors = dict(zip(embeddings_pdf.track_id, embeddings_pdf.embedding))
    assert vectors["a"] @ vectors["b"] > 0.95 and abs(vectors["a"] @ vectors["x"]) < 0.2
    assert not vectors["s"].any()


def test_embeddings_iterate_until_eigenvalues_converge(spark, caplog):
    caplog.set_level("INFO", embeddings.__name__)
    embeddings.track_embeddings(
        make_session_plays_df(spark, "abcdefghijkl", "axbycz"), size=2, tolerance=0.003
    )
    *earlier_deltas, final_delta = [
        record.args[1]
        for record in caplog.records
        if record.name == embeddings.__name__
    ]
    assert len(earlier_deltas) >= 2 and min(earlier_deltas) > 0.003 >= final_delta


def test_recommends_remaining_tracks_when_user_has_played_almost_all(spark):
    track_ids = [f"t{i:02}" for i in range(30)]
    recommendations_pdf = table(
        recommender.recommend_tracks(
            make_session_plays_df(spark, [*track_ids, "solo"], track_ids[:28], ["solo"])
        )
    )
    tracks_by_user = recommendations_pdf.groupby("user_id").track_id.agg(set)
    assert list(tracks_by_user.index) == [1, 2]
    assert tracks_by_user[1] == {"t28", "t29", "solo"} and len(tracks_by_user[2]) == 10


def test_plays_after_cutoff_do_not_leak_into_predictions(spark):
    rng = random.Random(3)
    past_plays = [
        (
            rng.randrange(40),
            "t",
            utc_timestamp("2024-05-10", rng.randrange(38 * 86_400)),
        )
        for _ in range(120)
    ]
    past_plays.append((99, "unlisted", utc_timestamp("1970-01-01")))
    future_plays = [
        (user_id, "t", utc_timestamp("2024-06-17")) for user_id in range(0, 60, 2)
    ]
    songs_df = make_songs_df(spark, song("t"))

    def collect_predictions(plays_df):
        churn_rows = collect_row_counts(
            churn.churn_probabilities(plays_df, june_date(17)),
            "user_id",
            "churn_probability",
        )
        forecast_rows = collect_row_counts(
            forecast.genre_forecast(plays_df, songs_df, june_date(17)),
            "track_genre",
            "day",
            "forecast_listens",
        )
        return {row[:-1]: row[-1] for row in churn_rows + forecast_rows}

    baseline = collect_predictions(make_plays_df(spark, past_plays))
    assert all(np.isfinite(value) and value >= 0 for value in baseline.values())
    assert collect_predictions(
        make_plays_df(spark, past_plays + future_plays)
    ) == pytest.approx(baseline)


def test_returns_predictions_with_insufficient_history(spark):
    plays_df = make_plays_df(spark, [(1, "t", utc_timestamp("2024-06-16"))])
    assert collect_row_counts(
        churn.churn_probabilities(plays_df, june_date(17))
    ) == row_counts((1, 1, True, 0.5))
    forecast_df = forecast.genre_forecast(
        plays_df, make_songs_df(spark, song("t")), june_date(17)
    )
    assert collect_row_counts(forecast_df, "forecast_listens") == {(1.0,): 7}
