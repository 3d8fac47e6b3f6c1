"""Test that jobs on large play datasets avoid unnecessary shuffles."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtally.models import pagerank, recommender, tiles
from playtally.models.communities import track_communities
from playtally.models.embeddings import track_embeddings
from playtally.operators.enrichment import select_plays_with_day
from playtally.operators.items import build_kpi_items
from playtally.operators.kpis import sum_plays_by_title
from playtally.plans.entities import open_entity_table, load_plays
from playtally.plans.maintenance import import_distinct_plays
from playtally.plans.publish import publish_stale_days
from playtally.reports.artificial import suspect_days
from playtally.reports.audience import sessions
from playtally.reports.charts import count_track_transitions
from playtally.reports.quality import find_unmatched_ids
from playtally.schemas import SONGS, USERS
from playtally.sources import files
from playtally.sources.play_store import PlayStore
from playtally.sources.serving_table import ServingTable
from tests.builders import (
    utc_timestamp,
    row_counts,
    make_df,
    collect_as_dict,
    make_plays_df,
    collect_row_counts,
    song,
    make_stored_plays_df,
    user,
)
from tests.traffic import PLAY_COUNT, generate_play_history, generate_songs, shuffled


@pytest.mark.parametrize("edges_per_tile", [40, 1_000])
def test_tiled_matrix_product_matches_dense_product(spark, monkeypatch, edges_per_tile):
    monkeypatch.setattr(tiles, "EDGES_PER_CHUNK", 30)
    rng = np.random.default_rng(0)
    dense_matrix = np.zeros((20, 20))
    edge_pairs = rng.integers(-10, 10, (200, 2))
    vectors = rng.random((20, 3))
    np.add.at(dense_matrix, tuple(edge_pairs.T), 0.5)
    edges_df = make_df(
        spark,
        "node long, neighbor long, weight double",
        [(*pair, 0.5) for pair in edge_pairs.tolist()],
    )
    vectors_df = make_df(
        spark,
        "node long, value array<double>",
        [(node, list(vectors[node])) for node in range(-10, 10)],
    )
    product_df = tiles.TiledGraph.of(edges_df, len(edge_pairs), edges_per_tile).times(
        vectors_df
    )
    last_components = collect_as_dict(
        product_df.selectExpr("node", "value[2] AS last"), "node", "last"
    )
    assert last_components == pytest.approx(
        {node: (dense_matrix @ vectors)[node, 2] for node in edge_pairs[:, 0]}
    )


def test_embedding_iterations_do_not_reshuffle_edges(spark, tmp_path):
    with shuffled(spark, tmp_path) as shuffle_per_play:
        track_embeddings(generate_play_history(spark), size=4).collect()
    assert shuffle_per_play.bytes < 70


def test_recommender_prunes_candidates_before_shuffle(spark, tmp_path, monkeypatch):
    plays_df = generate_play_history(spark)
    communities_df = generate_songs(spark).selectExpr(
        "track_id", "string(int(track_name) % 20) AS community_id"
    )
    monkeypatch.setattr(recommender, "track_communities", lambda _: communities_df)
    with shuffled(spark, tmp_path) as shuffle_per_play:
        recommendations = collect_row_counts(recommender.recommend_tracks(plays_df))
    assert shuffle_per_play.bytes < 55
    assert (
        collect_row_counts(
            recommender.recommend_tracks(plays_df, k=400).filter("rec_rank <= 10")
        )
        == recommendations
    )


def test_community_iterations_shuffle_only_labels_and_are_independent_of_tiling(
    spark, tmp_path, monkeypatch
):
    plays_df = generate_play_history(spark)
    with shuffled(spark, tmp_path) as shuffle_per_play:
        assignments = collect_row_counts(track_communities(plays_df))
    assert shuffle_per_play.rows < 5
    monkeypatch.setattr(tiles, "FEWEST_EDGES_PER_CORE", 25_000)
    monkeypatch.setattr(tiles, "EDGES_PER_CHUNK", 15_000)
    assert collect_row_counts(track_communities(plays_df)) == assignments


def test_pagerank_convergence_is_not_slowed_by_closed_cycles(spark, monkeypatch):
    cycle_plays_df = make_stored_plays_df(
        spark,
        [
            (-1, track_id, utc_timestamp("2024-06-01", 60 * minute))
            for minute, track_id in enumerate("abaca")
        ],
    )
    original_step, step_calls = pagerank._step, []
    monkeypatch.setattr(
        pagerank, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    scores = collect_as_dict(
        pagerank.track_pagerank(
            generate_play_history(spark).unionByName(cycle_plays_df)
        ),
        "track_id",
        "score",
    )
    assert scores["a"] == pytest.approx(2.7 / 1.85 / 403, rel=1e-7)
    assert len(step_calls) <= 7 * pagerank.STEPS_PER_CHECK


def test_kpis_with_large_catalogue_shuffle_plays_clustered_by_track(
    spark, tmp_path, without_broadcast
):
    with shuffled(spark, tmp_path) as shuffle_per_play:
        build_kpi_items(
            select_plays_with_day(generate_play_history(spark)), generate_songs(spark)
        ).collect()
    assert shuffle_per_play.bytes < 11.5


def test_publishing_stale_days_shuffles_plays_once(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path / "plays"))
    store.import_history(
        generate_play_history(spark).withColumn(
            "track_id", F.concat_ws("_", "user_id", "listen_time")
        )
    )
    with shuffled(spark, tmp_path) as shuffle_per_play:
        publish_stale_days(
            ServingTable(spark, str(tmp_path / "kpis")),
            store,
            generate_songs(spark),
            [],
        )
    assert shuffle_per_play.rows < 1.5


def test_unmatched_ids_are_found_without_joins(spark, capsys, without_broadcast):
    plays_df = make_plays_df(
        spark,
        [
            (1, track_id, utc_timestamp("2024-06-01"))
            for track_id in ("kept", "untitled", "unlisted", None)
        ],
    )
    songs_df = make_df(
        spark, SONGS.text_schema, [song("kept"), song("untitled", None), song(None)]
    )
    unmatched_df = find_unmatched_ids(
        plays_df, songs_df, make_df(spark, USERS.text_schema, [user("1")])
    )
    unmatched_df.explain()
    assert "Join" not in capsys.readouterr().out
    expected = row_counts(
        ("untitled", "dropped", 1),
        ("unlisted", "never_listed", 1),
        (None, "never_listed", 1),
    )
    assert collect_row_counts(unmatched_df, "missing_id", "cause", "plays") == expected


def test_large_file_splits_are_not_prefetched(spark, tmp_path, monkeypatch):
    splits_df = make_df(
        spark, "object_key string, piece long", [("here.csv", 0), ("absent.csv", 0)]
    )
    (tmp_path / "here.csv").write_text("a,b\n" * 2_000_000)
    monkeypatch.setattr(type(splits_df), "mapInArrow", lambda _, func, schema: func)
    read_partition = files.read_pieces(splits_df, str(tmp_path), 8 << 20)
    assert next(read_partition(splits_df.toArrow().to_batches()))[
        "object_key"
    ].to_pylist() == ["here.csv"]


def test_import_without_duplicates_shuffles_once(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path / "plays"))
    with shuffled(spark, tmp_path) as shuffle_per_play:
        import_distinct_plays(store, generate_play_history(spark))
    assert shuffle_per_play.rows < 1.5
    assert store.read().count() == PLAY_COUNT


def test_sessionization_shuffles_plays_once(spark, tmp_path, without_broadcast):
    with shuffled(spark, tmp_path) as shuffle_per_play:
        sessions(generate_play_history(spark)).collect()
    assert shuffle_per_play.rows < 1.5


def test_multi_day_session_counts_each_distinct_track_once(spark):
    plays = [
        (1, "bac"[i % 3], utc_timestamp("2024-06-01", 1_800 * (47 + i)))
        for i in range(98)
    ]
    sessions_df = sessions(
        make_plays_df(spark, [*plays, (1, None, utc_timestamp("2024-06-04", 1_801))])
    )
    expected = row_counts((1, 98, 3, "b"), (2, 1, 1, None))
    assert (
        collect_row_counts(
            sessions_df, "session_no", "plays", "distinct_tracks", "first_track_id"
        )
        == expected
    )


def test_play_items_are_stored_without_song_and_user_columns(spark, tmp_path):
    table = open_entity_table(spark, str(tmp_path))
    load_plays(
        table, make_stored_plays_df(spark, [(1, "t", utc_timestamp("2024-06-01"))])
    )
    stored_columns = {
        column
        for part_file in tmp_path.rglob("*.parquet")
        for column in pq.read_schema(part_file).names
    }
    assert stored_columns == {
        "uuid",
        "record_type",
        "user_id",
        "track_id",
        "listen_time",
        "version",
    }
    assert collect_row_counts(table.read(), "uuid", "track_name") == row_counts(
        ("stream_1_t", None)
    )


def test_transitions_shuffle_once_to_sort_and_once_to_count(spark, tmp_path):
    with shuffled(spark, tmp_path) as shuffle_per_play:
        count_track_transitions(generate_play_history(spark)).collect()
    assert shuffle_per_play.rows < 2.5


def test_suspect_days_deduplicates_and_counts_in_one_shuffle(spark, tmp_path):
    with shuffled(spark, tmp_path) as shuffle_per_play:
        suspect_days(
            select_plays_with_day(generate_play_history(spark)), generate_songs(spark)
        ).collect()
    assert shuffle_per_play.rows < 1.5


def test_history_import_skips_shuffle_when_each_day_spans_few_partitions(
    spark, tmp_path
):
    store = PlayStore(spark, str(tmp_path / "plays"))
    history_df = generate_play_history(spark).coalesce(1)
    with shuffled(spark, tmp_path) as shuffle_per_play:
        store.import_history(history_df)
    assert shuffle_per_play.rows < 0.01
    assert collect_row_counts(store.read(), *history_df.columns) == collect_row_counts(
        history_df
    )
    assert {
        pq.read_metadata(part_file).row_group(0).column(0).compression
        for part_file in tmp_path.rglob("part-*")
    } == {"ZSTD"}


def test_history_import_writes_one_file_per_day_from_many_partitions(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path))
    store.import_history(generate_play_history(spark).repartition(20))
    assert len(store.read().inputFiles()) == 3
    assert store.read().count() == PLAY_COUNT


def test_kpis_with_large_catalogue_join_plays_once_without_materializing(
    spark, tmp_path, without_broadcast
):
    plays_df = select_plays_with_day(generate_play_history(spark))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with shuffled(spark, tmp_path) as shuffle_per_play:
        build_kpi_items(plays_df, generate_songs(spark)).collect()
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert shuffle_per_play.rows < 2.5


def test_title_is_shuffled_once_for_many_days(spark, tmp_path):
    day_expr = "if(id % 60 = 0, NULL, date_from_unix_date(int(id % 60) - 30)) AS day"
    track_exprs = "'rock' AS track_genre", "string(id DIV 60) AS track_name"
    counts_df = spark.range(PLAY_COUNT, numPartitions=2).selectExpr(
        day_expr, *track_exprs, "id % 7 AS plays"
    )
    with shuffled(spark, tmp_path) as shuffle_per_play:
        title_totals = collect_row_counts(sum_plays_by_title(counts_df))
    assert shuffle_per_play.rows < 0.2
    assert title_totals == collect_row_counts(counts_df)


def test_large_initial_load_from_table_skips_shuffle(spark, tmp_path):
    store = PlayStore(spark, str(tmp_path / "plays"))
    plays_df = generate_play_history(spark).coalesce(1)
    with shuffled(spark, tmp_path) as shuffle_per_play:
        days = store.add(plays_df, from_table=True)
    assert shuffle_per_play.rows < 0.01
    assert (
        days
        == store.add(plays_df, from_table=True)
        == ["2024-06-01", "2024-06-02", "2024-06-03"]
    )
    assert collect_row_counts(store.read(), *plays_df.columns) == collect_row_counts(
        plays_df
    )
