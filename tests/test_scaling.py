"""Test that skewed keys are distributed across tasks and that physical plans remain scalable."""

import re

import pytest
from pyspark.sql import functions as F

from playtally.operators.items import build_kpi_items
from playtally.operators.joins import lookup
from playtally.operators.ranking import rank_large_groups, rank_within_groups
from playtally.queries import discover_queries
from playtally.reports import audience, charts
from playtally.sources.tables import Tables
from tests.builders import collect_row_counts
from tests.cross_check import get_data_folder


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows are duplicates with key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END"
    return spark.range(60_000, numPartitions=40).selectExpr(f"{key_expr} AS key")


def get_physical_plan(spark, capsys, query_name: str) -> str:
    discover_queries()[query_name](spark, get_data_folder("sf0.001")).explain(
        "formatted"
    )
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcast, facts, how):
    dimension_df = spark.range(0, 60_000, 2).selectExpr(
        "int(id) AS key", "explode(array('a', 'b')) AS label"
    )
    assert collect_row_counts(
        lookup(facts, dimension_df, "key", how)
    ) == collect_row_counts(facts.join(dimension_df, "key", how))


def test_lookup_uses_shuffled_hash_join_when_dimension_partitions_fit_in_memory(
    spark, configure, capsys, facts
):
    configure("spark.sql.autoBroadcastJoinThreshold", "200k")
    dimension_df = spark.range(60_000).selectExpr("id AS key", "-id AS label")
    joined_df = lookup(facts, dimension_df, "key")
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts.join(dimension_df, "key", "left")
    )


def test_lookup_distributes_hot_key_across_partitions(
    spark, configure, without_broadcast, facts
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup(
        facts, spark.range(60_000).selectExpr("id AS key", "-id AS label"), "key"
    )
    hot_key_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("label") == 0).alias("hot")
    )
    assert hot_key_counts_df.agg(F.max("hot")).first()[0] < 20_000 / 2


def test_range_partitioned_ranking_matches_single_window_ranking(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(3_000).selectExpr(
        "least(id % 10, 2) AS chart", "id % 7 AS plays", "string(id) AS name"
    )
    expected_df = rank_within_groups(df, ["chart"], "plays DESC, name")
    assert collect_row_counts(
        rank_large_groups(df, ["chart"], "plays", "name"), *expected_df.columns
    ) == collect_row_counts(expected_df)


def test_kpi_plan_prunes_scan_and_avoids_python_udfs(spark, capsys):
    plan = get_physical_plan(spark, capsys, "daily_genre_metrics")
    assert "EqualTo(record_type,stream)" in plan
    assert "source_file" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "k"), [("top_3_songs", 3), ("top_5_genres", 5), ("trending_tracks", 20)]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, capsys, name, k):
    assert f"row_number(), {k}, Partial" in get_physical_plan(spark, capsys, name)


@pytest.mark.parametrize(
    ("name", "k"), [("weekly_track_chart", 100), ("top_artists", 10)]
)
def test_materialized_top_k_applies_partial_limit_before_shuffle(
    spark, capsys, monkeypatch, name, k
):
    monkeypatch.setattr(charts, "materialize", lambda df: df)
    assert f"row_number(), {k}, Partial" in get_physical_plan(spark, capsys, name)


@pytest.mark.parametrize(
    "name",
    [
        "enrich_plays",
        "top_genres_by_country",
        "listening_sessions",
        "tracks_played_next",
    ],
)
def test_growing_tables_are_not_broadcast_above_threshold(
    spark, capsys, without_broadcast, name
):
    plan = get_physical_plan(spark, capsys, name)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", re.sub(r"#\d+L?", "", plan)
    )
    assert len(broadcast_inputs) == plan.count(") BroadcastExchange") and set(
        broadcast_inputs
    ) <= {"_hash, _salts"}
    assert "SortMergeJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        pytest.param(
            lambda plays_df, tables: build_kpi_items(plays_df, tables.songs()),
            2,
            id="kpis",
        ),
        pytest.param(
            lambda plays_df, tables: audience.profiles(
                plays_df, tables.songs(), tables.users()
            ),
            1,
            id="profiles",
        ),
        pytest.param(
            lambda plays_df, tables: audience.sessions(plays_df), 1, id="sessions"
        ),
    ],
)
def test_reports_avoid_redundant_scans_of_plays(
    spark, without_broadcast, report, scans
):
    tables = Tables(spark, get_data_folder("sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report(
        tables.plays().mapInArrow(count_rows, tables.plays().schema), tables
    ).collect()
    assert rows_read.value == scans * tables.plays().count()
