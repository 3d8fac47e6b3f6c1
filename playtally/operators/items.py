"""Build, encode and diff KPI items for the serving table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from playtally.functions.keys import KPI_ITEM_KEY, kpi_item_key
from playtally.functions.numbers import metric_text, round_metric
from playtally.operators import kpis
from playtally.operators.columns import add_pushdown_barrier
from playtally.operators.enrichment import enrich_plays
from playtally.schemas import SONG_LABEL_COLUMNS
from playtally.session import (
    fits_broadcast,
    sort_for_shuffle_compression,
    get_shuffle_partitions,
)

MEASURES = (*kpis.GENRE_METRICS, "play_count", "genre_count")


def union_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union KPI tables with different schemas, recording each row's source table in `kpi_type`."""
    tagged = [
        table.select(F.lit(name).alias("kpi_type"), "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tagged
    )


def build_kpi_items(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the six KPIs from dated plays as keyed items, each with one non-null measure. Averages are rounded.

    If the catalogue is too large to broadcast, the top songs and the genre metrics share one shuffle join.
    """
    labels = songs.select(*SONG_LABEL_COLUMNS)
    enriched = metrics_input = enrich_plays(
        plays.select("day", "user_id", "track_id"), labels
    )
    if not fits_broadcast(labels):
        # Make both branches read the same columns from the join so that Spark reuses the shuffle exchange.
        enriched = add_pushdown_barrier(enriched.drop("track_id"))
        metrics_input = _repartition_by_listener(enriched.drop("track_name"))
    title_counts = kpis.sum_plays_by_title(enriched.withColumn("plays", F.lit(1)))
    top_songs = kpis.get_top_songs(title_counts).withColumn(
        "kpi_type", F.lit(kpis.TOP_SONGS)
    )
    return (
        _build_genre_items(kpis.compute_listening_metrics(metrics_input))
        .unionByName(top_songs, allowMissingColumns=True)
        .withColumn("avg_listening_time_ms", round_metric("avg_listening_time_ms"))
        .select(kpi_item_key().alias("uuid"), *KPI_ITEM_KEY, *MEASURES)
    )


def _repartition_by_listener(plays: DataFrame) -> DataFrame:
    """Repartition plays by day, genre and listener.

    Partial aggregation gains little on input partitioned by track, so plays are shuffled unaggregated, clustered by
    day and genre. The low bits of the sort key make a listener's plays adjacent, so they compress very well.
    """
    sorted_plays = sort_for_shuffle_compression(
        plays, F.xxhash64(*kpis.GENRE_DAY).bitwiseXOR(F.hash("user_id"))
    )
    return sorted_plays.repartition(
        get_shuffle_partitions(plays.sparkSession), *kpis.GENRE_DAY, "user_id"
    )


def _build_genre_items(metrics: DataFrame) -> DataFrame:
    """Build the five genre KPIs by unpivoting the daily genre metrics, so the metrics are computed only once."""
    measure_by_kpi = {
        **{name: name for name in kpis.GENRE_METRICS},
        kpis.TOP_GENRES: "genre_count",
    }
    kpi_type = F.col("kpi_type")
    return (
        kpis.rank_genres(metrics.withColumn("genre_count", F.col("listen_count")))
        .withColumn("kpi_type", F.explode(F.lit(list(measure_by_kpi))))
        .filter((kpi_type != kpis.TOP_GENRES) | (F.col("rank") <= kpis.GENRES_PER_DAY))
        .withColumns(
            {
                measure: F.when(kpi_type == name, F.col(measure))
                for name, measure in measure_by_kpi.items()
            }
        )
        .drop("rank")
    )


def encode_items(items: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the `item` column, for loading into a key-value store.

    Null columns are omitted. Numbers are tagged `N` and all other types `S`: `{"play_count":{"N":"3"}}`.
    """
    attributes = F.struct(*map(_encode_attribute, items.schema))
    return items.select(
        F.to_json(attributes, {"ignoreNullFields": "true"}).alias("item")
    )


def _encode_attribute(field: StructField) -> Column:
    value = F.col(field.name)
    type_tag = "N" if isinstance(field.dataType, NumericType) else "S"
    text = (
        metric_text(value)
        if isinstance(field.dataType, FractionalType)
        else value.cast("string")
    )
    return F.when(value.isNotNull(), F.struct(text.alias(type_tag))).alias(field.name)


def explode_item_attributes(encoded: DataFrame) -> DataFrame:
    """Explode encoded KPI items into one row per attribute, with its type tag and string value."""
    item = F.col("item")
    return (
        encoded.select(
            F.from_json(item, "map<string, map<string, string>>").alias("item")
        )
        .select(
            *[item[name]["S"].alias(name) for name in KPI_ITEM_KEY],
            F.explode(item).alias("attribute", "tagged"),
        )
        .withColumn("day", F.col("day").cast("date"))
        .select(
            *KPI_ITEM_KEY, "attribute", F.explode("tagged").alias("tag", "value_text")
        )
    )


def diff_items(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the items that were inserted, deleted or updated, with their old and new values."""
    value = F.coalesce(*MEASURES).cast("double")
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        _join_old_and_new(before, after, KPI_ITEM_KEY, {"value": value})
        .filter(~old.eqNullSafe(new))
        .select(*KPI_ITEM_KEY, change_type.alias("change"), old, new)
    )


def diff_genre_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days and genres whose play or listener counts changed, treating missing counts as 0."""
    metrics = {name: F.col(name) for name in ("listen_count", "unique_listeners")}
    return (
        _join_old_and_new(before, after, kpis.GENRE_DAY, metrics)
        .fillna(0)
        .filter(
            "old_listen_count != new_listen_count OR old_unique_listeners != new_unique_listeners"
        )
    )


def _join_old_and_new(
    before: DataFrame, after: DataFrame, key: tuple, values: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with `old_<name>` and `new_<name>` columns for each value."""
    combined = before.withColumn("side", F.lit("old")).unionByName(
        after.withColumn("side", F.lit("new"))
    )
    return combined.groupBy(*key).agg(
        *[
            F.max(F.when(F.col("side") == side, value)).alias(f"{side}_{name}")
            for name, value in values.items()
            for side in ("old", "new")
        ]
    )
