"""Load songs, users and plays into the keyed entity table."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.entities import build_dimension_entities, build_play_entities
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAYS, SONGS, USERS
from playtally.scratch import materialize
from playtally.session import get_shuffle_partitions
from playtally.sources.keyed_table import KeyedTable

_COLUMN_TYPES = {
    "uuid": "string",
    "record_type": "string",
    **SONGS.types,
    **USERS.types,
    **PLAYS.types,
    "user_id": "bigint",
    "account_age_days": "int",
    "loaded_at": "timestamp",
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items())


def open_entity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at `path` with all datasets' cleaned columns. New tables get one bucket per shuffle partition."""
    return KeyedTable(
        spark, path, SCHEMA, ["uuid"], buckets=get_shuffle_partitions(spark)
    )


def load_dimensions(table: KeyedTable, songs: DataFrame, users: DataFrame) -> None:
    """Upsert cleaned songs and users, fully replacing any existing entity with the same key.

    Input with a `loaded_at` column may span several loads. The latest record per key is applied in a single write.
    """
    entities = build_dimension_entities(songs, users)
    if "loaded_at" in entities.columns:
        entities = deduplicate_by_key(entities, ["uuid"], "loaded_at DESC NULLS LAST")
    table.upsert(entities)


def load_plays(table: KeyedTable, plays: DataFrame) -> None:
    """Upsert the latest play per user and track. A late-arriving older play does not overwrite the stored entity."""
    latest_plays = build_play_entities(plays)
    if table.next_version():
        latest_plays = materialize(latest_plays)
        existing = table.find(latest_plays.select("uuid")).selectExpr(
            "uuid", "listen_time AS stored"
        )
        latest_plays = latest_plays.join(existing, "uuid", "left").filter(
            "stored IS NULL OR listen_time > stored"
        )
    table.upsert(latest_plays)
