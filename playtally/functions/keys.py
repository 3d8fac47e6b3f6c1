"""Deterministic keys for stored items. Keys derive from each item's own columns, so upserts are idempotent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.schemas import PLAYS

# Natural key of a KPI item.
KPI_ITEM_KEY = ("kpi_type", "day", "track_genre", "track_name")


def entity_key(record_type: str, *ids: Column | str) -> Column:
    """Build a `<record_type>_<id>` key, such as `song_abc` or `user_12`."""
    return F.concat_ws("_", F.lit(record_type), *ids)


def stream_key() -> Column:
    """Build a `stream_<user_id>_<track_id>` key. It omits the timestamp, so a user's replays of a track share a key."""
    return entity_key(PLAYS.record_type, "user_id", "track_id")


def kpi_item_key() -> Column:
    """Return the SHA-256 hash of a KPI item's natural key."""
    return F.sha2(F.to_json(F.struct(*KPI_ITEM_KEY)), 256)
