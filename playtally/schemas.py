"""Schemas and per-column parsing rules for the three input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Dataset:
    """An input dataset's folder name, record type for cleaned rows, and parsing rules in file column order.

    A rule is `text` (unchanged), `folded` (lowercased and trimmed) or the name of a Spark type.
    """

    name: str
    record_type: str
    rules: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.rules)

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column after cleaning."""
        return {
            name: "string" if rule in ("text", "folded") else rule
            for name, rule in self.rules.items()
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.rules)


PLAYS = Dataset(
    "streams",
    "stream",
    {"user_id": "int", "track_id": "folded", "listen_time": "timestamp"},
)

SONGS = Dataset(
    "songs",
    "song",
    {
        "id": "text",
        "track_id": "folded",
        "artists": "folded",
        "album_name": "folded",
        "track_name": "folded",
        "popularity": "int",
        "duration_ms": "int",
        "explicit": "boolean",
        "danceability": "double",
        "energy": "double",
        "key": "int",
        "loudness": "double",
        "mode": "int",
        "speechiness": "double",
        "acousticness": "double",
        "instrumentalness": "double",
        "liveness": "double",
        "valence": "double",
        "tempo": "double",
        "time_signature": "int",
        "track_genre": "folded",
    },
)

USERS = Dataset(
    "users",
    "user",
    {
        "user_id": "int",
        "user_name": "folded",
        "user_age": "int",
        "user_country": "folded",
        "created_at": "date",
    },
)

DATASETS = (PLAYS, SONGS, USERS)

# Natural key of a play, independent of its source file.
PLAY_KEY = ("user_id", "track_id", "listen_time")

# The only song columns required by the KPIs.
SONG_LABEL_COLUMNS = ("track_id", "track_name", "track_genre")

RAW_PLAY_SCHEMA = f"{PLAYS.text_schema}, source_file string"
STORED_PLAY_SCHEMA = "user_id bigint, track_id string, listen_time timestamp, record_type string, source_file string"
