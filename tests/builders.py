"""Builders for small test inputs. All names, titles and plays are synthetic."""

import csv
import datetime as dt
import io
import json
import os
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.operators.cleaning import clean_songs
from playtally.operators.enrichment import select_plays_with_day
from playtally.schemas import PLAYS, RAW_PLAY_SCHEMA, SONGS, STORED_PLAY_SCHEMA, USERS

PLAY_HEADER = ",".join(PLAYS.columns)
RUN_DATE = dt.date(2024, 7, 15)


def utc_timestamp(text: str, offset_seconds: float = 0) -> dt.datetime:
    """Parse an ISO timestamp as UTC and add `offset_seconds`."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC) + dt.timedelta(
        seconds=offset_seconds
    )


def june_date(day: int) -> dt.date:
    return dt.date(2024, 6, day)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows given as tuples or dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dict that maps `key_column` to `value_column`."""
    return dict(collect_row_counts(df, key_column, value_column).keys())


def row_counts(*rows) -> Counter:
    return Counter(rows)


def song(track_id, track_name="title", track_genre="rock", **values) -> dict:
    """Build a raw song row with all columns."""
    labels = {
        "track_id": track_id,
        "track_name": track_name,
        "track_genre": track_genre,
    }
    overrides = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    return dict.fromkeys(SONGS.columns, "1") | labels | overrides


def user(
    user_id, user_name="name", user_age="30", user_country="SE", created_at="2024-01-01"
) -> dict:
    """Build a raw user row with all columns."""
    return dict(
        zip(USERS.columns, (user_id, user_name, user_age, user_country, created_at))
    )


def make_songs_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_songs(make_df(spark, SONGS.text_schema, rows))


def make_raw_plays_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, RAW_PLAY_SCHEMA, rows)


def make_stored_plays_df(
    spark: SparkSession, plays, source_file: str = "a.csv"
) -> DataFrame:
    """Stored plays from (user_id, track_id, listen_time)."""
    return make_df(
        spark, STORED_PLAY_SCHEMA, [(*play, "stream", source_file) for play in plays]
    )


def make_plays_df(spark: SparkSession, plays) -> DataFrame:
    """Dated plays from (user_id, track_id, listen_time)."""
    return select_plays_with_day(make_stored_plays_df(spark, plays))


def to_csv_text(rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]), **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_file(root: Path, key: str, content: str | bytes, minute: int = 0) -> Path:
    """Write a file and set its modification time to `minute` minutes after 2024-07-01 00:00 UTC."""
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (utc_timestamp("2024-07-01", 60 * minute).timestamp(),) * 2)
    return path


def write_plays_csv(
    root: Path, name: str, *records: str, header: str = PLAY_HEADER, minute: int = 0
) -> Path:
    return write_file(
        root, f"raw/streams/{name}", "\n".join([header, *records]) + "\n", minute
    )


def files_under(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def make_fake_kv_writer(folder: Path) -> SimpleNamespace:
    """Create a fake key-value client that records each request as a file in `folder`."""
    folder.mkdir()

    def make_recorder(operation: str):
        return lambda batch: (folder / f"{uuid.uuid4()}.{operation}").write_text(
            json.dumps(batch)
        )

    return SimpleNamespace(put=make_recorder("put"), delete=make_recorder("delete"))


def read_recorded_requests(folder: Path, operation: str) -> list:
    """Return all `put` or `delete` entries recorded by a `make_fake_kv_writer` client."""
    return [
        entry
        for path in folder.glob(f"*.{operation}")
        for entry in json.loads(path.read_text())
    ]
