"""Generate a small set of edge-case exports. All data is synthetic, and much of it is deliberately malformed."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq

from playtally.models.audio import AUDIO_FEATURES
from playtally.sources.tables import SCHEMAS
from tests.builders import (
    PLAY_HEADER,
    make_arrow_table,
    utc_timestamp,
    to_csv_text,
    song,
    user,
)

TRACKS = (
    ["hit"] * 8
    + [f"t{i}" for i in range(14)]
    + ["", "t1\t", "é", "\U0001f3b5", "\uff5e", "unlisted"]
)
CSV_QUOTING_EDGE_CASES = ['say "hi", twice', "two\nlines", "cr\r\nlf", "back\\slash\\"]
TITLES = [
    "Alpha",
    " ALPHA ",
    *CSV_QUOTING_EDGE_CASES,
    "42",
    "\xa0x",
    " ",
    "NA",
    "",
    None,
]
GENRES = [
    "Rock",
    "rock ",
    "pop",
    "jazz",
    "folk",
    "dub",
    "soul",
    "unknown",
    "ALL",
    " ",
    "",
    None,
]
NUMBERS = ["7", " 8 ", "+9", "-1", "12.7", "0", "1e2", "3000000000", "NaN", "", None]
TIMES = [
    "2024-06-25 10:00:00",
    "2024-06-25T12:00:00+02:00",
    "2024-06-25T23:59:59.999999Z",
    " 2024-07-01 ",
    "2024-07-01T23:30:00-05:00",
    "1969-12-31 23:59:59.5",
    "2024-02-30 10:00:00",
    "2024-07-01 24:00:00",
    "1720000000",
    "",
    None,
]
SESSION_STARTS = [
    "1969-12-31 23:30",
    "2024-05-29 23:59",
    "2024-06-18 01:30",
    "2024-06-24 23:30",
    "2024-06-25 10:00",
]


def write_edge_case_exports(folder: Path) -> str:
    """Write all export tables for the edge-case dataset and return the folder path."""
    rng = random.Random(7)
    choice = rng.choice

    def make_raw_play():
        track_id = choice(
            [choice(TRACKS), choice(TRACKS).upper() + " ", choice(TRACKS), None]
        )
        return {
            "user_id": choice(NUMBERS[:5] + NUMBERS),
            "track_id": track_id,
            "listen_time": choice(TIMES[:6] + TIMES),
        }

    def make_raw_song():
        audio_features = {
            name: choice([round(rng.random(), 2)] * 30 + ["1e999", "?"])
            for name in AUDIO_FEATURES
        }
        metadata = {
            "id": choice(NUMBERS),
            "artists": choice(["Ann", "ann ", "Ann; Bo;ann", " ; ", None]),
            "popularity": choice(NUMBERS),
            "duration_ms": choice(["200000", "2147483647", "0", "-1", None]),
            "explicit": choice(["True", " no ", "t", "maybe", None]),
            "tempo": choice(["120", "120.0", "99.5"]),
        }
        return song(
            choice([*TRACKS[:-1], None]),
            choice(TITLES),
            choice(GENRES),
            **audio_features | metadata,
        )

    def make_raw_user():
        created_at = choice(
            [
                "2024-06-03",
                "2024-06-26T23:30:00-05:00",
                "2031-01-01",
                "2023-02-29",
                None,
            ]
        )
        ages = [*NUMBERS, "119", "120"]
        countries = ["SE", " se", "NA", None]
        return user(
            choice(NUMBERS), choice(TITLES), choice(ages), choice(countries), created_at
        )

    def make_updates(make_row, count):
        return [
            make_row() | {"loaded_at": utc_timestamp(f"2024-07-0{choice('345')}")}
            for _ in range(count)
        ]

    history = []
    for _ in range(90):
        user_id = choice([7, 7, 7, 8, 9, -1, 0, 12, 2**40])
        start = choice(SESSION_STARTS)
        offset_seconds = choice([0, 0, 86_400, 5 * 86_400])
        for _ in range(rng.randint(1, 6)):
            record_type = choice(["stream"] * 12 + ["Stream", "song", None])
            play = (
                user_id,
                choice(TRACKS),
                utc_timestamp(start, offset_seconds),
                record_type,
                choice(["a.csv", "b.csv", "c.csv", ""]),
            )
            history += [play] * choice([1, 1, 2])
            offset_seconds += choice([0, 29.999999, 30, 200, 1800, 1800.000001])

    def make_plays_csv(**dialect):
        return to_csv_text([make_raw_play() for _ in range(20)], **dialect)

    inbox_contents = {
        "raw/streams/a.csv": make_plays_csv(),
        "raw/streams/c.csv": make_plays_csv(lineterminator="\n"),
        "raw/streams/new.csv": make_plays_csv(quoting=csv.QUOTE_ALL),
        "raw/streams/retry/new.csv": make_plays_csv(),
        "raw/streams/x=1/50% + [more].csv": make_plays_csv()
        + "\r\n \r\n7\r\n7,t1,2024-07-02,surplus\r\n8,t",
        "raw/streams/_hidden.csv": make_plays_csv(),
        "raw/streams/10:30.csv": make_plays_csv(),
        "raw/streams/repeat.csv": f"listen_time,{PLAY_HEADER}\n2024-07-03,7,hit,2024-07-04\n",
        "raw/streams/marked.csv": "\ufeff" + make_plays_csv(),
        "raw/streams/blank-first.csv": "\n" + make_plays_csv(),
        "raw/streams/comma.csv": f"{PLAY_HEADER},\n7,hit,2024-07-03,true\n",
        "raw/streams/header-only.csv": PLAY_HEADER,
        "raw/streams/empty.csv": "",
        "raw/streams/upper.CSV": make_plays_csv(),
        "raw/songs/some.csv": to_csv_text([make_raw_song() for _ in range(25)]),
        "raw/songs/few-columns.csv": ' Track_Name ,ID\n"a\n\n""b""\n",1\n',
        "raw/users/some.csv": to_csv_text([make_raw_user() for _ in range(15)]),
        "raw/other/some.csv": "a,b\n1,\n",
    }
    archive_keys = [
        "2024-06-25/",
        "2024-06-25/a.csv",
        "2024-06-26/a.csv",
        "2024-06-26/b.csv",
        "2024-06-26/NEW.CSV",
    ]
    tables = {
        "play_history": history,
        "raw_streams": [
            make_raw_play() | {"source_file": choice(["a.csv", "d.csv", "D.csv"])}
            for _ in range(250)
        ],
        "raw_songs": [make_raw_song() for _ in range(60)],
        "raw_users": [make_raw_user() for _ in range(30)],
        "song_updates": make_updates(make_raw_song, 30),
        "user_updates": make_updates(make_raw_user, 20),
        "inbox_files": [
            (key, utc_timestamp("2024-07-10", choice([0, 60, 120.000001])), text)
            for key, text in inbox_contents.items()
        ],
        "archive_files": [
            (f"archive/streams/{key}", utc_timestamp(key[:10], choice([0, 60])))
            for key in archive_keys
        ],
    }
    return write_exports(folder, tables)


def write_exports(folder: Path, tables: dict[str, list]) -> str:
    """Write every table in SCHEMAS as Parquet and return the folder path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
