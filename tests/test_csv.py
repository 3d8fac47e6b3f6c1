"""Test CSV parsing against Python's csv module. The malformed values are synthetic."""

import csv
import random
from collections import Counter

import pytest

from playtally.errors import ColumnError
from playtally.operators.inbox import validate_headers
from playtally.schemas import PLAYS
from playtally.sources.csv import (
    read_csv,
    read_csv_inferred,
    read_play_csv,
    read_written_csv,
    write_csv,
)
from playtally.sources.inbox import FolderInbox, TableInbox, scan_deliveries
from playtally.sources.tables import Tables
from tests.builders import (
    PLAY_HEADER,
    row_counts,
    to_csv_text,
    make_df,
    collect_as_dict,
    write_file,
    collect_row_counts,
)
from tests.cross_check import get_data_folder

TEXT_FRAGMENTS = [
    "a",
    "B",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    "\t",
    "é",
    "\U0001f3b5",
    "#",
    "NA",
    "'",
]


def generate_fuzzed_rows(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)
    columns = rng.sample(["x", "y", "z"], 3)
    return [
        {
            name: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))
            for name in columns
        }
        for _ in range(count)
    ]


def expected_row_counts(rows: list[dict]) -> Counter:
    return Counter(tuple(row[name] or None for name in "xyz") for row in rows)


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_records_are_preserved_across_split_boundaries(
    spark, tmp_path, configure, split_bytes
):
    dialects = [
        {"lineterminator": "\n"},
        {"lineterminator": "\r\n"},
        {"quoting": csv.QUOTE_ALL},
    ]
    rows = []
    for seed, dialect in enumerate(dialects):
        file_rows = [
            *generate_fuzzed_rows(seed, 60),
            {"x": "spans\n" * 80, "y": "many", "z": "splits"},
        ]
        write_file(tmp_path, f"{seed}.csv", to_csv_text(file_rows, **dialect))
        rows += file_rows
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    assert collect_row_counts(
        read_csv(spark, str(tmp_path)), *"xyz"
    ) == expected_row_counts(rows)


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_only_first_record_of_each_file_is_treated_as_header(
    spark, tmp_path, configure, split_bytes
):
    files = {
        "plain.csv": "x,y\n" + "1,a\n\n" * 50,
        "marked.csv": "\ufeffy,x\r\n" + "b,2\r\n" * 50,
        "joined.csv": ("x,y\n" + "3,c\n" * 25) * 2,
        "late.csv": "\n" * 200 + "x,y\n4,d",
        "blank.csv": "\n" * 200,
    }
    for name, content in files.items():
        write_file(tmp_path, name, content)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = {
        ("1", "a"): 50,
        ("2", "b"): 50,
        ("3", "c"): 50,
        ("x", "y"): 1,
        ("4", "d"): 1,
    }
    assert collect_row_counts(read_csv(spark, str(tmp_path)), "x", "y") == expected


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        *generate_fuzzed_rows(5, 400),
        {"x": "lone\rreturn", "y": "x" * 50_000, "z": "\r"},
    ]
    write_csv(make_df(spark, "x string, y string, z string", rows), str(tmp_path))
    assert collect_row_counts(
        read_written_csv(spark, str(tmp_path))
    ) == expected_row_counts(rows)
    assert collect_row_counts(read_csv(spark, str(tmp_path))) == expected_row_counts(
        rows
    )


def test_columns_are_mapped_using_per_file_headers(spark, tmp_path):
    files = {
        "reordered.csv": '\ufeff\r\n"Listen_Time", track_id ,device,USER_ID,user_id\r\nnoon,t,tv,1,2\r\n',
        "sub folder/ragged.csv": f'{PLAY_HEADER}\n2\n\n3,t,dawn,surplus\n"",,\n NA ,',
        "partial.csv": "track_id\nt",
        "_hidden/.dotted.csv": f"{PLAY_HEADER}\n4,t,dusk\n",
        "header-only.csv": PLAY_HEADER,
        "empty.csv": "",
        "other.CSV": f"{PLAY_HEADER}\n9,t,never\n",
    }
    for name, content in files.items():
        write_file(tmp_path, f"raw/streams/{name}", content)
    assert collect_row_counts(
        scan_deliveries(spark, str(tmp_path), PLAYS)
    ) == row_counts(
        ("raw/streams/reordered.csv", "1", "t", "noon"),
        ("raw/streams/sub folder/ragged.csv", "2", None, None),
        ("raw/streams/sub folder/ragged.csv", "3", "t", "dawn"),
        ("raw/streams/sub folder/ragged.csv", None, None, None),
        ("raw/streams/sub folder/ragged.csv", " NA ", None, None),
        ("raw/streams/partial.csv", None, "t", None),
        ("raw/streams/_hidden/.dotted.csv", "4", "t", "dusk"),
    )


@pytest.mark.parametrize("split_bytes", ["128m", "97"])
def test_malformed_record_does_not_affect_adjacent_records(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    records = b'1,12" single,a\n2,\xff\xfe,b\n3,"two\nlines",c\n4,"cut off\n5,t,d\n'
    write_file(tmp_path, "raw/streams/a.csv", PLAY_HEADER.encode() + b"\n" + records)
    track_by_user = collect_as_dict(
        scan_deliveries(spark, str(tmp_path), PLAYS), "user_id", "track_id"
    )
    assert sorted(track_by_user) == list("12345")
    assert (track_by_user["1"], track_by_user["3"], track_by_user["5"]) == (
        '12" single',
        "two\nlines",
        "t",
    )


def make_folder_and_table_inboxes(spark, folder, files: dict[str, str]):
    for name, content in files.items():
        write_file(folder, f"raw/streams/{name}", content)
    objects = [(f"raw/streams/{name}", content) for name, content in files.items()]
    objects_df = make_df(
        spark, "object_key string, content string, modified_at timestamp", objects
    )
    return FolderInbox(spark, str(folder)), TableInbox(objects_df)


def test_malformed_quoting_parses_consistently_across_split_sizes(
    spark, tmp_path, configure
):
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        '\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"two\nlines"',
    ]
    files = {
        f"{n}.csv": rng.choice(["", "\ufeff"]) + "".join(rng.choices(fragments, k=90))
        for n in range(120)
    }

    def collect_headers_and_records(inbox):
        parsed = inbox.parse(inbox.listing())
        headers_df = parsed.headers().selectExpr(
            "object_key", "to_json(names) AS names"
        )
        return collect_row_counts(headers_df), collect_row_counts(
            parsed.data().selectExpr("object_key", "to_json(fields) AS fields")
        )

    inboxes = make_folder_and_table_inboxes(spark, tmp_path, files)
    unsplit_result = collect_headers_and_records(inboxes[0])
    for split_bytes in ("48", "400"):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        assert [collect_headers_and_records(inbox) for inbox in inboxes] == [
            unsplit_result,
            unsplit_result,
        ]


def test_large_file_with_unmatched_quotes_and_special_filename_keeps_all_records(
    spark, tmp_path
):
    records = [
        f"{user_id},{'t' * 22},2024-07-01 10:00:00" for user_id in range(200_000)
    ]
    records[10], records[-10] = (
        '10,mix 12",2024-07-01 10:00:00',
        '199990,mix 7",2024-07-01 10:00:00',
    )
    write_file(
        tmp_path,
        "raw/streams/_plays-2024-07-01T10:00.csv",
        "\n".join([PLAY_HEADER, *records]),
    )
    inbox = FolderInbox(spark, str(tmp_path))
    parsed = inbox.parse(inbox.listing())
    assert (
        parsed.small.isEmpty()
        and parsed.large.pieces.count() == 2
        and parsed.large.rejoined.isEmpty()
    )
    counts = (
        parsed.select(["user_id"])
        .selectExpr("count(*)", "count(DISTINCT user_id)")
        .first()
    )
    assert tuple(counts) == (200_000, 200_000)


def test_folder_and_table_inboxes_parse_long_header_identically(spark, tmp_path):
    for inbox in make_folder_and_table_inboxes(
        spark, tmp_path, {"a.csv": f"{'x' * (17 << 20)},{PLAY_HEADER}\n"}
    ):
        assert tuple(
            validate_headers(inbox.peek())
            .selectExpr("missing", "length(extras)")
            .first()
        ) == ("", 17 << 20)


def test_mixed_headers_are_merged_and_required_columns_are_checked_per_file(
    spark, tmp_path
):
    write_file(
        tmp_path,
        "joined.csv",
        f"{PLAY_HEADER},source_file\n1,t,noon,a.csv\n1,t,noon,b.csv\n",
    )
    write_file(tmp_path, "plain.csv", f"device,{PLAY_HEADER}\ntv,1,t,noon\n")
    plays_df = read_play_csv(spark, str(tmp_path))
    assert collect_row_counts(plays_df, "source_file", "device") == row_counts(
        ("a.csv", None), ("b.csv", None), ("plain.csv", "tv")
    )
    write_file(tmp_path, "partial.csv", "user_id,track_id\n1,t\n")
    with pytest.raises(ColumnError, match="listen_time"):
        read_play_csv(spark, str(tmp_path))


def test_schema_inference_treats_na_tokens_as_null(spark, tmp_path):
    lines = [
        "whole,gap,huge,flag,a.date",
        "1,NA,1,true,2024-07-01",
        " -2 ,3,9223372036854775808,FALSE,n/a",
    ]
    path = write_file(tmp_path, "a.csv", "\n".join(lines) + "\n")
    typed_df = read_csv_inferred(spark, str(path))
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
    ]
    assert sorted(typed_df.collect()) == [
        (-2, 3.0, 2.0**63, False, None),
        (1, None, 1.0, True, "2024-07-01"),
    ]


def test_schema_inference_restores_exported_values(spark, tmp_path):
    songs_df = Tables(spark, get_data_folder("sf0.001")).songs()
    columns = ("explicit", "tempo", "popularity")
    write_csv(songs_df, str(tmp_path))
    assert collect_row_counts(
        read_csv_inferred(spark, str(tmp_path)), *columns
    ) == collect_row_counts(songs_df, *columns)
