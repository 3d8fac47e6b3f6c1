"""Unit tests for column functions. The malformed strings are synthetic."""

import datetime as dt

import pytest

from playtally.functions import dates, numbers, parsing, paths, text
from tests.builders import RUN_DATE, utc_timestamp, make_df, collect_as_dict

PARSE_CASES = {
    "int": {
        "12": 12,
        " +0012 ": 12,
        "12.7": 12,
        "12.": 12,
        "-0.9": 0,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
        **dict.fromkeys(
            ["2147483648", "1e2", ".5", "1,000", "12\t", "12\n", "١", "guest", "", None]
        ),
    },
    "double": {
        " -7.25 ": -7.25,
        "2.36e-04": 0.000236,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            ["1e999", "NaN", "Infinity", "1f", "0x1p3", "1,5", "1.5\t", ".", "", None]
        ),
    },
    "boolean": {
        **dict.fromkeys(["True", " YES ", "t", "Y", "1"], True),
        **dict.fromkeys(["FALSE", "No", "f", "n", "0"], False),
        **dict.fromkeys(["maybe", "1.0", "true\t", "", None]),
    },
    "timestamp": {
        "2024-07-01 10:00:00": utc_timestamp("2024-07-01 10:00"),
        " 2024-07-01 ": utc_timestamp("2024-07-01"),
        "2024-07-01T10:00:00.1234567891Z": utc_timestamp("2024-07-01 10:00:00.123456"),
        "2024-07-01T23:30:00-05:00": utc_timestamp("2024-07-02 04:30"),
        "1500-01-01 00:00:01": utc_timestamp("1500-01-01", 1),
        **dict.fromkeys(
            [
                "2024-02-30 10:00:00",
                "2024-07-01 24:00:00",
                "2024-07-01 10:00:60",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2024",
                "2024-7-1",
                "2024-07-01 10:00",
                "01/07/2024 10:00",
                "1720000000",
                "now",
                "",
                None,
            ]
        ),
    },
    "date": {
        " 2024-02-29": dt.date(2024, 2, 29),
        "2024-07-14T23:30:00-05:00": dt.date(2024, 7, 14),
        "2024-07-14 or so": dt.date(2024, 7, 14),
        **dict.fromkeys(
            ["2023-02-29", "2024-07-14x", "2024-07", "17/03/2022", "", None]
        ),
    },
    "folded": {
        " ÅsA ": "åsa",
        "NA": "na",
        "  ": "",
        "A\t": "a\t",
        "\xa0A": "\xa0a",
        "": None,
        None: None,
    },
}


def evaluate_column_function(spark, function, inputs, input_type="string") -> dict:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in inputs])
    return collect_as_dict(
        input_df.withColumn("result", function("value")), "value", "result"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", PARSE_CASES)
def test_parsers(spark, configure, rule, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert (
        evaluate_column_function(
            spark, lambda value: parsing.parse(value, rule), PARSE_CASES[rule]
        )
        == PARSE_CASES[rule]
    )


def test_is_missing_matches_na_tokens_exactly(spark):
    expected = dict.fromkeys([None, "", "NA", "#N/A N/A", "-1.#IND"], True)
    expected |= dict.fromkeys([" NA", "na", " ", "0"], False)
    assert evaluate_column_function(spark, text.is_missing, expected) == expected


def test_custom_na_tokens_override_defaults(spark):
    expected = {None: True, "": True, "\\N": True, "don't know": True, "NA": False}
    assert (
        evaluate_column_function(
            spark,
            lambda value: text.is_missing(value, na_tokens=["\\N", "don't know"]),
            expected,
        )
        == expected
    )


def test_day_and_hour_use_utc_before_and_after_epoch(spark):
    timestamps = [
        utc_timestamp("2024-06-25 23:59:59.999999"),
        utc_timestamp("2024-06-26"),
        utc_timestamp("1969-12-31 23:59:59.999999"),
        utc_timestamp("1970-01-01"),
    ]
    assert evaluate_column_function(
        spark, dates.event_day, timestamps, "timestamp"
    ) == {ts: ts.date() for ts in timestamps}
    assert evaluate_column_function(
        spark, dates.hour_of_day, timestamps, "timestamp"
    ) == {ts: ts.hour for ts in timestamps}


def test_account_age_defaults_to_today(spark):
    signup_date = dates.today() - dt.timedelta(days=3)
    assert evaluate_column_function(
        spark, dates.account_age_days, [signup_date], "date"
    ) == {signup_date: 3}


def test_metrics_round_half_to_even_and_avoid_scientific_notation(spark):
    expected = {
        703.125: "703.12",
        703.375: "703.38",
        180000.0: "180000.0",
        18000000.5: "18000000.5",
        0.004: "0.0",
    }
    assert (
        evaluate_column_function(spark, numbers.metric_text, expected, "double")
        == expected
    )


def test_parses_and_builds_object_keys_and_uris(spark):
    uris = ["s3a://music/raw/a b.csv", "file:/data/a.csv", "a.csv", "archive/"]
    assert evaluate_column_function(spark, paths.uri_bucket, uris) == dict(
        zip(uris, ["music", "", "", ""])
    )
    assert evaluate_column_function(spark, paths.uri_key, uris) == dict(
        zip(uris, ["raw/a b.csv", "data/a.csv", "a.csv", "archive/"])
    )
    assert evaluate_column_function(spark, paths.base_name, uris) == dict(
        zip(uris, ["a b.csv", "a.csv", "a.csv", ""])
    )
    rebuilt_uris = evaluate_column_function(
        spark,
        lambda uri: paths.object_uri(paths.uri_bucket(uri), paths.uri_key(uri), "s3a"),
        uris[:1],
    )
    assert rebuilt_uris == {uris[0]: uris[0]}
    archive_keys = evaluate_column_function(
        spark, lambda key: paths.archive_key(key, RUN_DATE), ["raw/streams/sub/a.csv"]
    )
    assert list(archive_keys.values()) == ["archive/streams/2024-07-15/a.csv"]
