"""Parse, validate and deduplicate raw plays, songs and users."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import account_age_days
from playtally.functions.keys import stream_key
from playtally.functions.parsing import parse, parse_sql
from playtally.functions.text import NA_TOKENS, is_missing
from playtally.operators.columns import (
    cast_columns,
    add_pushdown_barrier,
    normalize_column_names,
    require_columns,
    tag_record_type,
)
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAYS, SONGS, USERS, Dataset
from playtally.scratch import materialize
from playtally.session import ensure_parallelism


def drop_incomplete_rows(
    raw_df: DataFrame, dataset: Dataset, na_tokens: Collection[str] = NA_TOKENS
) -> DataFrame:
    """Check that all of the dataset's columns exist, and drop rows with a missing value in any of them."""
    return require_columns(raw_df, dataset.columns, dataset.name).filter(
        ~is_missing(*dataset.columns, na_tokens=na_tokens)
    )


def parse_rows(
    raw_df: DataFrame, dataset: Dataset, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `passthrough_columns` followed by the dataset's parsed columns. No rows are dropped."""
    normalized = require_columns(
        normalize_column_names(raw_df),
        [*passthrough_columns, *dataset.columns],
        dataset.name,
    )
    return cast_columns(normalized, dataset.rules, passthrough_columns)


def clean_plays(raw_df: DataFrame) -> DataFrame:
    """Parse plays, drop invalid rows, deduplicate within each `source_file`, and add the record type and key."""
    valid_plays = add_pushdown_barrier(
        parse_rows(raw_df, PLAYS, ["source_file"])
    ).dropna(subset=PLAYS.columns)
    return _add_record_type_and_key(valid_plays.distinct())


def clean_plays_with_counts(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `clean_plays` result and `records_read` and `plays_stored` per `source_file`, in one input scan."""
    is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PLAYS.columns))
    parsed = add_pushdown_barrier(parse_rows(raw_df, PLAYS, ["source_file"]))
    row_counts = materialize(parsed.groupBy(*parsed.columns).count())
    file_counts = row_counts.groupBy("source_file").agg(
        F.sum("count").alias("records_read"), F.count_if(is_valid).alias("plays_stored")
    )
    return (
        _add_record_type_and_key(row_counts.filter(is_valid).drop("count")),
        file_counts,
    )


def _add_record_type_and_key(plays: DataFrame) -> DataFrame:
    return tag_record_type(plays, PLAYS.record_type).withColumn("uuid", stream_key())


def get_rejected_plays(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `clean_plays` rejects, with their raw values and rejection `reasons`.

    A reason is `null_<column>` for a missing value and `bad_<column>` for one that fails to parse.
    """
    rejection_reasons = [
        F.when(parse(name, "text").isNull(), f"null_{name}").when(
            parse(name, rule).isNull(), f"bad_{name}"
        )
        for name, rule in PLAYS.rules.items()
    ]
    raw_plays = normalize_column_names(raw_df).select("source_file", *PLAYS.columns)
    return raw_plays.withColumn("reasons", F.concat_ws(",", *rejection_reasons)).filter(
        F.col("reasons") != ""
    )


def clean_songs(raw_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Parse songs and deduplicate by track, or by track and load if `per` names the columns identifying a load.

    The row with the lowest numeric `id` is kept. The other columns break ties, so the result is independent
    of row order. A track is dropped if its retained row has no title.
    """
    songs = parse_rows(ensure_parallelism(raw_df), SONGS, per)
    deduplicated = deduplicate_by_key(
        songs,
        [*per, "track_id"],
        _nulls_last_sql(parse_sql("id", "int"), *SONGS.columns),
    )
    return tag_record_type(
        deduplicated.filter("track_id IS NOT NULL AND track_name IS NOT NULL"),
        SONGS.record_type,
    )


def clean_users(
    raw_df: DataFrame, run_date: dt.date | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Parse users, deduplicate by user (and load, if `per` is given), and add the account age as of `run_date`.

    Rows without an id, name or sign-up date are dropped first. Of the rest, the earliest sign-up is kept.
    """
    users = add_pushdown_barrier(parse_rows(raw_df, USERS, per)).dropna(
        subset=["user_id", "user_name", "created_at"]
    )
    earliest_first = _nulls_last_sql(
        "created_at", "user_name", "user_age", "user_country"
    )
    deduplicated = deduplicate_by_key(users, [*per, "user_id"], earliest_first)
    with_account_age = deduplicated.withColumn(
        "account_age_days", account_age_days("created_at", run_date)
    )
    return tag_record_type(with_account_age, USERS.record_type)


def _nulls_last_sql(*columns: str) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)
