"""Validate and classify pending files using only their listing.

A listing has `object_key`, `modified_at` and `size_bytes`, plus `first_line` for header validation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.csv_text import header_names
from playtally.functions.paths import (
    ARCHIVE_PREFIX,
    CSV_SUFFIX,
    base_name,
    parent_prefix,
)
from playtally.functions.text import join_names
from playtally.operators.joins import lookup
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAYS

NEWEST_FIRST = "modified_at DESC, object_key"
OLDEST_FIRST = "modified_at, object_key"


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files whose key ends in `.csv` (case-sensitive)."""
    return files.filter(F.col("object_key").endswith(CSV_SUFFIX))


def get_latest_file(files: DataFrame) -> DataFrame:
    """Return the most recently modified file, or an empty DataFrame if there are no files."""
    return files.orderBy(F.desc("modified_at"), "object_key").limit(1)


def diff_headers(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Replace `first_line` with the arrays `missing` and `extras`. Names are compared as sets, by exact match."""
    actual_names = F.expr(header_names("first_line"))
    expected_names = F.lit(list(expected))
    differences = {
        "missing": F.array_except(expected_names, actual_names),
        "extras": F.array_except(actual_names, expected_names),
    }
    return files.withColumns(differences).drop("first_line")


def validate_headers(
    files: DataFrame, expected: Sequence[str] = tuple(PLAYS.columns)
) -> DataFrame:
    """Add `ok`, true if a header has exactly the expected names, and list the `missing` and `extras`."""
    return diff_headers(files, expected).withColumns(
        {
            "ok": F.size("missing") + F.size("extras") == 0,
            "missing": join_names("missing"),
            "extras": join_names("extras"),
        }
    )


def check_column_presence(
    files: DataFrame, headers: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Report whether each required `column_name` is `present` in each file's parsed header `names`."""
    file_columns = files.join(headers, "object_key", "left").withColumn(
        "column_name", F.explode(F.lit(list(required)))
    )
    return file_columns.selectExpr(
        "object_key",
        "column_name",
        "array_contains(names, column_name) IS TRUE AS present",
    )


def archived_names(archive: DataFrame) -> DataFrame:
    """Return the `file_name` of every archived play file, across all dates."""
    play_files = archive.filter(F.col("object_key").startswith(ARCHIVE_PREFIX))
    return play_files.select(base_name("object_key").alias("file_name"))


def filter_unprocessed_files(files: DataFrame, processed_names: DataFrame) -> DataFrame:
    """Add `file_name` and exclude files whose name was already processed. No file is opened."""
    return files.withColumn("file_name", base_name("object_key")).join(
        processed_names, "file_name", "left_anti"
    )


def validate_files(files: DataFrame, processed_names: DataFrame) -> DataFrame:
    """Validate headers, and add `file_name` and a `known` flag for names that were already processed."""
    validated = validate_headers(files).withColumn("file_name", base_name("object_key"))
    processed = processed_names.distinct().withColumn("known", F.lit(True))
    return lookup(validated, processed, "file_name").fillna({"known": False})


def classify_files(
    files: DataFrame, processed_names: DataFrame, order_by: str = NEWEST_FIRST
) -> DataFrame:
    """Assign each play file the first matching `status`.

    - `ignored`: not a CSV file.
    - `rejected`: invalid header.
    - `archived`: its name was already processed.
    - `superseded`: another pending file with the same name ranks first in `order_by` (the newest by default).
    - `load`: none of the above.
    """
    skip_status = (
        F.when(~F.col("object_key").endswith(CSV_SUFFIX), "ignored")
        .when(~F.col("ok"), "rejected")
        .when(F.col("known"), "archived")
    )
    classified = (
        validate_files(files, processed_names)
        .withColumn("status", skip_status)
        .drop("ok", "known")
    )
    files_to_load = deduplicate_by_key(
        classified.filter(F.col("status").isNull()), ["file_name"], order_by
    )
    status = F.coalesce(
        "status", F.when(F.col("chosen"), "load").otherwise("superseded")
    )
    return (
        _flag_files(classified, files_to_load, ["object_key"], "chosen")
        .withColumn("status", status)
        .drop("chosen")
    )


def build_manifest(inbox: DataFrame, archive: DataFrame) -> DataFrame:
    """List every inbox and archive file with its folder and name, flagging the newest in each folder."""
    objects = inbox.withColumn("area", F.lit("inbox")).unionByName(
        archive.withColumn("area", F.lit("archive")), allowMissingColumns=True
    )
    files = objects.filter(~F.col("object_key").endswith("/")).select(
        "area",
        "object_key",
        parent_prefix("object_key").alias("folder"),
        base_name("object_key").alias("file_name"),
        "modified_at",
        "size_bytes",
    )
    latest_files = deduplicate_by_key(files, ["area", "folder"], NEWEST_FIRST)
    return _flag_files(files, latest_files, ["area", "object_key"], "is_newest")


def _flag_files(
    files: DataFrame, subset: DataFrame, join_key: list[str], flag_column: str
) -> DataFrame:
    """Flag the files in `subset`. Uses a join because a window would shuffle a whole folder to one task."""
    return files.join(
        subset.select(*join_key, F.lit(True).alias(flag_column)), join_key, "left"
    ).fillna({flag_column: False})
