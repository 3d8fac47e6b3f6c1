"""CSV readers and writers. Columns are read as strings; type conversion happens during cleaning."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.errors import ColumnError
from playtally.functions.paths import URI_PATTERN, base_name, uri_key
from playtally.operators.csv_pieces import SplitFiles, assemble_records
from playtally.operators.csv_records import (
    WHOLE_FILES_PER_PARTITION,
    CsvFiles,
    get_max_whole_file_bytes,
)
from playtally.operators.inference import with_inferred_types
from playtally.schemas import PLAYS, Dataset
from playtally.sources.files import read_pieces

# Options for a lossless round trip: quotes are escaped by doubling, and whitespace and backslashes are preserved.
EXACT_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_split_files(files: DataFrame, root: str) -> SplitFiles | None:
    """Read records from the listed large files under `root` in byte-range splits. Return None if there are no files."""
    split_bytes = get_max_whole_file_bytes(files.sparkSession)
    last_split_expr = f"(size_bytes - 1) DIV {split_bytes}"
    if not (num_splits := files.selectExpr(f"sum({last_split_expr} + 1)").first()[0]):
        return None
    splits = files.selectExpr(
        "object_key", f"explode(sequence(0, {last_split_expr})) AS piece"
    )
    num_tasks = num_splits // WHOLE_FILES_PER_PARTITION
    return assemble_records(
        splits,
        lambda selected_splits: read_pieces(
            selected_splits, root, split_bytes, num_tasks
        ),
    )


def scan_csv_files(spark: SparkSession, path: str) -> CsvFiles:
    """Scan a single CSV file, or recursively scan a folder of CSV files."""
    root = storage.get_file_system_root(spark, path)
    key = _object_key(spark, root)
    is_small = F.col("_metadata.file_size") <= get_max_whole_file_bytes(spark)
    small_files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    large_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        ~is_small
    )
    listing = large_files.select(key, F.col("length").alias("size_bytes"))
    return CsvFiles(
        small_files.select(key, F.col("value").alias("content")),
        read_split_files(listing, root),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    exact_names: bool = True,
    name_column: str | None = None,
    dataset: Dataset | None = None,
) -> DataFrame:
    """Read a CSV file or folder into string columns, using the union of all file headers as the schema.

    Values are mapped by each file's own header. A column missing from a file is null for its rows, unless
    `dataset` requires it, in which case `ColumnError` is raised. If `name_column` is given, it defaults to the
    file's base name for files that lack that column.
    """
    files = scan_csv_files(spark, path)
    in_all_files = files.columns(exact_names)
    if "object_key" in in_all_files:
        raise ColumnError(f"{path} uses the reserved column name object_key")
    if dataset and (
        missing_columns := sorted(
            name for name in dataset.columns if not in_all_files.get(name)
        )
    ):
        raise ColumnError(
            f"In {path}, {dataset.name} lacks required columns: {', '.join(missing_columns)}"
        )
    if name_column is None:
        return files.select(list(in_all_files), exact_names).drop("object_key")
    columns = list(in_all_files | {name_column: False})
    df = files.select(columns, exact_names, {name_column: base_name("object_key")})
    return df.fillna({name_column: ""}).drop("object_key")


def read_play_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw plays. `source_file` is the file name unless the file has that column, as merged deliveries do."""
    return read_csv(
        spark, path, exact_names=False, name_column="source_file", dataset=PLAYS
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read with `read_csv`, casting each column to its inferred type and converting NA tokens to null."""
    return with_inferred_types(read_csv(spark, path))


def read_raw(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a raw dataset as Parquet if `path` ends in `.parquet`, otherwise as CSV with required columns validated."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        spark.read.parquet(path)
        if is_parquet
        else read_csv(spark, path, dataset=dataset)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with CSV part files, each with a header."""
    storage.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**EXACT_DIALECT).csv(path)


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_csv`. Its part files are task-sized and share a schema, so a plain scan suffices."""
    return spark.read.options(**EXACT_DIALECT, multiLine=True).csv(path)


def _object_key(spark: SparkSession, root: str) -> Column:
    """Return the URL-decoded path of each row's source file, relative to `root`."""
    root_key = re.match(
        URI_PATTERN, storage.join(storage.qualify_path(spark, root), "")
    )[2]
    full_key = F.url_decode(
        F.replace(uri_key("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(full_key, F.lit(len(root_key) + 1)).alias("object_key")
