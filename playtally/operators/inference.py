"""Infer column types from strings, treating NA tokens as nulls. All values are scanned, without sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from playtally.functions.text import missing_sql, quoted
from playtally.operators.columns import add_pushdown_barrier
from playtally.operators.csv_records import CsvFiles, field_value_sql

_VALUE_KIND_SQL = rf"""CASE
    WHEN {missing_sql("value")} THEN 'missing'
    WHEN value RLIKE r'{INTEGER_PATTERN}' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'whole'
    WHEN value RLIKE r'{DECIMAL_PATTERN}' THEN 'decimal'
    WHEN value RLIKE r'^(?i:true|false)\z' THEN 'truth'
    ELSE 'text' END"""

_COLUMN_TYPE_SQL = """CASE
    WHEN every(kind = 'whole') THEN 'bigint'
    WHEN every(kind IN ('missing', 'whole', 'decimal')) THEN 'double'
    WHEN every(kind IN ('missing', 'truth')) THEN 'boolean'
    ELSE 'string' END"""


def infer_types(cells: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute `missing_values` and `inferred_type` for the `value` column in each group.

    Integers are inferred as `bigint` only if no value is missing, matching tools without nullable integers.
    """
    return (
        add_pushdown_barrier(
            cells.selectExpr(*group_columns, f"{_VALUE_KIND_SQL} AS kind")
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("count_if(kind = 'missing') AS missing_values"),
            F.expr(f"{_COLUMN_TYPE_SQL} AS inferred_type"),
        )
    )


def infer_file_column_types(files: CsvFiles) -> DataFrame:
    """Return one row per file and column with its inferred type, to detect schema drift between files."""
    column_key = ["object_key", "index"]
    cells = (
        files.data(F.size("names").alias("width"))
        .selectExpr("*", "explode(sequence(0, width - 1)) AS index")
        .selectExpr(*column_key, f"{field_value_sql('index')} AS value")
    )
    return (
        files.headers()
        .select("object_key", F.posexplode("names").alias("index", "column_name"))
        .join(infer_types(cells, column_key), column_key, "left")
        .fillna({"missing_values": 0, "inferred_type": "string"})
        .selectExpr(
            "object_key",
            "index + 1 AS column_no",
            "column_name",
            "missing_values",
            "inferred_type",
        )
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, converting NA tokens to null."""
    columns = [quoted(name) for name in df.columns]
    cells = df.select(F.posexplode(F.array(*columns)).alias("index", "value"))
    type_by_index = dict(
        infer_types(cells, ["index"]).select("index", "inferred_type").collect()
    )
    return df.selectExpr(
        *[
            f"cast(if({missing_sql(name)}, NULL, {name}) AS {type_by_index.get(index, 'string')}) AS {name}"
            for index, name in enumerate(columns)
        ]
    )
