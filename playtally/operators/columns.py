"""Renaming, checking, casting and tagging columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.errors import ColumnError
from playtally.functions.parsing import parse_sql
from playtally.functions.text import quoted


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Lower-case and trim the column names. Names that would collide are an error."""
    names = [name.lower().strip() for name in rows.columns]
    collisions = sorted(name for name, uses in Counter(names).items() if uses > 1)
    if collisions:
        raise ColumnError(f"Several columns are named {', '.join(collisions)}")
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(rows: DataFrame, required: Iterable[str], label: str) -> DataFrame:
    """Return `rows` if it has every required column, spelled exactly. Extra columns pass."""
    absent = sorted(set(required).difference(rows.columns))
    if absent:
        raise ColumnError(f"{label} lacks required columns: {', '.join(absent)}")
    return rows


def cast_columns(
    rows: DataFrame, rules: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """The `keep` columns, then text columns parsed by their rules. Values that do not parse become null."""
    parsed = [
        f"{parse_sql(quoted(name), rule)} AS {quoted(name)}"
        for name, rule in rules.items()
    ]
    return rows.selectExpr(*map(quoted, keep), *parsed)


def tag_record_type(rows: DataFrame, record_type: str) -> DataFrame:
    """Mark every row as a play, song or user, so that the kinds can share a table."""
    return rows.withColumn("record_type", F.lit(record_type))


def filter_record_type(rows: DataFrame, record_type: str) -> DataFrame:
    """Keep the rows that carry exactly this tag."""
    return rows.filter(F.col("record_type") == record_type)


def compute_fingerprint(rows: DataFrame, columns: Sequence[str]) -> str:
    """A short text that changes when any value in the columns does, whatever the row order."""
    count, digest = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(F.to_json(F.struct(*columns))))
    ).first()
    return f"{count}:{digest}"


def add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """The same rows, behind a step that later filters cannot be pushed through.

    A filter on a parsed column is otherwise rewritten in terms of the raw text, which parses it again.
    """
    return rows.selectExpr("inline(array(struct(*)))")
