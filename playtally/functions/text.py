"""String helpers for detecting missing values and handling delimited lists of names."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values, matching the defaults of pandas' CSV reader.
NA_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def missing_sql(text: str, na_tokens: Collection[str] = NA_TOKENS) -> str:
    """Build a SQL predicate that is true if a value is null, empty or an exact match for an NA token."""
    return f"coalesce({text}, '') IN ({', '.join(map(_sql_literal, ['', *na_tokens]))})"


def is_missing(*texts: str, na_tokens: Collection[str] = NA_TOKENS) -> Column:
    """Check whether any of the values is missing."""
    return F.expr(" OR ".join(missing_sql(text, na_tokens) for text in texts))


def artist_names(artists: str) -> Column:
    """Split a semicolon-delimited string into distinct, trimmed, non-empty artist names."""
    return F.expr(
        f"array_remove(array_distinct(transform(split({artists}, ';'), name -> trim(name))), '')"
    )


def join_names(names: Column | str) -> Column:
    """Sort an array of names and join them into a pipe-delimited string."""
    return F.array_join(F.sort_array(names), "|")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
