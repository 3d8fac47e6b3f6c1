"""Strict parsers from strings to typed values. Malformed input yields null instead of raising an error.

Spark's casts accept values that are invalid in source files (`2024`, `Infinity`, `1f`, a trailing tab), so
each parser validates the format first and relies on the cast only for the range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = (
    r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)

_FIXED_POINT_PATTERN = r"^ *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Accepted boolean literals.
_BOOLEAN_PATTERN = r"^ *(?i:true|t|yes|y|1|false|f|no|n|0) *\z"


def parse(text: str, rule: str) -> Column:
    """Parse a string column using a rule: `text`, `folded`, `int`, `double`, `boolean`, `timestamp` or `date`."""
    return F.expr(parse_sql(text, rule))


def parse_sql(text: str, rule: str) -> str:
    """Return the `parse` expression as a SQL string."""
    return _PARSERS[rule](text)


def _parse_text(text: str) -> str:
    """Convert empty strings to null, as for empty CSV fields, and leave other values unchanged."""
    return f"nullif({text}, '')"


def _parse_normalized_text(text: str) -> str:
    """Trim and lowercase a string. Empty strings become null, but strings of only spaces become empty."""
    return f"CASE WHEN {text} != '' THEN lower(trim({text})) END"


def _parse_int(text: str) -> str:
    """Parse a 32-bit integer, truncating any fractional part because exports often write 12 as `12.0`."""
    integer_part = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {text} RLIKE r'{_FIXED_POINT_PATTERN}' THEN try_cast({integer_part} AS INT) END"


def _parse_double(text: str) -> str:
    """Parse a finite double in decimal or scientific notation."""
    # Modulo infinity leaves finite values unchanged and turns overflows into NaN, so only one cast is needed.
    finite_value = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {finite_value} END"


def _parse_boolean(text: str) -> str:
    """Parse a case-insensitive boolean."""
    return f"CASE WHEN {text} RLIKE r'{_BOOLEAN_PATTERN}' THEN try_cast({text} AS BOOLEAN) END"


def _parse_timestamp(text: str) -> str:
    """Parse an ISO date with optional time, fractional seconds and offset. Defaults to midnight and UTC."""
    return rf"""try_cast(trim({text}) || CASE
        WHEN {text} RLIKE r'^ *{_DATE_PATTERN}{_TIME_PATTERN} *\z' THEN 'Z'
        WHEN {text} RLIKE r'^ *{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN} *\z' THEN ''
        WHEN {text} RLIKE r'^ *{_DATE_PATTERN} *\z' THEN 'T00:00:00Z'
    END AS TIMESTAMP)"""


def _parse_date(text: str) -> str:
    """Parse an ISO date, ignoring any trailing time component."""
    return rf"CASE WHEN {text} RLIKE r'^ *{_DATE_PATTERN}(?:[ T]|\z)' THEN try_cast(left(ltrim({text}), 10) AS DATE) END"


_PARSERS = {
    "text": _parse_text,
    "folded": _parse_normalized_text,
    "int": _parse_int,
    "double": _parse_double,
    "boolean": _parse_boolean,
    "timestamp": _parse_timestamp,
    "date": _parse_date,
}
