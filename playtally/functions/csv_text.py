"""SQL expressions for parsing CSV: comma delimiters, double quotes escaped by doubling, and literal backslashes.

Quotes are special only at field boundaries, so a stray quote cannot consume the records that follow it.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"'

_LINE_END = r"\r?(?:\n|\z)"
_FIELD = rf"(?:{_QUOTED}(?=,|{_LINE_END})|[^,\n]*+)"
_RECORD = rf"(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+\r?"

# A file chunk may end inside a quoted value.
_UNCLOSED = rf'"{_INSIDE_QUOTES}\z'
_CLOSED_FIELD = rf"(?!{_UNCLOSED}){_FIELD}"
_ANY_FIELD = rf"(?:{_UNCLOSED}|{_FIELD})"
_FULL_OR_PARTIAL_RECORD = rf"(?!{_LINE_END}){_ANY_FIELD}(?:,{_ANY_FIELD})*+\r?"


def strip_byte_order_mark(text: str) -> str:
    """Strip the leading byte order mark (BOM) that some editors add."""
    return rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def split_records(text: str) -> str:
    """Split a whole file into records, skipping empty lines. CRLF records keep their trailing carriage return."""
    lines = rf"array_remove(array_remove(split({text}, '\n'), ''), '\r')"
    return f"""if(contains({text}, '"'), regexp_extract_all({text}, r'{_RECORD}', 0), {lines})"""


def first_record(text: str) -> str:
    """Extract the first record without splitting the rest, or an empty string if there are no records."""
    return f"regexp_extract({text}, r'{_RECORD}', 0)"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving any enclosing quotes."""
    quote_aware_split = (
        f"regexp_extract_all({record} || ',', r'({_QUOTED}|[^,]*+),', 1)"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty values become null."""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def header_names(header: str) -> str:
    """Parse the column names in a header line without normalising them. An empty line yields an empty array."""
    record = strip_carriage_return(header)
    return f"if({record} = '', array(), transform({split_fields(record)}, name -> coalesce({unquote('name')}, '')))"


def split_truncated_records(text: str) -> str:
    """Like `split_records`, but for text known to end inside a quoted value. The last record is partial."""
    return f"regexp_extract_all({text}, r'{_FULL_OR_PARTIAL_RECORD}', 0)"


def ends_after_opening_quote(text: str, in_first_record: bool = False) -> str:
    """Check whether the text ends inside an unclosed quoted field."""
    separator = "," if in_first_record else r"\r?[,\n]"
    return rf"""(contains({text}, '"') AND {text} RLIKE r'\A(?:{_CLOSED_FIELD}{separator})*+{_UNCLOSED}')"""


def has_valid_closing_quote(text: str) -> str:
    """Check whether the first unescaped quote is followed by a comma or line end. Null if there is no such quote."""
    return rf"""CASE WHEN contains({text}, '"') AND {text} RLIKE r'\A{_INSIDE_QUOTES}"'
        THEN {text} RLIKE r'\A{_INSIDE_QUOTES}"(?:,|{_LINE_END})' END"""
