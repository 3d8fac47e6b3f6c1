"""Parse CSV files that are too large for one task, reading them in line-aligned pieces.

Pieces use the same grammar as small files, so the parsed records do not depend on file size. The only context a piece
needs is whether it begins or ends inside a quoted value, which is derived from a few flags on each piece of the file.
The only data records that are shuffled are those that span a piece boundary.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import csv_text
from playtally.operators.joins import lookup
from playtally.scratch import materialize

_TEXT_SQL = (
    f"if(piece = 0, {csv_text.strip_byte_order_mark('content')}, content) AS text"
)

# Prepend an opening quote so that the piece parses as the continuation of a quoted value.
_QUOTE_PREFIXED_TEXT_SQL = """('"' || text)"""


@dataclass(frozen=True)
class SplitFiles:
    """Large CSV files split into `pieces`.

    `headers` holds each file's column `names`; `rejoined` holds each `record` reassembled across piece boundaries.
    """

    headers: DataFrame
    pieces: DataFrame
    rejoined: DataFrame
    with_content: Callable[[DataFrame], DataFrame]

    def data(self, *header_exprs: Column) -> DataFrame:
        """Return each data `record` with its `object_key` and `header_exprs` evaluated on its file's `names`."""
        header_values = self.headers.select("object_key", *header_exprs)
        parts = _split_into_records(
            self.with_content(lookup(self.pieces, header_values, "object_key", "inner"))
        )
        complete = parts.filter("NOT (continues OR is_unfinished OR is_header)").select(
            *header_values.columns, "record"
        )
        return complete.unionByName(self.rejoined.join(header_values, "object_key"))


def assemble_records(
    pieces: DataFrame, with_content: Callable[[DataFrame], DataFrame]
) -> SplitFiles:
    """Extract file headers and reassemble the records that span piece boundaries.

    `pieces` has an `object_key` and a zero-based `piece` index. `with_content` adds the `content` column
    to any DataFrame of such pieces.
    """
    pieces = materialize(_with_quoting_states(with_content(pieces)))
    boundary_parts = _split_into_records(
        with_content(pieces.filter("has_header OR begins_inside OR ends_inside"))
    )
    assembled = materialize(
        boundary_parts.filter("continues OR is_unfinished OR is_header")
        .groupBy(
            "object_key",
            F.expr("if(continues, continued_piece, piece)"),
            F.expr("continues OR is_unfinished"),
        )
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.expr("collect_list(struct(piece, record)) AS parts"),
        )
        .selectExpr(
            "object_key",
            "is_header",
            "array_join(sort_array(parts).record, '') AS record",
        )
    )
    headers = assembled.filter("is_header").selectExpr(
        "object_key", f"{csv_text.header_names('record')} AS names"
    )
    return SplitFiles(
        headers,
        pieces,
        assembled.filter("NOT is_header").drop("is_header"),
        with_content,
    )


def _with_quoting_states(pieces: DataFrame) -> DataFrame:
    """Compute whether each piece `begins_inside` or `ends_inside` a quoted value, and where that record started.

    A quote at the start of a field is pending until the next unescaped quote, and counts as an opening quote only if
    that next quote ends a field. Each piece either sets, preserves or toggles the pending state. The state after a
    piece is therefore the last value set, inverted once for each toggle since.
    """
    asc_window, desc_window = (
        f"OVER (PARTITION BY object_key ORDER BY piece {order})"
        for order in ("ASC", "DESC")
    )
    has_pending_quote = csv_text.ends_after_opening_quote
    return (
        pieces.selectExpr("object_key", "piece", _TEXT_SQL)
        .selectExpr(
            "*",
            f"{csv_text.has_valid_closing_quote('text')} AS closes",
            f"{has_pending_quote('text')} AS opens",
        )
        .selectExpr(
            "object_key",
            "piece",
            "closes",
            "opens",
            f"closes IS NULL OR if(closes, {has_pending_quote(_QUOTE_PREFIXED_TEXT_SQL)}, opens) AS stays_open",
            f"closes IS NULL OR {has_pending_quote(_QUOTE_PREFIXED_TEXT_SQL, in_first_record=True)} AS ends_no_record",
            f"{csv_text.first_record('text')} != '' AS has_record",
        )
        .selectExpr("*", f"count_if(opens AND NOT stays_open) {asc_window} AS turns")
        .selectExpr(
            "*",
            f"last(if(opens = stays_open, int(opens) + turns, NULL), true) {asc_window} AS fixed",
        )
        .selectExpr(
            "*",
            f"lag((coalesce(fixed, 0) + turns) % 2 = 1, 1, false) {asc_window} AS pending",
        )
        .selectExpr(
            "*",
            f"last(if(closes, pending, closes), true) {desc_window} IS TRUE AS begins_inside",
        )
        .selectExpr(
            "*",
            f"max(if(begins_inside AND ends_no_record, NULL, piece)) {asc_window} AS last_start",
        )
        .selectExpr(
            "object_key",
            "piece",
            "begins_inside",
            f"lead(begins_inside, 1, false) {asc_window} AS ends_inside",
            f"lag(last_start) {asc_window} AS continued_piece",
            f"has_record AND count_if(has_record) {asc_window} = 1 AS has_header",
        )
    )


def _split_into_records(pieces: DataFrame) -> DataFrame:
    """Split each piece into records. The first may continue an earlier record, and the last may be incomplete."""
    records_sql = f"if(ends_inside, {csv_text.split_truncated_records('text')}, {csv_text.split_records('text')})"
    return (
        pieces.selectExpr("*", _TEXT_SQL)
        .withColumn(
            "text", F.expr(f"if(begins_inside, {_QUOTE_PREFIXED_TEXT_SQL}, text)")
        )
        .selectExpr("*", f"{records_sql} AS parts")
        .selectExpr("* EXCEPT (content, text)", "size(parts) AS part_count")
        .selectExpr("* EXCEPT (parts)", "posexplode(parts) AS (place, part)")
        .selectExpr(
            "*",
            "begins_inside AND place = 0 AS continues",
            "ends_inside AND place = part_count - 1 AS is_unfinished",
            "has_header AND place = 0 AS is_header",
            "if(begins_inside AND place = 0, substr(part, 2), part) AS record",
        )
    )
