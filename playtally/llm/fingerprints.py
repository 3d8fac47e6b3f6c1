"""Document fingerprints for identifying the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph's digest is added
to one cell in each of three rows. Subtracting two tables cancels the shared paragraphs, so the required size depends
on the difference, not on the texts. Decoding works by peeling: a pure cell holds exactly one digest, and removing
that digest from its other cells can make those pure in turn.

These column expressions use only built-in functions and evaluate each row independently. A paragraph is a non-blank
line with surrounding whitespace trimmed. Order and duplicates are ignored, and null is treated as empty text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.llm.corpus import let

NUM_HASHES = 3

# Cells per row. A 24-cell table almost always decodes five differing paragraphs, and usually a dozen.
DEFAULT_WIDTH = 8

# The width grows by this factor after each failed decode. The last attempt fits tens of millions of paragraphs.
GROWTH_FACTOR = 4
MAX_ATTEMPTS = 12

# A lightly loaded table peels in a few rounds. Exceeding this limit counts as a failure and is retried at a larger width.
PEELING_ROUNDS = 24

_DIFFERENCE_SCHEMA = "struct<solved: boolean, width: int, removed: array<long>, added: array<long>, likeness: double>"
_PARAGRAPH = r"\S(?:[^\r\n]*\S)?"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 63-bit digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), 0)
    return F.array_distinct(
        F.transform(
            paragraphs, lambda paragraph: F.shiftrightunsigned(F.xxhash64(paragraph), 1)
        )
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialise a text's table as comma-separated cells, each `count:digest:checksum` in hex, or blank if empty."""

    def serialize_cell(cell: Column) -> Column:
        return F.when(cell.n == 0, "").otherwise(
            F.concat_ws(":", F.hex(cell.n), F.hex(cell.digest), F.hex(cell.check))
        )

    return F.array_join(
        F.transform(_build_table(_paragraph_items(text), F.lit(width)), serialize_cell),
        ",",
    )


def fingerprint_difference(old: Column | str, new: Column | str) -> Column:
    """Compare two stored fingerprints of the same width, without needing the original texts.

    Returns a struct of `solved`, `width`, the sorted `removed` and `added` digests, and `likeness`: the Jaccard
    similarity of the paragraph sets, which is 1 for two empty texts. The last three are null unless `solved` is true.
    """

    def parse_cell(serialized: Column) -> Column:
        fields = F.split(F.when(serialized == "", "0:0:0").otherwise(serialized), ":")
        return let(
            fields,
            lambda parts: _cell(
                *[F.conv(parts[i], 16, 10).cast("long") for i in range(3)]
            ),
        )

    def compare_tables(tables: Column) -> Column:
        same_width = F.size(tables[0]) == F.size(tables[1])
        mismatch_error = F.raise_error(
            "Fingerprints of different widths cannot be compared"
        )
        return F.when(~same_width, mismatch_error).when(
            same_width, _decode_difference(tables[0], tables[1])
        )

    return let(
        F.transform(
            F.array(old, new),
            lambda serialized: F.transform(F.split(serialized, ","), parse_cell),
        ),
        compare_tables,
    )


def version_difference(
    old_text: Column | str, new_text: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute the `fingerprint_difference` of two texts, retrying with wider fingerprints until decoding succeeds."""
    widths = F.lit([width * GROWTH_FACTOR**attempt for attempt in range(MAX_ATTEMPTS)])

    def decode_with_retries(versions: Column) -> Column:
        def try_decode(result: Column, cells_per_row: Column) -> Column:
            tables = F.transform(
                versions, lambda items: _build_table(items, cells_per_row)
            )
            return F.when(result.solved, result).otherwise(
                let(tables, lambda pair: _decode_difference(pair[0], pair[1]))
            )

        return F.aggregate(widths, F.lit(None).cast(_DIFFERENCE_SCHEMA), try_decode)

    return let(
        F.transform(F.array(old_text, new_text), _paragraph_items), decode_with_retries
    )


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    """Build a cell from an item count, the XOR of the digests and the XOR of the checksums. An item is a one-item cell."""
    return F.struct(
        count.cast("long").alias("n"),
        digest.cast("long").alias("digest"),
        checksum.cast("long").alias("check"),
    )


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    return _cell(
        cell.n + sign * other.n,
        cell.digest.bitwiseXOR(other.digest),
        cell.check.bitwiseXOR(other.check),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _paragraph_items(text: Column) -> Column:
    return F.transform(
        paragraph_digests(text),
        lambda digest: _cell(F.lit(1), digest, _checksum(digest)),
    )


def _cell_index(digest: Column, row: int, width: Column) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(row)), width) + row * width


def _build_table(items: Column, width: Column) -> Column:
    """Insert `items` into a new table and return its cells.

    Each entry packs a cell index and a 1-based item number. Sorting the entries groups items by cell, which avoids
    scanning all items for every cell. Each cell also gets a sentinel with item number 0 that marks where it starts.
    """
    empty_cell = _cell(F.lit(0), F.lit(0), F.lit(0))
    radix = 1 << 32

    def insert_items(items: Column) -> Column:
        def build_row_entries(row: int) -> Column:
            return F.transform(
                items,
                lambda item, index: _cell_index(item.digest, row, width) * radix
                + index
                + 1,
            )

        def build_cells(entries: Column) -> Column:
            def add_item(cell: Column, position: Column) -> Column:
                return let(
                    items[(entries[position] % radix - 1).cast("int")],
                    lambda item: _combine_cells(cell, item, 1),
                )

            def aggregate_cell(offset: Column, next_offset: Column) -> Column:
                combined = F.aggregate(
                    F.sequence(offset + 1, next_offset - 1), empty_cell, add_item
                )
                return F.when(next_offset > offset + 1, combined).otherwise(empty_cell)

            sentinel_offsets = F.filter(
                F.sequence(F.lit(0), F.size(entries) - 1),
                lambda i: entries[i] % radix == 0,
            )
            cell_numbers = F.sequence(F.lit(1), (NUM_HASHES * width).cast("int"))
            return let(
                sentinel_offsets,
                lambda offsets: F.transform(
                    cell_numbers, lambda i: aggregate_cell(offsets[i - 1], offsets[i])
                ),
            )

        sentinels = F.transform(
            F.sequence(F.lit(0), NUM_HASHES * width),
            lambda cell_index: cell_index * radix,
        )
        return let(
            F.sort_array(
                F.concat(sentinels, *map(build_row_entries, range(NUM_HASHES)))
            ),
            build_cells,
        )

    return let(items, insert_items)


def _subtract_tables(cells: Column, other_cells: Column) -> Column:
    return F.zip_with(
        cells, other_cells, lambda cell, other: _combine_cells(cell, other, -1)
    )


def _pure_cell_items(cells: Column, width: Column) -> Column:
    """Return the items in pure (single-item) cells, deduplicated by keeping each item's first pure cell."""

    def is_first_pure_cell(cell: Column, index: Column) -> Column:
        cell_indices = F.array(
            *[
                _cell_index(cell.digest, row, width).cast("int")
                for row in range(NUM_HASHES)
            ]
        )
        first_index = F.get(F.filter(cell_indices, lambda i: cells[i] == cell), 0)
        return (
            (F.abs(cell.n) == 1)
            & (cell.check == _checksum(cell.digest))
            & (first_index == index)
        )

    return F.filter(cells, is_first_pure_cell)


def _decode_difference(old: Column, new: Column) -> Column:
    """Subtract two tables and decode the difference by peeling. A count of 1 means removed, and -1 means added."""
    width = (F.size(old) / NUM_HASHES).cast("int")

    def build_state(cells: Column, peeled: Column) -> Column:
        return let(
            cells,
            lambda remaining: F.struct(
                remaining.alias("cells"),
                _pure_cell_items(remaining, width).alias("lone"),
                peeled.alias("peeled"),
            ),
        )

    def peel(state: Column, _: Column) -> Column:
        next_state = build_state(
            _subtract_tables(state.cells, _build_table(state.lone, width)),
            F.concat(state.peeled, state.lone),
        )
        return F.when(F.size(state.lone) == 0, state).otherwise(next_state)

    def build_result(final_state: Column) -> Column:
        removed = F.filter(final_state.peeled, lambda item: item.n > 0)["digest"]
        added = F.filter(final_state.peeled, lambda item: item.n < 0)["digest"]
        old_count = (
            F.aggregate(old["n"], F.lit(0.0), lambda total, n: total + n) / NUM_HASHES
        )
        similarity = F.coalesce(
            F.try_divide(old_count - F.size(removed), old_count + F.size(added)),
            F.lit(1.0),
        )
        return let(
            F.forall(
                final_state.cells,
                lambda cell: (cell.n == 0) & (cell.digest == 0) & (cell.check == 0),
            ),
            lambda solved: F.struct(
                solved.alias("solved"),
                width.alias("width"),
                F.when(solved, F.sort_array(removed)).alias("removed"),
                F.when(solved, F.sort_array(added)).alias("added"),
                F.when(solved, similarity).alias("likeness"),
            ),
        )

    rounds = F.sequence(F.lit(1), F.lit(PEELING_ROUNDS))
    return F.aggregate(
        rounds,
        build_state(_subtract_tables(old, new), F.slice(old, 1, 0)),
        peel,
        build_result,
    )
