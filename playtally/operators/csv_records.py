"""Parse multiple CSV files, resolving columns against each file's own header.

Spark's CSV source maps all files to one header by position, which silently swaps values when producers
order their columns differently. Files are therefore read as text and parsed here with built-in functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import csv_text
from playtally.operators.columns import add_pushdown_barrier
from playtally.operators.csv_pieces import SplitFiles
from playtally.session import get_max_partition_bytes

# Parsing a file takes several times its size in memory, so the maximum partition size is divided by this factor.
WHOLE_FILES_PER_PARTITION = 16


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for reading a file as one value, also the piece size for larger files (default 8 MiB)."""
    return max(get_max_partition_bytes(spark) // WHOLE_FILES_PER_PARTITION, 1)


@dataclass(frozen=True)
class CsvFiles:
    """CSV input: `small` files as `object_key` and `content` rows, which need no shuffle, plus any `large` files."""

    small: DataFrame
    large: SplitFiles | None = None

    def headers(self) -> DataFrame:
        """Return each file's `object_key` and column `names`. An empty file yields either no names or no row."""
        raw_headers = self._texts().selectExpr(
            "object_key", f"{csv_text.first_record('text')} AS header"
        )
        headers = raw_headers.selectExpr(
            "object_key", f"{csv_text.header_names('header')} AS names"
        )
        return (
            headers
            if self.large is None
            else headers.unionByName(self.large.headers.select(*headers.columns))
        )

    def data(self, *header_exprs: Column) -> DataFrame:
        """Return the `fields` of every data record, with `header_exprs` evaluated once per file on its `names`."""
        records = (
            self._texts()
            .selectExpr("object_key", f"{csv_text.split_records('text')} AS records")
            .selectExpr("*", f"{csv_text.header_names('get(records, 0)')} AS names")
            .select("object_key", "records", *header_exprs)
            .selectExpr("*", "explode(slice(records, 2, size(records))) AS record")
            .drop("records")
        )
        if self.large is not None:
            records = records.unionByName(self.large.data(*header_exprs))
        trimmed = records.withColumn(
            "record", F.expr(csv_text.strip_carriage_return("record"))
        )
        return add_pushdown_barrier(
            trimmed.withColumn("fields", F.expr(csv_text.split_fields("record"))).drop(
                "record"
            )
        )

    def columns(self, exact_names: bool = False) -> dict[str, bool]:
        """Map each column name to whether it appears in every header, ordered by its lowest header position."""
        headers = self.headers().select(
            F.array_distinct(_header_names(exact_names)).alias("names")
        )
        # Append a null sentinel to every header; its count is the total number of headers.
        column_stats = (
            add_pushdown_barrier(headers)
            .filter(F.size("names") > 0)
            .selectExpr("posexplode(concat(names, array(NULL))) AS (place, name)")
            .groupBy("name")
            .agg(F.min("place").alias("place"), F.count("*").alias("files"))
            .collect()
        )
        file_count = max((row.files for row in column_stats), default=0)
        sorted_stats = sorted(
            (row for row in column_stats if row.name is not None),
            key=lambda row: (row.place, row.name),
        )
        return {row.name: row.files == file_count for row in sorted_stats}

    def select(
        self,
        columns: Sequence[str],
        exact_names: bool = False,
        defaults: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Select `object_key` and the given string columns, resolved against each file's own header.

        Header names are trimmed and lower-cased unless `exact_names` is set; a duplicate name resolves to its
        first occurrence. Empty fields and fields missing from a short record are null. Columns missing from a
        header are also null, unless `defaults` provides a value for them.
        """
        indices = field_indices(
            F.lit(list(columns)).cast("array<string>"), _header_names(exact_names)
        )
        values = {
            name: F.expr(field_value_sql(f"places[{index}]"))
            for index, name in enumerate(columns)
        }
        for name, default in (defaults or {}).items():
            values[name] = F.when(
                F.col("places")[columns.index(name)] < 0, default
            ).otherwise(values[name])
        aliased_columns = [value.alias(name) for name, value in values.items()]
        return add_pushdown_barrier(
            self.data(indices.alias("places")).select("object_key", *aliased_columns)
        )

    def _texts(self) -> DataFrame:
        return self.small.selectExpr(
            "object_key", f"{csv_text.strip_byte_order_mark('content')} AS text"
        )


def field_indices(requested_names: Column, header_names: Column | str) -> Column:
    """Return the zero-based index of each requested name in `header_names`, or -1 if it is missing."""
    return F.transform(
        requested_names, lambda name: F.array_position(header_names, name) - 1
    )


def field_value_sql(index: str) -> str:
    """Build SQL for the value at a zero-based index of `fields`; null if it is empty or out of range."""
    return csv_text.unquote(f"get(fields, int({index}))")


def _header_names(exact: bool) -> Column:
    return F.expr(
        "names" if exact else r"transform(names, name -> lower(btrim(name, ' \t')))"
    )
