"""A merge-on-read Parquet table with one row per key and incremental upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import storage
from playtally.operators.ranking import deduplicate_by_key
from playtally.sources.buckets import read_bucketed, save_bucketed
from playtally.sources.parquet import empty_table

SNAPSHOT_EVERY = 100

# Maximum number of lookup keys pushed down as an IN filter for bucket pruning. More keys would prune few buckets.
NAMED_KEYS = 1_000


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table. Each upsert writes only a new `version=<n>` directory, so a failure leaves existing data intact.

    The first version and every hundredth after it are full snapshots. The others contain only changed keys.
    Versions before the latest snapshot are never read again and may be expired. If `order` is set, files are
    sorted by that column so that filters on it can skip most of each file.

    If `buckets` is set, the table is bucketed by key instead and is never shuffled. The first upsert fixes the bucket count.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    order: str | None = None
    buckets: int | None = None

    def next_version(self) -> int:
        """Return the next version number, which equals the number of completed upserts."""
        names = storage.list_child_names(self.spark, self.path)
        latest_version = max(
            (
                int(name.removeprefix("version="))
                for name in names
                if name.startswith("version=")
            ),
            default=0,
        )
        return (
            latest_version + 1
            if storage.exists(
                self.spark, storage.join(self._folder(latest_version), "_SUCCESS")
            )
            else latest_version
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        versions = self._current_versions()
        snapshot = self._rows(versions[:1]).drop("deleted", "version")
        if len(versions) <= 1:
            return snapshot
        changes = self._rows(versions[1:])
        return self._apply(
            snapshot, changes if len(versions) == 2 else self._newest(changes)
        )

    def find(self, keys: DataFrame, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows matching `keys`, which contains some or all of the key columns.

        Only versions of the matching rows are merged. `predicate` narrows the scan further; once it is
        true for a key, it must also be true for every later row written for that key.
        """
        versions = self._current_versions()
        rows = self._rows(versions).filter(predicate)
        can_prune_buckets = versions and self._bucket_count() and len(self.key) == 1
        if (
            can_prune_buckets
            and len(key_rows := keys.take(NAMED_KEYS + 1)) <= NAMED_KEYS
        ):
            rows = rows.filter(F.col(self.key[0]).isin([key for (key,) in key_rows]))
        else:
            rows = rows.join(keys, keys.columns, "left_semi")
        if len(versions) > 1:
            rows = self._newest(rows).filter("deleted IS NOT TRUE")
        return rows.select(*self._columns().names)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace entire rows, and delete the keys marked `deleted`. Keys in `rows` must be unique.

        Columns missing from `rows` become null. The first upsert creates the table.
        """
        version = self.next_version()
        input_columns = set(rows.columns)
        cast_exprs = [
            f"cast({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._columns().add("deleted", "boolean")
        ]
        output_df = rows.selectExpr(*cast_exprs)
        if version % SNAPSHOT_EVERY == 0:
            output_df = self._apply(self.read(), output_df)
        if version == 0 or version % SNAPSHOT_EVERY:
            # Columns missing from a file are read as null, so there is no need to shuffle, sort or write them.
            output_df = output_df.select(
                *[
                    name
                    for name in output_df.columns
                    if name in {*input_columns, *self.key, self.order}
                ]
            )
        if self.order:
            output_df = output_df.sortWithinPartitions(self.order)
        if version == 0:
            storage.write_marker(
                self.spark, storage.join(self.path, "_buckets"), str(self.buckets or "")
            )
        if num_buckets := self._bucket_count():
            output_df = output_df.withColumn("version", F.lit(version)).repartition(
                num_buckets, *self.key
            )
        writer = output_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if num_buckets:
            save_bucketed(
                self.spark,
                writer,
                storage.qualify_path(self.spark, self._folder(version)),
                self.key,
                num_buckets,
            )
        else:
            writer.parquet(self._folder(version))

    def _bucket_count(self) -> int:
        """Return the bucket count the table was created with, or 0 if it is not bucketed."""
        return int(
            storage.read_marker(self.spark, storage.join(self.path, "_buckets")) or 0
        )

    def _current_versions(self) -> range:
        """Return the latest snapshot version and all later versions."""
        end = self.next_version()
        return range(max(end - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, end)

    def _rows(self, versions: range) -> DataFrame:
        schema = f"{self.schema}, deleted boolean, version int"
        if not versions:
            return empty_table(self.spark, schema)
        if num_buckets := self._bucket_count():
            root = storage.qualify_path(self.spark, self.path)
            version_numbers = ",".join(map(str, versions))
            return read_bucketed(
                self.spark,
                storage.join(root, f"version={{{version_numbers}}}"),
                schema,
                self.key,
                num_buckets,
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(rows, self.key, "version DESC")

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(
            changes.select(*self.key), list(self.key), "left_anti"
        )
        return (
            changes.filter("deleted IS NOT TRUE")
            .select(*snapshot.columns)
            .unionByName(unchanged)
        )

    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder(self, version: int) -> str:
        return storage.join(self.path, f"version={version}")
