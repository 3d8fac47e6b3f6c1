"""The serving table for published KPIs and its export to key-value stores."""

import datetime as dt
import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.functions.keys import KPI_ITEM_KEY
from playtally.operators.items import MEASURES, encode_items
from playtally.scratch import materialize
from playtally.sources.parquet import (
    clear_days,
    read_days,
    create_partition_overwrite_writer,
    list_day_partitions,
)

SCHEMA = (
    "uuid string, kpi_type string, track_genre string, track_name string, listen_count bigint, "
    "unique_listeners bigint, total_listening_time_ms bigint, avg_listening_time_ms double, "
    "play_count bigint, genre_count bigint, day date"
)

ITEMS_PER_REQUEST = 25


class ItemWriter(Protocol):
    """A key-value store client. It is pickled and called from all executors, and may receive a batch more than once."""

    def put(self, items: list[dict]) -> None:
        """Upsert type-tagged items, keyed by `item["uuid"]["S"]`."""

    def delete(self, keys: list[str]) -> None:
        """Delete the items with these keys, if they exist."""


@dataclass(frozen=True)
class ServingTable:
    """A day-partitioned Parquet table of KPI items keyed by `uuid`, created on first publish.

    If `writer` is set, changes are sent to it before the table is updated, giving at-least-once delivery.
    """

    spark: SparkSession
    path: str
    writer: ItemWriter | None = None

    def publish(self, items: DataFrame, days: Collection[str] | None = None) -> None:
        """Overwrite the given ISO dates, or the whole table, with `items`. Target days with no items are truncated."""
        old_files_by_day = {
            day: self._files(day)
            for day in list_day_partitions(self.spark, self.path)
            if days is None or day in days
        }
        if self.writer:
            items = materialize(items)
            old_items = self.read(old_files_by_day)
            send_items(
                items.subtract(old_items.select(*items.columns)), self.writer.put
            )
            _send_in_batches(
                old_items.select("uuid").subtract(items.select("uuid")),
                str,
                self.writer.delete,
                ITEMS_PER_REQUEST,
            )
        partitioned_items = items.repartition(
            self.spark.sparkContext.defaultParallelism, "day"
        )
        create_partition_overwrite_writer(partitioned_items).partitionBy("day").parquet(
            self.path
        )
        # Each write generates new file names, so a partition with unchanged names received no items.
        clear_days(
            self.spark,
            self.path,
            SCHEMA,
            [
                day
                for day, files in old_files_by_day.items()
                if self._files(day) == files
            ],
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all stored items, or only those for the given ISO dates."""
        return read_days(self.spark, self.path, SCHEMA, days).select(
            "uuid", *KPI_ITEM_KEY, *MEASURES
        )

    def lookup(
        self,
        kpi_types: Collection[str] | None = None,
        genre: str | None = None,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> DataFrame:
        """Return the items matching all given filters. The date range is inclusive, and partitions outside it are pruned."""
        items = self.read()
        if kpi_types is not None:
            items = items.filter(F.col("kpi_type").isin(list(kpi_types)))
        if genre is not None:
            items = items.filter(F.col("track_genre") == genre)
        if first_day is not None:
            items = items.filter(F.col("day") >= first_day)
        if last_day is not None:
            items = items.filter(F.col("day") <= last_day)
        return items

    def _files(self, day: str) -> set[str]:
        return set(
            storage.list_child_names(self.spark, storage.join(self.path, f"day={day}"))
        )


def export_items(items: DataFrame, path: str) -> DataFrame:
    """Write items to a new directory as type-tagged JSON Lines, and return the stored lines."""
    encode_items(items).write.text(path)
    return items.sparkSession.read.text(path).toDF("item")


def send_items(
    items: DataFrame,
    put_batch: Callable[[list[dict]], None],
    batch_size: int = ITEMS_PER_REQUEST,
) -> None:
    """Send batches of type-tagged items to a key-value store from all executors in parallel.

    A retried task resends its items. Keys are deterministic, so retries do not create duplicates.
    """
    _send_in_batches(encode_items(items), json.loads, put_batch, batch_size)


def _send_in_batches(
    payloads: DataFrame,
    parse: Callable[[str], object],
    send_batch: Callable[[list], None],
    batch_size: int,
) -> None:
    def send_partition(rows):
        for batch in batched(rows, batch_size):
            send_batch([parse(payload) for (payload,) in batch])

    payloads.foreachPartition(send_partition)
