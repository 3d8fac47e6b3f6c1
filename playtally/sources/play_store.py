"""Parquet store for processed plays, partitioned by day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.functions.dates import event_day
from playtally.operators.joins import lookup
from playtally.operators.ranking import deduplicate_by_key
from playtally.schemas import PLAY_KEY, STORED_PLAY_SCHEMA
from playtally.scratch import materialize, scratch_scope
from playtally.session import fits_broadcast, sort_for_shuffle_compression
from playtally.sources.parquet import (
    clear_days,
    collect_distinct_days,
    can_write_days_without_shuffle,
    read_days,
    read_table,
    list_day_partitions,
    write_by_day,
    write_snapshot,
)

SCHEMA = f"{STORED_PLAY_SCHEMA}, uuid string, day date"


@dataclass(frozen=True)
class PlayStore:
    """Plays stored under `<path>/origin=<delivered|imported>/day=<date>/`.

    Delivered plays were cleaned by this library. Imported plays were loaded as is from a legacy store.
    """

    spark: SparkSession
    path: str

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all stored plays, or only those for the given ISO dates."""
        return self.delivered(days).unionByName(self._read("imported", days))

    def delivered(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the plays written by `add`."""
        return self._read("delivered", days)

    def import_history(
        self, history: DataFrame, *, in_time_ranges: bool = False
    ) -> None:
        """Import plays from a legacy store without deduplicating, overwriting any previous import of the same days.

        Unless `in_time_ranges` is set, rows are counted first and shuffled only if they would produce small files.
        """
        plays = _to_storage_schema(history)
        skip_shuffle = in_time_ranges or can_write_days_without_shuffle(plays)
        write_by_day(
            plays, self._folder("imported"), replace=True, in_time_ranges=skip_shuffle
        )

    def add(
        self,
        plays: DataFrame,
        once_across_files: bool = False,
        *,
        from_table: bool = False,
    ) -> list[str]:
        """Append the cleaned plays that are not already stored, and return the ISO dates that `plays` covers.

        Retrying a batch is idempotent, even after a partial write. Plays are deduplicated against stored rows
        from the same source file or, with `once_across_files`, from any file.
        Only the batch's day partitions are compared. Unless `from_table` is set, `plays` is materialized first.
        """
        self._finish_withdrawal()
        if once_across_files:
            plays = deduplicate_by_key(plays, PLAY_KEY, "source_file")
        delivered_path = self._folder("delivered")
        if not storage.exists(
            self.spark, self.path if once_across_files else delivered_path
        ):
            batch = _to_storage_schema(plays)
            skip_shuffle = from_table and can_write_days_without_shuffle(batch)
            write_by_day(
                (
                    batch
                    if skip_shuffle
                    else sort_for_shuffle_compression(batch, "track_id")
                ),
                delivered_path,
                in_time_ranges=skip_shuffle,
            )
            return list_day_partitions(self.spark, delivered_path)

        with scratch_scope(self.spark):
            batch = _to_storage_schema(plays if from_table else materialize(plays))
            day_file_pairs = materialize(batch.select("day", "source_file").distinct())
            days, min_file, max_file = day_file_pairs.agg(
                F.collect_set("day").cast("array<string>"),
                F.min("source_file"),
                F.max("source_file"),
            ).first()
            if once_across_files:
                join_keys = list(PLAY_KEY)
                existing_plays = _prefilter_stored(
                    self.read(days).select(join_keys), batch.select(join_keys)
                ).distinct()
            else:
                join_keys = ["source_file", *PLAY_KEY]
                candidate_plays = self.delivered(days).filter(
                    F.col("source_file").between(min_file, max_file)
                )
                existing_plays = _prefilter_stored(
                    candidate_plays, day_file_pairs.select("source_file")
                )
            write_by_day(
                sort_for_shuffle_compression(
                    batch.join(existing_plays, join_keys, "left_anti"), "track_id"
                ),
                delivered_path,
            )
        return sorted(days)

    def days_of(self, files: DataFrame) -> list[str]:
        """Return the ISO dates that have delivered plays from any `source_file` in `files`."""
        return collect_distinct_days(
            self.delivered()
            .select("source_file", "day")
            .distinct()
            .join(files, "source_file", "left_semi")
        )

    def withdraw(self, files: DataFrame, days: Collection[str]) -> None:
        """Delete plays delivered by any `source_file` in `files` by rewriting the partitions for the given ISO dates.

        Retained plays are staged first, so the next `add` or `withdraw` can complete an interrupted rewrite.
        """
        self._finish_withdrawal()
        if days:
            retained_plays = lookup(
                self.delivered(days),
                files.select("source_file"),
                "source_file",
                "left_anti",
            )
            write_snapshot(
                retained_plays.drop("origin"),
                storage.join(self.path, "_withdrawal", "staying"),
            )
            storage.write_marker(
                self.spark,
                storage.join(self.path, "_withdrawal", "days"),
                " ".join(days),
            )
            self._finish_withdrawal()

    def _finish_withdrawal(self) -> None:
        marker_path = storage.join(self.path, "_withdrawal", "days")
        delivered_path = self._folder("delivered")
        if days := (storage.read_marker(self.spark, marker_path) or "").split():
            retained_plays = read_table(
                self.spark, storage.join(self.path, "_withdrawal", "staying"), SCHEMA
            )
            write_by_day(retained_plays, delivered_path, replace=True)
            clear_days(
                self.spark,
                delivered_path,
                SCHEMA,
                set(days).difference(collect_distinct_days(retained_plays)),
            )
            storage.write_marker(self.spark, marker_path, "")

    def _read(self, origin: str, days: Collection[str] | None) -> DataFrame:
        return read_days(self.spark, self._folder(origin), SCHEMA, days).withColumn(
            "origin", F.lit(origin)
        )

    def _folder(self, origin: str) -> str:
        return storage.join(self.path, f"origin={origin}")


def _prefilter_stored(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `stored` with `keys` to reduce shuffle size, if `keys` is small enough to broadcast."""
    return (
        stored.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else stored
    )


def _to_storage_schema(plays: DataFrame) -> DataFrame:
    return plays.withColumns(
        {"user_id": F.col("user_id").cast("bigint"), "day": event_day("listen_time")}
    )


def to_cleaned_schema(stored: DataFrame) -> DataFrame:
    """Convert delivered plays back to the schema produced by the cleaning step."""
    return stored.select(
        "source_file",
        F.col("user_id").cast("int"),
        "track_id",
        "listen_time",
        "record_type",
        "uuid",
    )
