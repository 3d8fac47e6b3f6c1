"""Tracks the inputs of a serving table so that a catalogue change recomputes only the affected days."""

import json
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playtally import storage
from playtally.operators.catalog import find_changed_tracks
from playtally.operators.enrichment import count_plays_by_track
from playtally.schemas import SONG_LABEL_COLUMNS
from playtally.scratch import materialize
from playtally.session import sort_for_shuffle_compression
from playtally.sources.parquet import (
    collect_distinct_days,
    read_table,
    write_by_day,
    write_snapshot,
)
from playtally.sources.serving_table import ServingTable

COUNT_SCHEMA = "track_id string, plays bigint, day date"


@dataclass(frozen=True)
class PublicationRecord:
    """State in a serving table's `_record` directory: the published song labels and play counts per day and track.

    `catalog` is the fingerprint of the labels used for all days except `stale_days`; if None, the state is unknown.
    Label snapshots alternate between two slots, so the current one stays intact while the next is written.
    """

    spark: SparkSession
    path: str
    catalog: str | None = None
    slot: int = 0
    stale_days: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, serving: ServingTable) -> Self:
        """Load the publication record for a serving table. A truncated state file is treated as missing."""
        path = storage.join(serving.path, "_record")
        try:
            state = json.loads(
                storage.read_marker(serving.spark, storage.join(path, "state.json"))
                or "{}"
            )
        except json.JSONDecodeError:
            state = {}
        return cls(serving.spark, path, **state)

    def days_relabelled_by(self, songs: DataFrame) -> list[str]:
        """Return the ISO dates with plays of tracks whose title or genre in `songs` differs from the stored labels."""
        changed_tracks = materialize(
            find_changed_tracks(self.spark.read.parquet(self._labels(self.slot)), songs)
        )
        counts = read_table(
            self.spark, storage.join(self.path, "track_counts"), COUNT_SCHEMA
        )
        return collect_distinct_days(
            counts.join(changed_tracks, "track_id", "left_semi")
        )

    def store_counts(self, plays: DataFrame) -> None:
        """Overwrite the per-track play counts for each `day` in `plays`. The aggregation and write share one shuffle."""
        partitioned_plays = sort_for_shuffle_compression(
            plays.select("day", "track_id"), "track_id"
        ).repartitionByRange("day", "track_id")
        write_by_day(
            count_plays_by_track(partitioned_plays),
            storage.join(self.path, "track_counts"),
            replace=True,
            in_time_ranges=True,
        )

    def mark_stale(self, days: Collection[str] | None = None) -> None:
        """Mark the given ISO dates (all by default) as possibly out of sync with the stored labels and counts."""
        if days is None:
            replace(self, catalog=None)._write()
        elif self.catalog is not None:
            replace(self, stale_days=sorted({*self.stale_days, *days}))._write()

    def mark_current(self, songs: DataFrame, fingerprint: str) -> None:
        """Mark all days as up to date with the `songs` catalogue, identified by `fingerprint`."""
        slot = self.slot
        if fingerprint != self.catalog:
            slot = 1 - slot
            write_snapshot(songs.select(*SONG_LABEL_COLUMNS), self._labels(slot))
        replace(self, catalog=fingerprint, slot=slot, stale_days=[])._write()

    def _labels(self, slot: int) -> str:
        return storage.join(self.path, f"labels-{slot}")

    def _write(self) -> None:
        state = {
            "catalog": self.catalog,
            "slot": self.slot,
            "stale_days": self.stale_days,
        }
        storage.write_marker(
            self.spark, storage.join(self.path, "state.json"), json.dumps(state)
        )
