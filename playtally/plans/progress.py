"""Ingest checkpointing, which lets a restarted run skip completed stages."""

import json
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from playtally import storage
from playtally.sources.lake import LakeLayout


@dataclass(frozen=True)
class IngestCheckpoint:
    """The fingerprint of the last stored batch of files, and the ISO dates still to be published."""

    stored_files: str | None = None
    unpublished_days: list[str] = field(default_factory=list)

    @classmethod
    def read(cls, spark: SparkSession, lake: LakeLayout) -> Self:
        """Load the checkpoint. A missing or truncated file is treated as no progress, as every stage is idempotent."""
        try:
            return cls(
                **json.loads(
                    storage.read_marker(spark, lake.state("progress.json")) or "{}"
                )
            )
        except json.JSONDecodeError:
            return cls()

    def write(self, spark: SparkSession, lake: LakeLayout) -> None:
        """Overwrite the saved checkpoint."""
        storage.write_marker(
            spark, lake.state("progress.json"), json.dumps(asdict(self))
        )
