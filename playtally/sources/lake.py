"""Directory layout of the data lake."""

from dataclasses import dataclass

from playtally import storage
from playtally.schemas import Dataset


@dataclass(frozen=True)
class LakeLayout:
    """Data lake paths under a single root, which may be a local path or a URI."""

    root: str

    def raw(self, dataset: Dataset) -> str:
        """Return the path of a dimension's current full export: a CSV file or a directory of part files."""
        return storage.join(self.root, "raw", dataset.name, f"{dataset.name}.csv")

    @property
    def validated_root(self) -> str:
        return storage.join(self.root, "validated")

    def validated(self, dataset: Dataset) -> str:
        return storage.join(self.validated_root, dataset.name)

    def processed(self, dataset: Dataset) -> str:
        return storage.join(self.root, "processed", dataset.name)

    def serving(self, table: str = "kpis") -> str:
        return storage.join(self.root, "serving", table)

    def report(self, name: str) -> str:
        return storage.join(self.root, "reports", name)

    def state(self, name: str) -> str:
        """Return the path for job state that persists between runs."""
        return storage.join(self.root, "state", name)
