"""The export manifest and its metadata for partition folders and data files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import SparkSession

from keyslice.files import Journal

# Checkpoint interval: every Nth record is a full snapshot, so loading reads at most N records.
RECORDS_PER_FULL_ONE = 100


@dataclass(frozen=True)
class DataFile:
    """A file's name, min/max key and ID, and row count. Bounds are None if all values are null."""

    MAX_ROWS: ClassVar[int] = 1_000_000

    name: str
    min_key: str | None
    max_key: str | None
    min_id: str | None
    max_id: str | None
    n_rows: int

    @property
    def is_small(self) -> bool:
        """Whether the file is small enough to compact into the next write to its partition."""
        return 10 * self.n_rows < self.MAX_ROWS


@dataclass(frozen=True)
class Folder:
    """The files that one run wrote to one partition and that are still active.

    Attributes:
        written_id: The partition ID at write time, as it appears in the folder's path.
        partition_id: The current partition ID.
        is_whole: Whether ``files`` lists every file in the folder.
    """

    run_no: int
    attempt: str
    written_id: int
    partition_id: int
    files: tuple[DataFile, ...]
    is_whole: bool = True

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> Folder:
        """Deserialize a manifest entry."""
        return cls(
            **{**entry, "files": tuple(DataFile(**file) for file in entry["files"])}
        )

    @property
    def name(self) -> str:
        """The folder's path relative to the export root."""
        return (
            f"{attempt_path(self.run_no, self.attempt)}/partition_id={self.written_id}"
        )

    @property
    def paths(self) -> list[str]:
        """The input paths for reading ``files``, relative to the export root."""
        return (
            [self.name]
            if self.is_whole
            else [f"{self.name}/{f.name}" for f in self.files]
        )

    @property
    def n_rows(self) -> int:
        """The total row count of ``files``."""
        return sum(file.n_rows for file in self.files)

    def may_hold(self, lo: str | None, hi: str | None) -> bool:
        """Return whether the folder's key bounds overlap the range ``lo <= key < hi``."""
        files_with_keys = [file for file in self.files if file.min_key is not None]
        meets_lower_bound = any(
            lo is None or file.max_key >= lo for file in files_with_keys
        )
        return meets_lower_bound and any(
            hi is None or file.min_key < hi for file in files_with_keys
        )

    def only(self, predicate: Callable[[DataFile], bool]) -> Folder:
        """Return an entry containing only the files that match the predicate."""
        files = tuple(filter(predicate, self.files))
        return (
            self if files == self.files else replace(self, files=files, is_whole=False)
        )


class Manifest:
    """The versioned commit log of an export. Most records are deltas rather than snapshots.

    Attributes:
        version: The number of the latest record, or -1 if the log is empty.
        facts: All export metadata other than folders and progress.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, f"{path}/manifest")
        self.version = self._journal.last_number()
        self.facts: dict[str, Any] = {}
        self.progress: dict[str, Any] = {}
        self._folders: dict[str, Folder] = {}
        records = []
        while len(records) <= self.version and (
            not records or "dropped" in records[-1]
        ):
            records.append(self._journal.read(self.version - len(records)))
        for record in reversed(records):
            self._apply(record)

    @property
    def folders(self) -> list[Folder]:
        """The active folders, in insertion order."""
        return list(self._folders.values())

    def publish(
        self, folders: Sequence[Folder], progress: Mapping[str, Any], **metadata: Any
    ) -> None:
        """Atomically replace the active folders and update the progress and metadata."""
        if (self.version + 1) % RECORDS_PER_FULL_ONE:
            record = {
                name: value
                for name, value in metadata.items()
                if value != self.facts[name]
            }
            record["dropped"] = sorted(
                self._folders.keys() - {folder.name for folder in folders}
            )
            folders = [
                folder for folder in folders if folder != self._folders.get(folder.name)
            ]
        else:
            record = self.facts | metadata
            progress = self.progress | progress
        record |= {"folders": list(map(asdict, folders)), "progress": progress}
        self._journal.publish(self.version + 1, record)
        self.version += 1
        self._apply(record)

    def _apply(self, record: Mapping[str, Any]) -> None:
        metadata = dict(record)
        for name in metadata.pop("dropped", list(self._folders)):
            del self._folders[name]
        self._folders |= {
            folder.name: folder
            for folder in map(Folder.from_json, metadata.pop("folders"))
        }
        self.progress = self.progress | metadata.pop("progress")
        self.facts |= metadata


def attempt_path(run_no: int, attempt: str) -> str:
    """Return the output path of a write attempt, relative to the export root."""
    return f"data/run_no={run_no}/attempt={attempt}"
