"""Track the files a job has read in order to detect later modifications and deletions."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import FileStatus


class FileLedger:
    """Tracks size and modification time by file name. Deleted files leave a tombstone in case they are recreated."""

    def __init__(self, spark: SparkSession, folder: str):
        self._snapshots = SnapshotStore(spark, folder)
        self._known = self._snapshots.read_note("files") or {}

    def altered(self, files: Sequence[FileStatus]) -> list[str]:
        """Return the names of tracked files that the listing shows were modified, deleted or recreated."""
        current_signatures = _get_file_signatures(files)
        return sorted(
            name
            for name, signature in self._known.items()
            if current_signatures.get(name) != signature
        )

    def add_new(self, files: Sequence[FileStatus]) -> None:
        """Start tracking new files. Existing entries are unchanged, so `altered` still reports their changes."""
        self._record(_get_file_signatures(files) | self._known)

    def accept(self, files: Sequence[FileStatus]) -> None:
        """Record the listing as the new baseline. Call after handling the changes reported by `altered`."""
        self._record(dict.fromkeys(self._known) | _get_file_signatures(files))

    def _record(self, signatures: dict[str, list[int] | None]) -> None:
        if signatures != self._known:
            self._snapshots.publish_note("files", signatures)
            self._known = signatures


def _get_file_signatures(files: Sequence[FileStatus]) -> dict[str, list[int]]:
    return {file.name: [file.size, file.modified_ms] for file in files}
