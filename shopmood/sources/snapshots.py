"""Versioned Parquet tables with atomic commits."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopmood.sources.storage import (
    COMPRESSION_OPTIONS,
    get_file_status,
    list_names,
    read_json,
    store,
    store_all,
    touch,
    write_json,
)


class SnapshotStore:
    """A single-writer store of versioned snapshots for a set of tables in one folder.

    Each version is written alongside earlier ones and is committed by creating its marker file. If the writer fails
    midway, the previous version stays current and the retry reuses the same version number. Old versions
    remain readable until the folder's owner expires them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def latest(self) -> int:
        """Return the latest published version (zero-based), or -1 if there is none."""
        return max(
            map(int, list_names(self._spark, f"{self.folder}/published")), default=-1
        )

    def published_at(self) -> int | None:
        """Return the latest publish time in epoch milliseconds, or None if nothing has been published."""
        marker = get_file_status(
            self._spark, f"{self.folder}/published/{self.latest()}"
        )
        return marker and marker.modified_ms

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """Read a table at ``version``, by default the latest. Return None if there is no version yet."""
        version = self.latest() if version is None else version
        return (
            self._spark.read.parquet(f"{self.folder}/version-{version}/{name}.parquet")
            if version >= 0
            else None
        )

    def read_note(self, name: str, version: int | None = None) -> Any:
        """Read JSON metadata written by `write_note`, resolving the version as in `read`."""
        version = self.latest() if version is None else version
        return (
            read_json(self._spark, f"{self.folder}/version-{version}/{name}.json")
            if version >= 0
            else None
        )

    def write_note(self, version: int, name: str, value: Any) -> None:
        self._require_unpublished(version)
        write_json(self._spark, f"{self.folder}/version-{version}/{name}.json", value)

    def write(
        self, version: int, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write tables to an unpublished version and return the written rows."""
        self._require_unpublished(version)
        return store_all(self._spark, tables, f"{self.folder}/version-{version}")

    def write_one(self, version: int, name: str, df: DataFrame) -> DataFrame:
        return self.write(version, {name: df})[name]

    def append(
        self,
        version: int,
        name: str,
        df: DataFrame,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Write a version's rows to an append-only table without copying earlier rows, and return `appended`.

        An integer ``partition_column`` enables partition pruning for readers.
        """
        self._require_unpublished(version)
        path = f"{self.folder}/{name}/version={version}"
        df.write.options(**COMPRESSION_OPTIONS).parquet(
            path, mode="overwrite", partitionBy=partition_column
        )
        if partition_column and not any(
            entry.startswith(partition_column)
            for entry in list_names(self._spark, path)
        ):
            # Write an empty file, since schema inference needs at least one.
            store(df.limit(0).drop(partition_column), f"{path}/{partition_column}=0")
        return self.appended(version, name)

    def appended(self, version: int, name: str) -> DataFrame:
        """Read an append-only table as of a version. The ``version`` column records when each row was added."""
        return self._spark.read.parquet(f"{self.folder}/{name}").filter(
            f"version <= {version}"
        )

    def publish(self, version: int) -> None:
        touch(self._spark, f"{self.folder}/published/{version}")

    def publish_note(self, name: str, value: Any) -> None:
        """Publish a new version containing only one JSON metadata file."""
        version = self.latest() + 1
        self.write_note(version, name, value)
        self.publish(version)

    def _require_unpublished(self, version: int) -> None:
        if version <= self.latest():
            raise ValueError(f"Version {version} of {self.folder} is already published")


def upsert(existing_df: DataFrame | None, updates_df: DataFrame, key: str) -> DataFrame:
    """Replace existing rows that match an update on ``key``, and insert the remaining updates."""
    return (
        updates_df
        if existing_df is None
        else existing_df.join(updates_df, key, "left_anti").unionByName(updates_df)
    )
