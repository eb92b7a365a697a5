"""Refresh the fact table, master table and KPIs from recurring full exports of the source tables.

An export replaces an entire table, so any row may have been inserted, updated or deleted. File checksums identify the
changed tables, and only those are parsed and cleaned again. All outputs are derived solely from the current tables, so
nothing carries over from earlier exports. An export must be read in full anyway, so there is no row-level diff against
the previous one: it would cost as many shuffles as it could save.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopmood.features.customers import (
    customer_features,
    get_feature_input_columns,
    impute_features,
)
from shopmood.features.fact_tables import build_fact_from_cleaned, stage_fact_input
from shopmood.features.keys import repeated_keys
from shopmood.features.weighted_fact import WeightedFact
from shopmood.operators.cleaning import fill_missing_numbers
from shopmood.reports.satisfaction import satisfaction_kpis
from shopmood.session import run_concurrently
from shopmood.sources.catalog import (
    TableProcessingError,
    validate_and_count,
    for_each_table,
    read_table,
    table_files,
)
from shopmood.sources.file_bytes import compute_file_checksums
from shopmood.sources.schemas import DIMENSIONS, FACT_TABLES, FEEDS, SOURCE_TABLES
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import FileStatus, Materializer, scratch, create_small_df

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "table_name string, file_name string, size_bytes bigint, md5 string, row_count bigint, loaded_by int"


class _LoadedTableState(NamedTuple):
    """A loaded table's files (name, size and checksum), row count, and the version that stores its cleaned data.

    Missing values in the cleaned data are imputed with ``medians`` on read.
    """

    files: list[list]
    rows: int
    version: int
    medians: Mapping[str, float | None] = {}


class ExportStore:
    """Stores the outputs derived from the latest export in a folder. All outputs are updated in one atomic commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._snapshots = SnapshotStore(spark, folder)

    def version(self) -> int:
        return self._snapshots.latest()

    def files(self) -> DataFrame | None:
        """Return the manifest: each file's size, MD5 checksum, table row count and ``loaded_by`` version."""
        return self._snapshots.read("files")

    def facts(self) -> DataFrame | None:
        return self._derived("facts")

    def master(self) -> DataFrame | None:
        return self._derived("master")

    def kpis(self) -> DataFrame | None:
        """Return the KPI summary row, or None if there are no customers."""
        master_df = self.master()
        return (
            None if master_df is None or master_df.isEmpty() else self._derived("kpis")
        )

    def refresh(self, export_dir: str) -> list[str]:
        """Refresh the outputs from the nine tables in ``export_dir`` and return the names of the changed tables.

        Nothing is written if no file contents have changed. A file that is missing, unreadable or modified while being
        read raises a `TableProcessingError` identifying it. After any failure, the previous outputs remain current.
        """
        listing = self._list(export_dir)
        version = self.version() + 1
        checksums, states = self._digest(export_dir, listing), self._loaded()
        changed_tables = [
            name
            for name in SOURCE_TABLES
            if name not in states or states[name].files != checksums[name]
        ]
        log.info("Changed tables: %s", ", ".join(changed_tables) or "none")
        if not changed_tables:
            return changed_tables

        with scratch(self._spark) as keep:
            states |= for_each_table(
                self._spark,
                changed_tables,
                partial(self._load, export_dir, checksums, version, keep),
                "load",
            )
            if modified_tables := [
                name
                for name, files in self._list(export_dir).items()
                if files != listing[name]
            ]:
                raise TableProcessingError(
                    f"The files of {', '.join(modified_tables)} changed while they were read"
                )
            if not set(changed_tables).isdisjoint(FACT_TABLES):
                self._derive(version, states, keep)
        manifest = [
            (name, *file, state.rows, state.version)
            for name, state in states.items()
            for file in state.files
        ]
        self._snapshots.write_one(
            version,
            "files",
            create_small_df(self._spark, manifest, _MANIFEST_SCHEMA).coalesce(1),
        )
        self._snapshots.write_note(version, "tables", states)
        self._snapshots.publish(version)
        return changed_tables

    def _list(self, export_dir: str) -> dict[str, list[FileStatus]]:
        return for_each_table(
            self._spark,
            SOURCE_TABLES,
            partial(table_files, self._spark, export_dir),
            "find",
        )

    def _digest(
        self, export_dir: str, listing: Mapping[str, Sequence[FileStatus]]
    ) -> dict[str, list[list]]:
        """Recompute every file's checksum, since a rewritten file may keep the same size and modification time."""
        try:
            checksums_df = compute_file_checksums(
                self._spark,
                export_dir,
                [file for files in listing.values() for file in files],
            )
            md5 = dict(checksums_df.select("name", "md5").collect())
        except Exception as error:
            raise TableProcessingError(
                f"Cannot read the files in {export_dir}: {error}"
            ) from error
        return {
            name: [[file.name, file.size, md5[file.name]] for file in files]
            for name, files in listing.items()
        }

    def _load(
        self,
        export_dir: str,
        checksums: Mapping[str, list[list]],
        version: int,
        keep: Materializer,
        name: str,
    ) -> _LoadedTableState:
        """Fully read and validate a table, count its rows, and stage a cleaned copy if it feeds the fact table."""
        df = read_table(self._spark, export_dir, name, keep)
        row_count = validate_and_count(df, name)
        write = partial(self._snapshots.write_one, version, name)
        return _LoadedTableState(
            checksums[name],
            row_count,
            version,
            stage_fact_input(df, name, write) if name in FACT_TABLES else {},
        )

    def _derive(
        self, version: int, states: Mapping[str, _LoadedTableState], keep: Materializer
    ) -> None:
        cleaned = self._cleaned(states, FACT_TABLES)
        write = partial(self._snapshots.write_one, version)

        def write_master() -> None:
            if self._is_master_current(states, keep):
                master_df = write("master", self.master())
            else:
                features_df = keep(
                    customer_features(
                        WeightedFact.raw(cleaned, get_feature_input_columns(), keep)
                    )
                )
                master_df = write("master", impute_features(features_df))
            if not master_df.isEmpty():
                write("kpis", satisfaction_kpis(master_df))

        run_concurrently(
            self._spark,
            {
                "master": write_master,
                "facts": lambda: write("facts", build_fact_from_cleaned(cleaned)),
            },
        )

    def _is_master_current(
        self, states: Mapping[str, _LoadedTableState], keep: Materializer
    ) -> bool:
        """Return whether the published master table is still valid for the given table ``states``.

        No master column comes from a dimension, so a dimension change only matters if it affects the duplicate keys.
        """
        previous_states = self._loaded()
        if any(previous_states.get(name) != states[name] for name in FEEDS):
            return False
        changed_dims = [
            name for name in DIMENSIONS if previous_states[name] != states[name]
        ]
        old_keys, new_keys = (
            repeated_keys(self._cleaned(tables, changed_dims), keep)
            for tables in (previous_states, states)
        )
        combined_dfs = (old_keys[name].union(new_keys[name]) for name in changed_dims)
        return all(
            keys_df.groupBy(keys_df.columns).count().filter("count = 1").isEmpty()
            for keys_df in combined_dfs
        )

    def _cleaned(
        self, states: Mapping[str, _LoadedTableState], names: Sequence[str]
    ) -> dict[str, DataFrame]:
        staged_tables = {
            name: self._snapshots.read(name, states[name].version) for name in names
        }
        return {
            name: fill_missing_numbers(df, states[name].medians)
            for name, df in staged_tables.items()
        }

    def _loaded(self) -> dict[str, _LoadedTableState]:
        return {
            name: _LoadedTableState(*state)
            for name, state in (self._snapshots.read_note("tables") or {}).items()
        }

    def _derived(self, name: str) -> DataFrame | None:
        """Read an output from the latest version in which one of its input tables changed."""
        states = self._loaded()
        return (
            self._snapshots.read(
                name, max(states[table].version for table in FACT_TABLES)
            )
            if states
            else None
        )
