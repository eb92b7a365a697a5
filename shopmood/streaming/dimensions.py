"""Detect changes to products, sellers and customer accounts that affect the master table.

No master column comes from a dimension, but a duplicate dimension key fans out the fact rows that join to it. Only the
small tables of duplicate keys therefore need to be stored and compared.
"""

from dataclasses import dataclass

from shopmood.features.keys import DIMENSION_JOINS, repeated_cleaned_keys
from shopmood.operators.columns import union_by_name
from shopmood.sources.catalog import Catalog
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import Materializer


@dataclass(frozen=True)
class DimensionChanges:
    """Each dimension's current duplicate keys (``repeated``) and any keys whose row count has ``changed``."""

    repeated: Catalog
    changed: Catalog
    files: str | None
    stored_by: int | None

    @classmethod
    def since(
        cls,
        snapshots: SnapshotStore,
        dimensions: Catalog,
        fingerprint: str | None,
        keep: Materializer,
    ) -> "DimensionChanges":
        """Compare dimensions with the latest snapshot. Skip reading them if their file ``fingerprint`` is unchanged."""
        metadata = snapshots.read_note("dimensions") or {
            "files": None,
            "repeated": [],
            "stored_by": None,
        }
        previous = {
            name: snapshots.read(f"repeated_{name}", metadata["stored_by"])
            for name in metadata["repeated"]
        }
        if fingerprint is not None and fingerprint == metadata["files"]:
            return cls(previous, {}, fingerprint, metadata["stored_by"])
        current = repeated_cleaned_keys(dimensions, keep)
        changed_keys = {}
        for name in current.keys() | previous.keys():
            _, join_key = DIMENSION_JOINS[name]
            combined_df = union_by_name(
                catalog[name] for catalog in (previous, current) if name in catalog
            )
            keys_df = keep(
                combined_df.groupBy(join_key, "matches")
                .count()
                .filter("count = 1")
                .select(join_key)
                .distinct()
            )
            if not keys_df.isEmpty():
                changed_keys[name] = keys_df
        return cls(current, changed_keys, fingerprint, None)

    def save(self, snapshots: SnapshotStore, version: int) -> None:
        """Save the duplicate keys for ``version``. Keys read from an earlier version are referenced, not rewritten."""
        if self.stored_by is None:
            snapshots.write(
                version,
                {
                    f"repeated_{name}": keys_df
                    for name, keys_df in self.repeated.items()
                },
            )
        data_version = version if self.stored_by is None else self.stored_by
        metadata = {
            "files": self.files,
            "repeated": list(self.repeated),
            "stored_by": data_version,
        }
        snapshots.write_note(version, "dimensions", metadata)
