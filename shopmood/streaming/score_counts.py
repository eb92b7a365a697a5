"""Review summaries maintained incrementally from running counts per key and score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmood.functions.aggregates import WEIGHT
from shopmood.operators.columns import union_by_name
from shopmood.sources.snapshots import SnapshotStore, upsert


def upsert_score_counts(
    snapshots: SnapshotStore,
    version: int,
    scores: DataFrame,
    name: str,
    key: str,
    **aggregations: Column,
) -> None:
    """Add weighted ``review_score`` rows to the stored counts and upsert the changed summaries into table ``name``.

    The aggregations run over each key's counts. These are integers, so results do not depend on batch boundaries.
    """
    sources = [
        scores.selectExpr(key, "review_score", WEIGHT, f"{version} AS version"),
        snapshots.read("score_counts"),
    ]
    grouped = union_by_name(source for source in sources if source is not None).groupBy(
        key, "review_score"
    )
    latest_version = F.max("version").alias("version")
    counts = snapshots.write_one(
        version,
        "score_counts",
        grouped.agg(F.sum(WEIGHT).alias(WEIGHT), latest_version),
    )
    summaries = counts.groupBy(key).agg(
        latest_version, *(expr.alias(column) for column, expr in aggregations.items())
    )
    changes = summaries.filter(f"version = {version}").drop("version")
    snapshots.write_one(version, name, upsert(snapshots.read(name), changes, key))
