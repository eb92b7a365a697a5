"""Single-stream running aggregates: monthly satisfaction and job run health."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from shopmood.functions.aggregates import WEIGHT, weighted
from shopmood.functions.digests import row_digest
from shopmood.functions.scores import net_promoter, satisfied
from shopmood.functions.text import UNKNOWN
from shopmood.functions.times import format_month, parse_time
from shopmood.reports.logs import run_health
from shopmood.sources.snapshots import SnapshotStore, upsert
from shopmood.streaming.arrivals import (
    process_available_batches,
    deduplicate_stream,
    make_idempotent_batch_writer,
)
from shopmood.streaming.score_counts import upsert_score_counts


def follow_monthly_satisfaction(reviews: DataFrame, folder: str) -> DataFrame | None:
    """Incrementally update CSAT and NPS per review month. Late reviews are never dropped, and duplicates count once."""
    snapshots = SnapshotStore(reviews.sparkSession, folder)
    month = coalesce(
        format_month(parse_time("review_creation_date")), lit(UNKNOWN)
    ).alias("review_month")
    scored_reviews = reviews.filter("review_score IS NOT NULL").select(
        row_digest(reviews.columns), month, "review_score"
    )
    metrics = {
        "review_count": weighted.rows(),
        "score_mean": weighted.whole_mean("review_score"),
        "csat": weighted.share(satisfied("review_score")),
        "nps": weighted.share(net_promoter("review_score")),
    }

    def write_version(batch: DataFrame, version: int) -> None:
        scores = batch.withColumn(WEIGHT, lit(1))
        upsert_score_counts(
            snapshots,
            version,
            scores,
            "monthly_satisfaction",
            "review_month",
            **metrics
        )

    process_available_batches(
        deduplicate_stream(scored_reviews),
        folder,
        make_idempotent_batch_writer(snapshots, write_version),
        "update",
    )
    return snapshots.read("monthly_satisfaction")


def stream_run_logs(lines: DataFrame, folder: str) -> DataFrame | None:
    """Incrementally update each run's line, error and warning counts and its latest error."""
    snapshots = SnapshotStore(lines.sparkSession, folder)

    def write_version(batch: DataFrame, version: int) -> None:
        changes = snapshots.write_one(version, "changes", batch)
        snapshots.write_one(
            version,
            "run_health",
            upsert(snapshots.read("run_health"), changes, "log_name"),
        )

    process_available_batches(
        run_health(lines),
        folder,
        make_idempotent_batch_writer(snapshots, write_version),
        "update",
    )
    return snapshots.read("run_health")
