"""A checkpointed grid search that can be interrupted at any point and resumed.

The first run snapshots the training customers with their folds and feature vectors. Each fit reads that snapshot and
writes its validation error alongside it on completion. Later runs compare the current training data with the snapshot.
If it is unchanged, only the pending fits run. Otherwise it is stored as a new version and the search restarts.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, struct

from shopmood.features.customers import CUSTOMER_KEY
from shopmood.functions.aggregates import unweighted
from shopmood.models.preprocessing import (
    fit_preprocessing,
    get_score_predictors,
    tasks_per_fold,
)
from shopmood.models.settings import SEED, Boosting, Search, sort_for_tie_breaking
from shopmood.models.splits import (
    TRAIN,
    forecast_split,
    filter_by_split,
    with_contiguous_folds,
)
from shopmood.models.training import (
    TrainingSet,
    Trial,
    select_best_trial,
    mean_ignoring_none,
    save_model,
    group_by_shared_fit,
)
from shopmood.session import run_concurrently
from shopmood.sources.schemas import SCORE
from shopmood.sources.snapshots import SnapshotStore
from shopmood.sources.storage import (
    list_names,
    read_json,
    create_small_df,
    store,
    touch,
    write_json,
)

log = logging.getLogger(__name__)

# Relative tolerance for change detection: rebuilding the same master table changes the floating-point summation order.
ROUNDING_TOLERANCE = 1e-10

_REPORT_SCHEMA = (
    "run_no int, trees int, depth int, rate double, row_share double, column_share double, fold int, fit_rows bigint, "
    "held_rows bigint, held_mean double, mse double, r2 double, fitted_in int, is_best boolean"
)


class FitSpec(NamedTuple):
    """A hyperparameter combination and its held-out fold."""

    setting: Boosting
    fold: int

    @property
    def name(self) -> str:
        return "-".join(
            [
                *(repr(float(value)) for value in astuple(self.setting)),
                f"fold-{self.fold}",
            ]
        )


class FitResult(NamedTuple):
    """A fit's MSE on its held-out fold, and the run that computed it."""

    mse: float
    run: int


class _FoldStats(NamedTuple):
    rows: int
    mean: float
    variance: float

    def r2(self, mse: float) -> float | None:
        return 1 - mse / self.variance if self.variance else None


class FitResultStore:
    """Fit results for one training data version. A fit is complete only once its marker is written after its result."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def outcomes(self, fits: Sequence[FitSpec]) -> dict[FitSpec, FitResult]:
        finished = set(list_names(self._spark, f"{self._folder}/finished"))
        return {
            fit: FitResult(**read_json(self._spark, self._path(fit)))
            for fit in fits
            if fit.name in finished
        }

    def record(self, fit: FitSpec, result: FitResult) -> None:
        write_json(self._spark, self._path(fit), result._asdict())
        touch(self._spark, f"{self._folder}/finished/{fit.name}")

    def _path(self, fit: FitSpec) -> str:
        return f"{self._folder}/{fit.name}.json"


def resume_search(
    master: DataFrame, folder: str, search: Search, max_fits: int | None = None
) -> DataFrame:
    """Start or resume a boosting hyperparameter search in ``folder``, using contiguous folds of historical customers.

    Each run executes at most ``max_fits`` pending fits (all by default). The grid may be extended between runs. Once
    all fits are complete, the best combination is refitted on all training customers and saved as ``model``. Nothing
    is fitted if there are fewer customers than folds.

    Writes and returns one row per completed fit: its hyperparameters and ``fold``, training and validation row counts,
    the mean validation score (``held_mean``), ``mse``, ``r2``, the run that computed it (``fitted_in``), and
    ``is_best``, which is only set once the search is complete.
    """
    spark = master.sparkSession
    predictors = get_score_predictors(master)
    run_store = SnapshotStore(spark, f"{folder}/runs")
    snapshot_store = SnapshotStore(spark, folder)
    run_id = max(run_store.latest(), 0) + 1
    run_store.publish(run_id)
    train = (
        filter_by_split(forecast_split(master), TRAIN)
        .dropna(subset=[SCORE])
        .select(CUSTOMER_KEY, SCORE, *predictors)
    )
    if not _matches_latest_version(train, search.folds, snapshot_store):
        log.info("The training customers are new, so the search starts afresh")
        _store_training_rows(train, predictors, search.folds, snapshot_store)

    layout = snapshot_store.read_note("layout")
    snapshot = snapshot_store.read("training")
    folds = (
        [_FoldStats(*fold) for fold in layout["folds"]]
        if len(layout["folds"]) == search.folds
        else []
    )
    fits = [
        FitSpec(params, fold)
        for params in sort_for_tie_breaking(search.settings)
        for fold in range(len(folds))
    ]
    result_store = FitResultStore(
        spark, f"{folder}/version-{snapshot_store.latest()}/fits"
    )
    training_set = TrainingSet(snapshot.drop("features"), predictors)
    cached_results = result_store.outcomes(fits)
    pending = [fit for fit in fits if fit not in cached_results][:max_fits]
    log.info(
        "Run %d reuses %d fits and computes %d, of %d",
        run_id,
        len(cached_results),
        len(pending),
        len(fits),
    )
    # MLlib samples rows per partition, so reproducible fits require deterministic partitioning.
    vectors = (
        snapshot.select(CUSTOMER_KEY, "features", SCORE, "fold")
        .repartition(layout["tasks"], CUSTOMER_KEY)
        .sortWithinPartitions(CUSTOMER_KEY)
    )
    if pending:
        _run_fits(
            pending, training_set, vectors.drop(CUSTOMER_KEY), result_store, run_id
        )

    results = result_store.outcomes(fits)
    best_params = None
    if fits and len(results) == len(fits):
        best_params = _select_best_params(search, folds, results)
        _refit_and_save_if_stale(
            training_set, best_params, snapshot_store.latest(), folder
        )
    report_rows = []
    customer_count = sum(fold.rows for fold in folds)
    for (params, fold_index), (mse, fitted_in) in results.items():
        fold = folds[fold_index]
        fold_summary = (fold_index, customer_count - fold.rows, fold.rows, fold.mean)
        report_rows.append(
            (
                run_id,
                *astuple(params),
                *fold_summary,
                mse,
                fold.r2(mse),
                fitted_in,
                params == best_params,
            )
        )
    report = create_small_df(spark, report_rows, _REPORT_SCHEMA)
    store(report.coalesce(1), f"{folder}/fits.parquet")
    return report


def _matches_latest_version(
    train: DataFrame, folds: int, snapshot_store: SnapshotStore
) -> bool:
    """Return whether the latest snapshot has the same customers, values and number of folds."""
    layout = snapshot_store.read_note("layout")
    if layout is None or layout["design"] != _build_fit_metadata(train, folds):
        return False
    if train.count() != sum(_FoldStats(*fold).rows for fold in layout["folds"]):
        return False

    def has_changed(name: str) -> Column:
        current = col("now")[name]
        stored = col("then")[name]
        is_close = F.abs(current - stored) <= ROUNDING_TOLERANCE * greatest(
            F.abs(stored), lit(1)
        )
        return ~(current.eqNullSafe(stored) | is_close.eqNullSafe(True))

    current_df, stored_df = (
        df.select(CUSTOMER_KEY, struct(*train.columns))
        for df in (train, snapshot_store.read("training"))
    )
    joined_df = current_df.toDF(CUSTOMER_KEY, "now").join(
        stored_df.toDF(CUSTOMER_KEY, "then"), CUSTOMER_KEY, "full"
    )
    return joined_df.filter(
        reduce(or_, map(has_changed, train.columns[1:]), isnull("now") | isnull("then"))
    ).isEmpty()


def _store_training_rows(
    train: DataFrame,
    predictors: Sequence[str],
    folds: int,
    snapshot_store: SnapshotStore,
) -> None:
    version = snapshot_store.latest() + 1
    train_with_folds = with_contiguous_folds(train, folds)
    preprocessed = (
        fit_preprocessing(train_with_folds, predictors)
        .transform(train_with_folds)
        .select(*train_with_folds.columns, "features")
    )
    snapshot = snapshot_store.write_one(version, "training", preprocessed)
    stats_df = snapshot.groupBy("fold").agg(
        count("*"), unweighted.mean(SCORE), unweighted.population_variance(SCORE)
    )
    fold_stats = [_FoldStats(*stats) for _, *stats in sorted(stats_df.collect())]
    task_count = tasks_per_fold(
        train.sparkSession, sum(fold.rows for fold in fold_stats), folds
    )
    snapshot_store.write_note(
        version,
        "layout",
        {
            "design": _build_fit_metadata(train, folds),
            "folds": fold_stats,
            "tasks": task_count,
        },
    )
    snapshot_store.publish(version)


def _build_fit_metadata(train: DataFrame, folds: int) -> dict:
    """Return the inputs, other than the data and hyperparameters, that determine a fit's result."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    return {"columns": train.columns, "folds": folds, "seed": SEED}


def _run_fits(
    fits: Sequence[FitSpec],
    training_set: TrainingSet,
    vectors: DataFrame,
    result_store: FitResultStore,
    run_id: int,
) -> None:
    """Run fits concurrently, recording each result on completion even if other fits fail."""

    def fit_and_record(param_group: Sequence[Boosting], fold: int) -> None:
        for (params, _), (mse, _) in training_set.tree_errors(
            param_group, vectors, fold
        ).items():
            result_store.record(FitSpec(params, fold), FitResult(mse, run_id))
            log.info("Finished %s without fold %d: MSE %s", params, fold, mse)

    actions = [
        partial(fit_and_record, param_group, fold)
        for fold in sorted({fit.fold for fit in fits})
        for param_group in group_by_shared_fit(
            fit.setting for fit in fits if fit.fold == fold
        )
    ]
    try:
        # Cache the vectors: every fit reads them several times, and each read would repeat the shuffle and sort.
        vectors.persist().count()
        run_concurrently(vectors.sparkSession, dict(enumerate(actions)))
    finally:
        vectors.unpersist()


def _select_best_params(
    search: Search, folds: Sequence[_FoldStats], results: Mapping[FitSpec, FitResult]
) -> Boosting:
    def build_trial(setting: Boosting) -> Trial:
        errors = [
            results[FitSpec(setting, fold_index)].mse
            for fold_index in range(len(folds))
        ]
        return Trial(
            setting,
            mean_ignoring_none(errors),
            mean_ignoring_none(map(_FoldStats.r2, folds, errors)),
        )

    best_trial = select_best_trial(
        map(build_trial, sort_for_tie_breaking(search.settings))
    )
    log.info(
        "Best setting: %s, with cross-validated MSE %s and R2 %s",
        best_trial.setting,
        best_trial.mse,
        best_trial.r2,
    )
    return best_trial.setting


def _refit_and_save_if_stale(
    training_set: TrainingSet, setting: Boosting, version: int, folder: str
) -> None:
    """Refit and save the model unless the saved one already matches these hyperparameters and this data version."""
    metadata_store = SnapshotStore(training_set.rows.sparkSession, f"{folder}/saved")
    expected_metadata = [version, *astuple(setting)]
    if metadata_store.read_note("model") != expected_metadata:
        model = training_set.fit(setting)
        # Invalidate the metadata first, so that a partially overwritten model is never treated as valid.
        metadata_store.publish_note("model", None)
        save_model(model, folder)
        metadata_store.publish_note("model", expected_metadata)
