"""Select predictors and fit their scaling and encoding on the training data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Binarizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    expr,
    isnull,
    lit,
    transform,
)

from shopmood.functions.aggregates import unweighted
from shopmood.functions.text import double_literal, quoted
from shopmood.operators.cleaning import nan_to_null
from shopmood.operators.columns import (
    melt_by_index,
    numeric_columns,
    require_columns,
    text_columns,
)
from shopmood.operators.ordering import with_row_number
from shopmood.session import write_with_counts
from shopmood.sources.schemas import SCORE
from shopmood.sources.storage import materialize, create_small_df, store

# Columns that almost directly leak the target score. Other review columns leak it too: see `get_leak_free_predictors`.
LEAKING_COLUMNS = ("cust_review_std", "cust_num_good_reviews", "cust_num_bad_reviews")

# Below this size, task startup and histogram merging take longer than scanning the rows.
MIN_ROWS_PER_TRAINING_TASK = 100_000
# MLlib caches a task's rows as one block, which has to fit in memory.
MAX_ROWS_PER_TRAINING_TASK = 500_000


def get_score_predictors(
    master: DataFrame, target: str = SCORE, drop: Sequence[str] = LEAKING_COLUMNS
) -> list[str]:
    """Return the numeric column names except the target, the customer id and ``drop``. Only the target must exist."""
    require_columns(master, [target], "master table")
    return [
        name
        for name in numeric_columns(master)
        if name not in (target, "customer_id", *drop)
    ]


def get_leak_free_predictors(master: DataFrame) -> list[str]:
    """Return the names of the numeric predictors that are not derived from reviews."""
    return [name for name in get_score_predictors(master) if "review" not in name]


@dataclass(frozen=True)
class Scaling:
    """Per-column training mean and population standard deviation (1 if constant). Both are None if there are no values.

    ``gappy`` lists the columns that contain nulls in the training data.
    """

    moments: Mapping[str, tuple[float | None, float | None]]
    gappy: Sequence[str] = field(default=(), compare=False)

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Scaling":
        stddev_expr = expr("if(min(value) = max(value), 1, stddev_pop(value))")
        has_nulls_expr = bool_or(isnull("value"))
        column_stats = (
            melt_by_index(train, columns)
            .groupBy("place")
            .agg(unweighted.mean("value"), stddev_expr, has_nulls_expr)
        )
        rows = [(columns[index], *stats) for index, *stats in column_stats.collect()]
        moments = dict.fromkeys(columns, (None, None)) | {
            name: (mean, stddev) for name, mean, stddev, _ in rows
        }
        return cls(moments, sorted(name for name, *_, has_nulls in rows if has_nulls))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(
            {
                row.column_name: (row.mean, row.deviation)
                for row in spark.read.parquet(path).collect()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, *moments) for name, moments in self.moments.items()]
        store(
            create_small_df(
                spark, rows, "column_name string, mean double, deviation double"
            ).coalesce(1),
            path,
        )

    def sql(self, column: str) -> str:
        mean, stddev = map(double_literal, self.moments[column])
        return f"({quoted(column)} - {mean}) / {stddev}"

    def apply(self, table: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values, preserving nulls."""
        return table.withColumns({name: expr(self.sql(name)) for name in self.moments})


def fit_categories(train: DataFrame, column: str) -> DataFrame:
    """Materialize a string column's distinct training values with a 1-based ``position`` in code point order."""
    return materialize(
        with_row_number(train.select(column).dropna().distinct(), [column]).select(
            column, "position"
        )
    )


def with_one_hot(table: DataFrame, categories: DataFrame) -> DataFrame:
    """Add a ``one_hot`` array with a 0/1 entry per category from `fit_categories`. Unseen values are all zeros."""
    zeros = array_repeat(lit(0), categories.count())
    one_hot = transform(
        zeros, lambda _, index: col("_position").eqNullSafe(index + 1).cast("int")
    )
    # Both sides can shuffle independently, so Spark splits a skewed category if there are too many to broadcast.
    indexed = table.join(
        categories.withColumnRenamed("position", "_position"),
        categories.columns[0],
        "left",
    )
    return indexed.select(*map(quoted, table.columns), one_hot.alias("one_hot"))


def fit_preprocessing(
    train: DataFrame, predictors: Sequence[str], add_missing_indicators: bool = False
) -> PipelineModel:
    """Fit a pipeline that assembles ``features``: standardised numeric columns, then one-hot encoded string columns.

    Missing numeric values are imputed with the training mean, and unseen categories are encoded as all zeros. With
    ``add_missing_indicators``, each numeric column with missing training values gets an extra 0/1 feature, so trees can
    distinguish missing from observed values. Only built-in MLlib stages are used, so a saved model loads without this
    package.
    """
    string_cols = [name for name in text_columns(train) if name in predictors]
    numeric_cols = [name for name in predictors if name not in string_cols]
    scaled_cols = _add_suffix(numeric_cols, "scaled")
    indexed_cols = _add_suffix(string_cols, "index")
    encoded_cols = _add_suffix(string_cols, "one_hot")
    stages, indicator_cols = [], []
    if numeric_cols:
        scaling = Scaling.fit(nan_to_null(train), numeric_cols)
        cols_with_nulls = scaling.gappy if add_missing_indicators else []
        null_flag_cols = _add_suffix(cols_with_nulls, "gap")
        indicator_cols = _add_suffix(cols_with_nulls, "missing")
        expressions = [
            f"coalesce(nanvl({scaling.sql(name)}, NULL), 0)" for name in numeric_cols
        ]
        expressions += [
            f"double(isnull(nanvl(double({quoted(name)}), NULL)))"
            for name in cols_with_nulls
        ]
        projections = [
            f"{expression} AS {quoted(name)}"
            for expression, name in zip(
                expressions, scaled_cols + null_flag_cols, strict=True
            )
        ]
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, {', '.join(projections)} FROM __THIS__"
            )
        )
        if cols_with_nulls:
            # MLlib finds continuous splits from a sample, which may miss rare nulls. Binary features are always tried.
            stages.append(
                Binarizer(
                    inputCols=null_flag_cols,
                    outputCols=indicator_cols,
                    thresholds=[0.5] * len(cols_with_nulls),
                )
            )
    if string_cols:
        stages.append(
            StringIndexer(
                inputCols=string_cols,
                outputCols=indexed_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(OneHotEncoder(inputCols=indexed_cols, outputCols=encoded_cols))
    stages.append(
        VectorAssembler(
            inputCols=scaled_cols + encoded_cols + indicator_cols, outputCol="features"
        )
    )
    return Pipeline(stages=stages).fit(train)


def materialize_training_vectors(
    preprocessing: PipelineModel, train: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Materialize ``features`` and the ``keep`` columns for the repeated passes of tree training.

    Each level of each tree runs as a Spark job, so small datasets are coalesced into few partitions.
    """
    vectors, row_count, _ = write_with_counts(
        materialize, preprocessing.transform(train).select("features", *keep)
    )
    if not row_count:
        raise ValueError("There are no rows to train on")
    return vectors.coalesce(max(row_count // MIN_ROWS_PER_TRAINING_TASK, 1))


def tasks_per_fold(spark: SparkSession, rows: int, folds: int) -> int:
    """Return the number of tasks per tree fit, given that all folds train concurrently and share the cores.

    Every task reports to the driver at each level of each tree, so extra tasks only add latency and network traffic.
    """
    target_tasks = min(
        math.ceil(spark.sparkContext.defaultParallelism / folds),
        rows // MIN_ROWS_PER_TRAINING_TASK,
    )
    return max(target_tasks, math.ceil(rows / MAX_ROWS_PER_TRAINING_TASK), 1)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the source predictor name for each feature. All of the model's predictors must be numeric."""
    (assembler,) = (
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return [name.rpartition("__")[0] for name in assembler.getInputCols()]


def _add_suffix(names: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}__{suffix}" for name in names]
