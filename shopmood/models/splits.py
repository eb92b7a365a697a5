"""Train/test splits and cross-validation fold assignment for customers.

Random assignments hash the seed and the customer key, so they are independent of row order and partitioning.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    month,
    pmod,
    shiftrightunsigned,
    to_date,
    when,
    xxhash64,
    year,
)

from shopmood.evaluation.classification import CLASSES
from shopmood.models.settings import SEED
from shopmood.operators.cleaning import DEFAULT_REVIEW_DATE, repair_dates
from shopmood.operators.ordering import with_row_number
from shopmood.operators.quantiles import column_quantiles
from shopmood.sources.storage import materialize

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
FUTURE = "future"
HOLDOUT = "holdout"
TEST_FRACTION = 0.2

# Maps each split to an inclusive date range, matched against the customer's last review date.
Periods = Mapping[str, tuple[date, date]]
FORECAST_PERIODS = {
    TRAIN: (date(2016, 10, 1), date(2018, 1, 31)),
    TEST: (date(2018, 2, 1), date(2018, 6, 30)),
    FUTURE: (date(2018, 7, 1), date(2018, 8, 31)),
}
HOLDOUT_PERIODS = {
    TRAIN: (date(2016, 10, 1), date(2018, 3, 31)),
    TEST: (date(2018, 4, 1), date(2018, 9, 30)),
    HOLDOUT: (date(2018, 10, 1), date(2018, 12, 31)),
}


def filter_by_split(table: DataFrame, *names: str) -> DataFrame:
    return table.filter(col("split").isin(*names))


def split_by_period(
    table: DataFrame, timestamp_col: str, periods: Periods
) -> DataFrame:
    """Add a ``split`` column based on the date of ``timestamp_col``, dropping rows outside all periods."""
    day = to_date(timestamp_col)
    split = coalesce(
        *(
            when(day.between(str(start), str(end)), name)
            for name, (start, end) in periods.items()
        )
    )
    return table.withColumn("split", split).filter("split IS NOT NULL")


def forecast_split(
    master: DataFrame,
    periods: Periods = FORECAST_PERIODS,
    default_date: date | None = DEFAULT_REVIEW_DATE,
) -> DataFrame:
    """Split customers by ``review_date``: their last review date, or ``default_date`` if it is missing."""
    return split_by_period(
        repair_dates(master, "last_review_date", default_date), "review_date", periods
    )


def holdout_split(master: DataFrame, periods: Periods = HOLDOUT_PERIODS) -> DataFrame:
    """Split customers by their last review date, dropping those without one."""
    return split_by_period(master, "last_review_date", periods)


def split_sizes(table: DataFrame, periods: Periods) -> dict[str, int]:
    """Log and return the row count of each split."""
    sizes = dict.fromkeys(periods, 0) | dict(table.groupBy("split").count().collect())
    log.info("Customers per split: %s", sizes)
    return sizes


def filter_dated_customers(master: DataFrame) -> DataFrame:
    """Drop customers without a review date, log their count, and add review year and month columns."""
    log.info(
        "Dropped %d customers without a review date",
        master.filter("last_review_date IS NULL").count(),
    )
    return master.filter("last_review_date IS NOT NULL").withColumns(
        {
            "last_review_year": year("last_review_date"),
            "last_review_month": month("last_review_date"),
        }
    )


def random_split(
    table: DataFrame,
    key: str = "customer_id",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, assigning each row to ``test`` independently with probability ``test_share``."""
    return table.withColumn(
        "split", when(_hash_to_uniform(key, seed) < test_share, TEST).otherwise(TRAIN)
    )


def stratified_split(
    table: DataFrame,
    label: str = "label",
    key: str = "customer_id",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns the same fraction of each binary class to ``test``, to within one row.

    Each class's threshold is an exact quantile of its random values, which avoids sorting or shuffling the rows.
    """
    random_value = _hash_to_uniform(key, seed)
    per_class_df = table.select(
        *(
            when(col(label) == value, random_value).alias(f"class_{value}")
            for value in CLASSES
        )
    )
    quantiles = column_quantiles(per_class_df, per_class_df.columns, [test_share])
    threshold = coalesce(
        *(
            when(col(label) == value, quantiles[f"class_{value}"][0])
            for value in CLASSES
        )
    )
    return table.withColumn(
        "split", when(random_value < threshold, TEST).otherwise(TRAIN)
    )


def with_class_weights(table: DataFrame, label: str = "label") -> DataFrame:
    """Add a ``weight`` column that balances the two classes in the training set and is null for other rows."""
    class_counts = dict(filter_by_split(table, TRAIN).groupBy(label).count().collect())
    weight = class_weight(class_counts.get(0, 0), class_counts.get(1, 0), label)
    return table.withColumn("weight", when(col("split") == TRAIN, weight))


def class_weight(
    negative_count: int, positive_count: int, label: str = "label"
) -> Column:
    """Return a row weight that is 1 for class 0 and scales class 1 to the same total weight."""
    return when(col(label) == 1, negative_count / max(positive_count, 1)).otherwise(1.0)


def contiguous_fold(num_folds: int) -> Column:
    """Assign the output of `with_row_number` to contiguous, zero-indexed folds, with the larger folds first."""
    fold_size = f"(row_total DIV {num_folds})"
    remainder = f"(row_total % {num_folds})"
    in_larger_fold = f"position <= {remainder} * ({fold_size} + 1)"
    return expr(
        f"int(if({in_larger_fold}, (position - 1) DIV ({fold_size} + 1), (position - 1 - {remainder}) DIV {fold_size}))"
    )


def with_contiguous_folds(customers: DataFrame, num_folds: int) -> DataFrame:
    """Add a ``fold`` column of contiguous folds ordered by customer ID, and materialize the result."""
    return materialize(
        with_row_number(customers, ["customer_id"]).withColumn(
            "fold", contiguous_fold(num_folds)
        )
    )


def random_fold(num_folds: int, key: str = "customer_id", seed: int = SEED) -> Column:
    """Hash rows into folds of roughly equal size, independently of `random_split` and without a sort."""
    return pmod(xxhash64(lit("fold"), lit(seed), key), lit(num_folds)).cast("int")


def _hash_to_uniform(key: str, seed: int) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
