"""Split customers and prepare model inputs, fitting all preprocessing on training rows only."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopmood.features.facts import clean_for_joins
from shopmood.models import splits
from shopmood.models.preprocessing import (
    Scaling,
    fit_categories,
    get_score_predictors,
    with_one_hot,
)
from shopmood.models.score_models import impute_with_training_medians
from shopmood.models.settings import SEED
from shopmood.models.splits import (
    FORECAST_PERIODS,
    HOLDOUT_PERIODS,
    TEST_FRACTION,
    TRAIN,
    Periods,
    filter_by_split,
)
from shopmood.operators.cleaning import DEFAULT_REVIEW_DATE
from shopmood.operators.columns import union_by_name
from shopmood.operators.joins import salted_join
from shopmood.operators.ordering import with_row_number
from shopmood.plans.inputs import (
    load_labelled_customers,
    master,
    resolve_output_folder,
    compute_unimputed_features,
)
from shopmood.sources.catalog import read_catalog
from shopmood.sources.schemas import ORDERS, PAYMENTS, SCORE
from shopmood.sources.storage import materialize, store_all


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = FORECAST_PERIODS,
    default_date: date | None = DEFAULT_REVIEW_DATE,
) -> DataFrame:
    """Split customers into train, test and future periods by last review date; undated customers go to future."""
    customers = splits.forecast_split(
        _load_dated_scores(spark, data_dir), periods, default_date
    )
    splits.split_sizes(customers, periods)
    return customers.selectExpr(
        "customer_id", "review_date", "was_repaired", "split", f"{SCORE} AS score"
    )


def holdout_split_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = HOLDOUT_PERIODS,
) -> DataFrame:
    """Split customers with a review date into train, test and holdout periods, and write each split's master rows."""
    customers = splits.holdout_split(master(spark, data_dir), periods)
    split_dfs = {name: filter_by_split(customers, name) for name in periods}
    exported = union_by_name(
        store_all(
            spark, split_dfs, f"{resolve_output_folder(spark, output_dir)}/splits"
        ).values()
    )
    splits.split_sizes(exported, periods)
    return exported.select("customer_id", "split", "last_review_date", SCORE)


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random train/test split of the customers that have a review date."""
    customers = splits.filter_dated_customers(_load_dated_scores(spark, data_dir))
    split_df = splits.random_split(customers, test_share=test_share, seed=seed)
    return split_df.selectExpr(
        "customer_id",
        "last_review_year",
        "last_review_month",
        f"{SCORE} AS score",
        "split",
    )


def stratified_split_weights(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a random split stratified by churn label, with class weights that balance the training set."""
    labels = load_labelled_customers(spark, data_dir).selectExpr(
        "customer_id", "churn_flag AS label"
    )
    return splits.with_class_weights(
        splits.stratified_split(materialize(labels), test_share=test_share, seed=seed)
    )


def assign_folds(
    spark: SparkSession, data_dir: str, fold_counts: Sequence[int] = (5, 3)
) -> DataFrame:
    """Number the training customers in key order and assign them to contiguous cross-validation folds."""
    customers = splits.forecast_split(
        master(spark, data_dir, "customer_id", "last_review_date")
    )
    numbered = with_row_number(
        filter_by_split(customers, TRAIN).select("customer_id"), ["customer_id"]
    )
    fold_columns = (
        splits.contiguous_fold(count).alias(f"fold_of_{count}") for count in fold_counts
    )
    return numbered.select("customer_id", "position", *fold_columns)


def preprocess_master_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training customers, save it, and return the score label and standardised predictors."""
    customers = splits.forecast_split(master(spark, data_dir))
    predictors = get_score_predictors(customers)
    scaler = Scaling.fit(filter_by_split(customers, TRAIN), predictors)
    scaler.save(spark, f"{resolve_output_folder(spark, output_dir)}/scaling.parquet")
    return scaler.apply(customers).selectExpr(
        "customer_id", "split", f"{SCORE} AS label", *predictors
    )


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer features with medians from the training period only. The score is never imputed."""
    return impute_with_training_medians(compute_unimputed_features(spark, data_dir))


def encode_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and one-hot encoding on the training period's payments, and apply them to all payments."""
    columns = {ORDERS: ("order_id", "order_purchase_timestamp"), PAYMENTS: None}
    cleaned, hot_keys = clean_for_joins(read_catalog(spark, data_dir, columns), columns)
    train_orders = filter_by_split(
        splits.split_by_period(
            cleaned[ORDERS], "order_purchase_timestamp", FORECAST_PERIODS
        ),
        TRAIN,
    )
    train_flags = train_orders.select(
        "order_id", lit(True).alias("is_train")
    ).distinct()
    flagged = salted_join(
        cleaned[PAYMENTS],
        train_flags,
        "order_id",
        "left",
        hot_left=hot_keys[PAYMENTS, "order_id"],
    )
    payments = materialize(flagged.fillna({"is_train": False}))
    train_payments = payments.filter("is_train")
    scaled = Scaling.fit(
        train_payments, ["payment_value", "payment_installments"]
    ).apply(payments)
    return with_one_hot(scaled, fit_categories(train_payments, "payment_type")).select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "is_train",
        col("payment_value").alias("scaled_value"),
        col("payment_installments").alias("scaled_installments"),
        "one_hot",
    )


def _load_dated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return master(spark, data_dir, "customer_id", "last_review_date", SCORE)
