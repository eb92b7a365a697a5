"""Customer satisfaction reporting jobs. Each job computes only the master columns that it needs."""

from pyspark.sql import DataFrame, SparkSession

from shopmood.features import order_totals
from shopmood.features.facts import clean_for_joins
from shopmood.operators.cleaning import normalize_table
from shopmood.plans.inputs import (
    load_cleaned_fact_with_lookups,
    master,
    load_customer_totals,
)
from shopmood.reports import satisfaction
from shopmood.sources.catalog import read_catalog, read_table
from shopmood.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SCORE,
    TRANSLATIONS,
)


def satisfaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI summary: CSAT, NPS and the score's correlation with late ratio, price and order count."""
    return satisfaction.satisfaction_kpis(
        master(spark, data_dir, SCORE, *satisfaction.SCORE_FACTORS.values())
    )


def natural_grain_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI summary with each order, item and review counted once, to show the fact table's fan-out bias."""
    return satisfaction.satisfaction_kpis(
        order_totals.build_natural_grain_master(load_customer_totals(spark, data_dir))
    )


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five main KPIs as labelled values on a common scale."""
    return satisfaction.kpi_scorecard(
        satisfaction.satisfaction_kpis(master(spark, data_dir, SCORE))
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per rounded score from 1 to 5."""
    return satisfaction.score_distribution(master(spark, data_dir, SCORE))


def monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and satisfied customers per month of their last review."""
    return satisfaction.monthly_review_counts(
        master(spark, data_dir, SCORE, "last_review_date")
    )


def period_satisfaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and satisfied customers per month, quarter and semester of their last review."""
    return satisfaction.period_satisfaction_counts(
        master(spark, data_dir, SCORE, "last_review_date")
    )


def monthly_score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot customer counts by month and score to show how the score distribution changes over time."""
    return satisfaction.monthly_score_pivot(
        master(spark, data_dir, SCORE, "last_review_date")
    )


def delivery_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint distribution of delivery time and score over all customers."""
    return satisfaction.delivery_score_density(
        master(spark, data_dir, SCORE, "cust_avg_delivery")
    )


def satisfaction_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and the correlation between score and late ratio per customer state."""
    scores = master(
        spark, data_dir, "customer_id", SCORE, "cust_avg_delivery", "cust_late_ratio"
    )
    customers = normalize_table(
        read_table(spark, data_dir, CUSTOMERS), ["customer_id", "customer_state"]
    )
    return satisfaction.satisfaction_by_state(scores, customers)


def satisfaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs per product category, using English category names."""
    lookup_columns = {
        PRODUCTS: ("product_id", "product_category_name"),
        TRANSLATIONS: None,
    }
    fact, lookups = load_cleaned_fact_with_lookups(
        spark, data_dir, satisfaction.CATEGORY_INPUTS, lookup_columns
    )
    return satisfaction.satisfaction_by_category(
        fact, lookups[PRODUCTS], lookups[TRANSLATIONS]
    )


def satisfaction_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics per purchase month and delay band, to show whether late deliveries get lower scores."""
    columns = {
        name: order_totals.TOTALS_INPUT_COLUMNS[name] for name in (ORDERS, REVIEWS)
    }
    cleaned_tables, hot_keys = clean_for_joins(
        read_catalog(spark, data_dir, columns), columns
    )
    return satisfaction.satisfaction_by_delay(
        order_totals.compute_order_totals(cleaned_tables, hot_keys)
    )


def person_satisfaction_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each person as satisfied, neutral or detractor across all their customer accounts."""
    lookup_columns = {CUSTOMERS: ("customer_id", "customer_unique_id")}
    fact, lookups = load_cleaned_fact_with_lookups(
        spark, data_dir, satisfaction.PERSON_INPUTS, lookup_columns
    )
    return satisfaction.person_satisfaction(fact, lookups[CUSTOMERS])
