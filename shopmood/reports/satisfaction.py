"""Satisfaction KPIs: CSAT, NPS and score distributions, overall and by segment."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from shopmood.features.behaviour import VERY_LATE_AFTER_DAYS
from shopmood.features.weighted_fact import WeightedFact, per_order
from shopmood.functions.aggregates import WEIGHT, correlation, unweighted, weighted
from shopmood.functions.scores import (
    SCORE_LEVELS,
    detractor,
    net_promoter,
    neutral,
    rounded_score,
    satisfied,
)
from shopmood.functions.text import UNKNOWN
from shopmood.functions.times import format_month, period_start
from shopmood.operators.columns import require_columns
from shopmood.operators.joins import join_aggregates
from shopmood.sources.schemas import CUSTOMERS, PRODUCTS, SCORE
from shopmood.sources.storage import materialize

# Master columns whose correlation with the score is included in the KPI summary.
SCORE_FACTORS = {
    "corr_late_ratio": "cust_late_ratio",
    "corr_avg_price": "cust_avg_price",
    "corr_order_count": "cust_total_orders",
}
# Fact columns required by the category and person reports.
PERSON_INPUTS = ("order_id", "customer_id", "review_score", "was_late")
CATEGORY_INPUTS = (*PERSON_INPUTS, "product_id")


def satisfaction_kpis(master: DataFrame) -> DataFrame:
    """Return the single-row KPI summary. Shares are fractions of customers, and NPS ranges from -100 to 100.

    Raises if the master table is empty or lacks the score column. Correlations with missing columns are null.
    """
    require_columns(master, [SCORE], "master table")
    if master.isEmpty():
        raise ValueError("The master table is empty")
    correlations = [
        (
            correlation(SCORE, factor)
            if factor in master.columns
            else lit(None).cast("double")
        ).alias(name)
        for name, factor in SCORE_FACTORS.items()
    ]
    customer_count, score_mean, csat, nps = _kpi_aggregates(SCORE)
    return master.agg(
        customer_count,
        score_mean,
        unweighted.std(SCORE).alias("score_std"),
        csat,
        nps,
        avg(detractor(SCORE)).alias("share_negative"),
        avg(neutral(SCORE)).alias("share_neutral"),
        avg(satisfied(SCORE)).alias("share_positive"),
        *correlations,
    )


def kpi_scorecard(kpis: DataFrame) -> DataFrame:
    """Unpivot the KPI summary into five labelled values between -1 and 1."""
    kpi_names = ("csat", "nps", "share_positive", "share_neutral", "share_negative")
    rows = [
        struct(
            lit(name).alias("indicator"),
            lit(position).alias("position"),
            zeroifnull(name).alias("value"),
        )
        for position, name in enumerate(kpi_names, start=1)
    ]
    return kpis.withColumn("nps", col("nps") / 100).select(inline(array(*rows)))


def score_distribution(master: DataFrame) -> DataFrame:
    """Count customers per rounded score from 1 to 5, including scores with no customers."""
    counts = master.agg(
        array(
            *(count_if(rounded_score(SCORE) == level) for level in SCORE_LEVELS)
        ).alias("counts")
    )
    return counts.select(
        explode(map_from_arrays(lit(list(SCORE_LEVELS)), "counts")).alias(
            "score", "customers"
        )
    )


def monthly_review_counts(master: DataFrame) -> DataFrame:
    """Count total and satisfied customers per month of their last review."""
    return _group_by_review_month(master).agg(
        count("*").alias("customers"), F.sum(satisfied(SCORE)).alias("satisfied")
    )


def period_satisfaction_counts(master: DataFrame) -> DataFrame:
    """Roll up `monthly_review_counts` to months, quarters and semesters."""
    periods = [
        struct(
            lit(granularity).alias("period_kind"),
            period_start("review_month", granularity).alias("period_start"),
        )
        for granularity in ("month", "quarter", "semester")
    ]
    monthly_counts = monthly_review_counts(master).select(
        inline(array(*periods)), "customers", "satisfied"
    )
    return monthly_counts.groupBy("period_kind", "period_start").agg(
        F.sum("customers").alias("customers"), F.sum("satisfied").alias("satisfied")
    )


def monthly_score_pivot(master: DataFrame) -> DataFrame:
    """Count customers per month of their last review, with one column per rounded score."""
    return _group_by_review_month(master).agg(
        *(
            count_if(rounded_score(SCORE) == level).alias(f"score_{level}")
            for level in SCORE_LEVELS
        )
    )


def delivery_score_density(master: DataFrame) -> DataFrame:
    """Count customers by mean delivery time (one-day bins) and rounded score, with each score's share of its bin."""
    grouped = master.dropna(subset=["cust_avg_delivery", SCORE]).groupBy(
        floor("cust_avg_delivery").alias("delivery_days"),
        rounded_score(SCORE).alias("score"),
    )
    day_total = F.sum("customers").over(Window.partitionBy("delivery_days"))
    return grouped.agg(count("*").alias("customers")).withColumn(
        "share_of_day", col("customers") / day_total
    )


def satisfaction_by_state(master: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the KPIs and the correlation between score and late ratio per state. Expects cleaned ``customers``."""
    states = customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )
    master_with_state = master.join(states, "customer_id", "left").fillna(
        UNKNOWN, ["customer_state"]
    )
    return master_with_state.groupBy("customer_state").agg(
        *_kpi_aggregates(SCORE),
        avg("cust_avg_delivery").alias("avg_delivery"),
        avg("cust_late_ratio").alias("late_ratio"),
        correlation(SCORE, "cust_late_ratio").alias("corr_late_ratio"),
    )


def satisfaction_by_category(
    fact: WeightedFact, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return the KPIs per product category, using the English name where a translation exists.

    A customer is counted in every category in which they reviewed an item, using their mean score for that category.
    """
    english_names = translations.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")
    )
    categories = products.join(english_names, "product_category_name", "left").select(
        "product_id", coalesce("english", "product_category_name").alias("category")
    )
    items_with_category = fact.with_dimension(
        fact.reviewed_items(), PRODUCTS, categories
    ).fillna(UNKNOWN, ["category"])
    items = materialize(
        items_with_category.select(
            "category", "customer_id", "product_id", "review_score", "was_late", WEIGHT
        )
    )
    customer_scores = items.groupBy("category", "customer_id").agg(
        weighted.whole_mean("review_score").alias("score")
    )
    category_stats = items.groupBy("category").agg(
        count_distinct("product_id").alias("product_count"),
        weighted.whole_mean("was_late").alias("late_ratio"),
    )
    return join_aggregates(
        "category",
        customer_scores.groupBy("category").agg(*_kpi_aggregates("score")),
        category_stats,
    )


def satisfaction_by_delay(orders: DataFrame) -> DataFrame:
    """Aggregate the review metrics from `compute_order_totals` per purchase month and delay band."""
    delay = col("delay_vs_estimated")
    delay_band = (
        when(delay <= 0, "on_time")
        .when(delay <= VERY_LATE_AFTER_DAYS, "late")
        .when(delay > 0, "very_late")
    )
    group_keys = {
        "purchase_month": format_month("order_purchase_timestamp"),
        "delay_band": delay_band,
    }
    return (
        orders.withColumns(group_keys)
        .fillna(UNKNOWN, list(group_keys))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("order_count"),
            F.sum("scores").alias("review_count"),
            expr("try_divide(sum(score_total), sum(scores)) AS score_mean"),
            expr("try_divide(sum(good_scores), sum(scores)) AS share_positive"),
            expr("try_divide(sum(bad_scores), sum(scores)) AS share_negative"),
        )
    )


def person_satisfaction(fact: WeightedFact, customers: DataFrame) -> DataFrame:
    """Classify each known person as satisfied, neutral or detractor across their accounts (none if they have no reviews)."""
    person_key = "customer_unique_id"
    fact_with_person = fact.with_dimension(
        fact.matched, CUSTOMERS, customers.select("customer_id", person_key)
    )
    grouped = fact_with_person.filter(col(person_key) != UNKNOWN).groupBy(person_key)
    totals = grouped.agg(
        count_distinct("customer_id").alias("accounts"),
        count_distinct("order_id").alias("order_count"),
        weighted.whole_mean("review_score").alias("score_mean"),
        per_order.whole_mean("was_late").alias("late_ratio"),
    )
    return totals.withColumns(
        {
            "satisfied": satisfied("score_mean"),
            "neutral": neutral("score_mean"),
            "detractor": detractor("score_mean"),
        }
    )


def _kpi_aggregates(score_col: str) -> list[Column]:
    return [
        count("*").alias("customers"),
        avg(score_col).alias("score_mean"),
        avg(satisfied(score_col)).alias("csat"),
        avg(net_promoter(score_col)).alias("nps"),
    ]


def _group_by_review_month(master: DataFrame) -> GroupedData:
    customers_with_reviews = master.dropna(subset=["last_review_date", SCORE])
    return customers_with_reviews.groupBy(
        period_start("last_review_date", "month").alias("review_month")
    )
