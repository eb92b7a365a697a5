"""Check job outputs against hand-calculated values derived independently of the SQL queries.

Order o1 has two items and two payments, so it fans out to four fact rows; the other three orders have one each.
"""

from math import log, sqrt

import duckdb
import pytest

from shopmood.sources.schemas import CUSTOMERS, PRODUCTS, TRANSLATIONS
from tests import marketplace
from tests.job_runs import run_jobs, get_selected_jobs
from tests.marketplace import make_row
from tests.support import write_tables

# Job name -> (row filter, sort key, expected values for selected columns).
CASES = {
    # Product p1 has prices 100, 100, 120 and scores 5, 5, 3; p2 has prices 50, 50, 40 and scores 5, 5, 1.
    "product_features": (
        "true",
        "product_id",
        {
            "prod_price_mean": [320 / 3, 140 / 3],
            "prod_price_std": [20 / sqrt(3), 10 / sqrt(3)],
            "prod_volume_mean": [24, 1000],
            "prod_weight_std": [0, 0],
            "prod_is_heavy": [0, 0],
            "prod_review_mean": [13 / 3, 11 / 3],
            "prod_review_skew": [-sqrt(3), -sqrt(3)],
            "prod_review_kurt": [None, None],
            "prod_volume_per_weight": [0.24, 2],
            "log_prod_weight": [log(101), log(501)],
        },
    ),
    # Seller s1 has prices 100, 100, 50, 50 and 120, four scores of 5 and one of 3; s2 has one row, delivered late.
    "seller_features": (
        "true",
        "seller_id",
        {
            "seller_num_products": [2, 1],
            "seller_total_orders": [5, 1],
            "seller_avg_price": [84, 40],
            "seller_price_std": [sqrt(1030), None],
            "seller_review_mean": [4.6, 1],
            "seller_review_skew": [-sqrt(5), None],
            "seller_review_kurt": [5, None],
            "seller_weight_mean": [260, 500],
            "seller_avg_delivery": [8.2, 18],
            "seller_late_ratio": [0, 1],
            "seller_volume_mean": [414.4, 1000],
            "seller_price_per_product": [42, 40],
        },
    ),
    # Customer c1 paid 140 and 25; each payment is counted twice, once per item.
    "payment_features": (
        "true",
        "customer_id",
        {
            "pay_total": [330, 132, 44, 0],
            "pay_median": [82.5, 132, 44, None],
            "pay_std": [115 / sqrt(3), None, None, None],
            "pay_installments_std": [0, None, None, None],
            "pay_num_methods": [2, 1, 1, 0],
            "pay_count": [4, 1, 1, 0],
        },
    ),
    "fact_payment_mix": (
        "true",
        "customer_id",
        {
            "pay_ratio_credit_card": [0.5, 0.5, 0.5, 0.5, None, 1, None],
            "pay_ratio_other": [None] * 7,
        },
    ),
    "behaviour_matrix": (
        "true",
        "customer_id",
        {
            "total_freight": [30, 12, 4, 0],
            "customer_lifetime": [8, 9, 18, 0],
            "avg_days_between_orders": [2, 9, 18, 0],
            "payment_count_credit_card": [2, 0, 1, 0],
            "avg_delivery_delay": [-1, 0, 5, 0],
            "late_delivery_count": [0, 0, 1, 0],
            "avg_price_per_product": [150, 120, 40, 0],
            "dissatisfied": [0, 1, 1, 1],
        },
    ),
    # The upper IQR fence is 367.5 for spend totals 0, 40, 120 and 300, and 2.875 for row counts 1, 1, 1 and 4.
    "box_stats": (
        "column_name LIKE 'cust_total%'",
        "column_name",
        {
            "q1": [1, 30],
            "median": [1, 80],
            "q3": [1.75, 165],
            "whisker_low": [1, 0],
            "whisker_high": [1.75, 300],
            "outliers": [1, 0],
        },
    ),
    # Customer c4 is imputed with the median score (3) and the median delivery time (9).
    "box_stats_by_score": (
        "measure = 'cust_avg_delivery'",
        "score",
        {
            "score": [1, 3, 5],
            "value_count": [1, 2, 1],
            "median": [18, 9, 8],
            "outliers": [0, 0, 0],
        },
    ),
    "master_histograms": (
        "column_name = 'cust_total_spent' AND customers > 0",
        "bin",
        {
            "bin": [1, 5, 13, 30],
            "bin_low": [0, 40, 120, 290],
            "customers": [1, 1, 1, 1],
        },
    ),
    # Payment nulls: 8 for c4, 2 each for c2 and c3, and 8 of 12 ratios. Seller s2 has null stddevs, skew and kurtosis.
    "feature_census": (
        "family IN ('payment', 'product', 'seller', 'target')",
        "family",
        {
            "feature_count": [14, 26, 27, 1],
            "entity_rows": [4, 2, 2, 4],
            "null_cells": [20, 2, 6, 1],
        },
    ),
    "satisfaction_by_state": (
        "true",
        "customer_state",
        {
            "customer_state": ["QA", "QB", "unknown"],
            "customers": [2, 1, 1],
            "csat": [0.5, 0, 0],
            "avg_delivery": [13, 9, 9],
            "corr_late_ratio": [-1, None, None],
        },
    ),
    "satisfaction_by_category": (
        "true",
        "category",
        {
            "category": ["house", "jardim"],
            "score_mean": [4, 3],
            "nps": [50, 0],
            "late_ratio": [0, 1 / 3],
        },
    ),
    "satisfaction_by_delay": (
        "true",
        "purchase_month",
        {
            "delay_band": ["on_time", "on_time", "unknown", "very_late"],
            "review_count": [1, 1, 0, 1],
            "share_negative": [0, 0, None, 1],
        },
    ),
    # Accounts c1 and c3 belong to one person: four rows scored 5 and one late delivery scored 1.
    "person_satisfaction_class": (
        "true",
        "customer_unique_id",
        {
            "accounts": [2, 1],
            "score_mean": [4.2, 3],
            "late_ratio": [0.2, 0],
            "satisfied": [1, 0],
            "neutral": [0, 1],
        },
    ),
    # Scores 5, 3, 1 and 3 pair with mean prices 75, 120, 40 and 75; every customer has exactly one order.
    "natural_grain_kpis": (
        "true",
        "customers",
        {
            "csat": [0.25],
            "corr_avg_price": [70 / sqrt(8 * 3225)],
            "corr_order_count": [None],
        },
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    customers = (("c1", "u1", "QA"), ("c2", "u2", "QB"), ("c3", "u1", "QA"))
    dimensions = {
        PRODUCTS: [
            make_row(PRODUCTS, "p1", "casa", 1, 100, 2, 3, 4),
            make_row(PRODUCTS, "p2", "jardim", 1, 500, 10, 10, 10),
        ],
        CUSTOMERS: [
            make_row(CUSTOMERS, account, person, None, None, state)
            for account, person, state in customers
        ],
        TRANSLATIONS: [make_row(TRANSLATIONS, "casa", "house")],
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("four"),
        marketplace.make_four_order_tables() | dimensions,
    )
    return run_jobs(spark, get_selected_jobs(request), data_dir)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_values(runs, name):
    row_filter, sort_key, expected = CASES[name]
    selected_rows = (
        duckdb.from_arrow(runs[name].result().rows).filter(row_filter).order(sort_key)
    )
    actual = selected_rows.to_arrow_table().select(list(expected)).to_pydict()
    assert actual == {
        column: pytest.approx(values, abs=1e-4) for column, values in expected.items()
    }
