"""Schemas for the marketplace tables and the customer master table."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()

ORDERS = "shop_orders"
ITEMS = "order_items"
REVIEWS = "order_reviews"
PAYMENTS = "order_payments"
PRODUCTS = "products"
SELLERS = "sellers"
CUSTOMERS = "shop_customers"
GEOLOCATION = "geolocation"
TRANSLATIONS = "category_translation"
DELIVERIES = "landed_files"
RUN_LOG = "run_log"

FEEDS = (ORDERS, ITEMS, REVIEWS, PAYMENTS)
DIMENSIONS = (PRODUCTS, SELLERS, CUSTOMERS)
FACT_TABLES = (*FEEDS, *DIMENSIONS)
SOURCE_TABLES = (*FACT_TABLES, GEOLOCATION, TRANSLATIONS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Timestamps that the marketplace exports as free text are declared as strings and parsed during cleaning.
SCHEMAS = {
    ORDERS: _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    ITEMS: _build_schema(
        order_id=TEXT,
        order_item_id=INTEGER,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=NUMBER,
        freight_value=NUMBER,
    ),
    REVIEWS: _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INTEGER,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    PAYMENTS: _build_schema(
        order_id=TEXT,
        payment_sequential=INTEGER,
        payment_type=TEXT,
        payment_installments=INTEGER,
        payment_value=NUMBER,
    ),
    PRODUCTS: _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_photos_qty=INTEGER,
        product_weight_g=NUMBER,
        product_length_cm=NUMBER,
        product_height_cm=NUMBER,
        product_width_cm=NUMBER,
    ),
    SELLERS: _build_schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    CUSTOMERS: _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    GEOLOCATION: _build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    TRANSLATIONS: _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
    DELIVERIES: _build_schema(
        delivery_id=INTEGER, file_name=TEXT, feed=TEXT, modified_at=TIME, content=TEXT
    ),
    RUN_LOG: _build_schema(line_id=INTEGER, log_name=TEXT, line=TEXT),
}

# The customer satisfaction score, aggregated by the KPIs and used as the models' prediction target.
SCORE = "cust_review_mean"

MASTER_SCHEMA = _build_schema(
    customer_id=TEXT,
    cust_total_orders=INTEGER,
    cust_total_spent=NUMBER,
    cust_avg_price=NUMBER,
    cust_price_std=NUMBER,
    cust_price_max=NUMBER,
    cust_price_min=NUMBER,
    cust_avg_freight=NUMBER,
    cust_num_products=INTEGER,
    cust_review_mean=NUMBER,
    cust_review_std=NUMBER,
    cust_review_min=NUMBER,
    cust_review_max=NUMBER,
    cust_review_median=NUMBER,
    cust_review_skew=NUMBER,
    cust_review_kurt=NUMBER,
    cust_num_bad_reviews=INTEGER,
    cust_num_good_reviews=INTEGER,
    review_count=INTEGER,
    cust_avg_delivery=NUMBER,
    cust_late_ratio=NUMBER,
    cust_avg_delay=NUMBER,
    cust_max_delay=NUMBER,
    cust_min_delay=NUMBER,
    cust_avg_month=NUMBER,
    cust_avg_weekday=NUMBER,
    cust_avg_hour=NUMBER,
    cust_payment_total=NUMBER,
    cust_payment_methods=NUMBER,
    cust_installments_mean=NUMBER,
    cust_installments_max=NUMBER,
    last_review_date=TIME,
    ratio_good_bad_reviews=NUMBER,
    avg_spent_per_order=NUMBER,
    log_total_spent=NUMBER,
    log_avg_price=NUMBER,
    log_avg_delivery=NUMBER,
    review_range=NUMBER,
    review_ratio_extremes=NUMBER,
)
