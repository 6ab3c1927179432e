"""Schemas for the raw exports and the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_DATE = DateType()
_FLAG = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

ORDER_TIMESTAMP_COLS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PURCHASED, APPROVED, HANDED_OVER, DELIVERED, PROMISED = ORDER_TIMESTAMP_COLS
ITEM_TIMESTAMP_COLS = ("shipping_limit_date",)
REVIEW_TIMESTAMP_COLS = ("review_creation_date", "review_answer_timestamp")
ALL_TIMESTAMP_COLS = ORDER_TIMESTAMP_COLS + ITEM_TIMESTAMP_COLS + REVIEW_TIMESTAMP_COLS

ITEM_KEY = ("order_id", "order_item_id")
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_ATTRIBUTES = ("product_category_name", *PRODUCT_MEASURES)
COORDINATES = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")
REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")


def _build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge the schemas and extra columns in order. A duplicate name takes the last type given."""
    column_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name not in names])


def _with_timestamp_types(
    schema: StructType, timestamp_cols: Collection[str]
) -> StructType:
    return _build_schema(schema, **dict.fromkeys(timestamp_cols, _TIME))


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def get_quarantine_schema(schema: StructType) -> StructType:
    """Return the schema for a table's rejected rows, which adds ``bad_columns``."""
    return _build_schema(schema, bad_columns=_TEXT)


ORDERS = _build_schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_status=_TEXT,
    **dict.fromkeys(ORDER_TIMESTAMP_COLS, _TEXT),
)
ITEMS = _build_schema(
    order_id=_TEXT,
    order_item_id=_LONG,
    product_id=_TEXT,
    seller_id=_TEXT,
    shipping_limit_date=_TEXT,
    freight_value=_DOUBLE,
)
REVIEWS = _build_schema(
    review_id=_TEXT,
    order_id=_TEXT,
    review_score=_INT,
    **dict.fromkeys(REVIEW_COMMENTS + REVIEW_TIMESTAMP_COLS, _TEXT),
)
CUSTOMERS = _build_schema(
    customer_id=_TEXT,
    customer_zip_code_prefix=_LONG,
    customer_city=_TEXT,
    customer_state=_TEXT,
)
SELLERS = _build_schema(
    seller_id=_TEXT, seller_zip_code_prefix=_LONG, seller_city=_TEXT, seller_state=_TEXT
)
PRODUCTS = _build_schema(
    product_id=_TEXT,
    product_category_name=_TEXT,
    **dict.fromkeys(PRODUCT_MEASURES, _DOUBLE),
)
GEOLOCATION = _build_schema(
    geolocation_zip_code_prefix=_LONG, geolocation_lat=_DOUBLE, geolocation_lng=_DOUBLE
)
CATEGORY_TRANSLATION = _build_schema(
    product_category_name=_TEXT, product_category_name_english=_TEXT
)
STATE_REGIONS = _build_schema(state_code=_TEXT, region_name=_TEXT)
ORDER_UPDATES = _build_schema(_build_schema(update_id=_LONG, changed_at=_TIME), ORDERS)
STORED_ORDERS = _build_schema(ORDERS, last_update_id=_LONG, last_changed_at=_TIME)

EXPORT_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_reviews": REVIEWS,
    "shop_customers": CUSTOMERS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
}
ORDER_TABLES = ("shop_orders", "order_items", "order_reviews")
SOURCE_SCHEMAS = EXPORT_SCHEMAS | {
    "state_regions": STATE_REGIONS,
    "order_updates": ORDER_UPDATES,
}

MERGED = _build_schema(
    ORDERS,
    ITEMS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    REVIEWS,
    **dict.fromkeys(COORDINATES, _DOUBLE),
)

_LEAD_TIMES = _build_schema(
    actual_delivery_days=_LONG,
    estimated_delivery_days=_LONG,
    delivery_delay=_LONG,
    is_late=_FLAG,
)
DELIVERED_ITEMS = _build_schema(
    _with_timestamp_types(
        _build_schema(ORDERS, ITEMS, _drop_fields(REVIEWS, REVIEW_COMMENTS)),
        ALL_TIMESTAMP_COLS,
    ),
    _LEAD_TIMES,
    merged_rows=_LONG,
)
ITEMS_WITH_LOOKUPS = _build_schema(
    _drop_fields(MERGED, REVIEW_COMMENTS), DELIVERED_ITEMS
)
VALUE_COUNTS = _build_schema(measure=_TEXT, state=_TEXT, value=_DOUBLE, frequency=_LONG)
FACT_IMPUTED = _build_schema(
    _with_timestamp_types(MERGED, ALL_TIMESTAMP_COLS), _LEAD_TIMES
)
FACT = _build_schema(
    _drop_fields(FACT_IMPUTED, REVIEW_COMMENTS),
    haversine_distance_km=_DOUBLE,
    shipping_route=_TEXT,
)
FACT_LENIENT = _build_schema(
    _with_timestamp_types(
        _drop_fields(MERGED, PRODUCT_ATTRIBUTES),
        ORDER_TIMESTAMP_COLS + ITEM_TIMESTAMP_COLS,
    ),
    _LEAD_TIMES,
    is_bad_review=_FLAG,
    order_year=_INT,
    order_quarter=_TEXT,
    order_month=_TEXT,
    shipping_route=_TEXT,
)

ORDERS_MASTER = _build_schema(
    order_id=_TEXT,
    order_year=_INT,
    order_quarter=_TEXT,
    order_purchase_timestamp=_TIME,
    delivery_delay=_LONG,
    actual_delivery_days=_LONG,
    estimated_delivery_days=_LONG,
    review_score=_INT,
    seller_state=_TEXT,
    seller_city=_TEXT,
    seller_id=_TEXT,
    seller_lat=_DOUBLE,
    seller_lng=_DOUBLE,
    customer_state=_TEXT,
    customer_city=_TEXT,
    customer_lat=_DOUBLE,
    customer_lng=_DOUBLE,
    shipping_route=_TEXT,
    haversine_distance_km=_DOUBLE,
    delivery_status=_TEXT,
    review_tier=_TEXT,
)
SUMMARY = _build_schema(
    seller_state=_TEXT,
    customer_state=_TEXT,
    order_year=_INT,
    order_quarter=_TEXT,
    seller_id=_TEXT,
    total_orders=_LONG,
    late_orders=_LONG,
    avg_delay_days=_DOUBLE,
    avg_review_score=_DOUBLE,
    bad_reviews=_LONG,
    avg_distance_km=_DOUBLE,
    late_rate_pct=_DOUBLE,
    bad_review_rate=_DOUBLE,
    high_risk_seller=_TEXT,
    shipping_route=_TEXT,
)

ACCEPTED_UPDATES = _with_timestamp_types(ORDER_UPDATES, ORDER_TIMESTAMP_COLS)
STATUS_UPDATES = _drop_fields(ORDER_UPDATES, ("customer_id", *ORDER_TIMESTAMP_COLS))
ORDER_STATUS = _build_schema(
    order_id=_TEXT,
    update_count=_LONG,
    current_status=_TEXT,
    last_changed_at=_TIME,
    status_changes=_LONG,
    first_shipped_at=_TIME,
    first_delivered_at=_TIME,
)
DAILY_LATE_RATE = _build_schema(
    delivery_date=_DATE,
    customer_state=_TEXT,
    delivered_orders=_LONG,
    late_orders=_LONG,
    late_rate_pct=_DOUBLE,
    avg_delay_days=_DOUBLE,
)
WEEKLY_SLA = _build_schema(
    seller_id=_TEXT,
    week_start=_DATE,
    shipments=_LONG,
    breaches=_LONG,
    breach_rate_pct=_DOUBLE,
)
STORED_DAILY_LATE_RATE = _build_schema(
    DAILY_LATE_RATE, delay_days=_LONG, last_batch=_LONG
)
STORED_WEEKLY_SLA = _build_schema(WEEKLY_SLA, last_batch=_LONG)
LATEST_REVIEW = _build_schema(
    order_id=_TEXT,
    review_id=_TEXT,
    review_score=_INT,
    **dict.fromkeys(REVIEW_TIMESTAMP_COLS, _TIME),
)
LATE_BAD_REVIEWS = _build_schema(
    order_id=_TEXT,
    review_id=_TEXT,
    customer_id=_TEXT,
    delivery_delay=_LONG,
    review_score=_INT,
)
