"""Schemas for the shop's source tables and feeds: columns, types, widths, keys and value constraints."""

from datetime import date, datetime

from tillhouse.operators.history import HistorySpec
from tillhouse.operators.specs import (
    INTEGER,
    LOWER_CASE,
    MONEY,
    NON_NEGATIVE,
    FREE_TEXT,
    TEXT,
    TIMESTAMP,
    UPPER_CASE,
    Field,
    ValueRange,
    TableSpec,
)

# Default export timestamp for a directory of raw tables.
EXPORT_TIME = datetime(2022, 1, 1)

# Range of the date dimension: start inclusive, end exclusive.
CALENDAR_DATE_RANGE = (date(2015, 1, 1), date(2022, 1, 1))


def _build_id_field(name: str) -> Field:
    return Field(name, TEXT, width=50, required=True)


def _build_address_fields(prefix: str) -> tuple[Field, ...]:
    return (
        Field(f"{prefix}_zip_code_prefix", TEXT, width=20),
        Field(f"{prefix}_city", FREE_TEXT, width=100),
        Field(f"{prefix}_state", UPPER_CASE, width=5),
    )


PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
CARRIER_DELIVERY_COL = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLS = (
    PURCHASED_AT_COL,
    APPROVED_AT_COL,
    CARRIER_DELIVERY_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
)

# Statuses of orders that will never be fulfilled.
ABANDONED_STATUSES = ("canceled", "unavailable")

# Review scores at or below this threshold are considered low.
LOW_SCORE_THRESHOLD = 2

CATEGORY_COL = "product_category_name"
ENGLISH_CATEGORY_COL = "product_category_name_english"

# The "lenght" misspelling matches the source export.
PRODUCT_MEASURE_COLS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _build_id_field("customer_id"),
        _build_id_field("customer_unique_id"),
        *_build_address_fields("customer"),
    ),
    key=("customer_id",),
)

ORDERS = TableSpec(
    "orders",
    (
        _build_id_field("order_id"),
        _build_id_field("customer_id"),
        Field("order_status", LOWER_CASE, width=30),
        *(Field(name, TIMESTAMP) for name in ORDER_TIMESTAMP_COLS),
    ),
    key=("order_id",),
)

ITEMS = TableSpec(
    "order_items",
    (
        _build_id_field("order_id"),
        Field("order_item_id", INTEGER, required=True),
        _build_id_field("product_id"),
        _build_id_field("seller_id"),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", MONEY, limit=NON_NEGATIVE),
        Field("freight_value", MONEY, limit=NON_NEGATIVE),
    ),
    key=("order_id", "order_item_id", "product_id", "seller_id"),
)

PAYMENTS = TableSpec(
    "order_payments",
    (
        _build_id_field("order_id"),
        Field("payment_sequential", INTEGER, required=True),
        Field("payment_type", LOWER_CASE, width=50),
        Field("payment_installments", INTEGER, limit=NON_NEGATIVE),
        Field("payment_value", MONEY, limit=NON_NEGATIVE),
    ),
    key=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    "order_reviews",
    (
        _build_id_field("review_id"),
        _build_id_field("order_id"),
        Field("review_score", INTEGER, limit=ValueRange(1, 5)),
        Field("review_comment_title", FREE_TEXT, width=255),
        Field("review_comment_message", FREE_TEXT, width=2000),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _build_id_field("product_id"),
        Field(CATEGORY_COL, FREE_TEXT, width=100),
        *(Field(name, INTEGER, limit=NON_NEGATIVE) for name in PRODUCT_MEASURE_COLS),
    ),
    key=("product_id",),
    limits_last=True,
)

SELLERS = TableSpec(
    "sellers",
    (_build_id_field("seller_id"), *_build_address_fields("seller")),
    key=("seller_id",),
)

TRANSLATIONS = TableSpec(
    "product_category_name_translation",
    (
        Field(CATEGORY_COL, FREE_TEXT, width=100, required=True),
        Field(ENGLISH_CATEGORY_COL, FREE_TEXT, width=100),
    ),
    key=(CATEGORY_COL,),
)

SOURCE_TABLES = (
    CUSTOMERS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)

CUSTOMER_HISTORY = HistorySpec(
    key="customer_id",
    tracked=tuple(CUSTOMERS.columns[1:]),
    valid_from="dbt_valid_from",
    valid_to="dbt_valid_to",
)

# Feeds that supplement the export: historical customer extracts, order changes, raw file lines and checkout visits.
CUSTOMER_EXTRACTS_SCHEMA = f"{CUSTOMERS.text_schema}, ingestion_timestamp timestamp_ntz, source_file_name string"
ORDER_CHANGES_SCHEMA = f"change_id bigint, {ORDERS.text_schema}, changed_at timestamp_ntz, ingestion_timestamp timestamp_ntz"
SOURCE_LINES_SCHEMA = (
    "source_dir string, file_name string, line_no bigint, line_text string"
)
CHECKOUT_VISITS_SCHEMA = (
    "visit_id bigint, offered_installments array<int>, order_id string"
)


def file_name(table: TableSpec) -> str:
    """Return the name of the table's source CSV file."""
    return f"{table.name}.csv"


def raw_name(table: TableSpec) -> str:
    """Return the table's name within a directory of raw Parquet tables."""
    return "raw_category_translation" if table is TRANSLATIONS else f"raw_{table.name}"


def get_staging_view_name(table: TableSpec) -> str:
    """Return the name of the table's staging view."""
    return (
        "stg_product_category_translation"
        if table is TRANSLATIONS
        else f"stg_{table.name}"
    )


def get_typed_table_name(table: TableSpec) -> str:
    """Return the name of the typed table backing the staging view."""
    return f"{get_staging_view_name(table)}_raw"
