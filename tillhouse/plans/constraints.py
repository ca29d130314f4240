"""Data quality constraints for the warehouse models, evaluated by :mod:`tillhouse.plans.checks`."""

from collections.abc import Mapping, Sequence

from tillhouse.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    ModelColumn,
)
from tillhouse.plans.facts import ORDER_DATE_KEYS


def declare_checks(
    model: str,
    *,
    keys: Sequence[str] = (),
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
    date_keys: Sequence[str] = (),
) -> list[Check]:
    """Build the not-null, uniqueness and foreign key checks for a model.

    Each column in ``keys`` must be unique and not null. ``parents`` maps a foreign key column to the parent model,
    where the referenced column has the same name. ``date_keys`` are foreign keys to the date dimension.
    """
    foreign_keys = {
        column: ModelColumn(parent, column)
        for column, parent in (parents or {}).items()
    }
    foreign_keys |= {
        column: ModelColumn("dim_date", "date_key") for column in date_keys
    }
    return [
        *(Check(model, column, NOT_NULL) for column in (*keys, *not_null)),
        *(Check(model, column, UNIQUE) for column in (*keys, *unique)),
        *(
            Check(model, column, RELATIONSHIPS, parent)
            for column, parent in foreign_keys.items()
        ),
    ]


STAGING_CHECKS = [
    *declare_checks(
        "stg_customers", keys=["customer_id"], not_null=["customer_unique_id"]
    ),
    *declare_checks(
        "stg_orders",
        keys=["order_id"],
        not_null=["customer_id"],
        parents={"customer_id": "stg_customers"},
    ),
    *declare_checks(
        "stg_order_items",
        not_null=["order_id", "order_item_id", "product_id", "seller_id"],
        parents={
            "order_id": "stg_orders",
            "product_id": "stg_products",
            "seller_id": "stg_sellers",
        },
    ),
    *declare_checks(
        "stg_order_payments",
        not_null=["order_id", "payment_sequential"],
        parents={"order_id": "stg_orders"},
    ),
    *declare_checks(
        "stg_order_reviews",
        keys=["review_id"],
        not_null=["order_id"],
        parents={"order_id": "stg_orders"},
    ),
    *declare_checks("stg_products", keys=["product_id"]),
    *declare_checks("stg_sellers", keys=["seller_id"]),
    *declare_checks("stg_product_category_translation", keys=["product_category_name"]),
]

INTERMEDIATE_CHECKS = [
    *declare_checks(
        "int_customers_deduped",
        not_null=["customer_id", "customer_attr_hash", "ingestion_timestamp"],
    ),
    *declare_checks(
        "int_orders_enriched",
        keys=["order_id"],
        not_null=["customer_id", "order_status"],
    ),
    *declare_checks("int_products_enriched", keys=["product_id"]),
    *declare_checks(
        "int_order_items_enriched",
        not_null=[
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "total_item_value",
        ],
    ),
]

DIMENSION_CHECKS = [
    *declare_checks(
        "dim_customers",
        keys=["customer_key"],
        not_null=["customer_id", "effective_date", "is_current"],
    ),
    *declare_checks("dim_products", keys=["product_key", "product_id"]),
    *declare_checks("dim_sellers", keys=["seller_key", "seller_id"]),
    *declare_checks("dim_order_status", keys=["order_status_key", "order_status"]),
    *declare_checks("dim_payment_type", keys=["payment_type_key", "payment_type"]),
    *declare_checks("dim_date", keys=["date_key", "full_date"]),
]

_COMMON_FACT_NOT_NULL_COLUMNS = [
    "order_id",
    "customer_key",
    "order_status_key",
    "purchase_date_key",
]
_COMMON_FACT_FOREIGN_KEYS = {
    "customer_key": "dim_customers",
    "order_status_key": "dim_order_status",
}

FACT_CHECKS = [
    *declare_checks(
        "fct_order_items",
        keys=["order_item_fact_key"],
        not_null=[*_COMMON_FACT_NOT_NULL_COLUMNS, "item_count"],
        parents=_COMMON_FACT_FOREIGN_KEYS,
        date_keys=[*ORDER_DATE_KEYS, "shipping_limit_date_key"],
    ),
    *declare_checks(
        "fct_order_payments",
        keys=["order_payment_fact_key"],
        not_null=[
            *_COMMON_FACT_NOT_NULL_COLUMNS,
            "payment_sequential",
            "payment_type_key",
            "payment_installments",
            "payment_value",
            "payment_count",
        ],
        parents={**_COMMON_FACT_FOREIGN_KEYS, "payment_type_key": "dim_payment_type"},
        date_keys=["purchase_date_key", "approved_date_key"],
    ),
    *declare_checks(
        "fct_order_reviews",
        keys=["order_review_fact_key"],
        not_null=[
            *_COMMON_FACT_NOT_NULL_COLUMNS,
            "review_id",
            "review_score",
            "has_review_comment",
        ],
        parents=_COMMON_FACT_FOREIGN_KEYS,
        date_keys=[
            "purchase_date_key",
            "delivered_customer_date_key",
            "review_creation_date_key",
            "review_answer_date_key",
        ],
    ),
]

# The 112 checks that determine the exit status of a daily run.
ALL_CHECKS = [*STAGING_CHECKS, *INTERMEDIATE_CHECKS, *DIMENSION_CHECKS, *FACT_CHECKS]

# Checks for issues that distort reports without violating the schema. They run on demand and never fail a run.
# "current_customers" refers to the current rows of the customer dimension.
ADVISORY_CHECKS = [
    *declare_checks(
        "current_customers", unique=["customer_id"], not_null=["customer_state"]
    ),
    *declare_checks("stg_customers", parents={"customer_id": "current_customers"}),
    *declare_checks("stg_orders", parents={"order_id": "stg_order_items"}),
    *declare_checks("stg_order_reviews", unique=["order_id"]),
    *declare_checks(
        "stg_products",
        parents={"product_category_name": "stg_product_category_translation"},
    ),
    *declare_checks(
        "stg_product_category_translation", keys=["product_category_name_english"]
    ),
    *declare_checks("dim_sellers", not_null=["seller_state"]),
    *declare_checks(
        "fct_order_items",
        not_null=["product_key", "seller_key"],
        parents={"product_key": "dim_products", "seller_key": "dim_sellers"},
    ),
]
