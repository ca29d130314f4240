"""Model definitions and dependency graph for the star schema's views, dimensions and facts."""

from pyspark.sql import DataFrame

from tillhouse.operators.days import DateRange, date_spine
from tillhouse.operators.joins import hide_partitioning
from tillhouse.operators.specs import TableSpec
from tillhouse.plans import dimensions, facts
from tillhouse.plans.views import INTERMEDIATE, STAGING
from tillhouse.runtime import materialize, map_concurrently
from tillhouse.sources.shop import Loaded, ShopSource
from tillhouse.tables import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS

DIMENSIONS = (
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_order_status",
    "dim_payment_type",
    "dim_date",
)
FACTS = ("fct_order_items", "fct_order_payments", "fct_order_reviews")

# Order-level dimension keys shared by all three facts. This intermediate model is never published.
ORDER_KEYS = "order_keys"

_ORDER_KEY_DEPENDENCIES = ("int_orders_enriched", "dim_customers", "dim_order_status")
# Maps each model to its upstream dependencies. Entries are in topological order.
MODEL_DEPENDENCIES = {
    **dict.fromkeys(STAGING, ()),
    **{name: view.reads for name, view in INTERMEDIATE.items()},
    "dim_customers": ("stg_customers",),
    "dim_products": ("int_products_enriched",),
    "dim_sellers": ("stg_sellers",),
    "dim_order_status": ("stg_orders",),
    "dim_payment_type": ("stg_order_payments",),
    "dim_date": (),
    "fct_order_items": (
        "int_order_items_enriched",
        "dim_products",
        "dim_sellers",
        *_ORDER_KEY_DEPENDENCIES,
    ),
    "fct_order_payments": (
        "stg_order_payments",
        "dim_payment_type",
        *_ORDER_KEY_DEPENDENCIES,
    ),
    "fct_order_reviews": ("stg_order_reviews", *_ORDER_KEY_DEPENDENCIES),
}


def get_model_and_dependents(model: str) -> list[str]:
    """Return a model and its direct and transitive dependents in build order."""
    if model not in MODEL_DEPENDENCIES:
        raise ValueError(
            f"There is no model {model!r}. The models are {', '.join(MODEL_DEPENDENCIES)}."
        )
    affected = [model]
    for name, dependencies in MODEL_DEPENDENCIES.items():
        if not set(dependencies).isdisjoint(affected):
            affected.append(name)
    return affected


class Models:
    """Registry of a shop's models as lazy DataFrames, keyed by name.

    Assigning a materialized DataFrame to a name makes subsequently defined models read it instead of recomputing it.
    """

    def __init__(self, shop: ShopSource, calendar: DateRange | None = None):
        self.shop = shop
        self.calendar = calendar or shop.calendar()
        self._defined: dict[str, DataFrame] = {}
        self._assigned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._assigned:
            return self._assigned[name]
        if name not in self._defined:
            self._defined[name] = self._define(name)
        return self._defined[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._assigned[name] = df

    def share(self, *names: str) -> None:
        """Materialize these models to scratch storage for downstream reuse, skipping any already assigned."""
        for name in names:
            if name not in self._assigned:
                self[name] = materialize(self[name], name)

    def for_storage(self, name: str) -> DataFrame:
        """Return a model in its preferred sort order for writing.

        Sorting a fact by purchase date within partitions needs no shuffle, improves compression, and lets
        date range queries skip most Parquet pages.
        """
        return (
            self[name].sortWithinPartitions("purchase_date_key", "order_id")
            if name in FACTS
            else self[name]
        )

    def _define(self, name: str) -> DataFrame:
        match name:
            case "dim_customers":
                return dimensions.build_customer_dimension(
                    self.shop.customer_versions()
                )
            case "dim_products":
                return dimensions.build_product_dimension(self["int_products_enriched"])
            case "dim_sellers":
                return dimensions.build_seller_dimension(self._without_lineage(SELLERS))
            case "dim_order_status":
                return dimensions.build_status_dimension(
                    self.shop.silver(ORDERS, "order_status")
                )
            case "dim_payment_type":
                return dimensions.build_payment_type_dimension(
                    self.shop.silver(PAYMENTS, "payment_type")
                )
            case "dim_date":
                return dimensions.build_date_dimension(
                    date_spine(self.shop.spark, *self.calendar)
                )
            case "order_keys":
                customers, statuses = self._together(
                    "dim_customers", "dim_order_status"
                )
                return facts.order_keys(
                    self._without_lineage(ORDERS), customers, statuses
                )
            case "fct_order_items":
                is_materialized = (
                    isinstance(self.shop, Loaded) or "stg_order_items" in self._assigned
                )
                items = (
                    self["stg_order_items"]
                    if is_materialized
                    else self._without_lineage(ITEMS)
                )
                return facts.build_item_fact(
                    items,
                    self[ORDER_KEYS],
                    self._product_keys(),
                    self["dim_sellers"],
                    is_materialized,
                )
            case "fct_order_payments":
                keyed_orders, payment_types = self._together(
                    ORDER_KEYS, "dim_payment_type"
                )
                return facts.build_payment_fact(
                    self._without_lineage(PAYMENTS), keyed_orders, payment_types
                )
            case "fct_order_reviews":
                return facts.build_review_fact(
                    self._without_lineage(REVIEWS), self[ORDER_KEYS]
                )
            case _:
                return self._view(name)

    def _together(self, *names: str) -> list[DataFrame]:
        """Define models concurrently, since those that assign sequential keys trigger a small Spark job."""
        return map_concurrently(self.shop.spark, self.__getitem__, names)

    def _product_keys(self) -> DataFrame:
        """Return the product dimension if materialized, otherwise only its keys, which avoids the translation join."""
        if "dim_products" in self._assigned:
            return self["dim_products"]
        return dimensions.with_product_key(self.shop.silver(PRODUCTS, "product_id"))

    def _view(self, name: str) -> DataFrame:
        if name in STAGING:
            return self.shop.silver(STAGING[name])
        view = INTERMEDIATE[name]
        # Hide partitioning on the join key (the first column) so the view's SQL can split skewed keys, as lookup does.
        inputs = {
            model: hide_partitioning(self[model], self[model].columns[:1])
            for model in view.reads
        }
        return self.shop.spark.sql(view.query, **inputs)

    def _without_lineage(self, table: TableSpec) -> DataFrame:
        return self.shop.silver(table, *table.columns)
