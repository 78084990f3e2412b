"""Registry of the silver and gold tables and their dependencies."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.ids import with_packed_ids
from tillhouse.plans import gold, silver
from tillhouse.schemas import CUSTOMER_ID_COLUMNS, SALE_ID_COLUMNS


@dataclass(frozen=True)
class TableDefinition:
    """A table defined as a transformation of upstream tables.

    :param ids: string ID columns that the transformation shuffles but never sorts by or inspects.
    """

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    ids: tuple[str, ...] = ()

    def derive(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Derive the table, loading its inputs by name with ``read_table``."""
        return self.function(*map(read_table, self.inputs))

    def build(self, *inputs: DataFrame) -> DataFrame:
        """Build for a full write. Packed IDs reduce shuffle size but prevent ID filter pushdown."""
        return with_packed_ids(self.function, self.ids, *inputs)


SILVER = {
    "clean_customers": TableDefinition(
        silver.clean_customers, ("raw_customers",), CUSTOMER_ID_COLUMNS
    ),
    "clean_geolocation": TableDefinition(
        silver.clean_geolocation, ("raw_geolocation",)
    ),
    "clean_sellers": TableDefinition(silver.clean_sellers, ("raw_sellers",)),
    "clean_category_translation": TableDefinition(
        silver.clean_category_translation, ("raw_category_translation",)
    ),
    "clean_products": TableDefinition(silver.clean_products, ("raw_products",)),
    "clean_orders": TableDefinition(silver.clean_orders, ("raw_orders",)),
    "clean_order_items": TableDefinition(
        silver.clean_order_items, ("raw_order_items",)
    ),
    "clean_payments": TableDefinition(silver.clean_payments, ("raw_payments",)),
    "clean_reviews": TableDefinition(
        silver.clean_reviews, ("raw_reviews",), ("review_id",)
    ),
}

GOLD = {
    "dim_customers": TableDefinition(
        gold.dim_customers, ("clean_customers", "clean_geolocation")
    ),
    "dim_products": TableDefinition(
        gold.dim_products, ("clean_products", "clean_category_translation")
    ),
    "dim_sellers": TableDefinition(gold.dim_sellers, ("clean_sellers",)),
    "fact_orders": TableDefinition(
        gold.fact_orders,
        ("clean_orders", "clean_order_items", "clean_payments", "clean_reviews"),
        SALE_ID_COLUMNS,
    ),
    "fact_order_items": TableDefinition(
        gold.fact_order_items,
        ("clean_order_items", "clean_orders", "clean_products", "clean_sellers"),
        SALE_ID_COLUMNS,
    ),
}

LAYERS = {**dict.fromkeys(SILVER, "silver"), **dict.fromkeys(GOLD, "gold")}


def get_grain_table(gold_table: str) -> str:
    """Return the name of the silver table that defines a gold table's grain."""
    return GOLD[gold_table].inputs[0]


def get_silver_dependencies(tables: Iterable[str]) -> list[str]:
    """Return the silver tables that are listed in ``tables`` or are inputs to those tables."""
    required = {
        dep
        for name in tables
        for dep in (GOLD[name].inputs if name in GOLD else [name])
    }
    return [name for name in SILVER if name in required]
