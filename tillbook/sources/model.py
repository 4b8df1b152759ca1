"""The declared data model: the shop's operational tables and the star built from them.

Parquet enforces none of these constraints. ``operators.constraints`` turns them into checks.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import DataType, StructType

from tillbook.functions.money import CENTS_TYPE
from tillbook.sources.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LANDING_PRICE,
    LONG,
    PRICE,
    TEXT,
    TIMESTAMP,
    schema_of,
)

# The life cycle of an order.
ORDER_STATUSES = (
    "pending",
    "confirmed",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)


class Default(Enum):
    """Column defaults whose value is only known when a table is loaded."""

    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``references`` names the table whose key it holds."""

    name: str
    dtype: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    positive: bool = False
    references: str | None = None
    default: bool | Default | None = None


@dataclass(frozen=True)
class Table:
    """A table's key and its other columns.

    The extract of a ``versioned`` table holds one row per key and ``updated_at``.
    """

    key: Field
    attributes: tuple[Field, ...]
    versioned: bool = False

    @property
    def fields(self) -> tuple[Field, ...]:
        """All columns, the key first."""
        return (self.key, *self.attributes)

    @property
    def schema(self) -> StructType:
        """The columns' names and types."""
        return schema_of(**{field.name: field.dtype for field in self.fields})


def _table(
    key: str, *columns: Field, key_type: DataType = LONG, versioned: bool = False
) -> Table:
    return Table(Field(key, key_type, required=True), columns, versioned)


_CREATED_AT = Field("created_at", TIMESTAMP, default=Default.LOAD_TIME)
_STREET = Field("street", TEXT, max_length=255)
_CITY = Field("city", TEXT, max_length=100)
_POSTAL_CODE = Field("postal_code", TEXT, max_length=20)
_REGION = Field("region", TEXT, max_length=100)
_COUNTRY = Field("country_code", TEXT, max_length=10)
_ADDRESS = (_STREET, _CITY, _POSTAL_CODE, _REGION, _COUNTRY)
_VALIDITY = (
    Field("valid_from", DATE),
    Field("valid_to", DATE),
    Field("is_current", BOOLEAN, default=True),
)

OPERATIONAL_TABLES = {
    "shop_categories": _table(
        "category_id",
        Field("name", TEXT, required=True, max_length=255),
        Field("parent_id", LONG, references="shop_categories"),
        _CREATED_AT,
    ),
    "shop_products": _table(
        "product_id",
        Field("name", TEXT, required=True, max_length=255),
        Field("price", PRICE, required=True),
        Field("description", TEXT),
        Field("is_available", BOOLEAN, default=True),
        Field("category_id", LONG, references="shop_categories"),
        _CREATED_AT,
        versioned=True,
    ),
    "shop_customers": _table(
        "customer_id",
        Field("full_name", TEXT, required=True, max_length=255),
        Field("email", TEXT, required=True, unique=True, max_length=255),
        Field("registered_at", DATE, required=True),
    ),
    "shop_addresses": _table(
        "address_id",
        Field("customer_id", LONG, required=True, references="shop_customers"),
        *_ADDRESS,
        Field("is_default", BOOLEAN, default=False),
        versioned=True,
    ),
    "shop_orders": _table(
        "order_id",
        Field("customer_id", LONG, required=True, references="shop_customers"),
        Field("address_id", LONG, references="shop_addresses"),
        Field("ordered_at", TIMESTAMP, required=True),
        Field("status", TEXT, max_length=50, allowed=ORDER_STATUSES),
        versioned=True,
    ),
    "shop_order_items": _table(
        "item_id",
        Field("order_id", LONG, required=True, references="shop_orders"),
        Field("product_id", LONG, required=True, references="shop_products"),
        Field("quantity", INT, required=True, positive=True),
        Field("unit_price", PRICE, required=True),
        Field("unit_cost", PRICE),
    ),
    "shop_transactions": _table(
        "transaction_id",
        Field("order_id", LONG, required=True, references="shop_orders"),
        Field("transacted_at", TIMESTAMP, required=True),
        Field("payment_method", TEXT, max_length=50),
        Field("amount", PRICE, required=True),
        Field("status", TEXT, max_length=50),
    ),
}

STAR_TABLES = {
    "dim_date": _table(
        "date_id",
        Field("full_date", DATE),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("week", INT),
        Field("is_weekend", BOOLEAN),
        key_type=INT,
    ),
    "dim_geography": _table("geo_key", _POSTAL_CODE, _COUNTRY, _CITY, _REGION),
    "dim_product": _table(
        "product_key",
        Field("product_id", LONG),
        Field("product_name", TEXT, max_length=255),
        Field("category_id", LONG),
        Field("category", TEXT, max_length=255),
        Field("price", LANDING_PRICE),
        *_VALIDITY,
    ),
    # One row per address_id and valid_from.
    "dim_address": _table(
        "address_id", Field("customer_id", LONG), *_ADDRESS, *_VALIDITY
    ),
    "fact_sales": _table(
        "sale_id",
        Field("date_id", INT, references="dim_date"),
        Field("product_key", LONG, references="dim_product"),
        Field("geo_key", LONG, references="dim_geography"),
        Field("order_id", LONG),
        Field("product_id", LONG),
        Field("product_valid_from", DATE),
        _POSTAL_CODE,
        _COUNTRY,
        Field("quantity", INT),
        Field("unit_price", PRICE),
        Field("unit_cost", PRICE),
        Field("revenue", CENTS_TYPE),
        Field("margin", CENTS_TYPE),
    ),
}

MODEL = OPERATIONAL_TABLES | STAR_TABLES
