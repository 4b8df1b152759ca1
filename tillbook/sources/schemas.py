"""Schemas of the raw landing tables, before cleaning or constraint validation."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
LANDING_PRICE = DecimalType(12, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


LANDING_SCHEMAS = {
    # Both sales exports store all business fields as strings, since any of them may be malformed.
    "sales_order": schema_of(
        row_no=LONG,
        pk_sales_order=TEXT,
        postal_code=TEXT,
        country_code=TEXT,
        currency=TEXT,
        currency_rate=TEXT,
        created_at=TEXT,
        loaded_on=DATE,
    ),
    "sales_order_item": schema_of(
        row_no=LONG,
        pk_sales_order_item=TEXT,
        fk_sales_order=TEXT,
        fk_item=TEXT,
        product_price_local_currency=TEXT,
        product_cost_eur=TEXT,
        sold_qty=TEXT,
        loaded_on=DATE,
    ),
    "gazetteer": schema_of(
        place_id=LONG,
        country_code=TEXT,
        postal_code=TEXT,
        place_name=TEXT,
        state_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "geocoder_replies": schema_of(
        reply_id=LONG, country_code=TEXT, postal_code=TEXT, fetched_on=DATE, body=TEXT
    ),
    "price_list": schema_of(
        product_id=TEXT,
        name=TEXT,
        category=TEXT,
        pack_grams=INT,
        price=PRICE,
        unit_cost=PRICE,
        last_priced_on=DATE,
    ),
    "competitor_offers": schema_of(
        offer_id=LONG,
        competitor=TEXT,
        title=TEXT,
        price=PRICE,
        is_promo=BOOLEAN,
        observed_on=DATE,
        product_id=TEXT,
        loaded_on=DATE,
    ),
    "price_approvals": schema_of(
        approval_id=LONG,
        product_id=TEXT,
        cycle_date=DATE,
        verdict=TEXT,
        decided_at=TIMESTAMP,
    ),
    "shop_categories": schema_of(
        category_id=LONG, name=TEXT, parent_id=LONG, created_at=TIMESTAMP
    ),
    "shop_products": schema_of(
        product_id=LONG,
        name=TEXT,
        price=LANDING_PRICE,
        description=TEXT,
        is_available=BOOLEAN,
        category_id=LONG,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        loaded_on=DATE,
    ),
    "shop_customers": schema_of(
        customer_id=LONG, full_name=TEXT, email=TEXT, registered_at=DATE
    ),
    "shop_addresses": schema_of(
        address_id=LONG,
        customer_id=LONG,
        street=TEXT,
        city=TEXT,
        postal_code=TEXT,
        region=TEXT,
        country_code=TEXT,
        is_default=BOOLEAN,
        updated_at=TIMESTAMP,
        loaded_on=DATE,
    ),
    "shop_orders": schema_of(
        order_id=LONG,
        customer_id=LONG,
        address_id=LONG,
        ordered_at=TIMESTAMP,
        status=TEXT,
        updated_at=TIMESTAMP,
        loaded_on=DATE,
    ),
    "shop_order_items": schema_of(
        item_id=LONG,
        order_id=LONG,
        product_id=LONG,
        quantity=INT,
        unit_price=LANDING_PRICE,
        unit_cost=LANDING_PRICE,
        loaded_on=DATE,
    ),
    "shop_transactions": schema_of(
        transaction_id=LONG,
        order_id=LONG,
        transacted_at=TIMESTAMP,
        payment_method=TEXT,
        amount=LANDING_PRICE,
        status=TEXT,
        loaded_on=DATE,
    ),
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""

    def __init__(self, source: str, missing: list[str]) -> None:
        super().__init__(f"{source} lacks the column(s) {', '.join(missing)}")
        self.missing = missing


def require_columns(source: str, actual: list[str], required: list[str]) -> None:
    """Raise :class:`MissingColumnError` if ``source`` is missing any required column."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise MissingColumnError(source, missing)
