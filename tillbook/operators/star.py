"""Build the star schema's dimensions and sales fact table from the operational extracts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_id
from tillbook.functions.money import CENTS_TYPE
from tillbook.operators.dedup import keep_latest_version
from tillbook.operators.geography import (
    POSTAL_KEY,
    PostalDirectory,
    with_directory_postal_code,
)
from tillbook.operators.history import last_change_per_day, build_scd2_versions
from tillbook.operators.joins import lookup, salted_lookup, get_effective_versions
from tillbook.sources.model import OPERATIONAL_TABLES, STAR_TABLES
from tillbook.sources.schemas import PRICE

PRODUCT_VERSION_KEY = ["product_id", "valid_from"]
ADDRESS_FIELDS = [
    "customer_id",
    "street",
    "city",
    "postal_code",
    "region",
    "country_code",
]
LINE_COLUMNS = OPERATIONAL_TABLES["shop_order_items"].schema.names

# Rejection reasons that late-arriving data may resolve.
UNKNOWN_ORDER = "unknown_order"
UNKNOWN_PRODUCT = "unknown_product"


def _cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *(
            F.col(field.name).try_cast(field.dtype)
            for field in STAR_TABLES[table].fields
        )
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with ISO weeks, covering in full each year ``ordered_at`` spans."""
    year_range = F.sequence(F.year(F.min("ordered_at")), F.year(F.max("ordered_at")))
    years = orders.agg(year_range.alias("span")).select(F.explode("span").alias("year"))
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    offsets = F.sequence(
        F.lit(0), F.date_diff(F.add_months(year_start, 12), year_start) - 1
    )
    days = years.withColumn("offset", F.explode(offsets))
    day = F.col("full_date")
    return days.withColumn("full_date", F.date_add(year_start, "offset")).select(
        date_id(day).alias("date_id"),
        "full_date",
        "year",
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def get_geography_keys(addresses: DataFrame) -> DataFrame:
    """Return the distinct geography natural keys: normalized postal code and country."""
    return with_directory_postal_code(addresses).select(POSTAL_KEY).distinct()


def dim_geography(geo_keys: DataFrame, directory: PostalDirectory) -> DataFrame:
    """Add the directory's city and region to surrogate-keyed :func:`get_geography_keys` rows."""
    return _cast_to_table_schema(directory.resolve(geo_keys), "dim_geography")


def product_days(products: DataFrame) -> DataFrame:
    """Return the latest record per product for each day on which it changed."""
    columns = ["product_id", "name", "category_id", "price", "updated_at"]
    return last_change_per_day(products.select(columns), "product_id")


def product_versions(daily_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from :func:`product_days`. Only price changes create a version."""
    return build_scd2_versions(
        daily_changes, "product_id", ["price"]
    ).withColumnRenamed("name", "product_name")


def dim_product(keyed_versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name to surrogate-keyed :func:`product_versions` rows."""
    category_names = categories.select("category_id", F.col("name").alias("category"))
    return _cast_to_table_schema(
        lookup(keyed_versions, category_names, ["category_id"]), "dim_product"
    )


def address_days(addresses: DataFrame) -> DataFrame:
    """Return the latest record per address for each day on which it changed."""
    columns = ["address_id", *ADDRESS_FIELDS, "updated_at"]
    return last_change_per_day(addresses.select(columns), "address_id")


def dim_address(daily_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from :func:`address_days`, ignoring the default-address flag."""
    return build_scd2_versions(daily_changes, "address_id", ADDRESS_FIELDS)


def current_orders(order_versions: DataFrame) -> DataFrame:
    """Return the latest version of each order."""
    return keep_latest_version(order_versions.drop("loaded_on"), "order_id")


def deduplicate_order_items(items: DataFrame) -> DataFrame:
    """Deduplicate order lines by ``item_id``. Rows that share an ID are assumed identical."""
    return items.select(LINE_COLUMNS).dropDuplicates(["item_id"])


def validate_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate lines and set ``reason`` to the first failed check, or null for valid lines.

    The join to the current order also adds ``sale_day`` and ``address_id``.
    """
    order_lookup = orders.select(
        "order_id", "address_id", F.to_date("ordered_at").alias("sale_day")
    ).withColumn("_has_order", F.lit(True))
    product_lookup = (
        products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    )

    required_columns = [
        field.name
        for field in OPERATIONAL_TABLES["shop_order_items"].fields
        if field.required
    ]
    overflow_limit = 10 ** (PRICE.precision - PRICE.scale)
    reason = (
        F.when(F.greatest(*map(F.isnull, required_columns)), "missing_value")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(
            F.greatest(F.abs("unit_price"), F.abs("unit_cost")) >= overflow_limit,
            "money_overflow",
        )
        .when(F.isnull("_has_order"), UNKNOWN_ORDER)
        .when(F.isnull("_has_product"), UNKNOWN_PRODUCT)
    )
    lines = salted_lookup(
        deduplicate_order_items(items),
        order_lookup,
        ["order_id"],
        "item_id",
        probe=items,
    )
    lines = salted_lookup(lines, product_lookup, ["product_id"], "item_id", probe=items)
    return lines.select(*LINE_COLUMNS, "address_id", "sale_day", reason.alias("reason"))


def refused(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original values and rejection reason."""
    return validated_lines.filter(F.isnotnull("reason")).select(*LINE_COLUMNS, "reason")


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter(F.isnull("reason")).drop("reason")


def sales(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines with their date key and measures, without other dimension keys.

    Revenue and margin use the line's own price and cost, so list prices do not affect them.
    """
    quantity = F.col("quantity")
    price = F.col("unit_price")
    cost = F.col("unit_cost")
    columns = {
        "date_id": date_id(F.col("sale_day")),
        "unit_price": price.try_cast(PRICE),
        "unit_cost": cost.try_cast(PRICE),
        "revenue": (quantity * price).try_cast(CENTS_TYPE),
        "margin": (quantity * (price - cost)).try_cast(CENTS_TYPE),
    }
    return (
        accepted(validated_lines)
        .withColumnRenamed("item_id", "sale_id")
        .withColumns(columns)
    )


def fact_sales(
    validated_lines: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    geo_keys: DataFrame,
) -> DataFrame:
    """Join each valid line to its product version and geography as of the sale date.

    ``products`` holds surrogate-keyed product versions and ``addresses`` the address history.
    Unmatched lines are kept with null keys. ``validated_lines`` is read multiple times, so
    materialize it first.
    """
    versions = products.select("product_id", "product_key", "valid_from", "valid_to")
    locations = lookup(
        with_directory_postal_code(addresses),
        geo_keys.select(*POSTAL_KEY, "geo_key"),
        POSTAL_KEY,
    )
    locations = locations.select(
        "address_id", *POSTAL_KEY, "geo_key", "valid_from", "valid_to"
    )
    facts = sales(validated_lines)
    product_by_day = get_effective_versions(
        facts, versions, "product_id", "sale_day"
    ).select(
        "product_id",
        "sale_day",
        "product_key",
        F.col("valid_from").alias("product_valid_from"),
    )
    location_by_day = get_effective_versions(facts, locations, "address_id", "sale_day")
    keyed_facts = facts
    for daily_lookup, join_key in (
        (product_by_day, "product_id"),
        (location_by_day, "address_id"),
    ):
        keyed_facts = salted_lookup(
            keyed_facts, daily_lookup, [join_key, "sale_day"], "sale_id", probe=facts
        )
    return _cast_to_table_schema(keyed_facts, "fact_sales")


def filter_by_sale_date(
    facts: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter facts to sale dates in ``[start, end)``. Either bound may be ``None``."""
    if start:
        facts = facts.filter(F.col("date_id") >= date_id(F.lit(start)))
    if end:
        facts = facts.filter(F.col("date_id") < date_id(F.lit(end)))
    return facts


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join deduplicated lines to their current orders, without validation."""
    lines = deduplicate_order_items(items)
    return salted_lookup(
        lines, orders, ["order_id"], "item_id", "inner", probe=items
    ).select(
        "item_id",
        "order_id",
        "customer_id",
        "ordered_at",
        "status",
        "product_id",
        "quantity",
        "unit_price",
    )


def order_item_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct lines per current order, reporting empty orders as both 0 and null."""
    counts = (
        deduplicate_order_items(items)
        .groupBy("order_id")
        .agg(F.count("*").alias("item_count_or_null"))
    )
    return orders.join(counts, "order_id", "left").select(
        "order_id",
        "customer_id",
        "ordered_at",
        "status",
        F.zeroifnull("item_count_or_null").alias("item_count"),
        "item_count_or_null",
    )
