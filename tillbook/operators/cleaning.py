"""Transform the raw order and line exports into clean order lines in EUR."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import format_month, parse_timestamp
from tillbook.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    parse_decimal_or_default,
    percent,
)
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import salted_lookup

LINE_ID_COLUMNS = ["row_no", "pk_sales_order_item", "fk_sales_order", "fk_item"]
LINE_NUMERIC_COLUMNS = ["product_price_local_currency", "product_cost_eur", "sold_qty"]


def deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep the first row in the export for each order key."""
    return keep_first(raw_orders.drop("loaded_on"), ["pk_sales_order"], "row_no")


def deduplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Keep the first row in the export for each line key."""
    return keep_first(raw_lines.drop("loaded_on"), ["pk_sales_order_item"], "row_no")


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse the exchange rate and timestamp, and add ``month``. Unparseable rates default to 1."""
    return orders.withColumns(
        {
            "currency_rate": parse_decimal_or_default(
                F.col("currency_rate"), 1, RATE_TYPE
            ),
            "created_at": parse_timestamp(F.col("created_at")),
        }
    ).withColumn("month", format_month(F.col("created_at")))


def filter_lines_with_product(lines: DataFrame) -> DataFrame:
    """Keep the lines with a non-null product key."""
    return lines.filter(F.col("fk_item").isNotNull())


def _parse_numeric_columns(lines: DataFrame) -> DataFrame:
    numeric_cols = [
        parse_decimal_or_default(F.col(name), 0).alias(name)
        for name in LINE_NUMERIC_COLUMNS
    ]
    return lines.select(*LINE_ID_COLUMNS, *numeric_cols)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a product and parse numeric columns. Unparseable values default to 0."""
    return _parse_numeric_columns(filter_lines_with_product(lines))


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add price, revenue, cost and margin in EUR to parsed lines that have a ``currency_rate``.

    Costs are already in EUR. Each amount is rounded to four decimal places before the next one is
    derived from it.
    """
    price = F.col("product_price_local_currency") * F.col("currency_rate")
    quantity = F.col("sold_qty")
    return (
        lines.withColumn("price_eur", price.try_cast(AMOUNT_TYPE))
        .withColumn(
            "revenue_eur", (F.col("price_eur") * quantity).try_cast(AMOUNT_TYPE)
        )
        .withColumn(
            "cost_eur", (F.col("product_cost_eur") * quantity).try_cast(AMOUNT_TYPE)
        )
        .withColumn(
            "margin_eur",
            (F.col("revenue_eur") - F.col("cost_eur")).try_cast(AMOUNT_TYPE),
        )
        .withColumn("margin_pct", percent(F.col("margin_eur"), F.col("revenue_eur")))
    )


def price_lines(
    lines: DataFrame, orders: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Join parsed ``lines`` to parsed ``orders`` and compute revenue, cost and margin.

    A line with no matching order is kept, with rate 1 and a null month. If ``lines`` is expensive
    to compute, pass a cheaper ``probe``, such as the raw lines, for detecting skewed order keys.
    """
    order_attributes = orders.select(
        F.col("pk_sales_order").alias("fk_sales_order"),
        "pk_sales_order",
        "currency",
        "currency_rate",
        "created_at",
        "month",
    )
    joined = salted_lookup(
        lines, order_attributes, ["fk_sales_order"], "row_no", probe=probe
    )
    rate = F.coalesce("currency_rate", F.lit(1).cast(RATE_TYPE))
    priced = with_amounts(joined.withColumn("currency_rate", rate))
    return priced.select(*(name for name in priced.columns if name != "month"), "month")


def deduplicate_and_price_lines(
    raw_lines: DataFrame, orders: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lines by key and price them using the deduplicated ``orders``.

    Lines without a product are kept, so once the result is stored, both they and the duplicates
    can be counted without a shuffle. Skewed order keys are detected in ``probe``, which defaults
    to ``raw_lines``.
    """
    lines = _parse_numeric_columns(deduplicate_lines(raw_lines))
    return price_lines(
        lines, parse_orders(orders), probe=raw_lines if probe is None else probe
    )


def clean_lines(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Deduplicate both exports and price every line in EUR.

    Deduplication runs first, so a key whose first row has no product is dropped even if a later
    row has one.
    """
    return filter_lines_with_product(
        deduplicate_and_price_lines(raw_lines, deduplicate_orders(raw_orders))
    )


def is_paid() -> Column:
    """Return whether a clean line has a positive price. Excludes gifts and unparseable prices."""
    return F.col("price_eur") > 0
