"""Reports on the star schema. Facts are pre-aggregated by key before joining dimensions."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, week_start
from tillbook.functions.money import CENTS_TYPE, coalesce_zero, percent
from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.operators.hierarchy import compute_subtree_sums
from tillbook.operators.joins import lookup, salted_lookup

# Maps each grouping ID of rollup(year, quarter, month) to its grain in the period report.
_GRAINS = {0b000: "month", 0b001: "quarter", 0b011: "year", 0b111: "all"}
_MEASURES = ["line_count", "units", "revenue", "margin"]


def _fact_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        *_sums("revenue", "margin"),
    ]


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _cast_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).try_cast(CENTS_TYPE) for name in columns})


def sales_by_period(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up lines, orders, units, revenue and margin by month, quarter, year and grand total.

    Undated facts count only toward the grand total. ``margin_pct`` excludes revenue from facts
    without a cost. Each order has a single sale date, so daily order counts are additive.
    """
    costed_revenue = F.sum(F.when(F.isnotnull("margin"), F.col("revenue")))
    daily_sales = facts.groupBy("date_id").agg(
        *_fact_aggregates(),
        F.count_distinct("order_id").alias("order_count"),
        costed_revenue.alias("costed_revenue"),
    )
    grain_map = F.create_map(
        *(F.lit(part) for entry in _GRAINS.items() for part in entry)
    )
    period_sales = (
        daily_sales.join(calendar, "date_id", "left")
        .rollup("year", "quarter", "month")
        .agg(
            grain_map[F.grouping_id().cast("int")].alias("grain"),
            *_sums(*_MEASURES, "order_count", "costed_revenue"),
        )
        .filter(F.isnotnull("year") | (F.col("grain") == "all"))
        .withColumn("margin_pct", percent(F.col("margin"), F.col("costed_revenue")))
    )
    period_columns = ["grain", "year", "quarter", "month"]
    measures = ["line_count", "order_count", "units", "revenue", "margin", "margin_pct"]
    return _cast_to_cents(period_sales, "revenue", "margin").select(
        *period_columns, *measures
    )


def sales_by_category_region(
    facts: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Aggregate quarterly sales by category and region as of the sale date (null if unknown)."""
    sale_date = day_of(F.col("date_id"))
    quarterly_sales = facts.groupBy(
        F.year(sale_date).alias("year"),
        F.quarter(sale_date).alias("quarter"),
        "product_key",
        "geo_key",
    ).agg(*_fact_aggregates())
    with_category = lookup(
        quarterly_sales, products.select("product_key", "category"), ["product_key"]
    )
    regions = geography.select("geo_key", "country_code", "region")
    report = (
        lookup(with_category, regions, ["geo_key"])
        .groupBy("year", "quarter", "category", "country_code", "region")
        .agg(*_sums(*_MEASURES))
    )
    return _cast_to_cents(report, "revenue", "margin")


def sales_breakdowns(
    facts: DataFrame, calendar: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Aggregate sales by week, by product and by city. Columns a ``breakdown`` omits are null.

    An order has one date, one location and one version of each product, so order counts are
    additive.
    """
    week = week_start(F.col("full_date")).alias("week_start")
    dimensions = {
        "week": calendar.select("date_id", week, "is_weekend"),
        "product": products.select("product_key", "product_id", "product_name"),
        "city": geography.select("geo_key", "country_code", "region", "city"),
    }
    measures = ["line_count", "order_count", "units", "revenue", "margin"]
    order_count = F.count_distinct("order_id").alias("order_count")
    reports, columns = [], ["breakdown"]
    for name, dimension in dimensions.items():
        join_key, *attributes = dimension.columns
        sales_by_key = (
            facts.groupBy(join_key)
            .agg(*_fact_aggregates(), order_count)
            .join(dimension, join_key, "left")
        )
        grouped = sales_by_key.groupBy(F.lit(name).alias("breakdown"), *attributes)
        reports.append(grouped.agg(*_sums(*measures)))
        columns += attributes
    report = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    return _cast_to_cents(report, "revenue", "margin").select(*columns, *measures)


def price_change_audit(
    facts: DataFrame, products: DataFrame, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report each list price change with the duration and sales of the old and new versions."""
    version_sales = facts.groupBy("product_key").agg(*_fact_aggregates())
    version_metrics = F.struct(
        "price",
        F.date_diff("valid_to", "valid_from").alias("days"),
        F.zeroifnull("units").alias("units"),
        coalesce_zero(F.col("revenue"), CENTS_TYPE).alias("revenue"),
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    old_price = F.col("before.price")
    new_price = F.col("after.price")
    price_change = F.when(old_price > 0, new_price - old_price)
    return (
        products.join(version_sales, "product_key", "left")
        .withColumns(
            {
                "before": F.lag(version_metrics).over(product_window),
                "after": version_metrics,
            }
        )
        .filter(F.isnotnull("before"))
        .select(
            "product_id",
            F.col("valid_from").alias("changed_on"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            percent(price_change, old_price).alias("change_pct"),
            (F.abs(price_change) > old_price * policy.max_change).alias("over_cap"),
            *(
                F.col(side)[metric].alias(f"{metric}_{side}")
                for metric in ("days", "units", "revenue")
                for side in ("before", "after")
            ),
        )
    )


def price_snapshot_audit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return facts whose sale-date list price is missing or differs from the charged price."""
    unit_price = F.col("unit_price")
    list_price = F.col("price")
    finding = (
        F.when(F.isnull("product_key"), "no_version")
        .when(list_price.isNull(), "no_list_price")
        .when(unit_price < list_price, "below_list")
        .otherwise("above_list")
    )
    return (
        salted_lookup(
            facts, products.select("product_key", "price"), ["product_key"], "sale_id"
        )
        .filter(~unit_price.eqNullSafe(list_price))
        .select(
            "sale_id",
            "product_id",
            "date_id",
            "quantity",
            "unit_price",
            list_price.alias("list_price"),
            finding.alias("finding"),
            (F.col("quantity") * (unit_price - list_price))
            .try_cast(CENTS_TYPE)
            .alias("difference_eur"),
        )
    )


def category_tree_sales(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each category's direct revenue and its total sales including all descendants."""
    measures = ["line_count", "revenue", "margin"]
    direct_sales = (
        facts.groupBy("product_key")
        .agg(*_fact_aggregates())
        .join(products.select("product_key", "category_id"), "product_key")
        .groupBy("category_id")
        .agg(*_sums(*measures))
    )
    nodes = categories.join(direct_sales, "category_id", "left").select(
        "category_id",
        "parent_id",
        F.lit(1).alias("subtree_size"),
        coalesce_zero(F.col("revenue"), CENTS_TYPE).alias("own_revenue"),
        *(F.zeroifnull(name).alias(name) for name in measures),
    )
    return _cast_to_cents(
        compute_subtree_sums(nodes, ["subtree_size", *measures]), "revenue", "margin"
    )
