"""Data quality reports for the sales exports: duplicates, invalid codes, coverage and gifts."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.money import AMOUNT_TYPE, percent
from tillbook.functions.postal import is_missing_leading_zero
from tillbook.operators.cleaning import is_paid
from tillbook.operators.geography import (
    LOOKUP_KEY,
    SOURCE_NOT_FOUND,
    directory_postal_code,
    with_clean_postal_code,
)
from tillbook.operators.joins import lookup
from tillbook.operators.margins import PRODUCT_MONTH

_COVERAGE_PCT_TYPE = DecimalType(4, 1)


def metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``df`` in one pass into ``metric`` and ``total`` rows, with 0 for empty input."""
    wide = df.agg(
        *(F.zeroifnull(expr).alias(name) for name, expr in aggregates.items())
    )
    return wide.unpivot([], list(aggregates), "metric", "total")


def grand_total(report: DataFrame, key: str) -> DataFrame:
    """Sum the report's non-key columns into a single row with scope ``all`` and a null ``key``."""
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in report.columns if name != key
    ]
    null_key = F.lit(None).cast(report.schema[key].dataType)
    return report.agg(F.lit("all").alias("scope"), null_key.alias(key), *sums)


def _with_grand_total(report: DataFrame, key: str, scope: str) -> DataFrame:
    return report.select(F.lit(scope).alias("scope"), "*").unionByName(
        grand_total(report, key)
    )


def summarize_input_quality(
    raw_orders: DataFrame, raw_lines: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarize a run's row counts, duplicates and defects from the raw and cleaned exports.

    ``orders`` holds the deduplicated orders, and ``lines`` the deduplicated, priced lines, including
    those without a product. Each table is aggregated once. Duplicates are counted as raw rows
    minus deduplicated rows, which avoids a shuffle by key.
    """
    row_count = F.count("*")
    is_valid = F.col("postal_code_valid")
    is_sale = F.isnotnull("fk_item") & is_paid()
    order_metrics = {
        "duplicate_orders": -row_count,
        "invalid_postal_codes": F.count_if(~is_valid),
        "postal_keys": F.count_distinct(F.when(is_valid, F.struct(LOOKUP_KEY))),
    }
    line_metrics = {
        "duplicate_items": -row_count,
        "null_product_lines": F.count_if(F.isnull("fk_item")),
        "monthly_margin_rows": F.count_distinct(
            F.when(is_sale, F.struct(PRODUCT_MONTH))
        ),
    }
    return (
        metrics(raw_orders, {"order_rows": row_count, "duplicate_orders": row_count})
        .unionByName(metrics(with_clean_postal_code(orders), order_metrics))
        .unionByName(
            metrics(raw_lines, {"item_rows": row_count, "duplicate_items": row_count})
        )
        .unionByName(metrics(lines, line_metrics))
        .groupBy("metric")
        .agg(F.sum("total").alias("total"))
    )


def value_counts(df: DataFrame, column: str, subject: str) -> DataFrame:
    """Count occurrences of each non-null value of ``column``, labelled with ``subject``."""
    counts = (
        df.filter(F.isnotnull(column)).groupBy(F.col(column).alias("label")).count()
    )
    return counts.select(
        F.lit(subject).alias("subject"), "label", F.col("count").alias("total")
    )


def geo_coverage(orders: DataFrame) -> DataFrame:
    """Return the percentage of enriched orders with a resolved city, per country and overall."""
    counts = orders.groupBy("country_code").agg(
        F.count("*").alias("total_orders"),
        F.count("city").alias("found"),
        F.count_if(F.isnull("city")).alias("not_found"),
    )
    percentages = {
        f"{name}_pct": percent(F.col(name), F.col("total_orders"), _COVERAGE_PCT_TYPE)
        for name in ("found", "not_found")
    }
    return _with_grand_total(counts, "country_code", "country").withColumns(percentages)


def postal_code_defects(orders: DataFrame) -> DataFrame:
    """Count postal code defects by type and country. An order may have multiple defects."""
    raw_code = F.col("postal_code")
    is_valid = F.col("postal_code_valid")
    defects = {
        "missing": raw_code.isNull(),
        "float_suffix": raw_code.endswith(".0"),
        "lost_zero": is_valid
        & is_missing_leading_zero(F.col("postal_code_clean"), F.col("country_code")),
        "malformed": raw_code.isNotNull() & ~is_valid,
        "unresolved": F.col("source") == SOURCE_NOT_FOUND,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in defects.items()]
    return orders.groupBy("country_code").agg(
        F.count("*").alias("total_orders"), *counts
    )


def zero_price_share(lines: DataFrame) -> DataFrame:
    """Return the count, share and cost of gifts among the cleaned lines, per month and overall."""
    is_gift = F.col("price_eur") == 0
    monthly = lines.groupBy("month").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_gift).alias("zero_price_lines"),
        F.zeroifnull(F.sum(F.when(is_gift, F.col("cost_eur")))).alias(
            "zero_price_cost_eur"
        ),
    )
    return _with_grand_total(monthly, "month", "month").select(
        "scope",
        "month",
        "line_count",
        "zero_price_lines",
        percent(F.col("zero_price_lines"), F.col("line_count")).alias("zero_price_pct"),
        F.col("zero_price_cost_eur").try_cast(AMOUNT_TYPE),
    )


def unresolved_postal_codes(orders: DataFrame) -> DataFrame:
    """Count enriched orders for each valid postal code that no source could resolve."""
    unresolved = orders.filter(F.col("source") == SOURCE_NOT_FOUND)
    by_code = unresolved.groupBy(
        "country_code", directory_postal_code().alias("postal_code")
    )
    return by_code.agg(F.count("*").alias("order_count"))


def conflicting_repeats(raw: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with conflicting values, along with the columns that differ.

    Keeping the first row per key is safe for exact duplicates, but loses data for these keys.
    """
    conflict_exprs = [
        F.when(F.min(F.xxhash64(name)) != F.max(F.xxhash64(name)), name)
        for name in columns
    ]
    key_summary = raw.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("kept_row_no"),
        F.concat_ws(", ", *conflict_exprs).alias("differing_columns"),
    )
    return key_summary.filter(F.col("differing_columns") != "")


def _find_value_at_rank(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, rank: Column
) -> DataFrame:
    """Return the value at position ``rank`` in each group of a frequency table.

    The output ``rank`` column is the position among the rows that share that value.
    """
    rows_before = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    ) - F.col("count")
    ranked = counts.withColumn("rank", rank - rows_before)
    return ranked.filter(F.col("rank").between(1, F.col("count"))).select(
        *group_cols, value_col, "rank"
    )


def find_exchange_rate_outliers(
    orders: DataFrame, tolerance: Decimal = Decimal("0.10")
) -> DataFrame:
    """Return typed orders whose exchange rate deviates from their currency's monthly median.

    An unparseable rate defaults to 1, which inflates an order in forints about 400 times. Null
    currencies and months form their own groups, and even-sized groups use the lower median.

    To avoid sorting a month of orders in a single task, rates are bucketed by three significant
    digits into a few thousand bands. The median is located first by band, then within that band.
    """
    group_cols = ["currency", "month"]
    rate = F.col("currency_rate")
    usual_rate = F.col("usual_rate")
    band = F.format_string("%.2e", usual_rate.cast("double")).cast("double")
    rate_counts = (
        orders.groupBy(*group_cols, rate.alias("usual_rate"))
        .count()
        .withColumn("band", band)
    )
    band_counts = rate_counts.groupBy(*group_cols, "band").agg(
        F.sum("count").alias("count")
    )
    median_rank = F.ceil(F.sum("count").over(Window.partitionBy(group_cols)) / 2)
    median_band = _find_value_at_rank(band_counts, group_cols, "band", median_rank)
    rates_in_band = lookup(
        rate_counts, median_band, [*group_cols, "band"], "inner", null_safe=True
    )
    medians = _find_value_at_rank(
        rates_in_band, group_cols, "usual_rate", F.col("rank")
    )
    return (
        lookup(orders, medians, group_cols, null_safe=True)
        .filter(F.abs(rate - usual_rate) > F.abs(usual_rate) * tolerance)
        .select("row_no", "pk_sales_order", *group_cols, rate, usual_rate)
    )
