import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, rows
from tillbook.operators import elasticity, forecast
from tillbook.plans import demand, sales_sql

MONTHLY_SCHEMA = (
    "fk_item string, month string, total_qty decimal(18,4), total_revenue_eur decimal(18,4),"
    " order_count long"
)
MONTHS = [f"{2024 + n // 12}-{n % 12 + 1:02d}" for n in range(17)]


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    result = demand.demand_forecast(spark, medium_dir).collect()
    error = sum(abs(row.forecast_units - float(row.actual_units)) for row in result)
    naive_error = sum(abs(row.baseline_units - row.actual_units) for row in result)
    assert error < 0.9 * float(naive_error)


def test_each_product_with_sales_history_gets_three_finite_forecasts(
    spark, awkward_dir
):
    expected_sql = f"""
    SELECT fk_item, target AS month,
           coalesce(sum(total_qty) FILTER (m.month = target), 0) AS actual_units,
           coalesce(sum(total_qty) FILTER (m.month = '2025-02'), 0) AS baseline_units
    FROM ({sales_sql.MONTHLY_MARGIN_DETAIL}) m, unnest({MONTHS[-3:]}) t(target)
    GROUP BY 1, 2 HAVING min(m.month) <= '2025-02'
    """
    result_df = demand.demand_forecast(spark, awkward_dir)
    assert_matches_sql(
        result_df, awkward_dir, expected_sql, unchecked=["forecast_units"]
    )
    assert all(0 <= units < math.inf for (units,) in rows(result_df, "forecast_units"))


def test_forecast_captures_seasonality_without_leaking_future_data(spark):
    units = {month: 200 if month.endswith("-04") else 100 for month in MONTHS}
    sales_df = create_df(
        spark, MONTHLY_SCHEMA, *(("p", month, n, n, n) for month, n in units.items())
    )
    future_spike = F.when(F.col("month") > "2025-02", 9999)
    spiked_df = sales_df.withColumns(
        {c: F.coalesce(future_spike, c) for c in ("total_qty", "order_count")}
    )

    forecasts = rows(forecast.forecast_units(sales_df, "2025-02"))
    assert [row[2] for row in forecasts] == pytest.approx([100, 200, 100], abs=1)
    assert rows(forecast.forecast_units(spiked_df, "2025-02")) == forecasts


def test_shrunk_elasticity_is_robust_to_seasonality_and_bad_exchange_rates(spark):
    rng, sales = random.Random(2), []
    for product in range(40):
        for month in MONTHS:
            price = rng.uniform(8, 12)
            seasonal_factor = 2 if month.endswith("-12") else 1
            units = round(
                seasonal_factor * 300 * (price / 10) ** -2 * rng.uniform(0.95, 1.05)
            )
            rate_error = 25 if rng.random() < 0.05 else 1
            sales.append(
                (str(product), month, units, round(units * price * rate_error), units)
            )
    products_df = create_df(spark, "product_id string", ("0",), ("1",), ("never sold",))
    estimates_df = elasticity.with_shrunk_elasticity(
        products_df, create_df(spark, MONTHLY_SCHEMA, *sales)
    )
    assert [e for (e,) in rows(estimates_df, "elasticity")] == pytest.approx(
        [-2] * 3, abs=0.25
    )


def test_product_with_multi_year_sales_gap_is_not_treated_as_new(spark, monkeypatch):
    monkeypatch.setattr(forecast, "DECAYS", (1.0,))
    months = [f"{2018 + n // 12}-{n % 12 + 1:02d}" for n in range(86)]
    steady_sales = [("steady", month, 1, 1, 1) for month in months[1:-1]]
    sales_with_gap = [("back", month, 43, 43, 1) for month in (months[0], months[-1])]
    sales_df = create_df(spark, MONTHLY_SCHEMA, *steady_sales, *sales_with_gap)
    forecasts_df = forecast.forecast_units(
        sales_df, months[-1], horizon=1, typical=False
    )
    assert rows(forecasts_df.filter("fk_item = 'back'"), "forecast_units") == [(1.0,)]


def elasticities(spark, true_elasticities, generate_prices):
    """Estimate elasticities from sales simulated with known elasticities and monthly prices."""
    rng = random.Random(9)
    sales = [("staple", month, 10**6, 10**6, 10**6) for month in MONTHS]
    for product, slope in true_elasticities.items():
        for month, price in zip(MONTHS, generate_prices(), strict=True):
            units = round(300 * (price / 10) ** slope * rng.uniform(0.97, 1.03))
            sales.append((product, month, units, round(units * price, 2), units))
    products_df = create_df(spark, "product_id string", *zip(true_elasticities))
    return dict(
        rows(
            elasticity.with_shrunk_elasticity(
                products_df, create_df(spark, MONTHLY_SCHEMA, *sales)
            )
        )
    )


def test_elastic_and_inelastic_products_get_different_estimates_and_prices(spark):
    rng = random.Random(1)
    true_elasticities = {f"p{n}": -4 if n % 2 else -0.3 for n in range(20)}
    estimates = elasticities(
        spark, true_elasticities, lambda: [rng.uniform(9, 11) for _ in MONTHS]
    )
    assert estimates == pytest.approx(true_elasticities, abs=0.25)
    schema = "price decimal(10,2), unit_cost decimal(10,2), elasticity double, forecast_units double"
    products_df = create_df(
        spark, schema, (10, 5, estimates["p0"], 1.0), (10, 5, estimates["p1"], 1.0)
    )
    optimized_df = elasticity.optimize_prices(products_df)
    assert rows(optimized_df, "best_price") == [("8.80",), ("11.20",)]


def test_elasticity_is_estimated_from_single_half_price_month(spark):
    true_elasticities = {"keen": -3, "indifferent": -0.5}
    estimates = elasticities(spark, true_elasticities, lambda: [10] * 16 + [5])
    assert estimates == pytest.approx(true_elasticities, abs=0.1)


def test_optimized_price_maximizes_profit_within_guardrails(spark):
    rng = random.Random(4)
    cases = [
        (
            Decimal(cents) / 100,
            Decimal(rng.randrange(cents)) / 100,
            -rng.uniform(0, 5),
            10.0,
        )
        for cents in [1, 5, *rng.choices(range(100, 5000), k=300)]
    ]
    products_df = create_df(
        spark,
        "price decimal(10,2), unit_cost decimal(10,2), elasticity double, forecast_units double",
        *cases,
    )
    for row in elasticity.optimize_prices(products_df).collect():
        cents_within_cap = range(
            math.ceil(row.price * 88), math.floor(row.price * 112) + 1
        )
        feasible_cents = [
            c for c in cents_within_cap if c * 3 >= row.unit_cost * 400
        ] or [cents_within_cap[-1]]
        profit = {
            c: float(c - row.unit_cost * 100) * c**row.elasticity
            for c in feasible_cents
        }
        assert row.best_price * 100 == max(profit, key=profit.get)


def test_demand_based_prices_respect_change_cap_on_dirty_data(spark, awkward_dir):
    result = demand.demand_based_prices(spark, awkward_dir).collect()
    assert len({row.product_id for row in result}) == len(result) > 0
    for row in result:
        assert abs(row.best_price - row.price) <= row.price * Decimal("0.12")
        assert row.unit_cost is not None or row.best_price == row.price
