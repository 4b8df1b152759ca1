"""Forecast monthly paid units per product.

Demand is modelled as shop activity times a per-product sales rate. Shop activity captures
seasonality and is forecast as last year's value scaled by year-over-year growth. The sales rate
(units per unit of activity) is exponentially smoothed from the product's first sale. Most
products sell only a few units and their typical month is below their mean, so a small discount
is subtracted from the forecast. The decay and discount are tuned by backtesting on the most
recent months.
"""

import statistics
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import to_month_index
from tillbook.functions.money import coalesce_zero

# Hyperparameter grid. The first value of each is the default when history is too short to tune.
DECAYS = (0.8, 0.5, 0.65, 0.9, 1.0)
DISCOUNTS = (0.5, 0.0, 0.25, 0.75, 1.0)

# Sum as decimals so that results do not depend on task completion order.
_EXACT = "decimal(28,8)"


def _month_to_index(month: str) -> int:
    year, month_of_year = map(int, month.split("-"))
    return year * 12 + month_of_year - 1


def _index_to_month(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def forecast_activity(activity: Mapping[int, int], origin: int, target: int) -> float:
    """Forecast shop activity for month ``target`` from the months up to ``origin``."""
    observed = {
        month: level
        for month, level in activity.items()
        if month <= origin and level > 0
    }
    recent = sorted(observed)[-12:]
    if target - 12 not in observed:
        return statistics.median(observed[month] for month in recent) if recent else 0.0
    growth = [
        observed[month] / observed[month - 12]
        for month in recent
        if month - 12 in observed
    ]
    return observed[target - 12] * statistics.median([1.0, *growth])


def _smoothed_sales_rate(
    activity: Mapping[int, int], origin: int, decay: float
) -> Column:
    """Aggregate a product's months up to ``origin`` into smoothed units per unit of activity."""
    exposure, exposure_entries = 0.0, []
    for month in sorted((month for month in activity if month <= origin), reverse=True):
        exposure += activity[month] * decay ** (origin - month)
        exposure_entries += [F.lit(month), F.lit(exposure)]
    month_index = F.col("number")
    weighted_units = F.when(
        month_index <= origin,
        F.col("total_qty") * F.pow(F.lit(decay), origin - month_index),
    )
    exposure_since_first_sale = F.try_element_at(
        F.create_map(*exposure_entries).cast("map<int,double>"), F.min(month_index)
    )
    return F.try_divide(F.sum(weighted_units.cast(_EXACT)), exposure_since_first_sale)


def _predict_units(
    rate: Column, activity_level: Column | float, discount: float
) -> Column:
    return F.greatest(rate * activity_level - discount, F.lit(0.0))


def _tune_hyperparameters(
    history: DataFrame,
    activity: Mapping[int, int],
    origin: int,
    horizon: int,
    discounts: Sequence[float],
) -> tuple[float, float]:
    """Return the decay and discount minimising absolute error over the last ``horizon`` months."""
    backtest_origin = origin - horizon
    holdout_months = range(backtest_origin + 1, origin + 1)
    actual_units = [
        F.sum(F.when(F.col("number") == month, F.col("total_qty")))
        for month in holdout_months
    ]
    outcomes = [
        F.struct(
            F.lit(float(forecast_activity(activity, backtest_origin, month))).alias(
                "level"
            ),
            F.zeroifnull(units).alias("actual"),
        )
        for month, units in zip(holdout_months, actual_units)
    ]
    backtest = history.groupBy("fk_item").agg(
        F.array(
            [_smoothed_sales_rate(activity, backtest_origin, decay) for decay in DECAYS]
        ).alias("rates"),
        F.array(outcomes).alias("outcomes"),
    )
    param_grid = list(product(DECAYS, discounts))
    predictions = [
        _predict_units(F.col("rates")[DECAYS.index(decay)], F.col("level"), discount)
        for decay, discount in param_grid
    ]
    error_sums = [
        F.sum(F.abs(prediction - F.col("actual")).try_cast(_EXACT))
        for prediction in predictions
    ]
    errors = backtest.select("rates", F.inline("outcomes")).agg(*error_sums).first()
    return min(zip(param_grid, errors), key=lambda trial: trial[1] or 0)[0]


def forecast_units(
    monthly: DataFrame, last_month: str, horizon: int = 3, typical: bool = True
) -> DataFrame:
    """Forecast the ``horizon`` months after ``last_month`` for every product sold by then.

    ``monthly`` is the detailed monthly margin report; months after ``last_month`` are ignored. It
    is read three times, so pass a materialized DataFrame. If ``typical`` is false, no discount is
    applied and the forecast is the mean, as required for expected profit calculations.
    """
    origin = _month_to_index(last_month)
    month_index = to_month_index(F.col("month"))
    history = monthly.filter(F.col("month") <= last_month).withColumn(
        "number", month_index
    )
    # Measure activity by order count, since one mistyped quantity can dominate unit totals.
    activity = dict(history.groupBy("number").sum("order_count").dropna().collect())
    discounts = DISCOUNTS if typical else (0.0,)
    decay, discount = _tune_hyperparameters(
        history, activity, origin, horizon, discounts
    )
    future_activity = [
        F.struct(
            F.lit(_index_to_month(month)).alias("month"),
            F.lit(float(forecast_activity(activity, origin, month))).alias("level"),
        )
        for month in range(origin + 1, origin + horizon + 1)
    ]
    forecast = F.round(_predict_units(F.col("rate"), F.col("level"), discount), 4)
    return (
        history.groupBy("fk_item")
        .agg(_smoothed_sales_rate(activity, origin, decay).alias("rate"))
        .select("fk_item", "rate", F.inline(F.array(future_activity)))
        .select("fk_item", "month", forecast.alias("forecast_units"))
    )


def with_actuals_and_baseline(
    forecasts: DataFrame, monthly: DataFrame, last_month: str
) -> DataFrame:
    """Add actual units and a naive baseline (units sold in ``last_month``) to each forecast."""
    actual = monthly.select(
        "fk_item", "month", F.col("total_qty").alias("actual_units")
    )
    baseline = monthly.filter(F.col("month") == last_month).select(
        "fk_item", F.col("total_qty").alias("baseline_units")
    )
    return (
        forecasts.join(baseline, "fk_item", "left")
        .join(actual.filter(F.col("month") > last_month), ["fk_item", "month"], "left")
        .select(
            *forecasts.columns,
            *(
                coalesce_zero(F.col(name)).alias(name)
                for name in ("actual_units", "baseline_units")
            ),
        )
    )
