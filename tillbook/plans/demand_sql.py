"""DuckDB reference SQL for the ``demand`` queries that can be expressed in SQL."""

from tillbook.plans.common_sql import divide
from tillbook.plans.sales_sql import MONTHLY_MARGIN_DETAIL

PRICE_ELASTICITY = f"""
WITH observed AS MATERIALIZED (
    SELECT fk_item, total_qty, {divide("total_revenue_eur", "total_qty", 2, 22)} AS unit_price
    FROM ({MONTHLY_MARGIN_DETAIL}) WHERE month IS NOT NULL AND total_qty > 0 AND unit_price > 0
)
SELECT fk_item, count(*) AS months_observed,
       round(regr_slope(ln(total_qty), ln(unit_price)), 6) + 0.0 AS elasticity,
       round(regr_intercept(ln(total_qty), ln(unit_price)), 6) + 0.0 AS intercept
FROM observed GROUP BY fk_item HAVING count(*) >= 6 AND count(DISTINCT unit_price) >= 2
"""
