"""DuckDB reference SQL for the queries in ``sales``."""

from tillbook.plans.common_sql import (
    as_loaded_before,
    divide,
    moment,
    number,
    percent,
    multiply,
)
from tillbook.plans.geography_sql import DEDUPLICATED_ORDERS, ORDERS_ENRICHED

DEDUPLICATED_ITEMS = """
FROM sales_order_item
WHERE row_no IN (SELECT min(row_no) FROM sales_order_item GROUP BY pk_sales_order_item)
"""

ITEMS_CLEAN = f"""
WITH typed AS (
    SELECT i.row_no, pk_sales_order_item, fk_sales_order, fk_item,
           {number("product_price_local_currency", 0)} AS product_price_local_currency,
           {number("product_cost_eur", 0)} AS product_cost_eur,
           {number("sold_qty", 0)} AS sold_qty,
           pk_sales_order, currency,
           {number("currency_rate", 1, 8)} AS currency_rate,
           {moment("created_at")} AS created_at
    FROM ({DEDUPLICATED_ITEMS}) i LEFT JOIN ({DEDUPLICATED_ORDERS}) o ON fk_sales_order = pk_sales_order
    WHERE fk_item IS NOT NULL
), priced AS (
    SELECT *, {multiply("product_price_local_currency", "currency_rate")} AS price_eur,
           {multiply("price_eur", "sold_qty")} AS revenue_eur,
           {multiply("product_cost_eur", "sold_qty")} AS cost_eur,
           try_cast(revenue_eur::DECIMAL(20,4) - cost_eur AS DECIMAL(18,4)) AS margin_eur
    FROM typed
)
SELECT *, {percent("margin_eur", "revenue_eur")} AS margin_pct,
       strftime(created_at, '%Y-%m') AS month
FROM priced
"""

ORDER_REVENUE = f"""
SELECT o.row_no, o.pk_sales_order, o.country_code, count(i.row_no) AS paid_lines,
       try_cast(sum(revenue_eur) AS DECIMAL(18,4)) AS revenue_eur
FROM ({DEDUPLICATED_ORDERS}) o
LEFT JOIN ({ITEMS_CLEAN}) i ON fk_sales_order = o.pk_sales_order AND price_eur > 0
GROUP BY ALL
"""


def _aov_sql(join_type: str, location_expr: str) -> str:
    return f"""
    SELECT * EXCLUDE (revenue), revenue::DECIMAL(18,2) AS total_revenue,
           {divide("revenue", "order_count")} AS aov
    FROM (SELECT city, region, country_code, latitude, longitude,
                 count(DISTINCT o.pk_sales_order) AS order_count,
                 coalesce(sum(revenue_eur), 0) AS revenue
          FROM ({ORDERS_ENRICHED}) o
          {join_type} ({ITEMS_CLEAN}) i ON fk_sales_order = o.pk_sales_order AND price_eur > 0
          WHERE {location_expr} IS NOT NULL
          GROUP BY ALL)
    """


AOV_ALL_ORDERS = _aov_sql(
    "LEFT JOIN", "city || region || country_code || latitude || longitude"
)

AOV_PAID_ORDERS = _aov_sql("JOIN", "city")

TOP_CITIES_BY_ORDERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, city)::INT AS rank_no,
       city, count(*) AS order_count
FROM ({ORDERS_ENRICHED}) WHERE city IS NOT NULL GROUP BY city QUALIFY rank_no <= 10
"""

TOP_CITIES_BY_AOV = f"""
SELECT row_number() OVER (ORDER BY aov DESC, city, region, country_code, latitude, longitude)::INT
           AS rank_no,
       city, country_code, order_count, aov
FROM ({AOV_ALL_ORDERS}) QUALIFY rank_no <= 5
"""

_TOTALS = """
try_cast(sum(revenue_eur) AS DECIMAL(18,4)) AS total_revenue_eur,
try_cast(sum(cost_eur) AS DECIMAL(18,4)) AS total_cost_eur,
try_cast(sum(sold_qty) AS DECIMAL(18,4)) AS total_qty,
count(DISTINCT fk_sales_order) AS order_count
"""
_PROFIT = "total_revenue_eur::DECIMAL(20,4) - total_cost_eur"
_MARGIN_PCT = percent(_PROFIT, "total_revenue_eur")

MONTHLY_MARGIN_DETAIL = f"""
SELECT *, try_cast({_PROFIT} AS DECIMAL(18,4)) AS margin_eur, {_MARGIN_PCT} AS margin_pct
FROM (SELECT fk_item, month, {_TOTALS} FROM ({ITEMS_CLEAN}) WHERE price_eur > 0 GROUP BY ALL)
"""

MONTHLY_MARGIN = (
    f"SELECT * EXCLUDE (total_qty, order_count) FROM ({MONTHLY_MARGIN_DETAIL})"
)

MONTHLY_MARGIN_REFRESH = f"""
SELECT n.*,
       CASE WHEN o.fk_item IS NULL THEN 'added'
            WHEN o.total_revenue_eur IS NOT DISTINCT FROM n.total_revenue_eur
             AND o.total_cost_eur IS NOT DISTINCT FROM n.total_cost_eur THEN 'unchanged'
            ELSE 'restated' END AS refresh_action
FROM ({MONTHLY_MARGIN}) n
LEFT JOIN ({as_loaded_before("2025-05-01", ["sales_order", "sales_order_item"], MONTHLY_MARGIN)}) o
  ON o.fk_item = n.fk_item AND o.month IS NOT DISTINCT FROM n.month
"""

MARGIN_LAG = f"""
SELECT fk_item, month, margin_pct,
       lag(month) OVER months AS prev_month, lag(margin_pct) OVER months AS prev_margin,
       try_cast(margin_pct::DECIMAL(20,2) - prev_margin AS DECIMAL(18,2)) AS change_points
FROM ({MONTHLY_MARGIN}) WINDOW months AS (PARTITION BY fk_item ORDER BY month NULLS LAST)
"""

MARGIN_ALERT_TOTAL = f"""
SELECT fk_item, count(*) AS months_declining FROM ({MARGIN_LAG})
WHERE change_points < 0 GROUP BY ALL HAVING count(*) >= 3
"""

MARGIN_ALERT_STREAK = f"""
WITH flagged AS (
    SELECT *, coalesce(change_points < 0 AND (prev_month || '-01')::DATE + INTERVAL 1 MONTH
                                             = (month || '-01')::DATE, false) AS falls
    FROM ({MARGIN_LAG}) WHERE month IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (NOT falls) OVER (PARTITION BY fk_item ORDER BY month) AS breaks
    FROM flagged
)
SELECT fk_item, min(month) AS first_month, max(month) AS last_month, count(*) AS months_declining,
       arg_min(prev_margin, month) AS margin_from, arg_max(margin_pct, month) AS margin_to
FROM runs WHERE falls GROUP BY fk_item, breaks HAVING count(*) >= 3
"""


def _at_previous_unit_rate(total_col: str) -> str:
    return divide(
        f"o.{total_col}::DECIMAL(20,4) * n.total_qty * 10000", "o.total_qty * 10000", 4
    )


MARGIN_BRIDGE = f"""
WITH sold AS (
    FROM ({MONTHLY_MARGIN_DETAIL}) WHERE month IS NOT NULL AND total_qty > 0
)
SELECT fk_item, month, prev_month, try_cast(COLUMNS('_eur$') AS DECIMAL(18,4))
FROM (SELECT n.fk_item, n.month, o.month AS prev_month,
             n.margin_eur - o.margin_eur AS margin_change_eur,
             n.total_revenue_eur - {_at_previous_unit_rate("total_revenue_eur")} AS price_effect_eur,
             {_at_previous_unit_rate("total_cost_eur")} - n.total_cost_eur AS cost_effect_eur,
             margin_change_eur - price_effect_eur - cost_effect_eur AS volume_effect_eur
      FROM sold n ASOF JOIN sold o ON n.fk_item = o.fk_item AND n.month > o.month)
"""

_PER_PRODUCT = f"SELECT fk_item, {_TOTALS} FROM ({ITEMS_CLEAN}) GROUP BY ALL"

PRODUCT_TOTALS = f"""
SELECT *, if(total_qty > 0, {divide("total_revenue_eur", "total_qty")}, NULL) AS avg_unit_price
FROM ({_PER_PRODUCT})
"""

PRODUCT_IMPACT = f"""
FROM (SELECT *, {_MARGIN_PCT} AS margin_pct,
             {multiply("total_revenue_eur", "margin_pct * 0.01", 2)} AS impact_score
      FROM ({_PER_PRODUCT}))
WHERE order_count >= 100 AND impact_score > 0
"""

TOP_PRODUCTS_BY_ROUNDED_MARGIN = f"""
SELECT row_number() OVER (ORDER BY impact_score DESC, fk_item)::INT AS rank_no, *
FROM ({PRODUCT_IMPACT}) QUALIFY rank_no <= 5
"""

TOP_PRODUCTS = f"""
SELECT fk_item, t.total_revenue_eur::DECIMAL(18,2) AS total_revenue_eur,
       t.total_cost_eur::DECIMAL(18,2) AS total_cost_eur, order_count, margin_pct, impact_score
FROM (SELECT *, {_MARGIN_PCT} AS margin_pct,
             if(total_revenue_eur <> 0, {_PROFIT}, NULL)::DECIMAL(18,2) AS impact_score
      FROM ({_PER_PRODUCT}) WHERE order_count >= 100) t
ORDER BY impact_score DESC NULLS LAST, fk_item LIMIT 5
"""
