"""DuckDB reference SQL for the queries in ``pricing``."""

from tillbook.plans.common_sql import divide, percent, multiply
from tillbook.plans.matching_sql import FUZZY_PRODUCT_MATCH, NEAREST_PRICE_MATCH, grams
from tillbook.plans.sales_sql import (
    MONTHLY_MARGIN_DETAIL,
    PRODUCT_TOTALS,
    TOP_PRODUCTS_BY_ROUNDED_MARGIN,
)


def _comparable_prices_sql(offers: str) -> str:
    return f"""
    SELECT o.*, {divide("100 * asked", "offer_grams", 4)} AS price_per_100g,
           CASE WHEN p.pack_grams > 0
                     THEN {divide("asked::DECIMAL(20,2) * p.pack_grams", "offer_grams", 4)}
                WHEN p.product_id IS NOT NULL AND offer_grams IS NULL THEN asked::DECIMAL(18,4)
           END AS comparable_price
    FROM (SELECT DISTINCT * EXCLUDE (loaded_on), {grams("title")} AS offer_grams,
                 if(price > 0, price, NULL) AS asked
          FROM {offers}) o
    LEFT JOIN price_list p ON p.product_id = o.product_id
    """


def _quotes_sql(offers: str) -> str:
    return f"""
    SELECT product_id, competitor, offer_id, comparable_price FROM ({_comparable_prices_sql(offers)})
    WHERE comparable_price IS NOT NULL AND is_promo IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY product_id, competitor
                               ORDER BY observed_on DESC, offer_id DESC) = 1
    """


def _competitor_averages_sql(quotes: str) -> str:
    return f"""
    SELECT product_id, count(*) AS quote_count, min(comparable_price) AS lowest_quote,
           max(comparable_price) AS highest_quote,
           {divide("sum(comparable_price)", "count(*)", 4)} AS competitor_avg
    FROM ({quotes}) GROUP BY product_id
    """


def _pricing_rules_sql(products: str) -> str:
    """Build SQL that applies the pricing rules to rows with price, unit_cost and competitor_avg."""
    return f"""
    SELECT * EXCLUDE (wanted, allowed), (allowed * 0.01)::DECIMAL(18,2) AS recommended_price,
           allowed <> wanted AS capped
    FROM (SELECT *,
                 CASE WHEN unit_cost > 0.75 * price THEN 1
                      WHEN price > 1.10 * competitor_avg::DECIMAL(24,4) THEN 2
                      WHEN price < 0.90 * competitor_avg::DECIMAL(24,4) THEN 3
                      ELSE 4 END AS rule_no,
                 CASE rule_no WHEN 1 THEN ((unit_cost * 400)::BIGINT + 2) // 3
                              WHEN 2 THEN round(competitor_avg::DECIMAL(24,4) * 105)::BIGINT
                              WHEN 3 THEN floor(price * 108)::BIGINT
                              ELSE (price * 100)::BIGINT END AS wanted,
                 greatest(ceil(price * 88), least(floor(price * 112), wanted))::BIGINT AS allowed
          FROM ({products}))
    """


def _recommendations_sql(products: str, quotes: str) -> str:
    return _pricing_rules_sql(f"""
        SELECT product_id, price, unit_cost, competitor_avg
        FROM {products} LEFT JOIN ({_competitor_averages_sql(quotes)}) USING (product_id) WHERE price > 0
    """)


_QUOTES = _quotes_sql("competitor_offers")

PRICE_PER_100G = f"""
SELECT offer_id, offer_grams, price_per_100g, comparable_price
FROM ({_comparable_prices_sql("competitor_offers")})
"""

COMPETITOR_AVERAGE = _competitor_averages_sql(_QUOTES)

COMPETITOR_PRICE_GAPS = f"""
SELECT category, competitor, count(*) AS products_compared,
       count(*) FILTER (price > 1.10 * comparable_price::DECIMAL(24,4)) AS overpriced,
       count(*) FILTER (price < 0.90 * comparable_price::DECIMAL(24,4)) AS underpriced,
       {percent("sum(price)", "sum(comparable_price)")} AS price_index
FROM price_list JOIN ({_QUOTES}) USING (product_id) WHERE price > 0 GROUP BY category, competitor
"""

PRICE_WAR_GUARD = f"""
WITH counted AS (
    SELECT DISTINCT offer_id, competitor, title, product_id, observed_on, price
    FROM competitor_offers WHERE title IS NOT NULL AND price > 0 AND is_promo IS NOT TRUE
    QUALIFY offer_id = max(offer_id) OVER (PARTITION BY competitor, title, observed_on)
), compared AS (
    SELECT *, lag(observed_on) OVER days AS previous_observed_on,
           lag(price) OVER days AS previous_price
    FROM counted WINDOW days AS (PARTITION BY competitor, title ORDER BY observed_on)
)
SELECT *, {percent("previous_price - price", "previous_price")} AS drop_pct
FROM compared WHERE price < 0.80 * previous_price
"""

RECOMMEND_PRICE = _recommendations_sql("price_list", _QUOTES)

_MARGINS = f"""
{percent("price - unit_cost", "price")} AS margin_before_pct,
{percent("recommended_price - unit_cost", "recommended_price")} AS margin_after_pct
"""
_MONTHLY_UNITS = f"""
SELECT fk_item AS product_id, {divide("sum(total_qty)", "count(*)", 4)} AS units
FROM ({MONTHLY_MARGIN_DETAIL}) WHERE month IS NOT NULL GROUP BY fk_item
"""
_MONTHLY_EFFECT = multiply("recommended_price - price", "coalesce(units, 0)", 2)

PRICE_IMPACT = f"""
SELECT product_id, price, recommended_price,
       ['margin_floor', 'overpriced', 'underpriced', 'stable'][rule_no] AS reason,
       {percent("recommended_price - price", "price")} AS change_pct, {_MARGINS},
       coalesce(units, 0)::DECIMAL(18,4) AS monthly_units, {_MONTHLY_EFFECT} AS monthly_effect_eur
FROM ({RECOMMEND_PRICE}) LEFT JOIN ({_MONTHLY_UNITS}) USING (product_id)
"""

APPROVAL_GATE = f"""
SELECT product_id, price, recommended_price,
       coalesce(sold.total_revenue_eur, 0)::DECIMAL(18,4) AS total_revenue_eur,
       if(place <= 50, place, NULL)::INT AS revenue_rank, revenue_rank IS NOT NULL AS needs_approval
FROM ({RECOMMEND_PRICE})
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY total_revenue_eur DESC, fk_item) AS place
           FROM ({PRODUCT_TOTALS})) sold ON fk_item = product_id
"""

LOW_MARGIN_ALERT = f"""
SELECT product_id, price, recommended_price, {_MARGINS},
       CASE WHEN unit_cost <= 0.75 * recommended_price THEN 'cured'
            WHEN unit_cost <= 0.75 * price THEN 'newly_low' ELSE 'still_low' END AS alert
FROM ({RECOMMEND_PRICE}) WHERE unit_cost > 0.75 * least(price, recommended_price)
"""

REPRICING_DUE = """
FROM (SELECT product_id, category,
             if(lower(trim(category, ' ')) IN ('protein', 'creatine'), 'weekly', 'monthly')
                 AS cadence,
             last_priced_on,
             (last_priced_on + if(cadence = 'weekly', INTERVAL 7 DAY, INTERVAL 1 MONTH))::DATE
                 AS due_on
      FROM price_list)
WHERE due_on IS NULL OR due_on <= DATE '2025-06-02'
"""

REPRICING_RUN = f"""
WITH attributed AS (
    FROM competitor_offers WHERE product_id IS NOT NULL
    UNION ALL
    SELECT o.* REPLACE (m.product_id AS product_id)
    FROM competitor_offers o JOIN ({FUZZY_PRODUCT_MATCH}) m USING (competitor, title)
    WHERE o.product_id IS NULL
), used AS (
    {_quotes_sql("attributed")}
), due AS (
    FROM price_list SEMI JOIN ({REPRICING_DUE}) USING (product_id)
), decided AS (
    SELECT *,
           CASE WHEN product_id IN (SELECT used.product_id
                                    FROM used JOIN ({PRICE_WAR_GUARD}) USING (offer_id))
                     THEN 'review'
                WHEN recommended_price = price THEN 'hold'
                WHEN product_id IN (SELECT product_id FROM ({APPROVAL_GATE}) WHERE needs_approval)
                     THEN 'approval'
                ELSE 'auto' END AS decision
    FROM ({_recommendations_sql("due", "FROM used")})
)
SELECT product_id, price, competitor_avg, rule_no, recommended_price, decision,
       if(decision = 'auto', recommended_price, price)::DECIMAL(18,2) AS new_price,
       coalesce(unit_cost > 0.75 * new_price, false) AS low_margin,
       {_MONTHLY_EFFECT} AS monthly_effect_eur
FROM decided LEFT JOIN ({_MONTHLY_UNITS}) USING (product_id)
"""

PRICE_LIST_UPDATE = f"""
SELECT product_id, coalesce(new_price, p.price)::DECIMAL(18,2) AS price,
       if(decision = 'auto', p.price, NULL)::DECIMAL(18,2) AS previous_price,
       if(decision IN ('auto', 'hold'), DATE '2025-06-02', p.last_priced_on) AS last_priced_on
FROM price_list p LEFT JOIN ({REPRICING_RUN}) USING (product_id)
"""

REPRICING_CONVERGENCE = f"""
WITH RECURSIVE cycles AS (
    SELECT product_id, unit_cost, competitor_avg, price::DECIMAL(18,2) AS price,
           []::DECIMAL(18,2)[] AS earlier
    FROM ({RECOMMEND_PRICE})
    UNION ALL
    SELECT product_id, unit_cost, competitor_avg, recommended_price, list_append(earlier, price)
    FROM ({_pricing_rules_sql("FROM cycles WHERE len(earlier) < 52 AND NOT list_contains(earlier, price)")})
)
SELECT product_id, earlier[1]::DECIMAL(10,2) AS start_price,
       CASE WHEN price = earlier[-1] THEN 'stable'
            WHEN list_contains(earlier, price) THEN 'oscillating' ELSE 'unsettled' END AS outcome,
       len(earlier)::INT AS cycles_run, price AS final_price,
       least(price, list_min(earlier)) AS lowest_price,
       greatest(price, list_max(earlier)) AS highest_price
FROM cycles QUALIFY len(earlier) = max(len(earlier)) OVER (PARTITION BY product_id)
"""

TOP_PRODUCT_PRICE_REVIEW = f"""
SELECT rank_no, fk_item, margin_pct, impact_score, avg_unit_price, product_id, name, m.price,
       competitor_avg, rule_no, recommended_price
FROM ({TOP_PRODUCTS_BY_ROUNDED_MARGIN})
LEFT JOIN ({NEAREST_PRICE_MATCH}) m USING (fk_item)
LEFT JOIN ({RECOMMEND_PRICE}) USING (product_id)
"""

APPROVED_PRICE_UPDATE = f"""
WITH verdicts AS (
    SELECT product_id, first(verdict ORDER BY decided_at, approval_id) AS verdict
    FROM price_approvals
    WHERE cycle_date = DATE '2025-06-02' AND verdict IN ('approved', 'refused') GROUP BY 1
), outcomes AS (
    SELECT product_id, recommended_price,
           if(decision IN ('approval', 'review'), coalesce(verdict, 'pending'), decision)
               AS outcome,
           outcome IN ('auto', 'hold', 'approved') AS applied
    FROM ({REPRICING_RUN}) LEFT JOIN verdicts USING (product_id)
)
SELECT product_id, if(applied, recommended_price, p.price)::DECIMAL(18,2) AS price,
       if(applied AND recommended_price != p.price, p.price, NULL)::DECIMAL(18,2) AS previous_price,
       if(applied, DATE '2025-06-02', p.last_priced_on) AS last_priced_on, outcome
FROM price_list p LEFT JOIN outcomes USING (product_id)
"""
