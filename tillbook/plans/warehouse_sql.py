"""DuckDB reference SQL for the queries in ``warehouse``.

Surrogate keys are omitted because their values are arbitrary.
"""

from tillbook.plans.common_sql import (
    as_loaded_before,
    clean_postal_code_sql,
    pad_postal_code_sql,
    percent,
    multiply,
)
from tillbook.plans.geography_sql import KNOWN_PLACES
from tillbook.plans.loads_sql import CURRENT_ORDERS, DISTINCT_LINES

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, week(d)::INT AS week,
       isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(range(date_trunc('year', min(ordered_at)),
                          date_trunc('year', max(ordered_at)) + INTERVAL 1 YEAR,
                          INTERVAL 1 DAY)) AS d
      FROM shop_orders)
"""


def _normalize_postal_code_sql(addresses: str) -> str:
    return f"""
    SELECT * EXCLUDE (cleaned) REPLACE ({pad_postal_code_sql("cleaned")} AS postal_code)
    FROM (SELECT *, {clean_postal_code_sql("postal_code")} AS cleaned FROM {addresses})
    WHERE regexp_full_match(cleaned, '[0-9]{{3,5}}') AND country_code IS NOT NULL
    """


DIM_GEOGRAPHY = f"""
SELECT postal_code, country_code, city, region
FROM (SELECT DISTINCT postal_code, country_code FROM ({_normalize_postal_code_sql("shop_addresses")}))
LEFT JOIN ({KNOWN_PLACES}) ON code = postal_code AND country = country_code
"""

SURROGATE_KEYS = f"""
SELECT postal_code, country_code, if(min(loaded_on) < DATE '2025-01-01', 1, 2) AS run_no
FROM ({_normalize_postal_code_sql("shop_addresses")}) GROUP BY ALL
"""


def _scd2_versions_sql(table: str, key: str, tracked_cols: list[str]) -> str:
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER days" for name in tracked_cols
    )
    return f"""
    WITH counted AS (
        SELECT *, updated_at::DATE AS valid_from FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key}, updated_at::DATE
                                   ORDER BY updated_at DESC) = 1
    ), opening AS (
        FROM counted WINDOW days AS (PARTITION BY {key} ORDER BY valid_from)
        QUALIFY row_number() OVER days = 1 OR {has_changed}
    )
    SELECT *, lead(valid_from) OVER versions AS valid_to,
           lead(valid_from) OVER versions IS NULL AS is_current
    FROM opening WINDOW versions AS (PARTITION BY {key} ORDER BY valid_from)
    """


_PRICE_VERSIONS = _scd2_versions_sql("shop_products", "product_id", ["price"])

SCD2_PRODUCT = f"""
SELECT product_id, p.name AS product_name, category_id, c.name AS category, price,
       valid_from, valid_to, is_current
FROM ({_PRICE_VERSIONS}) p LEFT JOIN shop_categories c USING (category_id)
"""

_ADDRESS = ["customer_id", "street", "city", "postal_code", "region", "country_code"]

SCD2_ADDRESS = f"""
SELECT address_id, {", ".join(_ADDRESS)}, valid_from, valid_to, is_current
FROM ({_scd2_versions_sql("shop_addresses", "address_id", _ADDRESS)})
"""

SCD2_PRODUCT_MERGE = f"""
SELECT product_id, valid_from, n.valid_to, n.is_current, n.price,
       CASE WHEN o.is_current IS NULL THEN 'inserted'
            WHEN o.price IS NOT DISTINCT FROM n.price
             AND o.valid_to IS NOT DISTINCT FROM n.valid_to THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM ({_PRICE_VERSIONS}) n
LEFT JOIN ({as_loaded_before("2025-01-01", ["shop_products"], _PRICE_VERSIONS)}) o
USING (product_id, valid_from)
"""

_SCREENED_LINES = f"""
SELECT *,
       CASE WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
                 THEN 'missing_value'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN abs(unit_price) >= 100000000 OR abs(unit_cost) >= 100000000 THEN 'money_overflow'
            WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
       END AS reason
FROM ({DISTINCT_LINES})
"""

ORDER_LINE_QUARANTINE = f"FROM ({_SCREENED_LINES}) WHERE reason IS NOT NULL"


def _valid_at_order_date(dim_alias: str) -> str:
    valid_to = f"coalesce({dim_alias}.valid_to, 'infinity')"
    return (
        f"ordered_at::DATE >= {dim_alias}.valid_from AND ordered_at::DATE < {valid_to}"
    )


FACT_SALES = f"""
SELECT item_id AS sale_id, strftime(ordered_at, '%Y%m%d')::INT AS date_id, i.order_id, i.product_id,
       p.valid_from AS product_valid_from, a.postal_code, a.country_code, quantity,
       i.unit_price::DECIMAL(10,2) AS unit_price, i.unit_cost::DECIMAL(10,2) AS unit_cost,
       {multiply("i.unit_price", "quantity", 2)} AS revenue,
       {multiply("i.unit_price - i.unit_cost", "quantity", 2)} AS margin
FROM ({_SCREENED_LINES}) i
JOIN ({CURRENT_ORDERS}) o ON o.order_id = i.order_id
LEFT JOIN ({_PRICE_VERSIONS}) p ON p.product_id = i.product_id AND {_valid_at_order_date("p")}
LEFT JOIN ({_normalize_postal_code_sql(f"({SCD2_ADDRESS})")}) a
  ON a.address_id = o.address_id AND {_valid_at_order_date("a")}
WHERE reason IS NULL
"""

WAREHOUSE_LOAD = f"""
SELECT 'fact_sales' AS table_name, count(*) AS row_count, NULL::BIGINT AS current_rows,
       try_cast(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
       try_cast(coalesce(sum(margin), 0) AS DECIMAL(18,2)) AS margin
FROM ({FACT_SALES})
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM ({DIM_DATE})
UNION ALL SELECT 'dim_geography', count(*), NULL, NULL, NULL FROM ({DIM_GEOGRAPHY})
UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (is_current), NULL, NULL
          FROM ({SCD2_PRODUCT})
UNION ALL SELECT 'dim_address', count(*), count(*) FILTER (is_current), NULL, NULL
          FROM ({SCD2_ADDRESS})
UNION ALL SELECT 'order_line_quarantine', count(*), NULL, NULL, NULL FROM ({ORDER_LINE_QUARANTINE})
"""

_FACT_INPUTS = ["shop_orders", "shop_order_items", "shop_products", "shop_addresses"]
_DATED_FACTS = f"""
SELECT *, strptime(lpad(date_id::VARCHAR, 8, '0'), '%Y%m%d') AS sale_day FROM ({FACT_SALES})
"""

FACT_SALES_MERGE = f"""
WITH earlier AS ({as_loaded_before("2025-01-01", _FACT_INPUTS, _DATED_FACTS)}),
both_runs AS (
    SELECT 1 AS run, sale_day, revenue, false AS rekeyed FROM earlier
    UNION ALL
    SELECT 2, n.sale_day, n.revenue,
           o.sale_id IS NOT NULL AND (o.product_valid_from IS DISTINCT FROM n.product_valid_from
                                      OR o.postal_code IS DISTINCT FROM n.postal_code
                                      OR o.country_code IS DISTINCT FROM n.country_code)
    FROM ({_DATED_FACTS}) n LEFT JOIN earlier o ON o.sale_id = n.sale_id
)
SELECT strftime(sale_day, '%Y-%m') AS month,
       count(*) FILTER (run = 1) AS lines_before,
       try_cast(coalesce(sum(revenue) FILTER (run = 1), 0) AS DECIMAL(18,2)) AS revenue_before,
       count(*) FILTER (run = 2) AS lines_after,
       try_cast(coalesce(sum(revenue) FILTER (run = 2), 0) AS DECIMAL(18,2)) AS revenue_after,
       count(*) FILTER (rekeyed) AS lines_rekeyed
FROM both_runs GROUP BY 1
"""

_MEASURES = """
sum(quantity)::BIGINT AS units, try_cast(sum(f.revenue) AS DECIMAL(18,2)) AS revenue,
try_cast(sum(f.margin) AS DECIMAL(18,2)) AS margin
"""

STAR_SALES_BY_PERIOD = f"""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
                                           WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       {_MEASURES},
       {percent("sum(f.margin)", "sum(f.revenue) FILTER (f.margin IS NOT NULL)")} AS margin_pct
FROM ({FACT_SALES}) f LEFT JOIN ({DIM_DATE}) USING (date_id)
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0 AND (year IS NOT NULL OR grouping(year) = 1)
"""

_FACTS_WITH_PRODUCT = f"""
({_DATED_FACTS}) f
LEFT JOIN ({SCD2_PRODUCT}) p ON p.product_id = f.product_id AND p.valid_from = product_valid_from
"""

STAR_SALES_BY_CATEGORY_REGION = f"""
SELECT year(sale_day)::INT AS year, quarter(sale_day)::INT AS quarter, category, country_code,
       region, count(*) AS line_count, {_MEASURES}
FROM {_FACTS_WITH_PRODUCT} LEFT JOIN ({DIM_GEOGRAPHY}) USING (postal_code, country_code)
GROUP BY 1, 2, 3, 4, 5
"""

PRICE_SNAPSHOT_AUDIT = f"""
SELECT sale_id, f.product_id, date_id, quantity, unit_price, price AS list_price,
       CASE WHEN product_valid_from IS NULL THEN 'no_version'
            WHEN price IS NULL THEN 'no_list_price'
            WHEN unit_price < price THEN 'below_list' ELSE 'above_list' END AS finding,
       {multiply("unit_price - price", "quantity", 2)} AS difference_eur
FROM {_FACTS_WITH_PRODUCT} WHERE price IS DISTINCT FROM unit_price
"""

_ANCESTORS = """
ancestors (member, ancestor) AS (
    SELECT category_id, category_id FROM shop_categories
    UNION
    SELECT member, parent_id FROM ancestors JOIN shop_categories ON category_id = ancestor
    WHERE parent_id IS NOT NULL
)
"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ANCESTORS}, rooted AS (
    SELECT category_id, category_id AS root_id, 0 AS depth, coalesce(name, '') AS path
    FROM shop_categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, root_id, depth + 1, path || ' > ' || coalesce(name, '')
    FROM rooted JOIN shop_categories c ON parent_id = rooted.category_id
), orphans AS (
    SELECT member FROM ancestors ANTI JOIN shop_categories ON category_id = ancestor
)
SELECT category_id,
       CASE WHEN root_id IS NOT NULL THEN 'ok'
            WHEN category_id IN (FROM orphans) THEN 'orphan' ELSE 'cycle' END AS outcome,
       root_id, depth, path
FROM shop_categories LEFT JOIN rooted USING (category_id)
"""

CATEGORY_TREE_SALES = f"""
WITH RECURSIVE {_ANCESTORS}, sold AS (
    SELECT category_id AS member, sale_id, revenue, margin FROM {_FACTS_WITH_PRODUCT}
)
SELECT ancestor AS category_id, count(DISTINCT member) AS subtree_size,
       try_cast(coalesce(sum(sold.revenue) FILTER (member = ancestor), 0) AS DECIMAL(18,2))
           AS own_revenue,
       count(sale_id) AS line_count,
       try_cast(coalesce(sum(sold.revenue), 0) AS DECIMAL(18,2)) AS revenue,
       try_cast(coalesce(sum(sold.margin), 0) AS DECIMAL(18,2)) AS margin
FROM ancestors LEFT JOIN sold USING (member)
WHERE ancestor IN (SELECT category_id FROM shop_categories) GROUP BY ancestor
"""

PAYMENT_RECONCILIATION = f"""
WITH counted AS (
    SELECT order_id,
           if(status = 'completed' AND abs(t.amount) < 100000000, t.amount, NULL) AS amount
    FROM (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions) t
), money AS (
    SELECT order_id, sum(greatest(amount, 0)) AS money_in, -sum(least(amount, 0)) AS money_out,
           count(*) - count(amount) AS ignored
    FROM counted GROUP BY 1
), worth AS (
    SELECT order_id, sum(revenue) AS revenue FROM ({FACT_SALES}) GROUP BY 1
)
SELECT coalesce(o.order_id, m.order_id) AS order_id, status AS order_status,
       coalesce(revenue, 0)::DECIMAL(18,2) AS order_value,
       if(status IN ('cancelled', 'returned'), 0, order_value)::DECIMAL(18,2) AS amount_due,
       coalesce(money_in, 0)::DECIMAL(18,2) AS paid,
       coalesce(money_out, 0)::DECIMAL(18,2) AS refunded, coalesce(ignored, 0) AS ignored_count,
       (paid - refunded - amount_due)::DECIMAL(18,2) AS balance,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN balance = 0 THEN 'settled'
            WHEN balance > 0 THEN 'overpaid' WHEN paid = 0 THEN 'unpaid' ELSE 'underpaid'
       END AS finding
FROM ({CURRENT_ORDERS}) o LEFT JOIN worth w ON w.order_id = o.order_id
FULL JOIN money m ON m.order_id = o.order_id
"""

PRICE_CHANGE_AUDIT = f"""
WITH versions AS (
    SELECT p.product_id, valid_from, valid_to, price, (valid_to - valid_from)::INT AS days,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(f.revenue), 0)::DECIMAL(18,2) AS revenue
    FROM ({SCD2_PRODUCT}) p LEFT JOIN ({FACT_SALES}) f
      ON f.product_id = p.product_id AND product_valid_from = valid_from
    GROUP BY 1, 2, 3, 4
)
SELECT n.product_id, n.valid_from AS changed_on, o.price AS old_price, n.price AS new_price,
       if(o.price > 0, {percent("n.price - o.price", "o.price")}, NULL) AS change_pct,
       if(o.price > 0, abs(n.price - o.price) > 0.12 * o.price, NULL) AS over_cap,
       o.days AS days_before, n.days AS days_after, o.units AS units_before, n.units AS units_after,
       o.revenue AS revenue_before, n.revenue AS revenue_after
FROM versions n JOIN versions o ON o.product_id = n.product_id AND o.valid_to = n.valid_from
"""

STORED_STAR_REPORTS = f"""
WITH described AS (
    SELECT f.* REPLACE (p.product_id AS product_id), product_name, region, city,
           date_trunc('week', sale_day)::DATE AS week_start, isodow(sale_day) > 5 AS is_weekend
    FROM {_FACTS_WITH_PRODUCT} LEFT JOIN ({DIM_GEOGRAPHY}) USING (postal_code, country_code)
), asked AS (
    SELECT 'all' AS period, * FROM described
    UNION ALL SELECT '2024-Q1', * FROM described WHERE date_id BETWEEN 20240101 AND 20240331
)
SELECT period,
       CASE 0 WHEN grouping(week_start) THEN 'week' WHEN grouping(city) THEN 'city' ELSE 'product'
       END AS breakdown,
       week_start, is_weekend, product_id, product_name, country_code, region, city,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, {_MEASURES}
FROM asked f
GROUP BY period, GROUPING SETS (
    (week_start, is_weekend), (product_id, product_name), (country_code, region, city))
"""

WAREHOUSE_KEY_LOOKUPS = f"""
WITH sales AS (
    SELECT sale_id, customer_id, order_id, product_id, country_code, postal_code, date_id, quantity,
           revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, sale_id) AS place
    FROM ({FACT_SALES}) JOIN ({CURRENT_ORDERS}) USING (order_id)
), keyed AS (
    SELECT 'customer' AS lookup, *, (customer_id, '', '') AS key FROM sales
    WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'order', *, (order_id, '', '') FROM sales
    UNION ALL SELECT 'product', *, (product_id, '', '') FROM sales
    UNION ALL SELECT 'place', *, (0, country_code, postal_code) FROM sales
    WHERE postal_code IS NOT NULL
), asked AS (
    SELECT lookup, key FROM keyed GROUP BY lookup, key
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, key) = 1
         OR min(place) <= 10
)
SELECT * EXCLUDE (place, key) FROM keyed SEMI JOIN asked USING (lookup, key)
"""


def _rejection_reasons_sql(
    source: str, key: str, required: str, is_invalid: str, **foreign_keys: str
) -> str:
    """Build SQL that returns each ID with its first rejection reason, if any.

    ``foreign_keys`` maps each foreign key column to the table it references.
    """
    is_missing = " OR ".join(f"{name} IS NULL" for name in required.split())
    fk_violations = [
        f"({name} IS NOT NULL AND {name} NOT IN (SELECT row_id FROM {parent} WHERE reason IS NULL))"
        for name, parent in foreign_keys.items()
    ]
    return f"""
    SELECT DISTINCT {key} AS row_id,
           CASE WHEN {is_missing} THEN 'missing_value' WHEN {is_invalid} THEN 'bad_value'
                WHEN {" OR ".join(fk_violations) or "false"} THEN 'bad_reference' END AS reason
    FROM {source}
    """


def _latest_records(table: str, key: str) -> tuple[str, str]:
    return (
        f"(FROM {table} QUALIFY updated_at = max(updated_at) OVER (PARTITION BY {key}))",
        key,
    )


_SOUND_CUSTOMERS = _rejection_reasons_sql(
    "shop_customers",
    "customer_id",
    "full_name email registered_at",
    "length(full_name) > 255 OR length(email) > 255",
)
_JUDGED = {
    "categories": f"""
        WITH RECURSIVE {_ANCESTORS},
        own AS ({_rejection_reasons_sql("shop_categories", "category_id", "name", "length(name) > 255")})
        SELECT own.row_id,
               coalesce(own.reason, if(bool_or(above.row_id IS NULL OR above.reason IS NOT NULL),
                                       'bad_reference', NULL)) AS reason
        FROM own JOIN ancestors ON member = own.row_id
        LEFT JOIN own above ON above.row_id = ancestor
        GROUP BY own.row_id, own.reason
    """,
    "customers": f"""
        WITH own AS (
            SELECT row_id, min(email) AS email,
                   if(count(DISTINCT c) > 1, 'conflicting_key', min(reason)) AS fault
            FROM ({_SOUND_CUSTOMERS}) JOIN shop_customers c ON customer_id = row_id GROUP BY 1
        )
        SELECT row_id, coalesce(fault, if(row_id > min(row_id) OVER (PARTITION BY email, fault),
                                          'duplicate_email', NULL)) AS reason
        FROM own
    """,
    "products": _rejection_reasons_sql(
        *_latest_records("shop_products", "product_id"),
        "name price",
        "length(name) > 255 OR abs(price) >= 100000000",
        category_id="categories",
    ),
    "addresses": _rejection_reasons_sql(
        *_latest_records("shop_addresses", "address_id"),
        "customer_id",
        """length(street) > 255 OR length(city) > 100 OR length(postal_code) > 20
           OR length(region) > 100 OR length(country_code) > 10""",
        customer_id="customers",
    ),
    "orders": _rejection_reasons_sql(
        *_latest_records("shop_orders", "order_id"),
        "customer_id ordered_at",
        "status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')",
        customer_id="customers",
        address_id="addresses",
    ),
    "order_items": _rejection_reasons_sql(
        "shop_order_items",
        "item_id",
        "order_id product_id quantity unit_price",
        "quantity <= 0 OR abs(unit_price) >= 100000000 OR abs(unit_cost) >= 100000000",
        order_id="orders",
        product_id="products",
    ),
    "transactions": _rejection_reasons_sql(
        "shop_transactions",
        "transaction_id",
        "order_id transacted_at amount",
        "abs(amount) >= 100000000 OR length(payment_method) > 50 OR length(status) > 50",
        order_id="orders",
    ),
}

OPERATIONAL_LOAD = f"""
WITH {", ".join(f"{table} AS ({query})" for table, query in _JUDGED.items())}
{" UNION ALL ".join(f"SELECT 'shop_{table}' AS table_name, * FROM {table}" for table in _JUDGED)}
"""
