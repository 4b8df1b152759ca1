"""DuckDB reference SQL for the queries in ``quality``."""

from tillbook.plans.common_sql import moment, number, pad_postal_code_sql, percent
from tillbook.plans.geography_sql import (
    ORDERS_WITH_CLEAN_POSTAL_CODE,
    DEDUPLICATED_ORDERS,
    GEO_LOOKUP_CACHE,
    ORDERS_ENRICHED,
)
from tillbook.plans.sales_sql import DEDUPLICATED_ITEMS, ITEMS_CLEAN, MONTHLY_MARGIN

INPUT_QUALITY_REPORT = f"""
WITH kept_orders AS ({ORDERS_WITH_CLEAN_POSTAL_CODE}), kept_lines AS ({DEDUPLICATED_ITEMS})
SELECT 'order_rows' AS metric, count(*) AS total FROM sales_order
UNION ALL SELECT 'item_rows', count(*) FROM sales_order_item
UNION ALL SELECT 'duplicate_orders', count(*) FROM sales_order ANTI JOIN kept_orders USING (row_no)
UNION ALL SELECT 'duplicate_items', count(*)
          FROM sales_order_item ANTI JOIN kept_lines USING (row_no)
UNION ALL SELECT 'invalid_postal_codes', count(*) FROM kept_orders WHERE NOT postal_code_valid
UNION ALL SELECT 'null_product_lines', count(*) FROM kept_lines WHERE fk_item IS NULL
UNION ALL SELECT 'postal_keys', count(DISTINCT (postal_code_clean, country_code))
          FROM kept_orders WHERE postal_code_valid
UNION ALL SELECT 'monthly_margin_rows', count(*) FROM ({MONTHLY_MARGIN})
"""

COUNTRY_AND_SOURCE_COUNTS = f"""
SELECT 'country' AS subject, country_code AS label, count(*) AS total
FROM sales_order WHERE country_code IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'source', source, count(*) FROM ({GEO_LOOKUP_CACHE}) GROUP BY ALL
"""

GEO_COVERAGE = f"""
SELECT *, {percent("found", "total_orders", 1, 4)} AS found_pct,
       {percent("not_found", "total_orders", 1, 4)} AS not_found_pct
FROM (SELECT if(grouping(country_code) = 1, 'all', 'country') AS scope, country_code,
             count(*) AS total_orders, count(city) AS found, count(*) - count(city) AS not_found
      FROM ({ORDERS_ENRICHED}) GROUP BY ROLLUP (country_code))
"""

POSTAL_CODE_DEFECTS = f"""
SELECT country_code, count(*) AS total_orders,
       count(*) FILTER (postal_code IS NULL) AS missing,
       count(*) FILTER (postal_code LIKE '%.0') AS float_suffix,
       count(*) FILTER (postal_code_valid AND country_code = 'SK'
                        AND length(postal_code_clean) = 4) AS lost_zero,
       count(postal_code) FILTER (NOT postal_code_valid) AS malformed,
       count(*) FILTER (source = 'not_found') AS unresolved
FROM ({ORDERS_ENRICHED}) GROUP BY country_code
"""

UNRESOLVED_POSTAL_CODES = f"""
SELECT country_code, {pad_postal_code_sql("postal_code_clean")} AS postal_code, count(*) AS order_count
FROM ({ORDERS_ENRICHED}) WHERE source = 'not_found' GROUP BY 1, 2
"""


def _conflicting_duplicates_sql(table: str, key: str, columns: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in columns.split()
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           min(row_no) AS kept_row_no, concat_ws(', ', {conflict_exprs}) AS differing_columns
    FROM {table} GROUP BY {key} HAVING differing_columns <> ''
    """


_ORDER_VALUE_COLUMNS = "postal_code country_code currency currency_rate created_at"
_LINE_VALUE_COLUMNS = (
    "fk_sales_order fk_item product_price_local_currency product_cost_eur sold_qty"
)

CONFLICTING_REPEATS = f"""
{_conflicting_duplicates_sql("sales_order", "pk_sales_order", _ORDER_VALUE_COLUMNS)}
UNION ALL
{_conflicting_duplicates_sql("sales_order_item", "pk_sales_order_item", _LINE_VALUE_COLUMNS)}
"""

CURRENCY_RATE_AUDIT = f"""
WITH rated AS (
    SELECT row_no, pk_sales_order, currency, strftime({moment("created_at")}, '%Y-%m') AS month,
           {number("o.currency_rate", 1, 8)} AS currency_rate
    FROM ({DEDUPLICATED_ORDERS}) o
)
SELECT *, quantile_disc(currency_rate, 0.5) OVER (PARTITION BY currency, month) AS usual_rate
FROM rated QUALIFY abs(currency_rate - usual_rate) > 0.10 * abs(usual_rate)::DECIMAL(28,8)
"""

ZERO_PRICE_SHARE = f"""
SELECT * EXCLUDE (given_away), {percent("zero_price_lines", "line_count")} AS zero_price_pct,
       try_cast(given_away AS DECIMAL(18,4)) AS zero_price_cost_eur
FROM (SELECT if(grouping(month) = 1, 'all', 'month') AS scope, month, count(*) AS line_count,
             count(*) FILTER (price_eur = 0) AS zero_price_lines,
             coalesce(sum(cost_eur) FILTER (price_eur = 0), 0) AS given_away
      FROM ({ITEMS_CLEAN}) GROUP BY ROLLUP (month))
"""

CONFORM_SCHEMA = """
SELECT product_id, name, try_cast(p.price AS DECIMAL(10,2)) AS price, description,
       coalesce(is_available, true) AS is_available, category_id,
       coalesce(created_at, TIMESTAMP '2025-06-02 00:00:00') AS created_at,
       coalesce(length(name) <= 255 AND abs(p.price) < 100000000, false) AS fits
FROM shop_products p
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
"""

_PRIMARY_KEYS = {
    "shop_categories": "category_id",
    "shop_products": "product_id",
    "shop_customers": "customer_id",
    "shop_addresses": "address_id",
    "shop_orders": "order_id",
    "shop_order_items": "item_id",
}


def _label_columns_sql(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _duplicate_keys_sql(table: str, key: str) -> str:
    source = table
    if table in ("shop_products", "shop_addresses", "shop_orders"):
        source = f"(FROM {table} QUALIFY updated_at = max(updated_at) OVER (PARTITION BY {key}))"
    return f"""
    SELECT {_label_columns_sql(table, key)}, {key}::VARCHAR AS key_value, count(*) AS occurrences
    FROM {source} GROUP BY {key} HAVING count(*) > 1
    """


CHECK_UNIQUE = f"""
{" UNION ALL ".join(_duplicate_keys_sql(table, key) for table, key in _PRIMARY_KEYS.items())}
UNION ALL
SELECT 'shop_customers', 'email', email, count(DISTINCT customer_id) FROM shop_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) > 1
"""

_REQUIRED_COLUMNS = {
    "shop_categories": ["name"],
    "shop_products": ["name", "price"],
    "shop_customers": ["full_name", "email", "registered_at"],
    "shop_addresses": ["customer_id"],
    "shop_orders": ["customer_id", "ordered_at"],
    "shop_order_items": ["order_id", "product_id", "quantity", "unit_price"],
}

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT {_label_columns_sql(table, column)}, count(*) AS row_count,
               count(*) - count({column}) AS null_count FROM {table}"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

_FOREIGN_KEYS = [
    ("shop_categories", "parent_id", "shop_categories"),
    ("shop_products", "category_id", "shop_categories"),
    ("shop_addresses", "customer_id", "shop_customers"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "address_id", "shop_addresses"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_items", "product_id", "shop_products"),
]

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT {_label_columns_sql(table, column)}, {column} AS missing_id, count(*) AS row_count FROM {table}
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_PRIMARY_KEYS[parent]} FROM {parent})
        GROUP BY {column}"""
    for table, column, parent in _FOREIGN_KEYS
)

_LENGTH_LIMITS = {
    "shop_categories": {"name": 255},
    "shop_products": {"name": 255},
    "shop_customers": {"full_name": 255, "email": 255},
    "shop_addresses": {
        "street": 255,
        "city": 100,
        "postal_code": 20,
        "region": 100,
        "country_code": 10,
    },
    "shop_orders": {"status": 50},
}
_VALID_STATUSES = (
    "('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')"
)
_DOMAIN_CHECKS = [
    ("shop_orders", "status", "unknown_status", f"status NOT IN {_VALID_STATUSES}"),
    ("shop_order_items", "quantity", "not_positive", "quantity <= 0"),
    ("shop_products", "price", "money_overflow", "abs(price) >= 100000000"),
    (
        "shop_order_items",
        "unit_price",
        "money_overflow",
        "abs(unit_price) >= 100000000",
    ),
    ("shop_order_items", "unit_cost", "money_overflow", "abs(unit_cost) >= 100000000"),
    *(
        (table, column, "too_long", f"length({column}) > {limit}")
        for table, limits in _LENGTH_LIMITS.items()
        for column, limit in limits.items()
    ),
]

CHECK_DOMAIN = " UNION ALL ".join(
    f"""SELECT {_label_columns_sql(table, column)}, '{violation}' AS violation, {_PRIMARY_KEYS[table]} AS row_id,
               count(*) AS row_count FROM {table} WHERE {predicate} GROUP BY {_PRIMARY_KEYS[table]}"""
    for table, column, violation, predicate in _DOMAIN_CHECKS
)
