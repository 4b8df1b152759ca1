"""DuckDB reference SQL for the queries in ``loads``."""

CURRENT_ORDERS = """
SELECT DISTINCT * EXCLUDE (loaded_on) FROM shop_orders
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id)
"""

DISTINCT_LINES = "SELECT DISTINCT * EXCLUDE (loaded_on) FROM shop_order_items"

STAGING_REPLACE_LOAD = """
WITH first_run AS (
    SELECT row_no, loaded_on, strftime(loaded_on, '%Y-%m') AS load_month FROM sales_order_item
), second_run AS (
    FROM first_run WHERE loaded_on >= DATE '2025-03-10'
), staged AS (
    SELECT unnest(['replace', 'replace_months', 'append']) AS load_mode, * FROM second_run
    UNION ALL SELECT 'replace_months', * FROM first_run ANTI JOIN second_run USING (load_month)
    UNION ALL SELECT 'append', * FROM first_run
)
SELECT load_mode, load_month, count(*) AS row_count, count(DISTINCT row_no) AS distinct_rows
FROM staged GROUP BY ALL
"""

ORDERS_INCREMENTAL_LOAD = """
WITH after_first AS (
    SELECT *, 1 AS run_no FROM shop_orders WHERE loaded_on < DATE '2024-09-01'
), after_second AS (
    FROM after_first
    UNION ALL
    SELECT *, 2 FROM shop_orders
    WHERE loaded_on < DATE '2025-03-01'
      AND coalesce(updated_at > (SELECT max(updated_at) FROM after_first), true)
), after_third AS (
    FROM after_second
    UNION ALL
    SELECT *, 3 FROM shop_orders
    WHERE coalesce(updated_at > (SELECT max(updated_at) FROM after_second), true)
)
SELECT DISTINCT * EXCLUDE (loaded_on) FROM after_third
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id)
"""

ORDER_LINES_LAYOUT = f"""
SELECT item_id, order_id, customer_id, ordered_at, status, product_id, quantity, unit_price
FROM ({DISTINCT_LINES}) JOIN ({CURRENT_ORDERS}) USING (order_id)
WHERE ordered_at >= TIMESTAMP '2024-01-01' AND ordered_at < TIMESTAMP '2024-04-01'
"""

ORDER_ITEM_COUNTS = f"""
SELECT *, nullif(item_count, 0) AS item_count_or_null
FROM (SELECT order_id, customer_id, ordered_at, status, count(DISTINCT item_id) AS item_count
      FROM ({CURRENT_ORDERS}) LEFT JOIN shop_order_items USING (order_id) GROUP BY ALL)
"""

LOAD_GROWTH_AUDIT = """
WITH loads AS (
    SELECT loaded_on, count(*) AS row_count, count(DISTINCT [pk_sales_order_item]) AS all_keys
    FROM sales_order_item GROUP BY ALL
), debuts AS (
    SELECT loaded_on, count(*) AS debuts
    FROM (SELECT min(loaded_on) AS loaded_on FROM sales_order_item GROUP BY pk_sales_order_item)
    GROUP BY ALL
)
SELECT loaded_on, row_count, (sum(row_count) OVER so_far)::BIGINT AS running_rows,
       coalesce(debuts, 0) AS new_keys, all_keys - coalesce(debuts, 0) AS keys_seen_before,
       (sum(debuts) OVER so_far)::BIGINT AS running_keys
FROM loads LEFT JOIN debuts USING (loaded_on) WINDOW so_far AS (ORDER BY loaded_on)
"""

JOIN_FANOUT_AUDIT = """
WITH shared AS (
    SELECT order_key, order_rows, item_rows, order_rows * item_rows AS joined_rows,
           (order_rows - 1) * item_rows AS extra_rows
    FROM (SELECT pk_sales_order AS order_key, count(*) AS order_rows FROM sales_order GROUP BY ALL)
    JOIN (SELECT fk_sales_order AS order_key, count(*) AS item_rows
          FROM sales_order_item GROUP BY ALL) USING (order_key)
)
SELECT 'key' AS scope, * FROM shared WHERE order_rows > 1
UNION ALL
SELECT 'all', NULL, coalesce(sum(COLUMNS('_rows$')), 0)::BIGINT FROM shared
"""

INCREMENTAL_MISSED_ROWS = """
WITH versions AS (
    SELECT DISTINCT order_id, updated_at, loaded_on,
           updated_at = max(updated_at) OVER (PARTITION BY order_id) AS is_last,
           max(updated_at) OVER (ORDER BY loaded_on RANGE BETWEEN UNBOUNDED PRECEDING
                                 AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM shop_orders
)
SELECT loaded_on, mark, count(*) AS rows_arrived,
       count(*) FILTER (updated_at <= mark) AS rows_missed,
       count(*) FILTER (updated_at <= mark AND is_last) AS stale_orders,
       min(updated_at) FILTER (updated_at <= mark) AS oldest_missed
FROM versions GROUP BY loaded_on, mark
"""
