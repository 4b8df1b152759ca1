"""DuckDB reference SQL for the queries in ``matching``, comparing every candidate pair."""

from tillbook.plans.sales_sql import PRODUCT_TOTALS

# DuckDB regexes do not support lookarounds, so a match consumes the delimiters on both sides.
# Duplicating the delimiter after each "g" lets an adjacent weight match too.
_WEIGHT_PATTERN = (
    r"(?:^|[^\pL\p{Nd}])([0-9]+(?:[.,][0-9]+)?) *([kK]?)[gG](?:$|[^\pL\p{Nd}])"
)


def _duplicate_unit_delimiter_sql(title: str) -> str:
    return rf"regexp_replace({title}, '([gG])([^\pL\p{{Nd}}])', '\1\2\2', 'g')"


def grams(title: str) -> str:
    """Build a SQL expression that extracts the last weight in a title, in grams."""
    amount, kilo_prefix = (
        f"regexp_extract_all({_duplicate_unit_delimiter_sql(title)}, '{_WEIGHT_PATTERN}', {group})[-1]"
        for group in (1, 2)
    )
    exact_grams = f"try_cast(replace({amount}, ',', '.') AS DECIMAL(30,12)) * if({kilo_prefix} = '', 1, 1000)"
    return f"nullif(try_cast({exact_grams} AS DECIMAL(18,3)), 0)"


def words(title: str) -> str:
    """Build a SQL expression that splits a title into lowercase tokens, excluding weights."""
    text = f"lower(regexp_replace({_duplicate_unit_delimiter_sql(title)}, '{_WEIGHT_PATTERN}', ' ', 'g'))"
    return rf"regexp_extract_all({text}, '[\pL\p{{Nd}}]+')"


_UNMAPPED_LISTINGS = (
    "SELECT DISTINCT competitor, title FROM competitor_offers WHERE product_id IS NULL"
)

FUZZY_PRODUCT_MATCH = f"""
WITH ours AS (
    SELECT product_id, pack_grams, len(bag) AS our_size, unnest(bag) AS word
    FROM (SELECT *, list_distinct({words("name")}) AS bag FROM price_list)
), theirs AS (
    SELECT competitor, title, offer_grams, len(bag) AS their_size, unnest(bag) AS word
    FROM (SELECT *, list_distinct({words("title")}) AS bag, {grams("title")} AS offer_grams
          FROM ({_UNMAPPED_LISTINGS}))
), pairs AS (
    SELECT product_id, pack_grams, competitor, title, offer_grams,
           count(*) / (any_value(our_size + their_size) - count(*)) AS similarity
    FROM ours JOIN theirs USING (word) GROUP BY ALL
)
SELECT * EXCLUDE (pack_grams) FROM pairs WHERE similarity >= 0.65
QUALIFY row_number() OVER (
    PARTITION BY product_id, competitor
    ORDER BY similarity DESC, abs(offer_grams::DECIMAL(20,3) - pack_grams) NULLS LAST, title) = 1
"""

NEAREST_PRICE_MATCH = f"""
WITH sold AS (
    FROM ({PRODUCT_TOTALS}) WHERE total_qty > 0
), listed AS (
    FROM price_list WHERE price > 0 QUALIFY product_id = min(product_id) OVER (PARTITION BY price)
)
SELECT fk_item, avg_unit_price, product_id, name, price,
       abs(price - avg_unit_price)::DECIMAL(18,2) AS price_gap
FROM sold LEFT JOIN listed ON avg_unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fk_item ORDER BY price_gap, product_id) = 1
"""
