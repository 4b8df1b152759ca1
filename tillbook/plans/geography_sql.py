"""DuckDB reference SQL for the ``geography`` queries."""

from tillbook.plans.common_sql import (
    as_loaded_before,
    clean_postal_code_sql,
    pad_postal_code_sql,
    strip_whitespace,
)

DEDUPLICATED_ORDERS = """
SELECT * EXCLUDE (loaded_on) FROM sales_order
WHERE row_no IN (SELECT min(row_no) FROM sales_order GROUP BY pk_sales_order)
"""

ORDERS_WITH_CLEAN_POSTAL_CODE = f"""
SELECT *, regexp_full_match(postal_code_clean, '[0-9]{{3,5}}') AS postal_code_valid
FROM (SELECT *, {clean_postal_code_sql("postal_code")} AS postal_code_clean FROM ({DEDUPLICATED_ORDERS}))
"""

PARSE_GEOCODER_JSON = f"""
WITH documents AS (
    SELECT reply_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc
    FROM geocoder_replies
), fields AS (
    SELECT reply_id,
           coalesce(nullif(doc ->> '$[0].address.city', ''),
                    nullif(doc ->> '$[0].address.town', ''),
                    nullif(doc ->> '$[0].address.village', ''),
                    nullif(doc ->> '$[0].address.municipality', ''),
                    {strip_whitespace("string_split(doc ->> '$[0].display_name', ',')[1]")}) AS city,
           coalesce(doc ->> '$[0].address.state', '') AS region,
           try_cast(doc ->> '$[0].lat' AS DOUBLE) AS latitude,
           try_cast(doc ->> '$[0].lon' AS DOUBLE) AS longitude
    FROM documents
), places AS (
    FROM fields WHERE city IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)
SELECT reply_id, city, region, latitude, longitude,
       if(city IS NULL, 'not_found', 'nominatim') AS source
FROM documents LEFT JOIN places USING (reply_id)
"""

KNOWN_PLACES = f"""
SELECT * EXCLUDE (tier, preference) FROM (
    SELECT postal_code AS code, country_code AS country, place_name AS city, state_name AS region,
           latitude, longitude, 'pgeocode' AS source, 1 AS tier, place_id AS preference
    FROM gazetteer WHERE country_code = 'HU' AND place_name IS NOT NULL
    UNION ALL
    SELECT postal_code, country_code, city, region, latitude, longitude, source, 2, -reply_id
    FROM geocoder_replies JOIN ({PARSE_GEOCODER_JSON}) USING (reply_id)
) QUALIFY row_number() OVER (PARTITION BY code, country ORDER BY tier, preference) = 1
"""


def _place_lookup_sql(keys_query: str) -> str:
    return f"""
    SELECT postal_code_clean, country_code, city, region, latitude, longitude,
           coalesce(source, 'not_found') AS source
    FROM ({keys_query}) LEFT JOIN ({KNOWN_PLACES})
      ON country = country_code AND code = {pad_postal_code_sql("postal_code_clean")}
    """


_POSTAL_KEYS = f"""
SELECT DISTINCT postal_code_clean, country_code FROM ({ORDERS_WITH_CLEAN_POSTAL_CODE})
WHERE postal_code_valid AND country_code IS NOT NULL
"""

GEO_LOOKUP_CACHE = _place_lookup_sql(_POSTAL_KEYS)

ORDERS_ENRICHED = f"""
SELECT o.*, city, region, latitude, longitude, source
FROM ({ORDERS_WITH_CLEAN_POSTAL_CODE}) o LEFT JOIN ({GEO_LOOKUP_CACHE}) USING (postal_code_clean, country_code)
"""

GEO_CACHE_REFRESH = f"""
WITH earlier AS (
    {as_loaded_before("2025-01-01", ["sales_order", "geocoder_replies"], GEO_LOOKUP_CACHE)}
), fresh AS (
    {_place_lookup_sql(f"{_POSTAL_KEYS} UNION SELECT postal_code_clean, country_code FROM earlier")}
)
SELECT *, 'kept' AS refresh_action FROM earlier WHERE source <> 'not_found'
UNION ALL
SELECT fresh.*, if(earlier.source IS NULL, 'added', 'retried')
FROM fresh LEFT JOIN earlier USING (postal_code_clean, country_code)
WHERE coalesce(earlier.source, 'not_found') = 'not_found'
"""
