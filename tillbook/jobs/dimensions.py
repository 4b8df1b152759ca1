"""SCD Type 2 history and surrogate keys for the star schema's dimensions.

Each history uses two tables: the last change per ID and day, and the versions derived from those
changes. The daily rows are retained because a late-arriving change can turn a previously no-op row
into the start of a version. A merge recomputes only the IDs present in the incoming changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.keyed_table import KeyedTable
from tillbook.operators import star
from tillbook.operators.geography import POSTAL_KEY
from tillbook.operators.history import assign_surrogate_keys
from tillbook.operators.joins import null_safe_anti_join
from tillbook.operators.ranking import assign_sequential_ids
from tillbook.sources.store import Transaction

PRODUCT_DAYS = KeyedTable("product_days", "product_id")
PRODUCT_VERSIONS = KeyedTable("product_versions", "product_id")
ADDRESS_DAYS = KeyedTable("address_days", "address_id")
DIM_ADDRESS = KeyedTable("dim_address", "address_id")
GEO_KEYS = "geo_keys"


def _get_max_surrogate_key(draft: Transaction, df: DataFrame, key_col: str) -> int:
    """Update and return the key's high-water mark, persisted so deleted keys are never reused."""
    (max_key,) = df.agg(F.max(key_col)).first()
    watermark_name = f"last_{key_col}"
    draft.marks[watermark_name] = max(max_key or 0, draft.marks.get(watermark_name, 0))
    return draft.marks[watermark_name]


def _assign_product_version_keys(draft: Transaction, daily_df: DataFrame) -> DataFrame:
    versions_df = star.product_versions(daily_df)
    if PRODUCT_VERSIONS.name not in draft:
        return assign_sequential_ids(
            versions_df, star.PRODUCT_VERSION_KEY, "product_key"
        )
    versions_df = draft.materialize(versions_df, "product-versions")
    existing_df = PRODUCT_VERSIONS.rows_of(draft, versions_df)
    last_key = draft.marks["last_product_key"]
    return assign_surrogate_keys(
        versions_df, existing_df, star.PRODUCT_VERSION_KEY, "product_key", last_key
    )


def rebuild_product_history(draft: Transaction, products: DataFrame) -> None:
    """Rebuild the price history from a full extract. Versions that still exist keep their keys."""
    daily_df = PRODUCT_DAYS.replace(draft, star.product_days(products))
    versions_df = PRODUCT_VERSIONS.replace(
        draft, _assign_product_version_keys(draft, daily_df)
    )
    _get_max_surrogate_key(draft, versions_df, "product_key")


def merge_product_history(draft: Transaction, changes: DataFrame) -> None:
    """Merge new and late-arriving product rows, which may split, update or delete stored versions.

    A version keeps its surrogate key as long as its product and start date are unchanged.
    """
    daily_df = PRODUCT_DAYS.merge(draft, changes, star.product_days)
    versions_df = PRODUCT_VERSIONS.replace_keys(
        draft, daily_df, _assign_product_version_keys(draft, daily_df)
    )
    _get_max_surrogate_key(draft, versions_df, "product_key")


def rebuild_address_history(draft: Transaction, addresses: DataFrame) -> None:
    """Rebuild the address history from a full extract."""
    daily_df = ADDRESS_DAYS.replace(draft, star.address_days(addresses))
    DIM_ADDRESS.replace(draft, star.dim_address(daily_df))


def merge_address_history(draft: Transaction, changes: DataFrame) -> None:
    """Merge new and late-arriving address rows, which may split, shift or delete stored versions."""
    daily_df = ADDRESS_DAYS.merge(draft, changes, star.address_days)
    DIM_ADDRESS.replace_keys(draft, daily_df, star.dim_address(daily_df))


def extend_geo_keys(draft: Transaction, addresses: DataFrame) -> DataFrame:
    """Assign surrogate keys to new postal codes in ``addresses``, and return all stored keys."""
    codes_df = star.get_geography_keys(addresses)
    last_key = 0
    if GEO_KEYS in draft:
        existing_df = draft.read(GEO_KEYS)
        codes_df = null_safe_anti_join(codes_df, existing_df, POSTAL_KEY)
        last_key = _get_max_surrogate_key(draft, existing_df, "geo_key")
    draft.append(
        GEO_KEYS, assign_sequential_ids(codes_df, POSTAL_KEY, "geo_key", after=last_key)
    )
    return draft.read(GEO_KEYS)
