"""Sales tables optimized for point lookups by customer, order, product or place.

Parquet has no indexes, so each kind of lookup gets a narrow copy of the sales, partitioned by key
hash and sorted by key. A lookup reads only the partitions for its keys, and Parquet statistics
skip the row groups and pages that do not contain them.
"""

import operator
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_lookup
from tillbook.session import run_concurrently
from tillbook.sources.parquet import cluster_by
from tillbook.sources.store import Store, updating

LOOKUP_KEYS_BY_KIND = {
    "customer": ["customer_id"],
    "order": ["order_id"],
    "product": ["product_id"],
    "place": ["country_code", "postal_code"],
}
DEFAULT_BUCKETS = 16

_COLUMNS = [
    "sale_id",
    *(name for key_columns in LOOKUP_KEYS_BY_KIND.values() for name in key_columns),
    "date_id",
    "quantity",
    "revenue",
]


def _table(kind: str) -> str:
    return f"sales_by_{kind}"


def _bucket(store: Store, kind: str) -> Column:
    return F.pmod(
        F.xxhash64(*LOOKUP_KEYS_BY_KIND[kind]), store.marks["lookup_buckets"]
    ).alias("bucket")


def write_sales_lookups(
    facts: DataFrame,
    orders: DataFrame,
    store_dir: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> Store:
    """Write all facts to the four lookup tables, adding the customer from the current order.

    A heavily skewed key is split across adjacent files within its partition.
    """
    customers = orders.select("order_id", "customer_id")
    with updating(facts.sparkSession, store_dir) as txn:
        txn.marks["lookup_buckets"] = num_buckets
        sales = salted_lookup(facts, customers, ["order_id"], "sale_id").select(
            _COLUMNS
        )
        sales = txn.materialize(sales, "sales")

        def write_lookup(kind: str) -> None:
            sort_columns = ["bucket", *LOOKUP_KEYS_BY_KIND[kind], "sale_id"]
            clustered = cluster_by(sales.select("*", _bucket(txn, kind)), sort_columns)
            txn.replace(_table(kind), clustered, "bucket")

        run_concurrently(
            txn.spark, *(partial(write_lookup, kind) for kind in LOOKUP_KEYS_BY_KIND)
        )
    return Store(facts.sparkSession, store_dir)


def find_sales(
    store: Store, kind: str, keys: Collection[Sequence[object]]
) -> DataFrame:
    """Return all sales matching any of ``keys``.

    Each key has one value per column in ``LOOKUP_KEYS_BY_KIND[kind]``. Duplicate keys count once.
    Unknown keys and keys containing a null match nothing.
    """
    key_columns = LOOKUP_KEYS_BY_KIND[kind]
    empty_df = store.read(_table(kind), [])
    if not keys:
        return empty_df.select(_COLUMNS)
    key_structs = [
        F.struct(*map(F.lit, key)).try_cast(empty_df.select(key_columns).schema)
        for key in keys
    ]
    keys_df = store.spark.range(1).select(F.inline(F.array(key_structs)))
    *column_values, buckets = zip(
        *keys_df.select(*key_columns, _bucket(store, kind)).collect()
    )
    pushdown_filter = reduce(
        operator.and_,
        (F.col(name).isin(*values) for name, values in zip(key_columns, column_values)),
    )
    matched = store.read(_table(kind), buckets).filter(
        pushdown_filter & F.struct(key_columns).isin(key_structs)
    )
    return matched.select(_COLUMNS)


def get_top_keys(store: Store, kind: str, k: int) -> list[Sequence[object]]:
    """Return the key with the most sales, then the keys of the top ``k`` sales by revenue."""
    sales = store.read(_table(kind))
    key_columns = LOOKUP_KEYS_BY_KIND[kind]
    keys_by_count = (
        sales.dropna(subset=key_columns)
        .groupBy(key_columns)
        .count()
        .orderBy(F.desc("count"), *key_columns)
    )
    sales_by_revenue = sales.orderBy(F.desc("revenue"), "sale_id")
    return keys_by_count.select(key_columns).take(1) + sales_by_revenue.select(
        key_columns
    ).take(k)
