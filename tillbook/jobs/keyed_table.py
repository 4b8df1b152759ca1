"""Tables bucketed by key, so a batch reads and rewrites only the buckets containing its keys."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import Bucketing
from tillbook.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillbook.sources.store import Transaction, Store, get_partition_values, updating

_BUCKET_COLUMN = "bucket"
_BUCKET_SPEC_KEY = "bucketing"


def create_store(spark: SparkSession, store_dir: str, bucket_spec: Bucketing) -> None:
    """Create an empty store whose tables use ``bucket_spec`` instead of the default bucketing."""
    with updating(spark, store_dir) as txn:
        if txn.version:
            raise FileExistsError(f"{store_dir} is a store already")
        txn.marks[_BUCKET_SPEC_KEY] = asdict(bucket_spec)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table bucketed by ``key``, which does not have to be unique.

    The :class:`Bucketing` is saved in the store metadata, so it is the same on any cluster.
    """

    name: str
    key: str

    def read(self, store: Store, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``buckets``."""
        return store.read(self.name, buckets).drop(_BUCKET_COLUMN)

    def near(self, store: Store, keys: DataFrame) -> DataFrame:
        """Read the buckets containing ``keys``, including rows with other keys."""
        return self.read(store, get_partition_values(keys, self._bucket(store)))

    def rows_of(self, store: Store, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, scanning only their buckets."""
        return null_safe_semi_join(self.near(store, keys), keys, [self.key])

    def replace(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return txn.replace(self.name, self._laid_out(txn, df), _BUCKET_COLUMN).drop(
            _BUCKET_COLUMN
        )

    def append(self, txn: Transaction, df: DataFrame) -> None:
        """Append ``df`` without reading or rewriting existing buckets."""
        txn.append(self.name, self._laid_out(txn, df), _BUCKET_COLUMN)

    def replace_keys(
        self, txn: Transaction, keys: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Replace all rows matching ``keys`` with ``df``. Keys with no new rows are deleted.

        Returns the contents of the rewritten buckets.
        """
        if self.name not in txn:
            return self.replace(txn, df)
        return self._rewrite(
            txn, get_partition_values(keys, self._bucket(txn)), keys, df
        )

    def merge(
        self,
        txn: Transaction,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert ``df``, using ``reduce_fn`` to combine it with stored rows for the same keys.

        ``df`` is evaluated once and reduced on its own first, so ``reduce_fn`` must accept its
        own output. Returns the merged rows for the keys in ``df``.
        """
        if self.name not in txn:
            return self.replace(txn, reduce_fn(df))
        batch = txn.materialize(reduce_fn(df), self.name)
        buckets = get_partition_values(batch, self._bucket(txn))
        existing = null_safe_semi_join(self.read(txn, buckets), batch, [self.key])
        rewritten = self._rewrite(
            txn, buckets, batch, reduce_fn(existing.unionByName(batch))
        )
        return null_safe_semi_join(rewritten, batch, [self.key])

    def _bucket(self, store: Store) -> Column:
        if self.name in store and _BUCKET_SPEC_KEY not in store.marks:
            raise LookupError(
                f"{store.root} does not record how it is divided: load it anew"
            )
        bucket_spec = Bucketing(
            **store.marks.setdefault(_BUCKET_SPEC_KEY, asdict(Bucketing()))
        )
        return bucket_spec.bucket_of(F.col(self.key))

    def _laid_out(self, store: Store, df: DataFrame) -> DataFrame:
        """Bucket rows and sort by key for better compression; the write sorts by bucket anyway."""
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(store)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return bucketed.sortWithinPartitions(_BUCKET_COLUMN, self.key)

    def _rewrite(
        self, txn: Transaction, buckets: list[int], keys: DataFrame, df: DataFrame
    ) -> DataFrame:
        if buckets:
            unchanged = null_safe_anti_join(self.read(txn, buckets), keys, [self.key])
            merged = self._laid_out(txn, unchanged.unionByName(df))
            txn.append(self.name, merged, _BUCKET_COLUMN, replacing=buckets)
        return self.read(txn, buckets)
