"""Key bucketing, designed so that a batch of recent keys touches only a few buckets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric keys beyond this many range buckets are treated as non-sequential and hashed instead.
MAX_RANGES = 100_000

# A number with an optional non-digit prefix, e.g. "4711" or "SO-4711".
_SERIAL_KEY_PATTERN = r"\A[^0-9]*+([0-9]{1,18})\z"


@dataclass(frozen=True)
class Bucketing:
    """Bucket sequential keys in ranges of ``ids_per_bucket``; hash others into ``hash_buckets``.

    Choose both so that a bucket holds up to about a gigabyte.
    """

    ids_per_bucket: int = 1 << 20
    hash_buckets: int = 16

    def __post_init__(self) -> None:
        if min(self.ids_per_bucket, self.hash_buckets) < 1:
            raise ValueError("ids_per_bucket and hash_buckets must be positive")

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket ID: non-negative for range buckets, negative for hash buckets."""
        key_str = key.cast("string")
        digits = F.get(F.regexp_extract_all(key_str, F.lit(_SERIAL_KEY_PATTERN)), 0)
        range_bucket = F.floor(digits.cast("long") / self.ids_per_bucket)
        hash_bucket = -1 - F.pmod(F.xxhash64(key_str), self.hash_buckets)
        return (
            F.when(range_bucket < MAX_RANGES, range_bucket)
            .otherwise(hash_bucket)
            .cast("int")
        )
