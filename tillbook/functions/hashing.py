"""Key and row hashing. Row hashes are sensitive to which columns are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of hash partitions for tables without a date column. Changing it requires rebuilding those tables.
_NUM_BUCKETS = 16


def hash_bucket(key: str) -> Column:
    """Return the hash partition that a key is stored in."""
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("int")


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Compute a fast 64-bit row hash for checksums and random sampling keys."""
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(name) for name in columns])


def fingerprint(*columns: str) -> Column:
    """Concatenate two independent hashes into 16 bytes, wide enough to identify a row among trillions."""
    return F.unhex(
        F.concat(
            *[F.lpad(F.hex(row_hash(*columns, seed=seed)), 16, "0") for seed in (1, 2)]
        )
    )
