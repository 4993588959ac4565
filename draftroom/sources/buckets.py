"""Parquet data sorted by hash bucket, allowing key lookups without a full scan.

Parquet stores min/max statistics for each row group and page, so readers can skip those that cannot
contain a requested bucket. Unlike one directory per bucket, this avoids creating small files.

A large key set hits every bucket. In that case a key filter, a bitmap of the key hashes, still
drops nearly all non-matching rows at scan time, before any shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftroom.functions.wide import quoted

BUCKET_COLUMN = "_bucket"

_NUM_BUCKETS = 4096

# Number of bits in a Spark bitmap. With one bitmap per bucket, a key filter is at most 16 MB.
_NUM_SLOTS = 32_768


def partition_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Add the bucket column, then range-partition and sort by it for writing. Scans `rows` twice.

    A hot key's bucket is spread across several tasks to avoid skew.
    """
    bucketed_df = rows.withColumn(BUCKET_COLUMN, _hash_bucket(key))
    row_hash = F.xxhash64(*map(quoted, rows.columns))
    return bucketed_df.repartitionByRange(BUCKET_COLUMN, row_hash).sortWithinPartitions(
        BUCKET_COLUMN
    )


def collect_bucket_ids(rows: DataFrame, key: str) -> list[int]:
    """Collect the sorted, distinct bucket IDs of the keys in `rows` (a few thousand at most)."""
    return sorted(
        bucket for (bucket,) in rows.select(_hash_bucket(key)).distinct().collect()
    )


def filter_by_buckets(df: DataFrame, buckets: Collection[int]) -> DataFrame:
    """Filter `df` to the given buckets, keeping any rows written without a bucket."""
    if BUCKET_COLUMN not in df.columns:
        return df
    buckets_sql = ", ".join(map(str, buckets or [-1]))
    return df.filter(
        f"{BUCKET_COLUMN} IN ({buckets_sql}) OR {BUCKET_COLUMN} IS NULL"
    ).drop(BUCKET_COLUMN)


def build_key_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a bitmap filter of the keys in `rows`, small enough to broadcast at any cardinality."""
    bit_positions = rows.select(
        _hash_bucket(key).alias("_mesh"), _hash_slot(key).alias("slot")
    )
    # Repartition first; otherwise every task would shuffle a partial bitmap for every bucket.
    by_bucket = bit_positions.repartition("_mesh").groupBy("_mesh")
    return by_bucket.agg(F.bitmap_construct_agg("slot").alias("_holes"))


def sifted(rows: DataFrame, sieve: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key may be in `sieve`, a filter from `build_key_filter`.

    There are no false negatives. The false positive rate is under 1% per million keys in the
    filter.
    """
    bit_position = _hash_slot(key).cast("int")
    byte = F.conv(
        F.hex(F.substring("_holes", F.shiftright(bit_position, 3) + 1, 1)), 16, 10
    ).cast("int")
    might_contain = (_hash_bucket(key) == F.col("_mesh")) & (
        F.bit_get(byte, bit_position % 8) == 1
    )
    return rows.join(F.broadcast(sieve), might_contain, "left_semi")


def _hash_slot(key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(_NUM_SLOTS))


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS)).cast("int")
