"""Detect duplicate sequential IDs with bitmaps, without shuffling every ID.

Group by :func:`bitmap_bucket` and aggregate with :func:`has_duplicates`. Partial aggregation then
packs up to 64 consecutive IDs into one row before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    count,
    expr,
    lit,
    shiftright,
)


def bitmap_bucket(id_column: str) -> Column:
    """Return the bucket number of an ID. Each bucket covers 64 consecutive IDs."""
    return shiftright(id_column, 6)


def bitmap_bit(id_column: str) -> Column:
    """Return the bit mask of an ID within its bucket."""
    return expr(f"1L << int({id_column} & 63)")


def has_duplicates(id_column: str) -> Column:
    """Return an aggregate that checks whether a bucket has more rows than distinct IDs."""
    return count("*") > bit_count(coalesce(bit_or(bitmap_bit(id_column)), lit(0)))
