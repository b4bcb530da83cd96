"""Size shuffle and scan partitions by row count.

Spark coalesces shuffle partitions and files by compressed size. Narrow, repetitive rows compress so well
that a task can receive millions of them, which take many times that size in a hash table or a sort.
"""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from balancete.session import with_defaults

ROWS_PER_TASK = 250_000

# Map-side tasks read this many times more rows, to avoid tiny shuffle blocks.
SCAN_FACTOR = 4


def estimate_num_tasks(spark: SparkSession, count: int) -> int:
    """Return the number of tasks needed to process ``count`` rows in memory, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(count / ROWS_PER_TASK))


def repartition_by_row_count(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Repartition by ``key``, scaling the number of partitions with the estimated row ``count``."""
    return rows.repartition(estimate_num_tasks(rows.sparkSession, count), *key)


def max_rows_per_file() -> int:
    """Return the per-file row limit that lets :func:`scan_partitions_for_rows` keep scan tasks small."""
    return SCAN_FACTOR * ROWS_PER_TASK


def scan_partitions_for_rows(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Return a context in which a scan of ``count`` rows uses one task per :func:`max_rows_per_file` rows.

    A map-side task sorts all of its rows in memory when the shuffle has more than 200 partitions.
    """
    return with_defaults(
        spark,
        {
            "spark.sql.files.minPartitionNum": str(
                estimate_num_tasks(spark, ceil(count / SCAN_FACTOR))
            )
        },
    )
