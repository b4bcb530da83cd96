"""Join a large, possibly skewed fact table to a dimension of unknown size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    octet_length,
    spark_partition_id,
    struct,
)

from balancete.operators.spreading import estimate_num_tasks
from balancete.operators.staging import stage_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32


class Lookup:
    """A dimension table that is staged and sized once, then reused across joins.

    It is broadcast if its estimated size is at most ``BROADCAST_LIMIT_BYTES`` and the session hasn't
    disabled broadcast joins. Otherwise both sides are shuffled into a number of partitions based on the
    fact row count, and each hot key is salted across several, in proportion to its share of the rows.
    """

    def __init__(self, rows: DataFrame, *key: str) -> None:
        row_bytes = (
            octet_length(struct("*").cast("string"))
            + 8 * len(rows.columns)
            + _ROW_OVERHEAD_BYTES
        )
        self.rows, metrics = stage_with_metrics(
            rows, count=F.count("*"), size=F.sum(row_bytes)
        )
        self.count: int = metrics["count"]
        self._key = list(key)
        broadcast_enabled = not rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.is_broadcast = (
            broadcast_enabled and (metrics["size"] or 0) <= BROADCAST_LIMIT_BYTES
        )

    def join(
        self, facts: DataFrame, how: str = "inner", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts``, as the left side, on the key. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        Detecting hot keys takes a pass over the facts. If they are expensive to compute, pass a cheaper
        DataFrame with a similar key distribution as ``skewed_like``.
        """
        if self.is_broadcast:
            return facts.join(broadcast(self.rows), self._key, how)

        count, hot_keys = self._count_keys(
            facts if skewed_like is None else skewed_like
        )
        if hot_keys is None:
            return _shuffle_join(facts, self.rows, self._key, how, count)
        # The salt depends on the input partition, not on row order, so it is deterministic across task retries.
        salted = self._with_tasks(facts, hot_keys).withColumn(
            "_salt", spark_partition_id() % col("_tasks")
        )
        replicated = self._with_tasks(self.rows, hot_keys).withColumn(
            "_salt", expr("explode(sequence(0, _tasks - 1))")
        )
        joined = _shuffle_join(
            salted.drop("_tasks"),
            replicated.drop("_tasks"),
            [*self._key, "_salt"],
            how,
            count,
        )
        return joined.drop("_salt")

    def _count_keys(self, facts: DataFrame) -> tuple[int, DataFrame | None]:
        """Return the row count and any hot keys.

        A key is hot if it has more than half an average partition's rows, so there are fewer than two per partition.
        """
        key_counts, metrics = stage_with_metrics(
            facts.groupBy(*self._key).count(), all=F.sum("count"), top=F.max("count")
        )
        count = metrics["all"] or 0
        skew_threshold = (
            count // (2 * _num_shuffle_partitions(facts.sparkSession, count)) + 1
        )
        if (metrics["top"] or 0) <= skew_threshold:
            return count, None
        n_salts = ceil(col("count") / skew_threshold).cast("int").alias("_tasks")
        return count, key_counts.filter(col("count") > skew_threshold).select(
            struct(*self._key).alias("_key"), n_salts
        )

    def _with_tasks(self, rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
        # Nulls compare equal inside a struct, so a hot null key is salted too.
        keyed = rows.withColumn("_key", struct(*self._key))
        return (
            keyed.join(broadcast(hot_keys), "_key", "left")
            .drop("_key")
            .fillna({"_tasks": 1})
        )


def _num_shuffle_partitions(spark: SparkSession, count: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_num_tasks(spark, count),
    )


def _shuffle_join(
    facts: DataFrame, dimension: DataFrame, key: list[str], how: str, count: int
) -> DataFrame:
    """Shuffle-join ``count`` fact rows. Spark may coalesce partitions only if the rows fit in one task per core."""
    spark = facts.sparkSession
    if estimate_num_tasks(spark, count) > spark.sparkContext.defaultParallelism:
        facts, dimension = (
            df.repartition(_num_shuffle_partitions(spark, count), *key)
            for df in (facts, dimension)
        )
    return facts.join(dimension, key, how)
