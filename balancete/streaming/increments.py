"""Incremental table updates whose cost scales with the batch rather than the full history.

The tables are partitioned by calendar period, and only the partitions affected by a batch are read.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, collect_set, count

from balancete.functions.repeats import bitmap_bit, bitmap_bucket
from balancete.operators.spreading import (
    max_rows_per_file,
    repartition_by_row_count,
    scan_partitions_for_rows,
)
from balancete.operators.staging import stage_with_metrics
from balancete.sinks.store import TableStore

SEEN_LINES_TABLE = "seen_lines"


class ChangedPeriods(NamedTuple):
    """The partitions affected by a batch of ``batch_rows`` rows: the ``values`` of the partition column ``period``."""

    store: TableStore
    period: str
    values: list[str]
    batch_rows: int

    def read(self, table: str) -> DataFrame:
        """Read a table's rows in these periods, without opening files in any other partition."""
        return self.store.read(table, self.values)

    def accumulate(
        self, table: str, df: DataFrame, key: Sequence[str], *aggregates: Column
    ) -> None:
        """Aggregate ``df`` and merge it into ``table`` by period and key. Each aggregate must keep its input column's name."""
        key = [self.period, *key]
        updates = df.groupBy(*key).agg(*aggregates)
        if table in self.store:
            updates = (
                updates.unionByName(self.read(table).join(updates, key, "semi"))
                .groupBy(*key)
                .agg(*aggregates)
            )
        with scan_partitions_for_rows(df.sparkSession, self.batch_rows):
            self.store.upsert(
                table, updates.hint("rebalance", self.period), key, self.period
            )


def stage_batch(
    df: DataFrame, store: TableStore, period: str
) -> tuple[DataFrame, ChangedPeriods]:
    """Stage a batch and return it with the periods it affects. The ``period`` column must not contain nulls."""
    options = {"maxRecordsPerFile": max_rows_per_file()}
    period_values = collect_set(col(period).cast("string"))
    staged, metrics = stage_with_metrics(
        df, options, values=period_values, count=count("*")
    )
    return staged, ChangedPeriods(
        store, period, list(metrics["values"]), metrics["count"]
    )


def first_arrivals(lines: DataFrame, changed_periods: ChangedPeriods) -> DataFrame:
    """Deduplicate lines within the batch and against all earlier batches, however late duplicates arrive.

    The only state is the ``seen_lines`` table, a bitmap with one bit per line. ``lines`` is
    read several times, so it should come from :func:`stage_batch`.
    """
    bucket_key = [changed_periods.period, "source_file", "word"]
    lines_with_bits = lines.withColumns(
        {"word": bitmap_bucket("line_no"), "bits": bitmap_bit("line_no")}
    )
    new_lines = repartition_by_row_count(
        lines_with_bits, changed_periods.batch_rows, *bucket_key
    ).distinct()
    if SEEN_LINES_TABLE in changed_periods.store:
        seen_bitmaps = changed_periods.read(SEEN_LINES_TABLE).withColumnRenamed(
            "bits", "seen"
        )
        # Force a sort-merge join: millions of bitmap rows compress to files so small that Spark would broadcast them.
        new_lines = new_lines.join(
            seen_bitmaps.hint("merge"), bucket_key, "left"
        ).filter("nvl(seen, 0) & bits = 0")
    changed_periods.accumulate(
        SEEN_LINES_TABLE, lines_with_bits, bucket_key[1:], bit_or("bits").alias("bits")
    )
    return new_lines.select(*lines.columns)
