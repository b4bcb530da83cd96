"""Row numbers and running totals that avoid moving a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from balancete.functions.amounts import TOTAL_TYPE, zero_if_null
from balancete.operators.staging import stage_with_metrics

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows with a leading ``position`` column. Each task emits at most ``count`` rows."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def with_position(
    df: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    running_total_of: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` within each ``within`` group.

    If ``running_total_of`` is set, also add ``running_total``: that column's cumulative sum,
    including the current row. Null is treated as a regular grouping value.

    A window would send each group to a single task. Instead, the rows are range-partitioned, which
    may split a group into segments, one per partition. Each segment is numbered independently and
    then offset by the row count of the group's preceding segments.
    """
    group_key = struct(*within) if within else lit(0)
    segment_key = struct(group_key.alias("group"), spark_partition_id().alias("range"))
    sorted_df, metrics = stage_with_metrics(
        df.orderBy(*within, *order).withColumns(
            {"_piece": segment_key, "_row": monotonically_increasing_id()}
        ),
        last_range=F.max("_piece.range"),
    )
    value = col(running_total_of) if running_total_of else lit(0)
    running_window = (
        Window.partitionBy("_piece")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if metrics["last_range"]:
        offsets = _compute_partition_offsets(sorted_df, value)
        # Without groups there is only one offset row per shuffle partition, so broadcasting is safe.
        with_offsets = sorted_df.join(
            offsets if within else broadcast(offsets), "_piece"
        )
    else:
        # All rows fit in one partition, so no segment has a predecessor.
        first_row = F.min("_row").over(running_window) if within else lit(0)
        with_offsets = sorted_df.withColumns(
            {"_shift": 1 - first_row, "_carried": lit(0)}
        )

    new_columns = [expr("_row + _shift AS position")]
    if running_total_of:
        new_columns.append(
            (col("_carried") + F.sum(value).over(running_window))
            .cast(TOTAL_TYPE)
            .alias("running_total")
        )
    return with_offsets.select(*df.columns, *new_columns)


def _compute_partition_offsets(sorted_df: DataFrame, value: Column) -> DataFrame:
    """Return each segment's row number offset and the sum of ``value`` over its group's preceding segments."""
    preceding_window = (
        Window.partitionBy("_piece.group")
        .orderBy("_piece.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sorted_df.groupBy("_piece")
        .agg(
            F.count("*").alias("size"),
            F.min("_row").alias("first_row"),
            F.sum(value).alias("weight"),
        )
        .select(
            "_piece",
            (
                zero_if_null(F.sum("size").over(preceding_window))
                - col("first_row")
                + 1
            ).alias("_shift"),
            zero_if_null(F.sum("weight").over(preceding_window)).alias("_carried"),
        )
    )
