"""Materialize intermediate results to avoid recomputation."""

from collections.abc import Mapping
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import struct

from balancete.sinks.folders import create_scratch_folder

OBSERVATION_WAIT_SECONDS = 5

# Parquet options for very large rows: small row groups let many tasks read a single file in parallel.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def stage(rows: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to the cluster's shared scratch folder and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    result is compressed, supports column pruning, and gives the optimizer accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.options(**(options or {})).parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def stage_partitioned(rows: DataFrame, by: str) -> DataFrame:
    """Like :func:`stage`, but partition the output by column ``by`` to enable partition pruning."""
    folder = create_scratch_folder(rows.sparkSession) / "rows"
    rows.write.partitionBy(by).parquet(folder.uri)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder.uri)
        .select(*rows.columns)
    )


def stage_with_metrics(
    rows: DataFrame, options: Mapping[str, Any] | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also return the named aggregates, computed over all rows during the write."""
    metric_columns = [value.alias(name) for name, value in aggregates.items()]
    observation = Observation()
    metrics_queue = SimpleQueue()
    staged = stage(rows.observe(observation, *metric_columns), options)
    # Observed metrics arrive via Spark's listener bus, which drops events under heavy load. Recompute on timeout.
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return staged, metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except Empty:
        return staged, staged.agg(*metric_columns).first().asDict()


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter and aggregate that uses
    it. It never inlines the output of a generator, which still runs in the same codegen stage.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return (
        rows.withColumn("_values", values)
        .selectExpr("*", "inline(array(_values))")
        .drop("_values")
    )
