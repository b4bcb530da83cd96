"""Incrementally refresh the stored summary from monthly batches of newly published lines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, localtimestamp, trunc

from balancete.functions.statistics import MOMENT_COLUMNS, merge_moments
from balancete.operators.staging import stage, stage_partitioned
from balancete.operators.summary import (
    GROUP_COLUMNS,
    aggregate_moments,
    summary_metrics,
)
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sinks.background import in_background
from balancete.sinks.folders import scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore


@scratch_scope()
def refresh_summary(
    lines: DataFrame,
    insurers: DataFrame,
    store: TableStore,
    through: date | None = None,
) -> None:
    """Apply the lines published since the stored watermark, up to and including the date ``through``.

    Earlier lines are filtered out at the scan, and a backlog is processed in a single pass. Each
    month is then committed separately to ``summary``, ``change_log`` and ``applied_batches``, so an
    interrupted run resumes at the next month. A month that was incomplete when it was applied is
    updated as more of its lines arrive.

    Lines with the same timestamp may arrive in different runs. Lines at the watermark are therefore
    read again, and their already applied moments, stored in ``last_instant``, are subtracted.
    """
    published_at = col("published_at")
    if "applied_batches" in store:
        watermark = (
            store.read("applied_batches")
            .agg(F.max("applied_through").cast("string"))
            .first()[0]
        )
        lines = (
            lines.filter(published_at >= _timestamp_literal(watermark))
            if watermark
            else lines
        )
    if through:
        lines = lines.filter(published_at < through + timedelta(days=1))
    moments = stage(aggregate_moments(lines, insurers, by=["published_at"]))
    batches = _new_rows_by_month(
        moments,
        store.read("last_instant") if "last_instant" in store else moments.limit(0),
    )
    stored_summary = store.read("summary") if "summary" in store else batches.limit(0)
    changes = stage_partitioned(
        _accumulate_moments(batches, stored_summary), "batch_month"
    )

    month_watermarks = sorted(
        changes.groupBy("batch_month").agg(F.max(published_at).cast("string")).collect()
    )
    if not month_watermarks and "summary" in store:
        return
    watermark_moments = moments.filter(
        published_at.isin(
            [_timestamp_literal(newest) for _, newest in month_watermarks]
        )
    )
    staged_moments = stage_partitioned(
        watermark_moments.withColumn("batch_month", trunc(published_at, "month")),
        "batch_month",
    )
    # If there is nothing to apply, commit an empty batch so that the tables are still created.
    for month, newest in month_watermarks or [(None, None)]:
        in_batch = col("batch_month") == lit(month)
        applied_batch = _build_applied_batch_row(lines.sparkSession, month, newest)
        _commit_batch(
            changes.filter(in_batch),
            applied_batch,
            staged_moments.filter(in_batch).drop("batch_month"),
            store,
        )


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def _build_applied_batch_row(
    spark: SparkSession, month: date | None, newest: str | None
) -> DataFrame:
    """Build the ``applied_batches`` row for ``month``, or an empty DataFrame if ``month`` is None."""
    columns = lit(month).cast("date").alias("batch_month"), _timestamp_literal(
        newest
    ).alias("applied_through")
    return (
        spark.range(1, numPartitions=1)
        .select(*columns)
        .filter("batch_month IS NOT NULL")
    )


def _new_rows_by_month(moments: DataFrame, applied_moments: DataFrame) -> DataFrame:
    retractions = applied_moments.withColumns(
        {name: -col(name) for name in MOMENT_COLUMNS}
    )
    by_month = moments.unionByName(retractions).groupBy(
        trunc("published_at", "month").alias("batch_month"), *GROUP_COLUMNS
    )
    deltas = by_month.agg(
        *merge_moments(), F.max("published_at").alias("published_at")
    ).filter("lines > 0")
    return deltas.withColumn("first_month", col("batch_month"))


def _accumulate_moments(batches: DataFrame, stored_summary: DataFrame) -> DataFrame:
    """Return each group's cumulative moments after each batch. A window partition holds only one row per month."""
    # Stored rows have a null batch_month, so they sort before all batches.
    combined = batches.unionByName(
        stored_summary.select(*GROUP_COLUMNS, "first_month", *MOMENT_COLUMNS),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*GROUP_COLUMNS)
        .orderBy("batch_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window).cast(batches.schema[name].dataType)
        for name in MOMENT_COLUMNS
    }
    return combined.withColumns(
        {**running_sums, "first_month": F.min("first_month").over(running_window)}
    ).filter("batch_month IS NOT NULL")


def _commit_batch(
    changes: DataFrame,
    applied_batch: DataFrame,
    watermark_moments: DataFrame,
    store: TableStore,
) -> None:
    updated_at = localtimestamp().alias("updated_at")
    summary = changes.select(
        *GROUP_COLUMNS, *MOMENT_COLUMNS, *summary_metrics(), "first_month", updated_at
    )
    change_log = changes.select(
        *GROUP_COLUMNS,
        expr("batch_month = first_month AS inserted"),
        *MOMENT_COLUMNS,
        "batch_month"
    )
    with in_background(changes.sparkSession) as submit:
        submit(store.upsert, "summary", summary, GROUP_COLUMNS)
        submit(
            store.upsert,
            "change_log",
            change_log,
            ["batch_month", *GROUP_COLUMNS],
            "batch_month",
        )
        submit(store.upsert, "applied_batches", applied_batch, ["batch_month"])
        submit(store.replace, "last_instant", watermark_moments)
    store.commit()


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge unprocessed lines into the stored summary and return its full change log."""
    store = Outputs(spark, output_dir).open_store()
    refresh_summary(*load_lines_and_insurers(spark, data_dir), store, through)
    return store.read("change_log").select(
        "batch_month", *GROUP_COLUMNS, "inserted", "lines", *summary_metrics()
    )
