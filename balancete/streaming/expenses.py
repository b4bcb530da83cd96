"""Consolidate and summarise streaming statement lines against a static registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balancete.functions.statistics import merge_moments
from balancete.operators.cleaning import (
    EXPENSE_OUTCOMES,
    enrich,
    line_outcome,
    build_insurer_lookup,
    typed_lines,
)
from balancete.operators.registry import ATTRIBUTE_COLUMNS
from balancete.operators.staging import stage
from balancete.operators.summary import (
    GROUP_COLUMNS,
    aggregate_moments,
    summary_metrics,
)
from balancete.plans.inputs import load_current_insurers
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import stream_table
from balancete.streaming.runner import run_stream


def stream_consolidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming line to ``expenses`` or, with a reason, to ``quarantine``. Return ``expenses``."""
    insurers = build_insurer_lookup(load_current_insurers(spark, data_dir))

    def route_batch(raw_lines: DataFrame, store: TableStore) -> None:
        enriched = enrich(typed_lines(raw_lines), insurers).withColumn(
            "reason", line_outcome()
        )
        is_expense = col("reason").isin(*EXPENSE_OUTCOMES)
        columns = [
            "source_file",
            "line_no",
            "registro_ans",
            *ATTRIBUTE_COLUMNS,
            "valor",
            "cnpj_valido",
        ]
        with in_background(spark) as submit:
            submit(
                store.append, "expenses", enriched.filter(is_expense).select(*columns)
            )
            submit(
                store.append,
                "quarantine",
                enriched.filter(~is_expense).select(*raw_lines.columns, "reason"),
            )

    lines = stream_table(spark, data_dir, "statement_lines")
    return run_stream(lines, Outputs(spark, output_dir), route_batch).read("expenses")


def stream_expense_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``summary`` table as lines arrive, and return it.

    The stored statistical moments are the only state; each batch's moments are merged into them.
    """
    insurers = stage(load_current_insurers(spark, data_dir))

    def merge_batch(raw_lines: DataFrame, store: TableStore) -> None:
        moments = aggregate_moments(typed_lines(raw_lines), insurers)
        if "summary" in store:
            moments = stage(moments)
            stored_moments = (
                store.read("summary")
                .join(moments, list(GROUP_COLUMNS), "semi")
                .select(*moments.columns)
            )
            moments = (
                moments.union(stored_moments)
                .groupBy(*GROUP_COLUMNS)
                .agg(*merge_moments())
            )
        store.upsert("summary", moments.select("*", *summary_metrics()), GROUP_COLUMNS)

    lines = stream_table(spark, data_dir, "statement_lines")
    return (
        run_stream(lines, Outputs(spark, output_dir), merge_batch)
        .read("summary")
        .drop("total", "squares")
    )
