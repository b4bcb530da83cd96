"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.cleaning import typed_lines
from balancete.operators.registry import build_master_records
from balancete.operators.summary import summarise_lines, summary_sort_order
from balancete.sinks.exports import export_summary, fill_nulls, read_summary_export
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table


def load_lines_and_insurers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the typed statement lines and the master records of the current registry."""
    return typed_lines(
        read_table(spark, data_dir, "statement_lines")
    ), load_current_insurers(spark, data_dir)


def load_current_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master records of the current registry."""
    return build_master_records(read_table(spark, data_dir, "registry_rows"))


def load_fact_and_dimension(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the warehouse's expense fact table and insurer dimension table."""
    return read_table(spark, data_dir, "despesas_consolidadas"), read_table(
        spark, data_dir, "operadoras"
    )


def load_serving_summary(
    spark: SparkSession, data_dir: str, outputs: Outputs, export_dir: str | None
) -> DataFrame:
    """Load the summary export that dashboards consume.

    If ``export_dir`` (the output directory of an earlier job) is given, read its export and fill nulls
    without reading any statements. Otherwise, export the summary to ``outputs`` and read it back.
    """
    if export_dir:
        return fill_nulls(read_summary_export(Outputs(spark, export_dir)))
    export_summary(
        outputs,
        summarise_lines(*load_lines_and_insurers(spark, data_dir)).orderBy(
            *summary_sort_order()
        ),
    )
    return read_summary_export(outputs)
