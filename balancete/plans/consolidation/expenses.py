"""Consolidate and summarise statement lines using the current insurer registry."""

from pyspark.sql import DataFrame, SparkSession

from balancete.functions.amounts import zero_if_null
from balancete.operators.cleaning import (
    PLACEHOLDERS,
    consolidate,
    enrich,
    build_insurer_lookup,
    with_cnpj_flag,
)
from balancete.operators.ranking import with_position
from balancete.operators.summary import summarise_lines, summary_sort_order
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sinks.exports import (
    CONSOLIDATED_HEADER,
    export_consolidated,
    export_summary,
)
from balancete.sinks.outputs import Outputs


def enrich_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every statement line with its insurer's attributes, using placeholders for unmatched lines."""
    lines, insurers = load_lines_and_insurers(spark, data_dir)
    lines = lines.select(
        "source_file", "line_no", "registro_ans", zero_if_null("valor").alias("valor")
    )
    return enrich(lines, build_insurer_lookup(insurers)).select(
        *lines.columns, "matched", *PLACEHOLDERS, "cnpj_valido"
    )


def consolidate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines with a positive amount and a registered insurer, joined to its registry attributes.

    Writes the ``expenses`` table, in which ``cnpj_valido`` flags valid tax IDs, the CSV export
    ``consolidado_despesas`` and its gzip copy. Lines with an invalid tax ID are kept.
    """
    outputs = Outputs(spark, output_dir)
    lines, insurers = load_lines_and_insurers(spark, data_dir)
    consolidated = consolidate(lines, with_cnpj_flag(insurers)).select(
        *CONSOLIDATED_HEADER, "cnpj_valido"
    )
    expenses = outputs.write_table("expenses", consolidated)
    export_consolidated(outputs, expenses)
    return expenses.drop("cnpj_valido")


def expense_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank insurers by total expenses, with the mean and standard deviation of their amounts.

    Writes the CSV export ``despesas_agregadas``, sorted by descending total.
    """
    ranked = with_position(
        summarise_lines(*load_lines_and_insurers(spark, data_dir)), summary_sort_order()
    )
    export_summary(Outputs(spark, output_dir), ranked.orderBy("position"))
    return ranked
