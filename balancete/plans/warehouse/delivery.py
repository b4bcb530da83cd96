"""CSV and JSON exports of the warehouse for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_distinct,
    expr,
    length,
    lit,
    sort_array,
    struct,
)

from balancete.functions.amounts import zero_if_null, sum_amounts
from balancete.functions.periods import format_quarter
from balancete.functions.statistics import merge_moments, moment_aggregates
from balancete.operators.lookup import Lookup
from balancete.operators.registry import ATTRIBUTE_COLUMNS
from balancete.operators.summary import GROUP_COLUMNS, summary_metrics
from balancete.operators.totals import quarter_totals
from balancete.plans.inputs import load_fact_and_dimension
from balancete.sinks.exports import export_summary, fill_nulls, read_summary_export
from balancete.sinks.outputs import Outputs

UNDATED_FOLDER = "sem_data"


def build_warehouse_summary(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Summarize all facts that match an insurer. Metrics are null when there are too few amounts to compute them."""
    insurer_moments = facts.groupBy("registro_ans").agg(*moment_aggregates("valor"))
    group_moments = (
        insurer_moments.join(insurers, "registro_ans")
        .groupBy(*GROUP_COLUMNS)
        .agg(*merge_moments())
    )
    summary = group_moments.select(*GROUP_COLUMNS, *summary_metrics(), "lines")
    return summary.withColumn(
        "desvio_padrao", expr("IF(lines > 1, desvio_padrao, NULL)")
    ).drop("lines")


def summary_null_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse summary as CSV and read it back with nulls filled with zero."""
    outputs = Outputs(spark, output_dir)
    export_summary(
        outputs, build_warehouse_summary(*load_fact_and_dimension(spark, data_dir))
    )
    return fill_nulls(read_summary_export(outputs))


def packaged_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every fact with its insurer's attributes as gzip CSV, partitioned by quarter.

    Writes ``despesas`` and ``control_totals``, and returns the control totals. They are computed by
    reading the exported files back, so they reflect the data the recipient actually receives.
    """
    outputs = Outputs(spark, output_dir)
    facts, insurers = load_fact_and_dimension(spark, data_dir)
    partition_column = coalesce(
        format_quarter("data_evento"), lit(UNDATED_FOLDER)
    ).alias("folder")
    enriched_facts = (
        Lookup(insurers, "registro_ans")
        .join(facts, "left")
        .select(*facts.columns, *ATTRIBUTE_COLUMNS, partition_column)
    )
    outputs.write_csv(
        "despesas", enriched_facts, compression="gzip", partition_by=["folder"]
    )

    text_chars = zero_if_null(length("razao_social")) + zero_if_null(
        length("descricao_conta")
    )
    control_totals = (
        outputs.read_csv("despesas", enriched_facts.schema)
        .groupBy("folder")
        .agg(
            count("*").alias("lines"),
            count_distinct("registro_ans").alias("insurers"),
            sum_amounts("valor").alias("total"),
            F.sum(text_chars).alias("text_chars"),
        )
    )
    outputs.write_csv("control_totals", control_totals)
    return outputs.read_csv("control_totals", control_totals.schema)


def build_history_documents(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return one row per insurer with its total expenses and a ``history`` array of quarterly totals."""
    histories = (
        quarter_totals(facts)
        .groupBy("registro_ans")
        .agg(
            sum_amounts("total").alias("total_despesas"),
            sort_array(collect_list(struct("quarter", "total", "lines"))).alias(
                "history"
            ),
        )
    )
    return insurers.join(histories, "registro_ans", "left").select(
        "registro_ans",
        "cnpj",
        *GROUP_COLUMNS,
        zero_if_null("total_despesas").alias("total_despesas"),
        coalesce("history", array()).alias("history"),
    )


def insurer_history_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested JSON document per insurer, with its quarterly expenses, to ``insurers``."""
    return Outputs(spark, output_dir).write_json(
        "insurers", build_history_documents(*load_fact_and_dimension(spark, data_dir))
    )
