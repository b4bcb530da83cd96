"""Statistics and reports built from the expense summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    map_from_entries,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from balancete.functions.amounts import format_reais, sum_amounts, sum_or_zero
from balancete.operators.ranking import top_n, with_position
from balancete.operators.summary import (
    GROUP_COLUMNS,
    summarise_lines,
    summary_sort_order,
)
from balancete.plans.inputs import load_lines_and_insurers, load_serving_summary
from balancete.sinks.outputs import Outputs


def state_totals(summary: DataFrame) -> DataFrame:
    """Sum the summary's expenses by state into ``total_uf``."""
    return summary.groupBy("uf").agg(sum_amounts("total_despesas").alias("total_uf"))


def state_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the highest totals in the summary."""
    return top_n(
        state_totals(summarise_lines(*load_lines_and_insurers(spark, data_dir))),
        [desc("total_uf"), "uf"],
        10,
    )


def build_statistics_document(summary: DataFrame) -> DataFrame:
    """Return one row with ``total_geral`` and ``distribuicao_uf``, a map from state to total, largest first."""
    sorted_entries = sort_array(
        collect_list(struct(-col("total_uf"), struct("uf", "total_uf").alias("entry")))
    )
    return state_totals(summary).agg(
        sum_or_zero("total_uf").alias("total_geral"),
        map_from_entries(sorted_entries["entry"]).alias("distribuicao_uf"),
    )


def dashboard_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Return the summary's grand total and its breakdown by state, one row per state.

    Reads the summary from the export in ``export_dir`` if given, and otherwise exports it first.
    """
    outputs = Outputs(spark, output_dir)
    return write_statistics(
        load_serving_summary(spark, data_dir, outputs, export_dir), outputs
    )


def write_statistics(summary: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the ``statistics`` JSON document and return one row per state, or one row with position 0 if there are none."""
    document = outputs.write_json("statistics", build_statistics_document(summary))
    states = document.select(
        "total_geral",
        posexplode_outer("distribuicao_uf").alias("index", "uf", "total_uf"),
    )
    return states.selectExpr(
        "coalesce(index + 1, 0) AS position", "uf", "total_uf", "total_geral"
    )


def money_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the insurers and format their totals as Brazilian reais."""
    totals = summarise_lines(*load_lines_and_insurers(spark, data_dir)).select(
        *GROUP_COLUMNS, "total_despesas"
    )
    ranked = with_position(totals, summary_sort_order())
    return ranked.select(
        "position", *GROUP_COLUMNS, format_reais("total_despesas").alias("total_text")
    )


def assign_pareto_bands(
    summary: DataFrame, band_a_percent: int = 80, band_b_percent: int = 95
) -> DataFrame:
    """Rank the summary and add the running total, running share and an ABC band based on the preceding rows' share."""
    totals = summary.select(*GROUP_COLUMNS, "total_despesas")
    ranked = with_position(
        totals, summary_sort_order(), running_total_of="total_despesas"
    )
    grand_total = col("grand_total")
    prior_total_x100 = expr("(running_total - total_despesas) * 100")
    band = when(prior_total_x100 < grand_total * band_a_percent, "A").when(
        prior_total_x100 < grand_total * band_b_percent, "B"
    )
    return ranked.withColumn(
        "grand_total", ranked.agg(sum_amounts("total_despesas")).scalar()
    ).select(
        "position",
        *totals.columns,
        "running_total",
        expr("double(running_total) / double(grand_total) AS running_share"),
        band.otherwise("C").alias("band"),
    )


def pareto_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of insurer expenses, with running shares and ABC bands."""
    return assign_pareto_bands(
        summarise_lines(*load_lines_and_insurers(spark, data_dir))
    )
