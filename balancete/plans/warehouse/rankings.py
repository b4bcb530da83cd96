"""The warehouse's three standard rankings. Nulls sort last and ties are broken by key."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from balancete.functions.amounts import (
    TOTAL_TYPE,
    growth_percent,
    rounded_ratio,
    sum_amounts,
)
from balancete.operators.ranking import top_n, with_position
from balancete.operators.staging import stage
from balancete.operators.totals import period_totals, count_periods_above_mean
from balancete.plans.inputs import load_fact_and_dimension
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs


def fastest_growing(facts: DataFrame, insurers: DataFrame, count: int = 5) -> DataFrame:
    """Return the top insurers by expense growth between the fact table's first and last dates.

    Only insurers with rows on both dates and a positive opening total qualify. Growth may be negative.
    """
    # Collect the dates and use them as literals so the filter is pushed down and skips the dates in between.
    first_date, last_date = facts.agg(
        F.min("data_evento"), F.max("data_evento")
    ).first()
    is_opening = col("data_evento") == lit(first_date)
    is_closing = col("data_evento") == lit(last_date)
    totals = (
        facts.filter(is_opening | is_closing)
        .groupBy("registro_ans")
        .agg(
            sum_amounts(when(is_opening, col("valor"))).alias("total_ini"),
            sum_amounts(when(is_closing, col("valor"))).alias("total_fim"),
            bool_or(is_closing).alias("has_closing"),
        )
        .filter("has_closing AND total_ini > 0")
    )
    growth = growth_percent(col("total_ini"), col("total_fim")).alias("crescimento_pct")
    insurer_growth = totals.join(insurers, "registro_ans").select(
        "registro_ans", "razao_social", "total_ini", "total_fim", growth
    )
    return top_n(
        insurer_growth, [desc_nulls_last("crescimento_pct"), "registro_ans"], count
    )


def growth_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five insurers whose expenses grew most from the first period to the last."""
    return fastest_growing(*load_fact_and_dimension(spark, data_dir))


def biggest_states(facts: DataFrame, insurers: DataFrame, count: int = 5) -> DataFrame:
    """Return the top states by total expenses, with their insurer count and mean per insurer."""
    insurer_totals = facts.groupBy("registro_ans").agg(
        sum_amounts("valor").alias("total")
    )
    state_totals = (
        insurer_totals.join(insurers, "registro_ans")
        .groupBy("uf")
        .agg(
            sum_amounts("total").alias("total_despesas_estado"),
            F.count("*").alias("qtd_operadoras"),
        )
    )
    mean = rounded_ratio(col("total_despesas_estado"), col("qtd_operadoras")).cast(
        TOTAL_TYPE
    )
    ranked = top_n(
        state_totals,
        [desc_nulls_last("total_despesas_estado"), asc_nulls_last("uf")],
        count,
    )
    return ranked.withColumn("media_por_operadora", mean)


def state_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest expenses in the warehouse."""
    return biggest_states(*load_fact_and_dimension(spark, data_dir))


def repeatedly_above_average(
    facts: DataFrame, insurers: DataFrame, min_periods: int = 2
) -> DataFrame:
    """Rank legal names above the market mean in at least ``min_periods`` periods, summing counts per name."""
    period_counts = (
        count_periods_above_mean(stage(period_totals(facts)))
        .join(insurers, "registro_ans")
        .groupBy("razao_social")
        .agg(F.sum("periods_above").alias("trimestres_acima_media"))
        .filter(col("trimestres_acima_media") >= min_periods)
    )
    return with_position(
        period_counts, [desc("trimestres_acima_media"), asc_nulls_last("razao_social")]
    )


def above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insurers, grouped by name, whose expenses exceeded the market mean in at least two periods."""
    return repeatedly_above_average(*load_fact_and_dimension(spark, data_dir))


def write_rankings(
    facts: DataFrame, insurers: DataFrame, outputs: Outputs, prefix: str = "ranking"
) -> DataFrame:
    """Write each of the three full rankings to ``<prefix>_<report>`` and return their union.

    The result has columns ``report``, ``position``, ``subject`` (the ranked key), ``label`` and ``figure`` (the metric).
    """

    def write_report(
        name: str,
        ranking_fn: Callable[..., DataFrame],
        key_column: str,
        label_column: str,
        metric_column: str,
    ) -> DataFrame:
        return outputs.write_table(
            f"{prefix}_{name}", ranking_fn(facts, insurers)
        ).select(
            lit(name).alias("report"),
            col("position").cast("bigint"),
            col(key_column).alias("subject"),
            col(label_column).alias("label"),
            col(metric_column).cast("decimal(25,2)").alias("figure"),
        )

    name_column = "razao_social"
    with in_background(facts.sparkSession) as submit:
        growth_future = submit(
            write_report,
            "growth",
            fastest_growing,
            "registro_ans",
            name_column,
            "crescimento_pct",
        )
        states_future = submit(
            write_report, "states", biggest_states, "uf", "uf", "total_despesas_estado"
        )
        above_average_future = submit(
            write_report,
            "above_average",
            repeatedly_above_average,
            name_column,
            name_column,
            "trimestres_acima_media",
        )
    return (
        growth_future.result()
        .union(states_future.result())
        .union(above_average_future.result())
    )
