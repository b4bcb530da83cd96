"""Approximate quantiles, distinct counts and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    year,
)

from balancete.functions.periods import named_quarter, format_quarter
from balancete.operators.cleaning import consolidate
from balancete.operators.filings import account_code, select_keyed_lines
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2^13 registers give distinct counts a standard error of about 1.2%.
HLL_REGISTER_BITS = 13

PROFILED_COLUMNS = ("reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final")


def amount_quantiles(expenses: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate p50, p90 and p99 of amounts per state."""
    state_stats = expenses.groupBy("uf").agg(
        count("*").alias("lines"),
        F.min("valor").alias("min_valor"),
        percentile_approx("valor", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.max("valor").alias("max_valor"),
    )
    return state_stats.selectExpr(
        "uf",
        "lines",
        "min_valor",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_valor",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each state's consolidated amounts."""
    lines, insurers = load_lines_and_insurers(spark, data_dir)
    return amount_quantiles(
        consolidate(lines, insurers.select("registro_ans", "razao_social", "uf"))
    )


def build_insurer_sketches(raw_lines: DataFrame) -> DataFrame:
    """Count ``lines`` and build a HyperLogLog ``sketch`` of insurer keys per account and quarter."""
    lines = select_keyed_lines(
        raw_lines, conta=account_code(), quarter=named_quarter("source_file")
    )
    valid_lines = lines.filter("conta != '' AND quarter IS NOT NULL")
    return valid_lines.groupBy("conta", "quarter").agg(
        count("*").alias("lines"),
        hll_sketch_agg("registro_ans", HLL_REGISTER_BITS).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct insurer estimates per account and ``period`` (quarter, year or ``all``)."""
    periods = array(
        format_quarter("quarter"), year("quarter").cast("string"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("conta", "period")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("insurers"),
        )
    )


def approx_distinct_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``insurer_sketches`` table and use it to estimate the distinct insurers per account."""
    sketches = build_insurer_sketches(read_table(spark, data_dir, "statement_lines"))
    return merge_sketches(
        Outputs(spark, output_dir).write_table("insurer_sketches", sketches)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1
) -> DataFrame:
    """Find the non-null values of string columns that occur in at least ``min_percent`` percent of rows.

    The first pass collects a bounded list of candidates per column, with no false negatives.
    The second pass counts only those candidates, so the long tail is never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), support=min_percent / 200).first()
    candidates_df = df.select(
        *(
            when(col(name).isin(values), col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    return (
        candidates_df.unpivot([], list(columns), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("occurrences"))
        .withColumn("table_rows", df.agg(count("*")).scalar())
        .filter(col("occurrences") * 100 >= col("table_rows") * min_percent)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keys, accounts, descriptions and amounts to detect skew and placeholder values."""
    return find_frequent_values(
        read_table(spark, data_dir, "statement_lines"), PROFILED_COLUMNS
    )
