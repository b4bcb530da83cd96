"""The latest filing per insurer and quarter, and the balances restated by refilings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from balancete.functions.amounts import (
    TOTAL_TYPE,
    zero_if_null,
    sum_amounts,
    sum_or_zero,
)
from balancete.operators.filings import (
    FILING_KEY,
    account_code,
    closing_balance,
    select_distinct_lines,
    select_keyed_lines,
    get_latest_files,
    keep_latest_filings,
    aggregate_by_filing,
)
from balancete.operators.lookup import Lookup
from balancete.operators.staging import evaluate_once
from balancete.sources.tables import read_table


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing for each insurer and quarter, with its line count and total."""
    lines = select_distinct_lines(
        read_table(spark, data_dir, "statement_lines"), valor=closing_balance()
    )
    latest = keep_latest_filings(
        aggregate_by_filing(
            lines, count("*").alias("lines"), sum_or_zero("valor").alias("total")
        )
    )
    return latest.select(
        "registro_ans", "quarter", "filings", "source_file", "lines", "total"
    )


def find_restated_accounts(raw_lines: DataFrame) -> DataFrame:
    """Find accounts whose balance differs between the first and the latest filing of a quarter.

    The amount is null when the account is missing from a filing, and null is treated as different from 0.
    """
    refiled = get_latest_files(raw_lines).filter("filings > 1")
    filings_to_compare = refiled.selectExpr(
        "registro_ans",
        "quarter",
        "stack(2, first_file, 'first', source_file, 'last') AS (source_file, side)",
    )
    # Refilings are rare, so filter to their lines before parsing.
    unparsed_lines = select_keyed_lines(
        raw_lines, "cd_conta_contabil", "vl_saldo_final"
    )
    lines = Lookup(filings_to_compare, *FILING_KEY).join(unparsed_lines).distinct()

    def sum_for_side(side: str) -> Column:
        return sum_amounts(when(col("side") == side, col("valor"))).alias(
            f"{side}_amount"
        )

    return (
        evaluate_once(
            lines, conta=account_code(), valor=zero_if_null(closing_balance())
        )
        .filter("conta != ''")
        .groupBy("registro_ans", "quarter", "conta")
        .agg(sum_for_side("first"), sum_for_side("last"))
        .filter("NOT first_amount <=> last_amount")
        .withColumn(
            "delta",
            (zero_if_null("last_amount") - zero_if_null("first_amount")).cast(
                TOTAL_TYPE
            ),
        )
    )


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account balances that insurers changed when they refiled a quarter."""
    return find_restated_accounts(read_table(spark, data_dir, "statement_lines"))
