"""Metrics over the chart of accounts, a hierarchy in which each additional digit identifies a subgroup."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from balancete.functions.amounts import TOTAL_TYPE, sum_amounts, sum_or_zero
from balancete.operators.filings import (
    account_code,
    closing_balance,
    select_distinct_lines,
    aggregate_latest_accounts,
    keep_latest_filings,
    opening_balance,
    aggregate_by_filing,
)
from balancete.operators.totals import previous_quarter_value
from balancete.sources.tables import read_table

# Code prefixes of the account classes and groups used in the cost ratios.
REVENUE_PREFIX = "3"
EXPENSES_PREFIX = "4"
CARE_COSTS_PREFIX = "41"


def find_balance_discontinuities(raw_lines: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    accounts = aggregate_latest_accounts(
        raw_lines, opening=opening_balance(), closing=closing_balance()
    )
    previous_closing = previous_quarter_value("closing", "registro_ans", "conta").alias(
        "previous_closing"
    )
    return (
        accounts.select("registro_ans", "quarter", "conta", previous_closing, "opening")
        .withColumn("difference", expr("opening - previous_closing").cast(TOTAL_TYPE))
        .filter("difference != 0")
    )


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts whose opening balance differs from the previous quarter's closing balance."""
    return find_balance_discontinuities(read_table(spark, data_dir, "statement_lines"))


def roll_up_accounts(raw_lines: DataFrame) -> DataFrame:
    """Sum closing balances per quarter and code prefix. ``own_total`` is the amount booked on the prefix itself."""
    accounts = aggregate_latest_accounts(raw_lines, total=closing_balance())
    # With codes sorted, an insurer is counted only for prefixes that its previous code doesn't share. This
    # makes the distinct counts additive, so we can aggregate across insurers before exploding into prefixes.
    account_window = Window.partitionBy(
        "registro_ans", "quarter", expr("left(conta, 1)")
    ).orderBy("conta")
    preaggregated = (
        accounts.withColumn("previous", lag("conta", default="").over(account_window))
        .groupBy("quarter", "conta", "previous")
        .agg(
            count("*").alias("insurers"),
            F.sum("lines").alias("lines"),
            F.sum("total").alias("total"),
        )
    )
    prefixes = preaggregated.selectExpr(
        "*",
        "explode(transform(sequence(1, length(conta)), n -> left(conta, n))) AS prefix",
    )
    return prefixes.groupBy("quarter", "prefix").agg(
        F.sum("lines").alias("lines"),
        expr("sum(IF(startswith(previous, prefix), 0, insurers)) AS insurers"),
        sum_amounts("total").alias("total"),
        sum_or_zero(expr("IF(prefix = conta, total, NULL)")).alias("own_total"),
    )


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each quarter's closing balances from individual accounts to account classes."""
    return roll_up_accounts(read_table(spark, data_dir, "statement_lines"))


def sum_by_account_prefix(prefix: str) -> Column:
    """Sum ``valor`` over the lines whose ``conta`` starts with ``prefix``, or return 0 if none match."""
    return sum_or_zero(when(col("conta").startswith(prefix), col("valor")))


def cost_ratios(raw_lines: DataFrame) -> DataFrame:
    """Compute revenue, costs and cost ratios for each latest filing. Ratios are null unless revenue is positive."""
    lines = select_distinct_lines(
        raw_lines, conta=account_code(), valor=closing_balance()
    )
    filings = aggregate_by_filing(
        lines,
        sum_by_account_prefix(REVENUE_PREFIX).alias("revenue"),
        sum_by_account_prefix(CARE_COSTS_PREFIX).alias("care_costs"),
        (
            sum_by_account_prefix(EXPENSES_PREFIX)
            - sum_by_account_prefix(CARE_COSTS_PREFIX)
        )
        .cast(TOTAL_TYPE)
        .alias("other_expenses"),
    )
    return keep_latest_filings(filings).selectExpr(
        "registro_ans",
        "quarter",
        "revenue",
        "care_costs",
        "other_expenses",
        "IF(revenue > 0, double(care_costs) / double(revenue), NULL) AS care_ratio",
        "IF(revenue > 0, double(care_costs + other_expenses) / double(revenue), NULL) AS expense_ratio",
    )


def expense_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare care costs and other expenses with revenue for each insurer and quarter."""
    return cost_ratios(read_table(spark, data_dir, "statement_lines"))
