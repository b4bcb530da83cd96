"""Point-in-time market totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, max_by, struct, trunc

from balancete.functions.amounts import TOTAL_TYPE, sum_or_zero
from balancete.operators.filings import (
    closing_balance,
    select_distinct_lines,
    aggregate_by_filing,
)
from balancete.operators.staging import stage
from balancete.sources.tables import read_table


def monthly_vintages(raw_lines: DataFrame) -> DataFrame:
    """Compute each quarter's total as of every month end, from its first filing to the latest of any quarter.

    Each insurer contributes its latest filing as of that date. The monthly change is split into
    ``added`` (from first filings) and ``restated`` (from refilings).
    """
    filings = aggregate_by_filing(
        select_distinct_lines(raw_lines, valor=closing_balance()),
        sum_or_zero("valor").alias("total"),
    )
    latest_per_month = filings.groupBy(
        "registro_ans", "quarter", trunc("filed_at", "month").alias("as_of_month")
    ).agg(max_by("total", struct("filed_at", "source_file")).alias("total"))
    previous_total = lag("total").over(
        Window.partitionBy("registro_ans", "quarter").orderBy("as_of_month")
    )
    deltas = stage(
        latest_per_month.withColumn("before", previous_total)
        .groupBy("quarter", "as_of_month")
        .agg(
            expr("count_if(before IS NULL) AS entering"),
            sum_or_zero(expr("IF(before IS NULL, total, NULL)")).alias("added"),
            sum_or_zero(expr("total - before")).alias("restated"),
        )
    )
    first_months = deltas.groupBy("quarter").agg(F.min("as_of_month").alias("first"))
    month_spine = first_months.withColumn(
        "last", deltas.agg(F.max("as_of_month")).scalar()
    ).selectExpr(
        "quarter", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS as_of_month"
    )
    cumulative_window = Window.partitionBy("quarter").orderBy("as_of_month")
    return (
        month_spine.join(deltas, month_spine.columns, "left")
        .fillna(0)
        .select(
            *month_spine.columns,
            F.sum("entering").over(cumulative_window).alias("insurers"),
            expr("sum(added + restated)")
            .over(cumulative_window)
            .cast(TOTAL_TYPE)
            .alias("total"),
            "added",
            "restated",
        )
    )


def expense_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quarter's market total as of every month end, with changes from late filings and refilings."""
    return monthly_vintages(read_table(spark, data_dir, "statement_lines"))
