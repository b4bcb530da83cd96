"""Filing timeliness and reconciliation of filings against the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, datediff, expr

from balancete.functions.amounts import TOTAL_TYPE, sum_positive
from balancete.functions.periods import add_quarters, to_quarter
from balancete.operators.filings import (
    closing_balance,
    select_distinct_lines,
    select_keyed_lines,
    keep_latest_filings,
    aggregate_by_filing,
)
from balancete.sources.tables import read_table


def filing_delays(raw_lines: DataFrame, due_days: int = 90) -> DataFrame:
    """Summarise each insurer's delays, in days from quarter end to publication of the quarter's first filing."""
    insurer_quarters = (
        aggregate_by_filing(select_keyed_lines(raw_lines))
        .groupBy("registro_ans", "quarter")
        .agg(
            F.min("filed_at").cast("date").alias("first_filed"),
            count("*").alias("filings"),
        )
    )
    delay_days = datediff("first_filed", add_quarters("quarter", 1)) + 1
    return insurer_quarters.groupBy("registro_ans").agg(
        count("*").alias("quarters"),
        count_if(delay_days > due_days).alias("late_quarters"),
        expr("count_if(filings > 1) AS refiled_quarters"),
        avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )


def filing_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each insurer's filing delays and its counts of late (over 90 days) and refiled quarters."""
    return filing_delays(read_table(spark, data_dir, "statement_lines"))


def find_total_mismatches(raw_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Find insurer-quarter pairs present in both sources whose sums of positive amounts differ."""
    lines = select_distinct_lines(raw_lines, valor=closing_balance())
    filed_totals = keep_latest_filings(
        aggregate_by_filing(lines, sum_positive("valor").alias("filed_total"))
    )
    quarter = to_quarter("data_evento").alias("quarter")
    stored_totals = facts.groupBy("registro_ans", quarter).agg(
        sum_positive("valor").alias("stored_total")
    )
    return (
        filed_totals.join(stored_totals, ["registro_ans", "quarter"])
        .select("registro_ans", "quarter", "source_file", "stored_total", "filed_total")
        .withColumn("difference", expr("filed_total - stored_total").cast(TOTAL_TYPE))
        .filter("difference != 0")
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between stored expenses and the latest filings, for review before merging the filings."""
    lines = read_table(spark, data_dir, "statement_lines")
    facts = read_table(spark, data_dir, "despesas_consolidadas")
    return find_total_mismatches(lines, facts)
