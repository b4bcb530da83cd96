"""Quarterly expense trends per insurer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    median,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
)

from balancete.functions.amounts import (
    TOTAL_TYPE,
    growth_percent,
    zero_if_null,
    sum_amounts,
)
from balancete.functions.periods import (
    add_quarters,
    named_quarter,
    quarter_index,
    to_quarter,
)
from balancete.functions.statistics import array_median
from balancete.operators.cleaning import aggregate_expenses_by_insurer
from balancete.operators.staging import evaluate_once
from balancete.operators.totals import quarter_totals
from balancete.plans.inputs import load_fact_and_dimension, load_lines_and_insurers
from balancete.sources.tables import read_table


def growth_rates(totals: DataFrame) -> DataFrame:
    """Add quarter-over-quarter growth, year-over-year growth and the trailing four-quarter sum to each total."""
    insurer_window = Window.partitionBy("registro_ans").orderBy("quarter_no")
    trailing_year_window = insurer_window.rangeBetween(-3, 0)

    def growth_over(lag_quarters: int) -> Column:
        lagged_total = F.max("total").over(
            insurer_window.rangeBetween(-lag_quarters, -lag_quarters)
        )
        return growth_percent(lagged_total, col("total"))

    return totals.withColumn("quarter_no", quarter_index("quarter")).select(
        "registro_ans",
        "quarter",
        "total",
        growth_over(1).alias("qoq_pct"),
        growth_over(4).alias("yoy_pct"),
        F.sum("total")
        .over(trailing_year_window)
        .cast(TOTAL_TYPE)
        .alias("trailing_total"),
        count("*").over(trailing_year_window).cast("int").alias("trailing_quarters"),
    )


def quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's quarterly and yearly growth, or null where the comparison quarter is missing."""
    return growth_rates(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )


def quarterly_statistics(lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the mean, median, standard deviation and peak quarter of each insurer's quarterly expenses."""
    dated_lines = evaluate_once(lines, quarter=named_quarter("source_file")).filter(
        "quarter IS NOT NULL"
    )
    totals = aggregate_expenses_by_insurer(
        dated_lines, insurers, sum_amounts("valor").alias("total"), by=["quarter"]
    )
    return totals.groupBy("registro_ans", "razao_social").agg(
        count("*").alias("quarters"),
        expr("double(sum(total)) / count(*) AS mean_total"),
        median("total").alias("median_total"),
        zero_if_null(stddev_samp("total")).alias("stddev_total"),
        expr("min_by(quarter, struct(-total, quarter)) AS peak_quarter"),
    )


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each insurer over quarterly totals, whereas the standard summary uses individual lines."""
    return quarterly_statistics(*load_lines_and_insurers(spark, data_dir))


def find_outlier_quarters(
    totals: DataFrame, min_quarters: int = 6, mad_threshold: int = 5
) -> DataFrame:
    """Return totals more than ``mad_threshold`` median absolute deviations from their insurer's median."""
    series = totals.groupBy("registro_ans").agg(
        collect_list(struct("quarter", "total")).alias("history")
    )
    amounts = col("history.total")
    with_median = evaluate_once(
        series.filter(size("history") >= min_quarters), median=array_median(amounts)
    )
    abs_deviations = transform(amounts, lambda total: F.abs(total - col("median")))
    with_mad = evaluate_once(with_median, mad=array_median(abs_deviations))
    return (
        with_mad.select("registro_ans", inline("history"), "median", "mad")
        .filter(expr("abs(total - median)") > col("mad") * mad_threshold)
        .selectExpr(
            "registro_ans",
            "quarter",
            "total",
            "double(median) AS median_total",
            "double(mad) AS mad",
            "try_divide(double(total - median), double(mad)) AS score",
        )
    )


def quarter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters whose total is far from the insurer's median, for example because of a unit error."""
    return find_outlier_quarters(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )


def find_filing_gaps(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Find each insurer's runs of consecutive quarters with no rows, within the fact table's date range."""
    filed_quarters = facts.groupBy("registro_ans").agg(
        sort_array(collect_set(to_quarter("data_evento"))).alias("filed")
    )
    # Add a sentinel quarter just outside each end of the range, so every gap is bounded on both sides.
    sentinels = facts.agg(
        struct(
            add_quarters(to_quarter(F.min("data_evento")), -1).alias("before"),
            add_quarters(to_quarter(F.max("data_evento")), 1).alias("after"),
        )
    )
    intervals = (
        insurers.join(filed_quarters, "registro_ans", "left")
        .withColumn("fence", sentinels.scalar())
        .withColumn(
            "marks",
            expr(
                "concat(array(fence.before), coalesce(filed, array()), array(fence.after))"
            ),
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(marks, slice(marks, 2, size(marks)))) AS (since, until)",
        )
    )
    gap_kind = expr("""
        CASE WHEN since = fence.before AND until = fence.after THEN 'never'
             WHEN since = fence.before THEN 'before_first'
             WHEN until = fence.after THEN 'after_last' ELSE 'between' END
    """)
    return intervals.select(
        "registro_ans",
        add_quarters("since", 1).alias("gap_start"),
        add_quarters("until", -1).alias("gap_end"),
        (quarter_index("until") - quarter_index("since") - 1).alias("quarters"),
        gap_kind.alias("gap_kind"),
    ).filter("quarters > 0")


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter ranges in which an insurer in the dimension table has no fact rows."""
    return find_filing_gaps(*load_fact_and_dimension(spark, data_dir))
