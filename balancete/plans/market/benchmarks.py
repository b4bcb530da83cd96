"""Market means for benchmarking an insurer's expenses."""

from datetime import date
from decimal import Decimal
from math import isqrt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from balancete.functions.amounts import TOTAL_TYPE, sum_amounts
from balancete.functions.periods import quarter_index
from balancete.functions.statistics import (
    mean_from_moments,
    moment_aggregates,
    stddev_from_moments,
)
from balancete.operators.staging import stage
from balancete.operators.totals import (
    period_totals,
    quarter_totals,
    with_market_mean,
    with_quarter_parameters,
)
from balancete.sources.tables import read_table


def period_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each insurer's total per date with the mean of all totals for that date."""
    totals_with_mean = with_market_mean(
        period_totals(read_table(spark, data_dir, "despesas_consolidadas")),
        "data_evento",
    )
    return totals_with_mean.selectExpr(
        "data_evento",
        "registro_ans",
        "total",
        "period_mean",
        "int(is_above) AS acima_da_media",
    )


def find_streaks_above_mean(totals: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Find streaks of consecutive quarters in which an insurer's total exceeds the quarterly mean."""
    above_mean = with_market_mean(totals, "quarter").filter("is_above")
    # Gaps and islands: the quarter index minus the row number is constant within a streak.
    streak_id = quarter_index("quarter") - row_number().over(
        Window.partitionBy("registro_ans").orderBy("quarter")
    )
    return (
        above_mean.withColumn("run", streak_id)
        .groupBy("registro_ans", "run")
        .agg(
            F.min("quarter").alias("first_quarter"),
            F.max("quarter").alias("last_quarter"),
            F.count("*").cast("int").alias("quarters"),
            sum_amounts("total").alias("total"),
        )
        .filter(col("quarters") >= min_quarters)
        .drop("run")
    )


def above_average_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of at least two consecutive quarters in which an insurer spent more than the mean."""
    return find_streaks_above_mean(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )


def sigma_clipped_means(
    totals: DataFrame, num_stddevs: int = 3, max_iterations: int = 20
) -> DataFrame:
    """Compute each quarter's mean, iteratively removing totals over ``num_stddevs`` standard deviations from it.

    A quarter's retained totals always form one interval, so each iteration is a single aggregation
    over the staged totals, and only the per-quarter bounds are carried between iterations.
    The ``rounds`` column counts the iterations that removed at least one outlier.
    """
    totals = stage(totals.select("quarter", col("total").alias("amount")))
    bounds: dict[date, tuple[Decimal, Decimal, int]] = {}

    def mask_outliers() -> DataFrame:
        totals_with_bounds = with_quarter_parameters(
            totals, bounds, low=TOTAL_TYPE, high=TOTAL_TYPE, passes="int"
        )
        return totals_with_bounds.withColumn(
            "kept", expr("IF(amount < low OR amount > high, NULL, amount)")
        )

    clipped_aggs = (
        *moment_aggregates("kept"),
        F.min("kept").alias("least"),
        F.max("kept").alias("greatest"),
    )
    for iteration in range(1, max_iterations + 1):
        updated_bounds = {}
        for stats in mask_outliers().groupBy("quarter").agg(*clipped_aggs).collect():
            low, high = _clipping_bounds(stats, num_stddevs)
            if low > stats.least or high < stats.greatest:
                updated_bounds[stats.quarter] = (
                    max(low, stats.least),
                    min(high, stats.greatest),
                    iteration,
                )
        if not updated_bounds:
            break
        bounds.update(updated_bounds)

    by_quarter = mask_outliers().groupBy("quarter", "passes")
    unclipped_aggs = F.count("*").alias("insurers"), expr(
        "double(sum(amount)) / count(*) AS plain_mean"
    )
    return by_quarter.agg(*unclipped_aggs, *clipped_aggs).select(
        "quarter",
        "insurers",
        col("lines").alias("kept"),
        expr("coalesce(passes, 0) AS rounds"),
        "plain_mean",
        mean_from_moments().alias("clipped_mean"),
        stddev_from_moments().alias("clipped_stddev"),
    )


def _clipping_bounds(stats: Row, num_stddevs: int) -> tuple[Decimal, Decimal]:
    """Return the exact whole-cent bounds of the amounts within ``num_stddevs`` standard deviations of the mean."""
    count = stats.lines
    total = _scale_to_int(stats.total, 100)
    sum_squares = _scale_to_int(stats.squares, 10_000)
    # An amount x is retained if (count * x - total)^2 <= num_stddevs^2 * count^2 * variance.
    scaled_margin = isqrt(
        num_stddevs**2 * count * (count * sum_squares - total**2) // max(count - 1, 1)
    )
    return (
        Decimal(-((scaled_margin - total) // count)) / 100,
        Decimal((total + scaled_margin) // count) / 100,
    )


def _scale_to_int(value: Decimal, factor: int) -> int:
    numerator, denominator = value.as_integer_ratio()
    return numerator * factor // denominator


def clipped_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly market mean that is robust to outliers such as very large insurers."""
    return sigma_clipped_means(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )
