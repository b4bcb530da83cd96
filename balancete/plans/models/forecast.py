"""Forecast each insurer's expenses one quarter ahead.

A total is modelled as the insurer's level times a market level that captures inflation and
seasonality. The market level is a chained index of median quarter-over-quarter changes.
The insurer's level is the median of all its quarters, which is robust to unit errors, corrected
by a ridge regression on how its most recent quarters deviate from that baseline.
"""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    reverse,
    size,
    when,
)

from balancete.functions.statistics import array_median
from balancete.operators.staging import stage, stage_with_metrics
from balancete.operators.totals import (
    previous_quarter_value,
    quarter_totals,
    with_quarter_parameters,
)
from balancete.sources.tables import read_table

MIN_HISTORY = 4
LOOKBACK_WINDOWS = (1, 3, 5, 8)

# Deviations beyond this log ratio are treated as bookkeeping errors that the model shouldn't fit.
MAX_LOG_RATIO = 0.5
# Shrinks the correction towards zero, about as much as a few dozen zero-label examples would.
RIDGE_PENALTY = 0.5


def backtest_latest_quarter(
    totals: DataFrame, lookbacks: Sequence[int] = LOOKBACK_WINDOWS
) -> DataFrame:
    """Forecast the latest quarter of ``totals`` from earlier quarters only, and join the actuals."""
    totals, metrics = stage_with_metrics(
        totals.drop("lines"), target=F.max("quarter").cast("string")
    )
    # Empty input leaves nothing to forecast, so the fallback date is arbitrary.
    target = date.fromisoformat(metrics["target"] or "2000-01-01")
    forecasts = forecast_quarter(
        totals.filter(col("quarter") < target), target, lookbacks
    )
    actuals = totals.filter(col("quarter") == target).selectExpr(
        "registro_ans", "total AS actual"
    )
    return forecasts.join(actuals, "registro_ans", "left").select(
        "registro_ans", "quarter", "last_total", "actual", "forecast"
    )


def forecast_quarter(
    history: DataFrame, target: date, lookbacks: Sequence[int] = LOOKBACK_WINDOWS
) -> DataFrame:
    """Forecast ``target``, a quarter later than all of ``history``, for each insurer with enough totals.

    Each ``n`` in ``lookbacks`` adds a regression feature based on the median of the insurer's last ``n`` totals.
    """
    target_rows = history.select(
        "registro_ans", lit(target).alias("quarter")
    ).distinct()
    rows = history.unionByName(target_rows, allowMissingColumns=True)
    rows = with_quarter_parameters(
        rows, _estimate_market_levels(history, target), market="double"
    )

    # Features use only preceding quarters, both for the training rows and for the target rows.
    insurer_window = Window.partitionBy("registro_ans").orderBy("quarter")
    with_history = rows.withColumn("level", expr("total / exp(market)")).select(
        "*",
        lag("total").over(insurer_window).alias("last_total"),
        reverse(
            collect_list("level").over(
                insurer_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("recent"),
    )
    with_history = with_history.filter(size("recent") >= MIN_HISTORY).withColumn(
        "usual", array_median(col("recent"))
    )
    features = array(
        lit(1.0),
        *(
            _clamped_log_ratio(array_median(F.slice("recent", 1, length)))
            for length in lookbacks
        ),
    )
    is_inlier = (
        (col("level") > 0)
        & (col("usual") > 0)
        & (F.abs(_clamped_log_ratio(col("level"))) < MAX_LOG_RATIO)
    )
    label = when(is_inlier, _clamped_log_ratio(col("level")))
    examples = stage(
        with_history.withColumns({"features": features, "label": label}).drop("recent")
    )

    weights = _fit_ridge_weights(
        examples.filter("label IS NOT NULL"), 1 + len(lookbacks)
    )
    correction = _clamp(
        sum(col("features")[i] * weight for i, weight in enumerate(weights))
    )
    forecast = col("usual") * exp(col("market") + correction)
    return examples.filter(col("quarter") == target).select(
        "registro_ans", "quarter", "last_total", forecast.alias("forecast")
    )


def _fit_ridge_weights(examples: DataFrame, num_features: int) -> list[float]:
    """Fit a ridge regression of ``label`` on ``features``. Exact decimal sums make it independent of partitioning."""
    terms = [*(f"features[{i}]" for i in range(num_features)), "label"]
    sums = (
        f"nvl(sum(CAST({left} * {right} AS decimal(14,12))), 0)"
        for left in terms[:-1]
        for right in terms
    )
    products = np.array(examples.selectExpr(*sums).first(), float).reshape(
        num_features, num_features + 1
    )
    return np.linalg.solve(
        products[:, :-1] + RIDGE_PENALTY * np.eye(num_features), products[:, -1]
    ).tolist()


def _estimate_market_levels(
    history: DataFrame, target: date
) -> dict[date, tuple[float]]:
    """Estimate the market's log level for each quarter of ``history`` and for ``target``.

    Quarters with no observed changes, including the target, use the mean step for that quarter of the year.
    """
    with_previous = history.withColumn(
        "before", previous_quarter_value("total", "registro_ans")
    )
    changes = with_previous.selectExpr(
        "quarter",
        "IF(total > 0 AND before > 0, ln(total) - ln(before), NULL) AS change",
    )
    # Narrow bins bound the median's input size and, unlike a quantile sketch, don't depend on partitioning.
    bins = changes.groupBy("quarter", expr("rint(change * 1000)")).agg(
        F.min("change").alias("change"), count("change").alias("insurers")
    )
    aggregations = expr("percentile(change, 0.5, insurers) AS step"), F.sum(
        "insurers"
    ).alias("insurers")
    quarter_stats = bins.groupBy("quarter").agg(*aggregations).collect()

    def mean_seasonal_step(quarter: date) -> float:
        same_season = [
            row
            for row in quarter_stats
            if row.insurers and row.quarter.month == quarter.month
        ]
        return (
            fmean(
                [row.step for row in same_season], [row.insurers for row in same_season]
            )
            if same_season
            else 0.0
        )

    steps = {
        row.quarter: row.step if row.insurers else mean_seasonal_step(row.quarter)
        for row in sorted(quarter_stats)
    }
    steps[target] = mean_seasonal_step(target)
    return {
        quarter: (level,) for quarter, level in zip(steps, accumulate(steps.values()))
    }


def _clamped_log_ratio(level: Column) -> Column:
    """Return the clamped log ratio of ``level`` to the ``usual`` baseline, or 0 unless both are positive."""
    return when(
        (level > 0) & (col("usual") > 0), _clamp(log(level / col("usual")))
    ).otherwise(0.0)


def _clamp(log_ratio: Column) -> Column:
    return greatest(lit(-MAX_LOG_RATIO), least(log_ratio, lit(MAX_LOG_RATIO)))


def expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's out-of-sample forecast for the latest quarter in the warehouse."""
    return backtest_latest_quarter(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )
