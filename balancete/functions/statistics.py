"""Exact statistics over amounts.

Means and standard deviations are derived from three *moment* columns: ``lines``, ``total`` and
``squares``. These are exact and additive, so partial aggregates can be merged across insurers,
months or micro-batches in any order with bit-identical results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, shiftright, size, sort_array

from balancete.functions.amounts import sum_amounts

MOMENT_COLUMNS = ("lines", "total", "squares")


def moment_aggregates(amount_column: str) -> list[Column]:
    """Return the aggregates that compute the moment columns: count, sum and sum of squares."""
    return [
        F.count(amount_column).alias("lines"),
        sum_amounts(amount_column).alias("total"),
        F.sum(col(amount_column) * col(amount_column)).alias("squares"),
    ]


def merge_moments() -> list[Column]:
    """Return the aggregates that merge partial moment columns."""
    return [
        F.sum("lines").alias("lines"),
        sum_amounts("total").alias("total"),
        F.sum("squares").alias("squares"),
    ]


def mean_from_moments() -> Column:
    """Compute the mean from a row's moment columns. Returns null if the count is 0."""
    return expr("try_divide(double(total), lines)")


def stddev_from_moments() -> Column:
    """Compute the sample standard deviation from a row's moment columns. Returns 0 for a single value.

    The sum of squares is first centred on the mean rounded to cents, in exact arithmetic. This avoids
    the catastrophic cancellation that the naive formula suffers for large, nearly equal amounts.
    """
    rounded_mean = "CAST(try_divide(double(total), lines) AS decimal(20,2))"
    residual = f"(total - {rounded_mean} * lines)"
    sum_sq_dev = f"double(squares - {rounded_mean} * (total + {residual})) - try_divide(pow({residual}, 2), lines)"
    return expr(f"sqrt(greatest(try_divide({sum_sq_dev}, lines - 1), 0))")


def binned_quantiles(value_expr: str, *probabilities: float) -> Column:
    """Aggregate logarithms or proportions, rounded to three decimals, into an array of quantiles.

    Rounding bounds the size of Spark's internal histogram. Unlike with a quantile sketch, the result
    doesn't depend on how the rows are partitioned.
    """
    return expr(
        f"percentile(rint(({value_expr}) * 1000) / 1000, array({', '.join(map(str, probabilities))}))"
    )


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2
