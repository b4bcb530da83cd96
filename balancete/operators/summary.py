"""The expense summary: total, mean and standard deviation per legal name and state.

Insurers with the same name and state are aggregated into one row. Expenses with a null name or
state are excluded, so the summary can add up to less than the consolidated expenses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from balancete.functions.statistics import (
    mean_from_moments,
    merge_moments,
    moment_aggregates,
    stddev_from_moments,
)
from balancete.operators.cleaning import aggregate_expenses_by_insurer

GROUP_COLUMNS = ("razao_social", "uf")


def summary_sort_order() -> list[Column | str]:
    """Return the sort order: total descending, with ties broken by name and then state."""
    return [desc("total_despesas"), *GROUP_COLUMNS]


def summary_metrics() -> list[Column]:
    """Derive the summary metrics from the moment columns. Despite its name, ``media_trimestral`` is a per-line mean."""
    return [
        col("total").alias("total_despesas"),
        mean_from_moments().alias("media_trimestral"),
        stddev_from_moments().alias("desvio_padrao"),
    ]


def aggregate_moments(
    lines: DataFrame, insurers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the expenses in parsed lines into moment columns, grouped by ``by``, name and state."""
    per_insurer = aggregate_expenses_by_insurer(
        lines, insurers, *moment_aggregates("valor"), by=by
    )
    return (
        per_insurer.dropna(subset=GROUP_COLUMNS)
        .groupBy(*by, *GROUP_COLUMNS)
        .agg(*merge_moments())
    )


def summarise_lines(lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the unsorted expense summary from parsed lines."""
    return aggregate_moments(lines, insurers).select(*GROUP_COLUMNS, *summary_metrics())


def summarise_expenses(expenses: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the unsorted expense summary from already consolidated expenses."""
    grouped = (
        expenses.dropna(subset=GROUP_COLUMNS)
        .groupBy(*within, *GROUP_COLUMNS)
        .agg(*moment_aggregates("valor"))
    )
    return grouped.select(*within, *GROUP_COLUMNS, *summary_metrics())
