"""Aggregate the warehouse's expense fact table by insurer and period.

Every analysis builds on these totals. Partial aggregation combines an insurer's rows within each scan
task, so downstream stages handle one row per insurer and period, however skewed the fact table is.
"""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    lag,
    lit,
    map_from_entries,
    try_element_at,
    when,
)

from balancete.functions.amounts import sum_amounts
from balancete.functions.periods import add_quarters, to_quarter


def period_totals(facts: DataFrame) -> DataFrame:
    """Return the ``total`` per exact date and insurer, null if it has no amounts. Null keys count as one insurer."""
    dated_facts = facts.filter("data_evento IS NOT NULL")
    return dated_facts.groupBy("data_evento", "registro_ans").agg(
        sum_amounts("valor").alias("total")
    )


def quarter_totals(facts: DataFrame) -> DataFrame:
    """Return ``total`` and ``lines`` per insurer and calendar quarter, ignoring rows with a null key, date or amount."""
    complete_facts = facts.filter(
        "registro_ans IS NOT NULL AND data_evento IS NOT NULL AND valor IS NOT NULL"
    )
    return complete_facts.groupBy(
        "registro_ans", to_quarter("data_evento").alias("quarter")
    ).agg(sum_amounts("valor").alias("total"), count("*").alias("lines"))


def with_market_mean(totals: DataFrame, period_column: str) -> DataFrame:
    """Add ``period_mean``, the mean total for the row's period, and ``is_above``, whether its total exceeds that.

    The comparison is exact, and false for a null total. The means are joined back rather than
    computed in a window, which would put a whole period into one task.
    """
    market = totals.groupBy(period_column).agg(
        F.sum("total").alias("market_total"), count("total").alias("market_size")
    )
    # The aggregate has one narrow row per date, so it is small enough to broadcast.
    return totals.join(broadcast(market), period_column).select(
        *totals.columns,
        expr("try_divide(double(market_total), market_size) AS period_mean"),
        expr("coalesce(total * market_size > market_total, false) AS is_above"),
    )


def count_periods_above_mean(totals: DataFrame) -> DataFrame:
    """Count each insurer's above-mean periods in :func:`period_totals`, with the latest as ``last_period``."""
    above_mean = with_market_mean(totals, "data_evento").filter("is_above")
    return above_mean.groupBy("registro_ans").agg(
        count("*").alias("periods_above"), F.max("data_evento").alias("last_period")
    )


def previous_quarter_value(column: str, *series_keys: str) -> Column:
    """Return ``column`` from the previous calendar quarter of the same series, or null if that quarter is missing."""
    window = Window.partitionBy(*series_keys).orderBy("quarter")
    return when(
        lag("quarter").over(window) == add_quarters("quarter", -1),
        lag(column).over(window),
    )


def with_quarter_parameters(
    df: DataFrame, parameters: Mapping[date, tuple], **column_types: str
) -> DataFrame:
    """Add the model ``parameters`` for each row's quarter as columns, null for quarters without an entry.

    ``column_types`` gives the column name and SQL type of each tuple element. The parameters are
    embedded in the query plan as a single constant map, so they should be small.
    """
    entries = [
        {"key": quarter, "value": dict(zip(column_types, values))}
        for quarter, values in parameters.items()
    ]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    parsed = from_json(
        lit(json.dumps(entries, default=str)),
        f"array<struct<key: date, value: struct<{fields}>>>",
    )
    quarter_parameters = try_element_at(map_from_entries(parsed), col("quarter"))
    return df.withColumn("_found", quarter_parameters).select(*df.columns, "_found.*")
