"""A like-for-like expense index that controls for market entries, exits and missing quarters."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from balancete.operators.staging import stage
from balancete.operators.totals import quarter_totals, with_quarter_parameters
from balancete.sources.tables import read_table


def fixed_effects_index(totals: DataFrame) -> DataFrame:
    """Fit log(total) = insurer effect + quarter effect by least squares, over positive totals.

    ``index_value`` is 100 in the earliest quarter, and null for any quarter not connected to it
    through a chain of shared insurers.

    Demeaning each insurer's series eliminates its fixed effect exactly. Spark aggregates the normal
    equations, one per quarter regardless of the number of insurers, and the driver solves them directly.
    """
    insurer_series = (
        totals.filter("total > 0")
        .groupBy("registro_ans")
        .agg(
            expr("collect_list(struct(quarter, ln(total) AS level)) AS levels"),
            expr("avg(ln(total)) AS mean"),
        )
    )
    # Insurers that filed the same quarters contribute the same coefficients, so aggregate them together.
    filing_patterns = (
        insurer_series.selectExpr(
            "inline(levels)", "mean", "sort_array(levels.quarter) AS filed"
        )
        .groupBy("quarter", "filed")
        .agg(count("*").alias("insurers"), expr("sum(level - mean) AS centred"))
    )
    normal_equations = stage(
        filing_patterns.withColumn("other", explode("filed"))
        .groupBy("quarter", "other")
        .agg(
            F.sum("insurers").alias("insurers"),
            expr("sum(insurers / size(filed)) AS weight"),
            F.sum("centred").alias("centred"),
        )
    )
    quarters = normal_equations.filter("quarter = other").select("quarter", "insurers")
    return with_quarter_parameters(
        quarters,
        _solve_quarter_indices(normal_equations.collect()),
        index_value="double",
    )


def _solve_quarter_indices(entries: list[Row]) -> dict[date, tuple[float]]:
    """Solve the normal equations and return the index value of each quarter connected to the earliest."""
    quarters = sorted({entry.quarter for entry in entries})
    quarter_to_idx = {quarter: idx for idx, quarter in enumerate(quarters)}
    weights = np.zeros((len(quarters), len(quarters)))
    rhs = np.zeros(len(quarters))
    for entry in entries:
        weights[quarter_to_idx[entry.quarter], quarter_to_idx[entry.other]] = (
            entry.weight
        )
        if entry.quarter == entry.other:
            rhs[quarter_to_idx[entry.quarter]] = entry.centred

    connected = np.arange(len(quarters)) == 0
    while (reachable := weights[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(quarters))
    effects[free_idx] = np.linalg.solve(
        (np.diag(weights.sum(axis=1)) - weights)[np.ix_(free_idx, free_idx)],
        rhs[free_idx],
    )
    return {
        quarters[idx]: (100 * float(np.exp(effects[idx])),)
        for idx in np.flatnonzero(connected)
    }


def expense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like-for-like quarterly index of the warehouse's expenses."""
    return fixed_effects_index(
        quarter_totals(read_table(spark, data_dir, "despesas_consolidadas"))
    )
