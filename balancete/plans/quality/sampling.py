"""Monetary-unit sampling: select rows for audit with probability proportional to their amounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, shiftright

from balancete.functions.amounts import sum_amounts
from balancete.functions.periods import to_quarter
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position
from balancete.sources.tables import read_table

# Low-order ID bits dropped to form a bucket. IDs are unique, so a bucket has at most 256 rows.
_BUCKET_BITS = 8


def monetary_unit_sample(facts: DataFrame, num_points: int = 200) -> DataFrame:
    """Select the rows at ``num_points`` evenly spaced points on each quarter's running total in ID order.

    To avoid sorting the fact table, running totals are first computed over ID buckets. Only buckets
    that contain a sampling point, at most ``num_points`` per quarter, are then processed row by row.
    """
    population = facts.filter("data_evento IS NOT NULL AND valor > 0").withColumns(
        {"quarter": to_quarter("data_evento"), "bucket": shiftright("id", _BUCKET_BITS)}
    )
    bucket_weights = population.groupBy("quarter", "bucket").agg(
        sum_amounts("valor").alias("weight")
    )
    buckets = with_position(
        bucket_weights, ["bucket"], within=["quarter"], running_total_of="weight"
    )
    quarterly_totals = buckets.groupBy("quarter").agg(
        sum_amounts("weight").alias("quarter_total")
    )

    def count_points_up_to(amount_sql: str) -> str:
        return f"({2 * num_points} * ({amount_sql}) + quarter_total) div (2 * quarter_total)"

    def count_hits(weight_column: str) -> Column:
        return expr(
            f"int({count_points_up_to('running_total')} - {count_points_up_to('running_total - ' + weight_column)})"
        )

    # Safe to broadcast: there is only one row per quarter.
    sampled_buckets = (
        buckets.join(broadcast(quarterly_totals), "quarter")
        .filter(count_hits("weight") > 0)
        .selectExpr(
            "quarter",
            "bucket",
            "quarter_total",
            "running_total - weight AS bucket_start",
        )
    )
    bucket_window = (
        Window.partitionBy("quarter", "bucket")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        Lookup(sampled_buckets, "quarter", "bucket")
        .join(population)
        .withColumn(
            "running_total", col("bucket_start") + F.sum("valor").over(bucket_window)
        )
        .select(
            "id", "quarter", "registro_ans", "valor", count_hits("valor").alias("hits")
        )
        .filter("hits > 0")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each quarter's expense rows, weighted by amount."""
    return monetary_unit_sample(read_table(spark, data_dir, "despesas_consolidadas"))
