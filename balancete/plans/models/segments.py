"""Cluster insurers into peer groups with a similar account mix."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, collect_set, expr, sort_array

from balancete.functions.amounts import sum_amounts
from balancete.operators.cleaning import aggregate_expenses_by_insurer
from balancete.operators.filings import account_group
from balancete.operators.staging import evaluate_once, stage_with_metrics
from balancete.plans.inputs import load_lines_and_insurers


def segment_insurers(
    lines: DataFrame, insurers: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster insurers by k-means on each account group's share of their expenses.

    ``distance`` is the Euclidean distance from an insurer's shares to the centroid of its ``segment``.
    """
    lines_with_group = evaluate_once(lines, group=account_group()).filter(
        "group IS NOT NULL"
    )
    amounts = aggregate_expenses_by_insurer(
        lines_with_group, insurers, sum_amounts("valor").alias("amount"), by=["group"]
    )
    expense_shares, metrics = stage_with_metrics(
        amounts.groupBy("registro_ans")
        .agg(
            sum_amounts("amount").alias("total"),
            expr("sort_array(collect_list((group, amount))) AS amounts"),
        )
        .selectExpr(
            "registro_ans",
            "total",
            "transform(amounts, a -> (a.group, double(a.amount / total))) AS shares",
        )
        .sortWithinPartitions("registro_ans"),
        varied=F.min("shares") != F.max("shares"),
    )
    if not metrics["varied"]:
        return expense_shares.selectExpr(
            "registro_ans", "total", "0 AS segment", "0D AS distance"
        )

    # Account groups are two-digit codes, so at most 100 values are collected to the driver.
    groups = (
        expense_shares.selectExpr("explode(shares.group)")
        .agg(sort_array(collect_set("col")))
        .first()[0]
    )
    share_columns = (
        expr(f"coalesce(try_element_at(map_from_entries(shares), '{group}'), 0)")
        for group in groups
    )
    profiles = expense_shares.withColumn("features", array(*share_columns))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, predictionCol="segment")
        .fit(profiles)
        .transform(profiles)
    )

    means = (expr(f"avg(features[{i}])") for i in range(len(groups)))
    centroids = clustered.groupBy("segment").agg(array(*means).alias("centre"))
    distance_sql = "aggregate(zip_with(features, centre, (a, b) -> a - b), 0D, (so_far, gap) -> hypot(so_far, gap))"
    return clustered.join(broadcast(centroids), "segment").selectExpr(
        "registro_ans", "total", "segment", f"{distance_sql} AS distance"
    )


def insurer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insurers into eight peer groups by their distribution of expenses across account groups."""
    return segment_insurers(*load_lines_and_insurers(spark, data_dir))
