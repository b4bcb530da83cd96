"""Nearest-neighbour search for insurers with similar expense profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from balancete.functions.amounts import sum_amounts
from balancete.operators.cleaning import aggregate_expenses_by_insurer
from balancete.operators.filings import account_code
from balancete.operators.lookup import Lookup
from balancete.operators.neighbours import find_nearest_neighbours
from balancete.operators.staging import evaluate_once, stage
from balancete.plans.inputs import load_lines_and_insurers


def find_peers(
    lines: DataFrame, insurers: DataFrame, k: int = 5, **search_options: int
) -> DataFrame:
    """Find each insurer's ``k`` nearest peers by cosine similarity of expenses per account, with both totals."""
    coded_lines = evaluate_once(lines, account=account_code()).filter("account != ''")
    amounts = aggregate_expenses_by_insurer(
        coded_lines, insurers, sum_amounts("valor").alias("amount"), by=["account"]
    )
    # A profile is a sparse vector with one entry per account used, regardless of the insurer's line count.
    profiles = stage(
        amounts.groupBy(col("registro_ans").alias("id"))
        .agg(
            sum_amounts("amount").alias("total"),
            expr("sort_array(collect_list((account, amount))) AS entries"),
        )
        .selectExpr(
            "id",
            "total",
            "entries.account AS keys",
            "CAST(entries.amount AS array<double>) AS weights",
        )
    )
    peers = stage(
        find_nearest_neighbours(profiles, k, **search_options).join(
            profiles.select("id", "total"), "id"
        )
    )
    peer_totals = Lookup(
        profiles.selectExpr("id AS neighbour", "total AS peer_total"), "neighbour"
    )
    return peer_totals.join(peers).selectExpr(
        "id AS registro_ans",
        "position",
        "neighbour AS peer",
        "similarity",
        "total",
        "peer_total",
    )


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's five most similar peers by account mix, for benchmarking expenses."""
    return find_peers(*load_lines_and_insurers(spark, data_dir))
