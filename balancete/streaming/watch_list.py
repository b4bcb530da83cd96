"""Streaming job that maintains a watch list of insurers that repeatedly exceed the market mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from balancete.functions.periods import to_quarter
from balancete.operators.totals import period_totals, with_market_mean
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import read_table, stream_table
from balancete.streaming.increments import stage_batch
from balancete.streaming.runner import run_stream

MIN_PERIODS = 2

_TOTAL_KEY = ("registro_ans", "data_evento", "quarter")


def stream_above_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``watch_list`` table and return it.

    A single late-arriving row changes its period's mean, which can add or remove any insurer. Each
    micro-batch therefore recomputes the affected quarter partitions of ``above_mean`` from the stored
    ``totals``, then rebuilds the watch list from ``above_mean``.
    """
    insurer_names = read_table(spark, data_dir, "operadoras").select(
        "registro_ans", "razao_social"
    )

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        staged_df, affected_quarters = stage_batch(batch_df, store, "quarter")
        store.upsert(
            "totals", staged_df.hint("rebalance", "quarter"), _TOTAL_KEY, "quarter"
        )
        above_mean_df = with_market_mean(
            affected_quarters.read("totals"), "data_evento"
        ).filter("is_above")
        store.replace_partitions(
            "above_mean",
            above_mean_df.select(*_TOTAL_KEY),
            "quarter",
            affected_quarters.values,
        )
        agg_exprs = count("*").alias("periods_above"), F.max("data_evento").alias(
            "last_period"
        )
        period_counts = store.read("above_mean").groupBy("registro_ans").agg(*agg_exprs)
        store.replace(
            "watch_list",
            insurer_names.join(
                period_counts.filter(col("periods_above") >= MIN_PERIODS),
                "registro_ans",
            ),
        )

    totals = period_totals(stream_table(spark, data_dir, "despesas_consolidadas"))
    totals_with_quarter = totals.withColumn("quarter", to_quarter("data_evento"))
    return run_stream(
        totals_with_quarter, Outputs(spark, output_dir), process_batch
    ).read("watch_list")
