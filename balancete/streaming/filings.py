"""Streaming metrics for incoming statement lines, with redelivered lines deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date, trunc

from balancete.functions.amounts import sum_amounts, sum_or_zero
from balancete.functions.periods import named_quarter
from balancete.operators.filings import (
    FILING_KEY,
    closing_balance,
    select_keyed_lines,
    keep_latest_filings,
)
from balancete.operators.staging import evaluate_once
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import stream_table
from balancete.streaming.increments import first_arrivals, stage_batch
from balancete.streaming.runner import run_stream


def update_days(raw_lines: DataFrame, store: TableStore) -> None:
    """Merge new lines into ``file_days`` (daily metrics per file) and recompute ``days`` for the affected months."""
    parsed = evaluate_once(
        raw_lines, valor=closing_balance(), published_day=to_date("published_at")
    )
    month = trunc("published_day", "month").alias("month")
    dated_lines = parsed.select(
        month, "published_day", "source_file", "line_no", "valor"
    )
    lines, changed_months = stage_batch(dated_lines, store, "month")
    new_lines = first_arrivals(lines, changed_months).selectExpr(
        "*",
        "1 AS lines",
        "int(valor IS NULL) AS bad_amounts",
        "greatest(valor, 0) AS positive_total",
    )
    aggregates = (
        F.sum("lines").alias("lines"),
        F.sum("bad_amounts").alias("bad_amounts"),
        sum_amounts("positive_total").alias("positive_total"),
    )
    changed_months.accumulate(
        "file_days", new_lines, ["published_day", "source_file"], *aggregates
    )
    daily_metrics = (
        changed_months.read("file_days")
        .groupBy("published_day")
        .agg(count("*").alias("files"), *aggregates)
    )
    store.upsert("days", daily_metrics, ["published_day"])


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the daily counts of files, lines and invalid amounts."""
    raw_lines = stream_table(spark, data_dir, "statement_lines")
    lines = raw_lines.select("source_file", "line_no", "published_at", "vl_saldo_final")
    return run_stream(lines, Outputs(spark, output_dir), update_days).read("days")


def update_quarters(filed: DataFrame, store: TableStore) -> None:
    """Merge new lines into the ``filings`` aggregates and recompute the affected ``quarters``."""
    lines, changed_quarters = stage_batch(
        filed.filter("quarter IS NOT NULL"), store, "quarter"
    )
    new_lines = first_arrivals(lines, changed_quarters).selectExpr(
        "*", "published_at AS filed_at", "1 AS lines", "valor AS total"
    )
    aggregates = F.sum("lines").alias("lines"), sum_or_zero("total").alias("total")
    changed_quarters.accumulate(
        "filings",
        new_lines,
        FILING_KEY,
        F.max("filed_at").alias("filed_at"),
        *aggregates
    )
    totals = (
        keep_latest_filings(changed_quarters.read("filings"))
        .groupBy("quarter")
        .agg(
            count("*").alias("insurers"),
            expr("count_if(filings > 1) AS refiled"),
            *aggregates
        )
    )
    store.upsert("quarters", totals, ["quarter"])


def stream_restated_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return quarterly market totals, with refilings superseding earlier filings."""
    raw_lines = stream_table(spark, data_dir, "statement_lines")
    lines = select_keyed_lines(
        raw_lines, quarter=named_quarter("source_file"), valor=closing_balance()
    )
    return run_stream(lines, Outputs(spark, output_dir), update_quarters).read(
        "quarters"
    )
