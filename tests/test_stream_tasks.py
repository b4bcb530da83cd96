"""Streaming jobs must keep the number of lines per task bounded, regardless of micro-batch size."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from balancete.operators import spreading
from balancete.sinks.store import TableStore
from balancete.streaming import filings, increments
from tests.support import explain_string, collect_tuples


@pytest.fixture
def lines_per_task(tables, monkeypatch):
    """Add 2000 lines plus 100 duplicates, and record the partition sizes after deduplication."""

    def spy_first_arrivals(*args):
        deduplicated_df = increments.first_arrivals(*args)
        partition_sizes.extend(
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return deduplicated_df

    partition_sizes = []
    lines = [(f"1T2024_{n}", 1, str(n), "2") for n in range(2000)]
    tables.add(
        "statement_lines",
        lines + lines[:100],
        "source_file line_no reg_ans vl_saldo_final",
    )
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 70)
    monkeypatch.setattr(filings, "first_arrivals", spy_first_arrivals)
    return partition_sizes


def test_restated_totals_scales_partitions_with_batch_size(
    spark, tables, lines_per_task
):
    assert collect_tuples(filings.stream_restated_totals(spark, tables.path)) == [
        (date(2024, 1, 1), 2000, 0, 2000, 4000)
    ]
    assert max(lines_per_task) < 2 * 70


def test_daily_intake_scales_partitions_with_batch_size(spark, tables, lines_per_task):
    assert collect_tuples(filings.stream_daily_intake(spark, tables.path)) == [
        (date(2024, 5, 1), 2000, 2000, 0, 4000)
    ]
    assert max(lines_per_task) < 2 * 70


@pytest.mark.parametrize(
    "job", [filings.stream_daily_intake, filings.stream_restated_totals]
)
def test_read_partitions_scale_with_batch_size_regardless_of_compression(
    spark, tables, monkeypatch, job
):
    def spy_first_arrivals(lines, changed):
        batches.append(lines)
        return increments.first_arrivals(lines, changed)

    def spy_upsert(store, table, *args):
        if table in ("seen_lines", "file_days", "filings"):
            partition_sizes.extend(
                size
                for _, size in batches[-1]
                .groupBy(spark_partition_id())
                .count()
                .collect()
            )
        return original_upsert(store, table, *args)

    batches = []
    partition_sizes = []
    original_upsert = TableStore.upsert
    line_count = 4000 * spark.sparkContext.defaultParallelism
    tables.add("statement_lines", [("1", "2")] * line_count, "reg_ans vl_saldo_final")
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(filings, "first_arrivals", spy_first_arrivals)
    monkeypatch.setattr(TableStore, "upsert", spy_upsert)
    assert collect_tuples(job(spark, tables.path).select("lines")) == [(line_count,)]
    assert max(partition_sizes) <= 2000


def test_deduplication_state_is_not_broadcast(spark, tables, out, monkeypatch):
    def spy_first_arrivals(*args):
        deduplicated_df = increments.first_arrivals(*args)
        plans.append(explain_string(deduplicated_df))
        return deduplicated_df

    plans = []
    monkeypatch.setattr(filings, "first_arrivals", spy_first_arrivals)
    for line_numbers in (range(100), range(50, 150)):
        tables.add(
            "statement_lines",
            [(line_no, "2") for line_no in line_numbers],
            "line_no vl_saldo_final",
        )
        daily_df = filings.stream_daily_intake(spark, tables.path, out)
    assert collect_tuples(daily_df) == [(date(2024, 5, 1), 1, 150, 0, 300)]
    assert "Join" in plans[-1] and "Broadcast" not in plans[-1]
