"""Tests for partition pruning and persisted state in the monthly incremental refresh."""

import re
from datetime import date, datetime
from unittest.mock import patch

from balancete import jobs
from balancete.sinks.store import TableStore
from tests.support import assert_same_rows, explain_string, collect_tuples


def test_monthly_batch_reads_only_its_own_partition(spark, tables, out):
    def spy_write(store, table, df, *args, **kwargs):
        writes.append((table, df))
        return original_write(store, table, df, *args, **kwargs)

    tables.add("registry_rows", [("1", "A", "SP")], "registro_ans razao_social uf")
    lines = [(datetime(2024, month, 2), "1", "10") for month in (5, 6)]
    tables.add("statement_lines", lines, "published_at reg_ans vl_saldo_final")
    original_write, writes = TableStore._write, []
    with patch.object(TableStore, "_write", spy_write):
        jobs.summary_incremental_refresh(spark, tables.path, out)
    assert len(writes) == 8
    for table, df in writes:
        plan = explain_string(df)
        partition_filters = re.findall(
            r"PartitionFilters: .*batch_month#\d+ = 2024-0[56]-01", plan
        )
        assert (
            plan.count("ReadSchema")
            == len(partition_filters)
            == (0 if table == "applied_batches" else 1)
        )


def test_each_commit_records_latest_timestamp_despite_nulls_and_duplicates(
    spark, tables, out
):
    def spy_commit(store):
        latest_df = store.read("last_instant")
        assert latest_df.columns == [
            "published_at",
            "razao_social",
            "uf",
            "lines",
            "total",
            "squares",
        ]
        commits.append(
            (
                sorted(collect_tuples(store.read("applied_batches"))),
                sorted(collect_tuples(latest_df)),
            )
        )
        original_commit(store)

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    may_end = datetime(2024, 5, 31, 23, 59, 59, 999_999)
    june_start = datetime(2024, 6, 1)
    tables.add(
        "registry_rows",
        [("1", "A", "SP"), ("2", "B", "RJ"), ("3", None, "SP")],
        "registro_ans razao_social uf",
    )
    lines = [
        (datetime(2024, 5, 2), "1", "1"),
        (may_end, "1", "2"),
        (may_end, "1", "2"),
        (may_end, "2", "3"),
        (june_start, "2", "4"),
    ]
    lines += [
        (datetime(2024, 6, 9), key, amount)
        for key, amount in [(None, "5"), ("3", "5"), ("1", None)]
    ]
    original_commit, commits = TableStore.commit, []
    with patch.object(TableStore, "commit", spy_commit):
        assert jobs.summary_incremental_refresh(spark, tables.path, out).count() == 0
        tables.add(
            "statement_lines",
            [*lines, (None, "2", "10")],
            "published_at reg_ans vl_saldo_final",
        )
        for _ in range(2):
            change_log_df = jobs.summary_incremental_refresh(spark, tables.path, out)

    assert commits == [
        ([], []),
        (
            [(may, may_end)],
            [(may_end, "A", "SP", 2, 4, 8), (may_end, "B", "RJ", 1, 3, 9)],
        ),
        ([(may, may_end), (june, june_start)], [(june_start, "B", "RJ", 1, 4, 16)]),
    ]
    totals_df = change_log_df.select(
        "batch_month", "razao_social", "lines", "total_despesas"
    )
    assert_same_rows(
        totals_df, [(may, "A", 3, 5), (may, "B", 2, 13), (june, "B", 3, 17)]
    )
