"""Tests for the ledger job's quarantine rules and partition pruning."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from balancete import jobs
from balancete.sinks.outputs import Outputs
from tests.support import assert_same_rows, explain_string


def test_quarantine_and_filings_use_partition_pruning(spark, tables, out):
    def spy_write_table(outputs, name, rows, **options):
        written_dfs[name] = rows
        return original_write_table(outputs, name, rows, **options)

    tables.add("registry_rows", [("1",)], "registro_ans")
    tables.add(
        "statement_lines",
        [("1T2024", "1"), ("1T2024", "2"), ("undated", "1")],
        "source_file reg_ans",
    )
    original_write_table = Outputs.write_table
    written_dfs = {}
    with patch.object(Outputs, "write_table", spy_write_table):
        jobs.deliveries_to_ledger(spark, tables.path, out)
    for name, predicate in {"quarantine": "isnotnull", "filings": "isnull"}.items():
        plan = explain_string(written_dfs[name])
        assert plan.count("ReadSchema") == 1
        assert re.search(rf"PartitionFilters: \[{predicate}\(reason", plan)


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_invalid_records_are_quarantined_with_first_matching_reason(
    request, tables, out, session
):
    spark = request.getfixturevalue(session)
    quarter = date(2024, 1, 1)
    tables.add("registry_rows", [("1",), (" 1",), ("",), (None,)], "registro_ans")
    lines = [
        ("1T2024", 1, " 1 ", "5"),
        ("1T2024", 2, "1", None),
        ("1T2024", 3, None, "1"),
        ("1T2024", 4, "", "2"),
    ]
    lines += [("undated", 1, "1", "3"), ("undated", 2, "9", "4"), (None, 1, None, None)]
    tables.add(
        "statement_lines", lines * 2, "source_file line_no reg_ans vl_saldo_final"
    )
    tables.add(
        "statement_files",
        [("1T2024.csv", b"REG_ANS;VL_SALDO_FINAL\n9;6\n9;6\n1;7")],
        "file_path file_bytes",
    )

    selected_filings_df = jobs.deliveries_to_ledger(spark, tables.path, out)
    assert_same_rows(
        selected_filings_df, [("1", quarter, "lines", "1T2024", 2, 5, 2, 1)]
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/ledger").select("registro_ans", "valor"),
        [("1", 5), ("1", None)],
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    expected_columns = "channel delivery delivered_at data_txt reg_ans conta valor_txt registro_ans valor quarter reason"
    assert quarantine_df.columns == expected_columns.split()
    unknown_insurer_rows = [
        (key, valor, "unknown_insurer")
        for key, valor in [(None, 1), ("", 2), ("9", 6), ("9", 6)]
    ]
    no_quarter_rows = [
        (key, valor, "no_quarter") for key, valor in [("1", 3), ("9", 4), (None, None)]
    ]
    assert_same_rows(
        quarantine_df.select("registro_ans", "valor", "reason"),
        unknown_insurer_rows + no_quarter_rows,
    )
