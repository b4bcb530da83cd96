"""Stateful jobs must recover from a crash at any commit boundary and be idempotent on rerun."""

import random
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from balancete import jobs
from balancete.jobs import JOBS
from balancete.plans.consolidation import incremental
from balancete.plans.ingest import archives
from balancete.sinks.folders import unique_folder_path
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import read_table
from tests import expected
from tests.support import (
    DataFolder,
    assert_same_rows,
    explain_string,
    read_rows,
    collect_tuples,
    fetch_sql_rows,
)

STREAMED_TABLES = {
    "stream_archive_ingest": "portal_files",
    "stream_consolidate": "statement_lines",
    "stream_expense_summary": "statement_lines",
    "stream_daily_intake": "statement_lines",
    "stream_restated_totals": "statement_lines",
    "stream_registry_current": "registry_editions",
    "stream_registry_reattribution": "registry_editions",
    "stream_above_average": "despesas_consolidadas",
}


@contextmanager
def stopped(after_commit=False, commits_to_allow=0):
    """Simulate a crash just before or just after a commit, and assert that the enclosed job fails."""
    original_commit = TableStore.commit
    allowed_commits = iter(range(commits_to_allow))

    def failing_commit(store, batch=None):
        is_allowed = next(allowed_commits, None) is not None
        if is_allowed or after_commit:
            original_commit(store, batch)
        if not is_allowed:
            raise RuntimeError("simulated stop")

    with patch.object(TableStore, "commit", failing_commit), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def copy_tables(tables, data_dir, *names):
    for name in names:
        tables.add(name, read_rows(data_dir, name))


@pytest.mark.parametrize(
    ("name", "commits_to_allow"),
    [
        ("archive_backfill", 0),
        ("bulk_load_insurers", 0),
        ("bulk_load_expenses", 1),
        ("star_schema_publish", 0),
    ],
)
def test_reruns_after_crash_are_idempotent(
    spark, awkward_dir, out, name, commits_to_allow
):
    with stopped(commits_to_allow=commits_to_allow):
        JOBS[name](spark, awkward_dir, out)
    for _ in range(2):
        expected.assert_matches_reference(
            name, JOBS[name](spark, awkward_dir, out), awkward_dir
        )


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_result_is_independent_of_batching_order_and_crashes(
    spark, awkward_dir, tables, out, name, table
):
    copy_tables(
        tables,
        awkward_dir,
        *{"registry_rows", "operadoras", "statement_lines"} - {table},
    )
    rows = read_rows(awkward_dir, table)
    random.Random(5).shuffle(rows)

    tables.add(table, rows[::2])
    with stopped():
        JOBS[name](spark, tables.path, out)
    with stopped(after_commit=True):
        JOBS[name](spark, tables.path, out)
    tables.add(table, rows[1::2])
    expected.assert_matches_reference(
        name, JOBS[name](spark, tables.path, out), awkward_dir
    )
    assert Outputs(spark, out).open_store().last_batch == 1
    expected.assert_matches_reference(
        name, JOBS[name](spark, tables.path, out), awkward_dir
    )


def test_stream_fails_to_resume_without_checkpoint(spark, empty_dir, out):
    Outputs(spark, out).open_store().commit(batch=3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        jobs.stream_registry_current(spark, empty_dir, out)


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_dir, out):
    with patch("balancete.sources.tables.STREAM_BYTES_PER_CORE", 1):
        totals_df = jobs.stream_restated_totals(spark, awkward_dir, out)
    expected.assert_matches_reference("stream_restated_totals", totals_df, awkward_dir)
    assert Outputs(spark, out).open_store().last_batch == 3


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_can_start_with_no_input_files(
    spark, awkward_dir, tmp_path, out, name, table
):
    tables = DataFolder(tmp_path / "data", without_files=[table])
    copy_tables(tables, awkward_dir, "registry_rows", "operadoras")
    initial_df = JOBS[name](spark, tables.path, out)
    assert initial_df.count() == 0
    copy_tables(tables, awkward_dir, *{table, "statement_lines"})
    result_df = JOBS[name](spark, tables.path, out)
    expected.assert_matches_reference(name, result_df, awkward_dir)
    assert initial_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("job", [jobs.stream_daily_intake, jobs.stream_restated_totals])
def test_micro_batch_prunes_partitions_and_cleans_up_scratch_dirs(
    spark, tables, out, job
):
    def add_statement_lines(source_file, month):
        lines = [
            (source_file, line_no, datetime(2024, month, 2), "1", "1")
            for line_no in range(640)
        ]
        tables.add(
            "statement_lines",
            lines,
            "source_file line_no published_at reg_ans vl_saldo_final",
        )

    def spy_read(*args):
        df = original_read(*args)
        files_read.extend(path for path in df.inputFiles() if "=2024" in path)
        return df

    add_statement_lines("1T2024", 1)
    add_statement_lines("3T2024", 7)
    job(spark, tables.path, out)
    add_statement_lines("3T2024", 7)
    add_statement_lines("3T2024_r1", 7)
    original_read = TableStore.read
    files_read = []
    scratch_root = Path(
        unique_folder_path(spark, "any").uri.removeprefix("file:")
    ).parent
    scratch_dirs_before = set(scratch_root.glob("scratch-*"))
    with patch.object(TableStore, "read", spy_read):
        job(spark, tables.path, out)
    assert files_read and all("=2024-07-01/" in path for path in files_read)
    assert set(scratch_root.glob("scratch-*")) == scratch_dirs_before
    assert Outputs(spark, out).open_store().read("seen_lines").count() == 3 * 640 // 64


def test_resumed_backfill_skips_committed_groups(spark, awkward_dir, out):
    with stopped(commits_to_allow=1):
        jobs.archive_backfill(spark, awkward_dir, out, group_size=3)
    committed_links = set(
        collect_tuples(
            Outputs(spark, out)
            .open_store()
            .read("finished_archives")
            .select("site", "link")
        )
    )
    unpacked_links = set()
    original_unpack = archives.unpack_archives

    def spy_unpack(links_df):
        unpacked_links.update(collect_tuples(links_df.select("site", "link")))
        return original_unpack(links_df)

    with patch.object(archives, "unpack_archives", spy_unpack):
        expected.assert_matches_reference(
            "archive_backfill",
            jobs.archive_backfill(spark, awkward_dir, out, group_size=3),
            awkward_dir,
        )
    assert committed_links and unpacked_links and not committed_links & unpacked_links


def test_large_backlog_increases_group_size_not_group_count(spark, tables, out):
    def record_group_size(group_df, *_):
        group_sizes.append(group_df.count())

    group_sizes = []
    archive_count = (
        20 * archives.GROUP_ARCHIVES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    links_df = spark.range(archive_count).selectExpr(
        "'site' AS site", "concat(id, '.zip') AS link"
    )
    files_df = read_table(spark, tables.path, "portal_files")
    with patch.object(archives, "_land", record_group_size):
        archives.ingest_new_archives(
            links_df, files_df, Outputs(spark, out).open_store()
        )
    assert group_sizes == [archive_count // 8] * 8


def test_unmatched_lines_are_reattributed_to_latest_registry_edition(
    spark, tables, out
):
    def run_batch(*editions):
        tables.add("statement_lines", [("1", "5")], "reg_ans vl_saldo_final")
        tables.add(
            "registry_editions", editions, "edition_date registro_ans razao_social uf"
        )
        return collect_tuples(
            jobs.stream_registry_reattribution(spark, tables.path, out)
        )

    assert run_batch() == [("waiting", None, None, 1, 1, 5)]
    with stopped():
        run_batch((date(2023, 1, 1), "1", "A", "SP"))
    assert run_batch((date(2022, 1, 1), "1", "OLDER", "BA")) == [
        ("summarised", "A", "SP", 1, 3, 15)
    ]
    assert run_batch((date(2024, 1, 1), "1", "A", None)) == [
        ("excluded", None, None, 1, 4, 20)
    ]


def test_late_arriving_row_removes_insurer_from_above_average_list(spark, tables, out):
    days = (date(2024, 1, 1), date(2024, 4, 1))
    columns = "registro_ans data_evento valor"
    tables.add("operadoras", [("big",), ("small",)], "registro_ans")
    facts = [
        (key, day, amount) for day in days for key, amount in (("big", 9), ("small", 1))
    ]
    tables.add("despesas_consolidadas", facts, columns)
    assert collect_tuples(jobs.stream_above_average(spark, tables.path, out)) == [
        ("big", None, 2, days[1])
    ]
    tables.add("despesas_consolidadas", [("small", days[0], 100)], columns)
    assert collect_tuples(jobs.stream_above_average(spark, tables.path, out)) == []


def test_backfill_ingests_late_downloads_incrementally(spark, awkward_dir, tables, out):
    copy_tables(tables, awkward_dir, "portal_listings")
    files = read_rows(awkward_dir, "portal_files")
    tables.add("portal_files", [row for row in files if "4T2023" not in row["url"]])
    jobs.archive_backfill(spark, tables.path, out)
    initial_store = Outputs(spark, out).open_store()
    assert (
        initial_store.read("unusable_links")
        .filter("link LIKE '%4T2023%'")
        .first()
        .outcome
        == "not_fetched"
    )

    tables.add("portal_files", [row for row in files if "4T2023" in row["url"]])
    expected.assert_matches_reference(
        "archive_backfill", jobs.archive_backfill(spark, tables.path, out), awkward_dir
    )
    added_files = set(
        Outputs(spark, out).open_store().read("lines").inputFiles()
    ) - set(initial_store.read("lines").inputFiles())
    assert added_files and all("quarter=2023-10-01" in path for path in added_files)


def test_surrogate_ids_increase_across_loads(spark, tables, out):
    tables.add("despesas_consolidadas", [{"id": 2**40, "descricao_conta": "stored"}])
    for name in ("b", "a"):
        load_file = (name, "despesas_consolidadas", f"header\n,,,{name}\n".encode())
        tables.add("load_files", [load_file], "file_path target_table file_bytes")
        jobs.bulk_load_expenses(spark, tables.path, out)
    facts = (
        Outputs(spark, out)
        .open_store()
        .read("despesas_consolidadas")
        .orderBy("id")
        .collect()
    )
    assert [fact.descricao_conta for fact in facts] == ["stored", "b", "a"]
    assert facts[0].id == 2**40 < facts[1].id < facts[2].id


def test_registry_upsert_is_atomic(spark, tables, out):
    def collect_uf_by_insurer(df):
        return dict(df.select("registro_ans", "uf").collect())

    tables.add("operadoras", [("1", "SP"), ("2", "SP")], "registro_ans uf")
    tables.add("registry_rows", [("1", "RJ")], "registro_ans uf")
    jobs.registry_upsert(spark, tables.path, out)
    tables.add("registry_rows", [("1", None), ("3", "BA")], "registro_ans uf")
    with stopped():
        jobs.registry_upsert(spark, tables.path, out)
    assert collect_uf_by_insurer(
        Outputs(spark, out).open_store().read("operadoras")
    ) == {"1": "RJ", "2": "SP"}
    for _ in range(2):
        assert collect_uf_by_insurer(jobs.registry_upsert(spark, tables.path, out)) == {
            "1": None,
            "2": "SP",
            "3": "BA",
        }


def test_refiling_merge_rewrites_only_refiled_quarters_and_keeps_other_ids(
    spark, tables, out
):
    q1_2023 = date(2023, 1, 1)
    q1_2024 = date(2024, 1, 1)
    q2_2024 = date(2024, 4, 1)
    tables.add("operadoras", [("a",), ("b",)], "registro_ans")
    facts = [
        (1, "a", q1_2023, 1),
        (2, "a", date(2024, 2, 15), 2),
        (3, "b", q1_2024, 3),
        (4, "a", q2_2024, 4),
        (5, None, None, 5),
    ]
    tables.add("despesas_consolidadas", facts, "id registro_ans data_evento valor")
    lines = [
        ("1T2024", 1, "a", "7"),
        ("1T2024", 1, "a", "7"),
        ("2T2024", 1, "a", "-1"),
        ("1T2023", 1, "stranger", "9"),
    ]
    tables.add("statement_lines", lines, "source_file line_no reg_ans vl_saldo_final")

    with stopped(commits_to_allow=1):
        jobs.refiling_merge(spark, tables.path, out)
    seeded_df = Outputs(spark, out).open_store().read("despesas_consolidadas")
    assert seeded_df.count() == 5
    for _ in range(2):
        merged_df = jobs.refiling_merge(spark, tables.path, out).select(
            "registro_ans", "quarter", "lines", "total"
        )
        assert_same_rows(
            merged_df,
            [
                ("a", q1_2023, 1, 1),
                ("a", q1_2024, 1, 7),
                ("b", q1_2024, 1, 3),
                (None, None, 1, 5),
            ],
        )

    store = Outputs(spark, out).open_store()
    ids = sorted(row.id for row in store.read("despesas_consolidadas").collect())
    assert ids[:3] == [1, 3, 5] and ids[3] > 5
    unchanged_files = {
        path for path in seeded_df.inputFiles() if "quarter=2024" not in path
    }
    assert unchanged_files == set(seeded_df.inputFiles()) & set(
        store.read("despesas_consolidadas").inputFiles()
    )
    assert [row.registro_ans for row in store.read("unknown_filings").collect()] == [
        "stranger"
    ]


def test_summary_refresh_commits_per_month_and_resumes_after_crashes(
    spark, awkward_dir, out
):
    def get_applied_months():
        return sorted(
            collect_tuples(
                Outputs(spark, out)
                .open_store()
                .read("applied_batches")
                .select("batch_month")
            )
        )

    months = sorted(
        {row[:1] for row in fetch_sql_rows("summary_incremental_refresh", awkward_dir)}
    )
    assert (
        jobs.summary_incremental_refresh(
            spark, awkward_dir, out, through=date(2024, 1, 1)
        ).count()
        == 0
    )
    with stopped(commits_to_allow=1):
        jobs.summary_incremental_refresh(spark, awkward_dir, out)
    assert get_applied_months() == months[:1]
    with stopped(after_commit=True):
        jobs.summary_incremental_refresh(spark, awkward_dir, out)
    assert get_applied_months() == months[:2]
    for _ in range(2):
        change_log_df = jobs.summary_incremental_refresh(spark, awkward_dir, out)
        expected.assert_matches_reference(
            "summary_incremental_refresh", change_log_df, awkward_dir
        )
    summary_df = (
        Outputs(spark, out)
        .open_store()
        .read("summary")
        .filter("updated_at IS NOT NULL")
    )
    metrics_df = summary_df.drop("total", "squares", "first_month", "updated_at")
    assert_same_rows(metrics_df, fetch_sql_rows("stream_expense_summary", awkward_dir))


def test_open_month_accepts_late_lines_without_rescanning_earlier_months(
    spark, tables, out
):
    columns = "published_at reg_ans vl_saldo_final"
    tables.add("registry_rows", [("1", "A", "SP")], "registro_ans razao_social uf")
    tables.add("statement_lines", [(datetime(2024, 5, 1), "1", "10")], columns)
    jobs.summary_incremental_refresh(spark, tables.path, out)
    tables.add(
        "statement_lines",
        [(datetime(2024, 5, 20), "1", "90"), (datetime(2024, 6, 2), "1", "5")],
        columns,
    )

    with patch.object(incremental, "stage", side_effect=incremental.stage) as stage_spy:
        change_log_df = jobs.summary_incremental_refresh(spark, tables.path, out)
    expected_rows = [
        (date(2024, 5, 1), True, 2, 100),
        (date(2024, 6, 1), False, 3, 105),
    ]
    assert_same_rows(
        change_log_df.select("batch_month", "inserted", "lines", "total_despesas"),
        expected_rows,
    )
    assert "GreaterThanOrEqual(published_at,2024-05-01T00:00)" in explain_string(
        stage_spy.call_args_list[0].args[0]
    )

    # A late line arrives with the same timestamp as one that was already applied.
    tables.add("statement_lines", [(datetime(2024, 6, 2), "1", "7")], columns)
    for _ in range(2):
        change_log_df = jobs.summary_incremental_refresh(spark, tables.path, out)
        assert_same_rows(
            change_log_df.select("lines", "total_despesas"), [(2, 100), (4, 112)]
        )


def test_warehouse_jobs_share_tables_in_one_output_dir(spark, tables, out):
    def collect_facts():
        stored_facts = (
            Outputs(spark, out).open_store().read("despesas_consolidadas").collect()
        )
        assert len({fact.id for fact in stored_facts}) == len(stored_facts)
        return sorted((fact.registro_ans, fact.valor) for fact in stored_facts)

    tables.add("registry_rows", [("a", "SP")], "registro_ans uf")
    tables.add("statement_lines", [("a", "1"), ("b", "2")], "reg_ans vl_saldo_final")
    files = [
        ("i", "operadoras", b"header\nb,,,,RJ"),
        ("e", "despesas_consolidadas", b"header\nb,2024-02-01,9,"),
    ]
    tables.add("load_files", files, "file_path target_table file_bytes")

    for job in (
        jobs.star_schema_publish,
        jobs.bulk_load_insurers,
        jobs.registry_upsert,
        jobs.bulk_load_expenses,
    ):
        job(spark, tables.path, out)
    assert collect_facts() == [("a", 1), ("b", 9)]
    for job in (jobs.refiling_merge, jobs.bulk_load_expenses):
        job(spark, tables.path, out)
    assert collect_facts() == [("a", 1), ("b", 2)]
