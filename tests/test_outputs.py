"""The exports, reports and quarantines that jobs write beside their results."""

from decimal import ROUND_HALF_UP, Decimal
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from balancete import jobs
from balancete.sinks.outputs import Outputs
from tests import expected
from tests.result_columns import assert_result_schema
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_json_export,
    read_csv_export,
    read_rows,
    collect_tuples,
    fetch_sql_rows,
)


def read_stored_table(spark, out, table):
    return Outputs(spark, out).open_store().read(table)


def test_consolidated_export_and_its_compressed_copy(spark, awkward_dir, out):
    expenses = jobs.consolidate_expenses(spark, awkward_dir, out)
    as_text = [
        ["" if value is None else str(value) for value in row]
        for row in expenses.collect()
    ]
    for name in ("consolidado_despesas", "consolidado_despesas_gz"):
        header, records = read_csv_export(f"{out}/{name}")
        assert header == [
            "CNPJ",
            "RazaoSocial",
            "RegistroANS",
            "Modalidade",
            "UF",
            "Valor",
        ]
        assert sorted(records) == sorted(as_text)
    assert {
        part.suffix for part in Path(out, "consolidado_despesas_gz").glob("part-*")
    } == {".gz"}


def test_summary_export_is_in_order_across_its_parts(spread_spark, sample_dir, out):
    ranked = jobs.expense_summary(spread_spark, sample_dir, out).orderBy("position")
    header, records = read_csv_export(f"{out}/despesas_agregadas")
    assert header == [
        "Razao_Social",
        "UF",
        "Total_Despesas",
        "Media_Trimestral",
        "Desvio_Padrao",
    ]
    assert [tuple(record[:2]) for record in records] == [
        row[:2] for row in collect_tuples(ranked)
    ]
    assert len(list(Path(out, "despesas_agregadas").glob("part-*"))) > 1


def test_statistics_document_lists_the_largest_state_first(
    spark, sample_dir, empty_dir, out
):
    states = jobs.dashboard_stats(spark, sample_dir, out).orderBy("position").collect()
    [document] = read_json_export(f"{out}/statistics")
    assert list(document["distribuicao_uf"].items()) == [
        (state.uf, state.total_uf) for state in states
    ]
    assert document["total_geral"] == sum(state.total_uf for state in states)

    jobs.dashboard_stats(spark, empty_dir, out)
    assert read_json_export(f"{out}/statistics") == [
        {"total_geral": 0, "distribuicao_uf": {}}
    ]


def test_every_listing_request_gets_a_document(spark, awkward_dir, out):
    jobs.insurer_listing(spark, awkward_dir, out)
    documents = read_json_export(f"{out}/answers")
    assert len(documents) == len(read_rows(awkward_dir, "listing_requests"))
    assert all(
        list(document["meta"]) == ["total", "page", "limit", "pages_total"]
        for document in documents
    )
    assert all(
        document["data"] == [] for document in documents if not document["accepted"]
    )


def test_statistics_come_from_a_stored_export_with_its_gaps_filled(
    spark, tables, tmp_path, out
):
    tables.add("operadoras", [("1", None), ("2", "SP")], "registro_ans uf")
    tables.add("despesas_consolidadas", [("1", 5), ("2", None)], "registro_ans valor")
    jobs.summary_null_fill(spark, tables.path, out)
    exported = sorted(Path(out, "despesas_agregadas").iterdir())
    states = jobs.dashboard_stats(
        spark, str(tmp_path / "no tables"), out, export_dir=out
    )
    assert_same_rows(states, [(1, "0", 5, 5), (2, "SP", 0, 5)])
    assert sorted(Path(out, "despesas_agregadas").iterdir()) == exported


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_serving_needs_only_the_export_and_the_requests(
    request, spark, tables, out, folder
):
    data_dir = request.getfixturevalue(folder)
    jobs.summary_null_fill(spark, data_dir, tables.path)
    tables.add("listing_requests", read_rows(data_dir, "listing_requests"))
    served = jobs.stored_summary_serving(spark, tables.path, out)
    assert_result_schema("stored_summary_serving", served)
    assert_same_rows(served, expected.served_from_export(data_dir))
    assert {path.name for path in Path(out).iterdir()} == {"answers", "statistics"}


def test_the_ledger_holds_the_winning_lines_by_quarter(spark, sample_dir, out):
    winners = jobs.deliveries_to_ledger(spark, sample_dir, out)
    filing = ["registro_ans", "quarter", "channel", "delivery"]
    assert_same_rows(
        spark.read.parquet(f"{out}/ledger").groupBy(filing).count(),
        winners.select(*filing, "lines"),
    )
    reasons = spark.read.parquet(f"{out}/quarantine").select("reason").distinct()
    assert_same_rows(reasons, [("no_quarter",), ("unknown_insurer",)])


def test_a_real_folder_is_recovered_into_one_layout(spark, tables, out):
    files = {
        "_marked": '\ufeff"x,\n",REG_ANS\xa0,DESCRICAO,VL_SALDO_FINAL\n,1,"saúde,\n;","2,50"\n'.encode(),
        "latin": "REG_ANS;VL_SALDO_FINAL;DESCRICAO\n 2 ;NA;saúde".encode("latin-1"),
        "zero": b"",
    }
    Path(tables.path, "statement_files").mkdir()
    for name, content in files.items():
        Path(tables.path, "statement_files", name).write_bytes(content)
    report = [
        ("_marked", "utf-8", ",", 1, 0, 2.5, 8),
        ("latin", "latin-1", ";", 1, 0, 0, 5),
    ]
    report.append(("zero", "ascii", None, 0, 0, 0, 0))
    assert_same_rows(jobs.statement_file_recovery(spark, tables.path, out), report)
    assert sorted(read_csv_export(f"{out}/statements")[1]) == [
        ["_marked", "", "1", "", "saúde,\n;", "", "2,50"],
        ["latin", "", " 2 ", "", "saúde", "", ""],
    ]
    assert collect_tuples(spark.read.parquet(f"{out}/unreadable_files")) == [
        ("zero", "ascii")
    ]


def test_ready_made_pages_hold_the_whole_ranking(spark, sample_dir, out):
    jobs.listing_pages_export(spark, sample_dir, out)
    pages = sorted(
        read_json_export(f"{out}/pages"), key=lambda document: document["page"]
    )
    ranked = [
        row[:3]
        for row in sorted(
            fetch_sql_rows("expense_summary", sample_dir), key=lambda row: row[-1]
        )
    ]
    assert [[tuple(row.values()) for row in page["data"]] for page in pages] == list(
        map(list, batched(ranked, 10))
    )
    assert all(
        page["meta"] == {"total": len(ranked), "limit": 10, "pages_total": len(pages)}
        for page in pages
    )


def test_the_registry_history_is_written(spark, awkward_dir, out):
    jobs.registry_history(spark, awkward_dir, out)
    assert_matches_sql(
        spark.read.parquet(f"{out}/registry_history"), "registry_history", awkward_dir
    )


def test_each_ranking_of_the_published_warehouse_is_written(
    spark, awkward_dir, tables, out
):
    jobs.statements_to_rankings(spark, awkward_dir, out)
    for table in ("operadoras", "despesas_consolidadas"):
        tables.add(
            table,
            [row.asDict() for row in read_stored_table(spark, out, table).collect()],
        )
    for report, ranking in {
        "growth": "growth_top5",
        "states": "state_top5",
        "above_average": "above_average",
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{out}/ranking_{report}"), ranking, tables.path
        )


def test_history_documents_keep_null_fields(spark, tables, out):
    tables.add("operadoras", [{"registro_ans": "1"}])
    jobs.insurer_history_documents(spark, tables.path, out)
    assert read_json_export(f"{out}/insurers") == [
        {
            "registro_ans": "1",
            "cnpj": None,
            "razao_social": None,
            "uf": None,
            "total_despesas": 0,
            "history": [],
        }
    ]


def test_package_has_a_folder_per_quarter_that_matches_its_control_total(
    spark, awkward_dir, out
):
    jobs.packaged_export(spark, awkward_dir, out)
    counted = {
        path.name: len(read_csv_export(path)[1])
        for path in Path(out, "despesas").glob("folder=*")
    }
    assert counted == {
        f"folder={row[0]}": int(row[1])
        for row in read_csv_export(f"{out}/control_totals")[1]
    }
    assert {"folder=sem_data", "folder=3T2023"} <= set(counted)


def test_unreadable_files_and_dropped_records_are_reported(spark, awkward_dir, out):
    jobs.statement_csv_scan(spark, awkward_dir, out)
    skipped = [
        ("no_bytes.csv", "empty"),
        ("blank.csv", "empty"),
        ("commas.csv", "no_amount"),
        ("no_key.csv", "no_key"),
    ]
    assert_same_rows(spark.read.parquet(f"{out}/skipped_files"), skipped)

    jobs.statement_file_gate(spark, awkward_dir, out)
    assert_same_rows(
        spark.read.parquet(f"{out}/dropped_records"), [("ragged.csv", 1, "1,00;100;x;")]
    )


def test_skipped_archives_and_sites_are_reported(spark, awkward_dir, out):
    jobs.zip_scan(spark, awkward_dir, out)
    skipped = spark.read.parquet(f"{out}/skipped_archives").select(
        substring_index("url", "/", -1), "outcome"
    )
    assert dict(skipped.collect()) == {
        **dict.fromkeys(["2T2024.zip", "crc.zip", "page.zip"], "corrupt"),
        **dict.fromkeys(["u.zip", "silent.zip"], "not_fetched"),
        "text.zip": "no_csv",
        "nil.zip": "empty",
    }

    jobs.registry_file_scan(spark, awkward_dir, out)
    assert dict(
        spark.read.parquet(f"{out}/skipped_sites").select("site", "reason").collect()
    ) == {
        "https://c.example/dados/": "no_column: RAZAO",
        "https://d.example/dados/": "no_link",
    }


def test_lines_that_miss_the_summary_are_quarantined_raw(spark, awkward_dir, out):
    missed = jobs.cleaning_reconciliation(spark, awkward_dir, out).filter(
        "fate != 'summarised'"
    )
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(
        quarantine.groupBy("source_file", "fate").count(), missed.drop("amount")
    )
    raw_lines = {
        tuple(row.values()) for row in read_rows(awkward_dir, "statement_lines")
    }
    assert set(collect_tuples(quarantine.drop("fate"))) <= raw_lines


def test_every_streamed_line_is_either_kept_or_quarantined(spark, awkward_dir, out):
    kept = jobs.stream_consolidate(spark, awkward_dir, out)
    numbers = kept.select("line_no").union(
        read_stored_table(spark, out, "quarantine").select("line_no")
    )
    assert_same_rows(
        numbers,
        [(row["line_no"],) for row in read_rows(awkward_dir, "statement_lines")],
    )


def test_published_tables_and_their_width_report(spark, awkward_dir, out):
    facts = jobs.star_schema_publish(spark, awkward_dir, out)
    never_bulk_loaded = [
        (*row[:5], None) for row in fetch_sql_rows("registry_dedup", awkward_dir)
    ]
    assert_same_rows(read_stored_table(spark, out, "operadoras"), never_bulk_loaded)

    summary = {
        row[:2]: row
        for row in read_stored_table(spark, out, "despesas_agregadas").collect()
    }
    for name, state, lines, total, _, deviation in fetch_sql_rows(
        "stream_expense_summary", awkward_dir
    ):
        row = summary.pop((name, state))
        assert (row.total_despesas, row.media_trimestral) == (
            total,
            (total / lines).quantize(total, ROUND_HALF_UP),
        )
        assert (
            abs(row.desvio_padrao - Decimal(deviation)) <= Decimal("0.01")
            and row.data_atualizacao
        )
    assert not summary

    wide = read_stored_table(spark, out, "wide_values").filter(
        "column_name = 'descricao_conta'"
    )
    uncut = facts.filter("length(descricao_conta) = 256").selectExpr(
        "string(id)", "256"
    )
    assert_same_rows(wide.select("row_key", "characters"), uncut)
    assert uncut.count() > 0


def test_the_published_fact_is_partitioned_by_quarter_and_sorted_by_insurer(
    spark, awkward_dir, out
):
    jobs.star_schema_publish(spark, awkward_dir, out)
    parts = [
        pq.ParquetFile(path).read()
        for path in Path(out, "tables", "despesas_consolidadas").rglob("part-*")
    ]
    assert len(parts) > 1
    for part in map(pa.Table.to_pydict, parts):
        assert len(set(part["data_evento"])) == 1 and part["registro_ans"] == sorted(
            part["registro_ans"]
        )


def test_refused_load_files_are_reported_with_their_reason(
    spark, awkward_dir, tmp_path
):
    def reasons(job):
        out = str(tmp_path / job.__name__)
        job(spark, awkward_dir, out)
        return {
            int(row.file_path[-6:-4]): row.reason
            for row in read_stored_table(spark, out, "refused_files").collect()
        }

    assert reasons(jobs.bulk_load_insurers) == {
        1: "uf_width",
        2: "key_in_earlier_file",
        3: "key_repeated",
        4: "key_taken",
        5: "key_missing",
        **dict.fromkeys([6, 7], "field_count"),
        8: "encoding",
        **dict.fromkeys([9, 10], "quoting"),
    }
    assert reasons(jobs.bulk_load_expenses) == {
        **dict.fromkeys([1, 2, 3], "bad_date"),
        **dict.fromkeys([4, 5, 6], "bad_amount"),
        8: "key_unknown",
        9: "descricao_conta_width",
        10: "field_count",
    }


def test_a_rejected_insurer_is_quarantined_and_its_stored_row_retained(
    spark, tables, out
):
    tables.add("operadoras", [("1", "SP")], "registro_ans uf")
    tables.add("registry_rows", [("1", "RJ"), ("1", "Rio")], "registro_ans uf")
    assert collect_tuples(
        jobs.registry_upsert(spark, tables.path, out).select("uf", "change_kind")
    ) == [("SP", "retained")]
    assert collect_tuples(
        read_stored_table(spark, out, "rejected_insurers").select("uf", "reason")
    ) == [("Rio", "uf_width")]
