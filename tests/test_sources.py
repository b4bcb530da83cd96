"""Tests for reading large, ragged and corrupt files. All corruption is synthetic."""

import io
import random
import zipfile
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id

from balancete import jobs
from balancete.functions.delimited import SEMICOLON_DIALECT
from balancete.sources import archives, cutting, file_blocks
from balancete.sources.archives import inspect_archives, unpack_archives
from balancete.sources.file_blocks import list_folder
from balancete.sources.headed_csv import split_into_blocks, with_header
from balancete.sources.load_files import parse_load_files
from balancete.sources.portals import open_newest
from balancete.sources.registry_files import read_registry_records
from balancete.sources.statements import read_statement_records
from balancete.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_tuples, make_zip

FILES_SCHEMA = "file_path string, file_bytes binary"


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(cutting, "BLOCK_BYTES", 50)
    monkeypatch.setattr(file_blocks, "RANGE_BYTES", 120)


def make_folder_listing(spark, folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return list_folder(spark, str(folder))


def make_ragged_statement():
    rng = random.Random(4)
    fields = [
        "",
        "NA",
        "é",
        '"a;b"',
        '"x\r\n\ny"',
        '"""q"""',
        '5" disk',
        '"' + "long\n" * 30 + '"',
    ]
    records = [
        ";".join([str(n), *rng.choices(fields, k=rng.randrange(4))]) for n in range(400)
    ]
    lines = [
        line + rng.choice(["\n", "\r\n", "\n\n"])
        for line in ["REG_ANS;DATA;VL_SALDO_FINAL", *records]
    ]
    return ("\r\n" * 80 + "".join(lines) + "last;without;end").encode("latin-1")


def test_large_file_is_read_by_multiple_tasks(spread_spark, small_blocks):
    content = make_ragged_statement()
    records_df = read_statement_records(
        split_into_blocks(make_df(spread_spark, [("f", content)], FILES_SCHEMA)),
        "file_path",
    )
    assert_same_rows(
        records_df.drop("file_path"), brute_force.parse_statement_records(content)
    )
    assert records_df.select(spark_partition_id()).distinct().count() == 4


def test_large_zip_member_is_streamed_in_blocks(spark, small_blocks):
    content = make_ragged_statement()
    blocks_df = unpack_archives(
        make_df(spark, [("f", make_zip({"m.csv": content}))], FILES_SCHEMA)
    )
    assert blocks_df.count() > 50
    assert_same_rows(
        read_statement_records(blocks_df, "file_path").drop("file_path"),
        brute_force.parse_statement_records(content),
    )


@given(
    texts=st.lists(st.text('aaa;""\n\n\r', max_size=150), min_size=100, max_size=200)
)
def test_splitting_into_blocks_preserves_records(
    spark, small_blocks, tmp_path_factory, texts
):
    contents = {
        str(i): (text * 5).encode()
        for i, text in enumerate([*texts, "\n" * 60 + "late", ""])
    }
    files_df = make_df(spark, contents.items(), FILES_SCHEMA)
    expected_records = dict(
        files_df.select(
            "file_path", SEMICOLON_DIALECT.records(col("file_bytes").cast("string"))
        ).collect()
    )
    archives_df = make_df(
        spark,
        [(name, make_zip({"m.csv": content})) for name, content in contents.items()],
        FILES_SCHEMA,
    )
    listing_df = make_folder_listing(spark, tmp_path_factory.mktemp("files"), contents)
    for blocks_df in (
        unpack_archives(archives_df),
        split_into_blocks(files_df),
        split_into_blocks(listing_df),
    ):
        rows = sorted(
            blocks_df.select(
                "file_path", "block_no", "header", SEMICOLON_DIALECT.records("block")
            ).collect()
        )
        actual_records = {name: [] for name, block_no, _, _ in rows if block_no == 0}
        for name, block_no, header, records in rows:
            actual_records[name] += records
            assert [header] == (actual_records[name][:1] or [None]) and (
                block_no or records or not expected_records[name]
            )
        assert actual_records == expected_records


def test_large_quoted_field_is_not_split_across_records(spark, tmp_path):
    content = (
        b'REG_ANS;DATA;VL_SALDO_FINAL\n1;"'
        + (b"x" * 999 + b"\n") * 18_000
        + b'";5,00\n2;;7,00\n'
    )
    sources = (
        unpack_archives(
            make_df(spark, [("f", make_zip({"m.csv": content}))], FILES_SCHEMA)
        ),
        split_into_blocks(make_df(spark, [("f", content)], FILES_SCHEMA)),
        split_into_blocks(make_folder_listing(spark, tmp_path, {"f": content})),
    )
    for blocks_df in sources:
        records_df = read_statement_records(blocks_df, "file_path").selectExpr(
            "reg_ans", "length(data_txt)", "valor_txt"
        )
        assert_same_rows(records_df, [("1", 18_000_000, "5,00"), ("2", None, "7,00")])


def test_zip_member_is_decompressed_once(small_blocks):
    archive = make_zip({"m.csv": b'"a";"b\nc"\n' * 500})
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        assert len(list(archives._iter_archive_rows(archive, with_blocks=True))) > 50
    assert open_spy.call_count == 1


def test_checksum_failure_at_end_of_member_discards_all_blocks(spark, small_blocks):
    valid_zip = make_zip(
        {"m.csv": b"REG_ANS;VL_SALDO_FINAL\n" + b"100;2\n" * 5000 + b"end;1"},
        zipfile.ZIP_STORED,
    )
    blocks_df = unpack_archives(
        make_df(
            spark,
            [("bad", valid_zip.replace(b"end", b"END")), ("good", valid_zip)],
            FILES_SCHEMA,
        )
    )
    assert collect_tuples(
        blocks_df.filter("file_path = 'bad'").select("outcome", "block_no", "block")
    ) == [("corrupt", 0, None)]
    assert read_statement_records(blocks_df, "file_path").count() == 5001


def test_open_newest_stops_after_three_usable_archives_per_site(spark):
    sites = {"sound": "uuuuu", "patchy": "cu-cuuu", "short": "cuc"}
    kinds = {
        (site, age): kind
        for site, site_kinds in sites.items()
        for age, kind in enumerate(site_kinds)
    }
    contents = {"u": make_zip({"m.csv": "a"}), "c": b"PK"}
    links_df = make_df(
        spark,
        [(site, f"{site}/{age}", age) for site, age in kinds],
        "site string, link string, age int",
    )
    downloads = [
        (f"{site}/{age}", 200, contents[kind])
        for (site, age), kind in kinds.items()
        if kind in contents
    ]
    files_df = make_df(
        spark, downloads, "url string, http_status int, file_bytes binary"
    )
    opened_counts_df = (
        open_newest(links_df, files_df, unpack_archives).groupBy("site").count()
    )
    assert dict(opened_counts_df.collect()) == {"sound": 3, "patchy": 6, "short": 3}


def test_header_is_extracted_regardless_of_length_or_offset(spark):
    headers = ["é;b", "x" * 9000, 'a;"' + "line\n" * 2000 + '"']
    cases = [
        (header, prefix + header + "\n1;2\n")
        for header in headers
        for prefix in ("", "\n" * 5000)
    ]
    cases += [("no line end", "no line end"), (None, "\r\n")]
    files_df = make_df(
        spark,
        [(header, text.encode("latin-1")) for header, text in cases],
        FILES_SCHEMA,
    )
    assert all(row.header == row.file_path for row in with_header(files_df).collect())


def test_unclosed_quote_does_not_prevent_block_splitting(spark, small_blocks):
    content = b'REG_ANS;VL_SALDO_FINAL\n"open;1\n' + b"100;2\n" * 500
    blocks_df = unpack_archives(
        make_df(spark, [("f", make_zip({"m.csv": content}))], FILES_SCHEMA)
    )
    assert blocks_df.agg(F.max(length("block"))).first()[0] < 400
    assert read_statement_records(blocks_df, "file_path").count() == 501


def test_registry_records_preserve_order_across_blocks(spread_spark, small_blocks):
    content = "REGISTRO;CNPJ;RAZAO;UF;MODALIDADE\n" + "".join(
        f"{n}\n" for n in range(400)
    )
    records_df = read_registry_records(
        make_df(
            spread_spark, [("s", content.encode())], "site string, file_bytes binary"
        )
    )
    assert [
        int(row.registro_ans) for row in records_df.orderBy("place").collect()
    ] == list(range(400))


def test_multi_block_load_file_skips_only_header_record(spark, small_blocks):
    content = "a,b\n" + "".join(f'{n},"x\ny"\r\n' for n in range(100))
    records_df = parse_load_files(
        make_df(spark, [("f", content.encode())], FILES_SCHEMA), ["a", "b"]
    )
    assert_same_rows(records_df, [("f", str(n), "x\ny", None) for n in range(100)])


def test_corrupt_archives_do_not_fail_job(spark):
    content = b"REG_ANS;VL_SALDO_FINAL\n100;1,00\n"
    corrupt_zips = []
    for compression in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        valid_zip = make_zip({"m.csv": content}, compression)
        corrupt_zips += [valid_zip[:n] for n in range(len(valid_zip))]
        corrupt_zips += [
            valid_zip[:n] + bytes([valid_zip[n] ^ 0xFF]) + valid_zip[n + 1 :]
            for n in range(len(valid_zip))
        ]
    blocks_df = unpack_archives(
        make_df(spark, [("f", archive) for archive in corrupt_zips], FILES_SCHEMA)
    )
    outcomes = set(collect_tuples(blocks_df.select("outcome", "block")))
    assert outcomes == {
        ("usable", content.decode()),
        ("corrupt", None),
        ("no_csv", None),
    }


def test_duplicate_member_name_tie_resolves_to_first_member(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, pytest.warns(
        UserWarning, match="Duplicate name"
    ):
        archive.writestr("m.csv", "first")
        archive.writestr("m.csv", "other")
    files_df = make_df(spark, [("f", buffer.getvalue())], FILES_SCHEMA)
    assert collect_tuples(inspect_archives(files_df)) == [("f", "usable", "m.csv", 5)]
    assert unpack_archives(files_df).first().block == "first"


def test_folder_scan_includes_hidden_empty_and_special_character_files(spark, tables):
    content = "REG_ANS;VL_SALDO_FINAL\nção;1\nREG_ANS;VL_SALDO_FINAL\n".encode(
        "latin-1"
    )
    names = ["ok.csv", "_1T2024.csv", ".hidden", "_2024/a=b/{odd} *name%20.csv"]
    make_folder_listing(
        spark,
        Path(tables.path, "statement_files"),
        {"zero.csv": b"", **dict.fromkeys(names, content)},
    )
    expected_report = [
        ("zero.csv", "empty", None, None, None),
        *((name, "read", 2, 0, 0) for name in names),
    ]
    assert_same_rows(jobs.statement_file_gate(spark, tables.path), expected_report)
    expected_records = [
        (name, *record)
        for name in names
        for record in brute_force.parse_statement_records(content)
    ]
    assert_same_rows(jobs.statement_csv_scan(spark, tables.path), expected_records)
    assert jobs.header_drift(spark, tables.path).first().files == len(names)


def test_empty_folder_has_no_records(spark, tmp_path):
    assert split_into_blocks(list_folder(spark, tmp_path.as_uri())).count() == 0


def test_single_block_files_are_parsed_without_shuffle(spread_spark):
    files_df = make_df(
        spread_spark,
        [(str(n), "REG_ANS;VL_SALDO_FINAL\nção;1".encode()) for n in range(40)],
        FILES_SCHEMA,
    )
    partitioned_df = files_df.repartition(3).withColumn("home", spark_partition_id())
    records_df = read_statement_records(
        split_into_blocks(partitioned_df, "UTF-8"), "home"
    )
    assert (
        collect_tuples(
            records_df.select(spark_partition_id() == col("home"), "reg_ans")
        )
        == [(True, "ção")] * 40
    )


def test_jobs_prefer_raw_statement_folder_over_table(spark, tables):
    Path(tables.path, "statement_files").mkdir()
    Path(tables.path, "statement_files", "a.csv").write_text(
        "REG_ANS;VL_SALDO_FINAL\n1;5,00\n"
    )
    tables.add("registry_rows", [("1", "A", "SP")], "registro_ans razao_social uf")
    assert_same_rows(
        jobs.extracted_files_to_summary(spark, tables.path), [("A", "SP", 5, 5, 0, 1)]
    )


def test_large_files_are_split_and_parsed_with_per_file_headers(
    spark, tmp_path, small_blocks
):
    body = "".join(f'{n};"é;{n}"{";NA" * (n % 3)}\r\n\r\n' for n in range(900))
    headers = {
        "a": "\nREG_ANS;VL_SALDO_FINAL;DATA",
        "b": " vl_saldo_final ;reg_ans",
        "skipped": "REG_ANS;OTHER",
    }
    contents = {
        name: f"{header}\r\n{body}".encode("latin-1")
        for name, header in headers.items()
    }
    contents["ragged"] = make_ragged_statement()

    records_df = read_statement_records(
        split_into_blocks(make_folder_listing(spark, tmp_path, contents)), "file_path"
    )
    expected_records = [
        record
        for content in contents.values()
        for record in brute_force.parse_statement_records(content)
    ]
    assert_same_rows(records_df.drop("file_path"), expected_records)
    assert records_df.select(spark_partition_id()).distinct().count() > len(contents)


def test_file_table_with_single_row_group_is_repartitioned(spread_spark, tmp_path):
    rng = random.Random(8)
    files = [
        {"file_path": str(n), "file_bytes": rng.randbytes(50_000)} for n in range(60)
    ]
    pq.write_table(pa.Table.from_pylist(files), tmp_path / "statement_files.parquet")
    files_df = read_table(spread_spark, str(tmp_path), "statement_files")
    assert files_df.select(spark_partition_id()).distinct().count() == 4
