"""Reference results, for any data directory, of the jobs whose output can be checked exactly.

``assert_matches_reference`` compares a result with the job's SQL file or, for jobs that SQL can't
express, with the Python reference implementation of the same name below.
"""

import codecs
import math
import re
import statistics
import tempfile
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np

from balancete import duckdb_sql
from balancete.jobs import JOBS
from tests import brute_force
from tests.brute_force import STATEMENT_COLUMNS, Portals, amount, parse_csv
from tests.result_columns import assert_result_schema
from tests.support import (
    DataFolder,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    fetch_sql_rows,
)

_PYTHON_REFERENCES = {}


def _expected(function):
    _PYTHON_REFERENCES[function.__name__] = function
    return function


def exact_job_names():
    return [
        name
        for name in JOBS
        if name in _PYTHON_REFERENCES or name in duckdb_sql.names()
    ]


def assert_matches_reference(job_name, result, data_dir):
    assert_result_schema(job_name, result)
    if job_name in ("star_schema_publish", "bulk_load_expenses"):
        ids = [row.id for row in result.select("id").collect()]
        assert len(set(ids) - {None}) == len(ids)
        result = result.drop("id")
    if job_name in _PYTHON_REFERENCES:
        assert_same_rows(result, _PYTHON_REFERENCES[job_name](data_dir))
    else:
        assert_matches_sql(result, job_name, data_dir)


def _read_statement_files(data_dir):
    return sorted(
        (row["file_path"], row["file_bytes"])
        for row in read_rows(data_dir, "statement_files")
    )


@_expected
def page_links(data_dir):
    portals = Portals(data_dir)
    for url in portals.targets:
        for suffix in ("zip", "csv"):
            yield from (
                (url, suffix, n, link)
                for n, link in enumerate(portals.links(url, suffix), 1)
            )


@_expected
def preferred_registry_link(data_dir):
    portals = Portals(data_dir)
    return [
        (site, *portals.registry_link(site)) for site in portals.sites("operadoras/")
    ]


@_expected
def latest_archives(data_dir):
    portals = Portals(data_dir)
    for site in portals.sites("demonstracoes/"):
        for rank, link in enumerate(portals.usable_links(site)[:3], 1):
            yield site, rank, link, portals.archives[link][1]


@_expected
def archive_inventory(data_dir):
    for url, (status, member, content) in Portals(data_dir).archives.items():
        yield url, status, member, member and len(content)


@_expected
def zip_scan(data_dir):
    portals = Portals(data_dir)
    return [
        (url, archive[1], *record)
        for url, archive in portals.archives.items()
        for record in portals.records(url)
    ]


@_expected
def stream_archive_ingest(data_dir):
    portals = Portals(data_dir)
    for url, archive in portals.archives.items():
        amounts = [amount(record[3]) or 0 for record in portals.records(url)]
        yield url, archive[0], len(amounts), sum(
            value for value in amounts if value > 0
        )


@_expected
def archive_backfill(data_dir):
    portals = Portals(data_dir)
    for site in portals.sites("demonstracoes/"):
        for link in set(portals.usable_links(site)):
            amounts = [amount(record[3]) or 0 for record in portals.records(link)]
            yield site, link, brute_force.quarter_from_filename(
                link.split("/")[-1]
            ), len(amounts), sum(amounts)


@_expected
def registry_file_scan(data_dir):
    portals = Portals(data_dir)
    for site in portals.sites("operadoras/"):
        yield from (
            (site, n, *record) for n, record in enumerate(portals.registry(site), 1)
        )


@_expected
def portal_to_exports(data_dir):
    portals = Portals(data_dir)
    for site in portals.sites("demonstracoes/"):
        records = [
            record
            for link in portals.usable_links(site)[:3]
            for record in portals.records(link)
        ]
        registry = [
            (key, name, state) for key, _, name, state, _ in portals.registry(site)
        ]
        yield from (
            (site, *row) for row in brute_force.ranked_summary(records, registry)
        )


@_expected
def statement_csv_scan(data_dir):
    for path, content in _read_statement_files(data_dir):
        yield from (
            (path, *record) for record in brute_force.parse_statement_records(content)
        )


@_expected
def statement_file_gate(data_dir):
    for path, content in _read_statement_files(data_dir):
        header, records = parse_csv(content)
        if header and {"REG_ANS", "VL_SALDO_FINAL"} <= set(header):
            n_short = sum(len(r) < len(header) for r in records)
            n_long = sum(len(r) > len(header) for r in records)
            yield path, "read", len(records) - n_long, n_short, n_long
        else:
            status = (
                "empty"
                if header is None
                else "no_key" if "VL_SALDO_FINAL" in header else "no_amount"
            )
            yield path, status, None, None, None


@_expected
def header_drift(data_dir):
    paths_by_header = defaultdict(list)
    for path, content in _read_statement_files(data_dir):
        if header := parse_csv(content)[0]:
            paths_by_header[tuple(header)].append(path)
    for header, paths in paths_by_header.items():
        missing = [name for name in STATEMENT_COLUMNS if name not in header]
        extra = [name for name in header if name not in STATEMENT_COLUMNS]
        yield ";".join(header), len(paths), min(paths), ";".join(missing), ";".join(
            extra
        )


@_expected
def extracted_files_to_summary(data_dir):
    rows = sorted(read_rows(data_dir, "registry_rows"), key=lambda row: row["row_no"])
    registry = [(row["registro_ans"], row["razao_social"], row["uf"]) for row in rows]
    return brute_force.ranked_summary(
        [record[1:] for record in statement_csv_scan(data_dir)], registry
    )


@_expected
def bulk_load_insurers(data_dir):
    return brute_force.insurers_after_load(data_dir)


@_expected
def bulk_load_expenses(data_dir):
    return brute_force.loaded_expenses(data_dir)


@_expected
def star_schema_publish(data_dir):
    return fetch_sql_rows("published_facts", data_dir)


@_expected
def deliveries_to_ledger(data_dir):
    fetched_at = {
        row["url"]: row["fetched_at"] for row in read_rows(data_dir, "portal_files")
    }
    deduped_lines = {
        (row["source_file"], row["line_no"]): row
        for row in read_rows(data_dir, "statement_lines")
    }.values()
    fields = ("source_file", "published_at", "reg_ans", "vl_saldo_final")
    records = [(2, "lines", *map(row.get, fields)) for row in deduped_lines]
    records += [
        (1, "archive", row[0], fetched_at[row[0]], row[3], row[5])
        for row in zip_scan(data_dir)
    ]
    records += [
        (0, "file", row[0], 0, row[2], row[4]) for row in statement_csv_scan(data_dir)
    ]
    registered_keys = {row[0] for row in fetch_sql_rows("registry_dedup", data_dir)}
    grouped = defaultdict(lambda: defaultdict(list))
    for priority, channel, path, timestamp, key, amount_text in records:
        quarter = brute_force.quarter_from_filename(path.split("/")[-1])
        key = (key or "").strip()
        if quarter and key in registered_keys:
            grouped[key, quarter][priority, channel, path].append(
                (timestamp, amount(amount_text) or 0)
            )
    for group_key, deliveries in grouped.items():
        filings = [
            (
                priority,
                max(entries)[0],
                channel,
                path,
                len(entries),
                sum(value for _, value in entries),
            )
            for (priority, channel, path), entries in deliveries.items()
        ]
        selected_filing = max(filings)
        yield *group_key, *selected_filing[2:], len(filings), sum(
            filing[-1] != selected_filing[-1] for filing in filings
        )


@_expected
def statement_file_recovery(data_dir):
    for path, content in _read_statement_files(data_dir):
        content = content.removeprefix(codecs.BOM_UTF8)
        is_utf8 = content.decode(errors="ignore").encode() == content
        encoding = "ascii" if content.isascii() else "utf-8" if is_utf8 else "latin-1"
        detected_separator, records = None, []
        for separator in ",;":
            header, raw_records = parse_csv(content, encoding, separator)
            if {"REG_ANS", "VL_SALDO_FINAL"} <= set(header or ()):
                columns = ("DATA", "VL_SALDO_FINAL", "DESCRICAO")
                indices = [
                    header.index(name) if name in header else None for name in columns
                ]
                detected_separator, records = separator, brute_force.select_fields(
                    header, raw_records, indices
                )
        metrics = [
            (1, date_text is not None, amount(value) or 0, len(description or ""))
            for date_text, value, description in records
        ]
        yield path, encoding, detected_separator, *map(sum, zip((0, 0, 0, 0), *metrics))


@_expected
def warehouse_load_run(data_dir):
    insurers = brute_force.insurers_after_load(data_dir)
    rankings = {
        "growth": ("growth_top5", "registro_ans, position, crescimento_pct"),
        "states": ("state_top5", "uf, position, total_despesas_estado"),
        "above_average": (
            "above_average",
            "razao_social, position, trimestres_acima_media",
        ),
    }
    ranking_changes = defaultdict(lambda: [None] * 4)
    with tempfile.TemporaryDirectory() as tmp_dir:
        loaded_tables = DataFolder(Path(tmp_dir))
        loaded_tables.add(
            "operadoras",
            insurers,
            "registro_ans cnpj razao_social modalidade uf file_path",
        )
        loaded_tables.add(
            "despesas_consolidadas", read_rows(data_dir, "despesas_consolidadas")
        )
        expenses = brute_force.loaded_expenses(data_dir, [row[0] for row in insurers])
        loaded_tables.add(
            "despesas_consolidadas",
            expenses,
            "file_path registro_ans data_evento valor descricao_conta",
        )
        for offset, tables_dir in ((0, data_dir), (2, tmp_dir)):
            for report, (query_name, columns) in rankings.items():
                for subject, *metrics in fetch_sql_rows(
                    query_name, tables_dir, columns
                ):
                    ranking_changes[report, subject][offset : offset + 2] = metrics
    return [(*key, *metrics) for key, metrics in ranking_changes.items()]


@_expected
def insurer_listing(data_dir):
    return _expected_pages(
        [
            row[:5]
            for row in sorted(
                fetch_sql_rows("expense_summary", data_dir), key=lambda row: row[5]
            )
        ],
        data_dir,
    )


def served_from_export(data_dir):
    """Yield the expected pages, state totals and grand total served from the ``summary_null_fill`` export."""
    summary = sorted(
        fetch_sql_rows("summary_null_fill", data_dir), key=lambda row: (-row[2], *row)
    )
    yield from (
        ("page", *row[:2], row[5], *row[7:])
        for row in _expected_pages(summary, data_dir)
    )
    states = sorted(
        (-sum(row[2] for row in summary if row[1] == uf), uf)
        for uf in {row[1] for row in summary}
    )
    yield from (
        ("state", None, n, None, None, state, -negated_total, None, None)
        for n, (negated_total, state) in enumerate(states, 1)
    )
    yield "total", None, 0, None, None, None, sum(row[2] for row in summary), None, None


def _expected_pages(summary, data_dir):
    for request_id, page, limit, term in map(
        dict.values, read_rows(data_dir, "listing_requests")
    ):
        page = 1 if page is None else page
        limit = 10 if limit is None else limit
        try:
            pattern = re.compile(term or "", re.IGNORECASE)
        except re.error:
            pattern = None
        page_metadata, items = (False, page, limit, None, None), []
        if pattern and page >= 1 and 1 <= limit <= 100:
            matches = [row for row in summary if pattern.search(row[0])]
            page_metadata = (
                True,
                page,
                limit,
                len(matches),
                math.ceil(len(matches) / limit),
            )
            items = list(enumerate(matches[(page - 1) * limit :][:limit], 1))
        yield from (
            (request_id, item_no, *page_metadata, *row)
            for item_no, row in items or [(0, [None] * 5)]
        )


@_expected
def clipped_benchmark(data_dir):
    totals_by_quarter = defaultdict(list)
    for _, quarter, total, _ in fetch_sql_rows("quarter_totals", data_dir):
        totals_by_quarter[quarter].append(Fraction(total))
    for quarter, totals in totals_by_quarter.items():
        inliers, n_passes = totals, 0
        while n_passes < 20 and len(inliers) > 1:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            within_3_sigma = [
                total for total in inliers if (total - mean) ** 2 <= 9 * variance
            ]
            if len(within_3_sigma) == len(inliers):
                break
            inliers, n_passes = within_3_sigma, n_passes + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else 0.0
        yield quarter, len(totals), len(inliers), n_passes, statistics.mean(
            totals
        ), statistics.mean(inliers), stddev


@_expected
def expense_index(data_dir):
    """Compute the index by least squares on log totals, with one dummy variable per insurer and per quarter."""
    totals = [
        (key, quarter, total)
        for key, quarter, total, _ in fetch_sql_rows("quarter_totals", data_dir)
        if total > 0
    ]
    quarters = sorted({quarter for _, quarter, _ in totals})
    connected_quarters = set(quarters[:1])
    for _ in quarters:
        keys = {key for key, quarter, _ in totals if quarter in connected_quarters}
        connected_quarters = {quarter for key, quarter, _ in totals if key in keys}

    column_index = {
        name: n for n, name in enumerate([*quarters, *{key for key, _, _ in totals}])
    }
    design = np.zeros((len(totals), len(column_index)))
    for row, (key, quarter, _) in enumerate(totals):
        design[row, [column_index[key], column_index[quarter]]] = 1
    log_totals = np.array([math.log(total) for _, _, total in totals])
    effects = np.linalg.lstsq(design.T @ design, design.T @ log_totals)[0]
    for quarter in quarters:
        index = (
            100 * math.exp(effects[column_index[quarter]] - effects[0])
            if quarter in connected_quarters
            else None
        )
        yield quarter, sum(
            row_quarter == quarter for _, row_quarter, _ in totals
        ), index
