"""Single-machine reference implementations, built on the standard library, of jobs that SQL can't express."""

import csv
import io
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from pandas.io.parsers.readers import STR_NA_VALUES

from tests.support import read_rows

STATEMENT_COLUMNS = ("DATA", "REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL")
REGISTRY_HEADER_KEYWORDS = ("REGISTRO", "CNPJ", "RAZAO", "UF", "MODALIDADE")
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def round_to_cents(number_text):
    """Parse a numeric string and round it to cents, returning None on overflow."""
    value = Decimal(number_text)
    if value.copy_abs() >= Decimal("9999999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def amount(text):
    normalized = (text or "").replace(".", "").replace(",", ".").strip(" \t\n\r\v\f")
    return (
        round_to_cents(normalized)
        if re.fullmatch(NUMBER_PATTERN + "([eE][+-]?[0-9]+)?", normalized)
        else None
    )


def quarter_from_filename(filename):
    match = re.search("([1-4])[Tt](20[0-9][0-9])", filename)
    return match and date(int(match[2]), int(match[1]) * 3 - 2, 1)


def parse_csv(content, encoding="latin-1", separator=";"):
    """Return a CSV file's column names (None if it has no header) and data records."""
    text = io.StringIO(content.decode(encoding), newline="")
    records = [record for record in csv.reader(text, delimiter=separator) if record]
    return (
        ([name.strip().upper() for name in records[0]], records[1:])
        if records
        else (None, [])
    )


def select_fields(header, records, indices):
    def get_field(record, index):
        return (
            None
            if index is None or index >= len(record) or record[index] in STR_NA_VALUES
            else record[index]
        )

    return [
        tuple(get_field(record, index) for index in indices)
        for record in records
        if len(record) <= len(header)
    ]


def parse_statement_records(content):
    header, records = parse_csv(content)
    if not {"REG_ANS", "VL_SALDO_FINAL"} <= set(header or ()):
        return []
    return select_fields(
        header,
        records,
        [header.index(name) if name in header else None for name in STATEMENT_COLUMNS],
    )


def parse_registry_records(content):
    header, records = parse_csv(content or b"")
    indices = [
        next((n for n, name in enumerate(header or ()) if keyword in name), None)
        for keyword in REGISTRY_HEADER_KEYWORDS
    ]
    return [] if None in indices else select_fields(header, records, indices)


def open_archive(content):
    """Return a ZIP archive's status and the name and content of its largest CSV member."""
    if content is None:
        return "not_fetched", None, None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in sorted(archive.infolist(), key=lambda entry: -entry.file_size):
            if entry.filename[-4:].upper() == ".CSV":
                return "usable", entry.filename, archive.read(entry)
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return "corrupt", None, None
    return "no_csv", None, None


def ranked_summary(records, registry):
    """Join statement records to ``(key, name, state)`` registry rows in file order, then aggregate and rank by total."""
    insurers = {
        key.strip(): (name, state)
        for key, name, state in registry
        if key and key.strip()
    }
    groups = defaultdict(list)
    for _, key, _, text in records:
        group_key, value = insurers.get((key or "").strip(), (None, None)), amount(text)
        if (
            None not in group_key
            and group_key[0] != "DESCONHECIDO"
            and value
            and value > 0
        ):
            groups[group_key].append(value)
    rows = [
        (
            *group_key,
            sum(values),
            float(statistics.mean(values)),
            float(statistics.stdev(values)) if values[1:] else 0.0,
        )
        for group_key, values in groups.items()
    ]
    return [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[2], row[:2])), 1)
    ]


def extract_anchor_targets(html):
    targets = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and dict(attrs).get("href"):
                targets.append(dict(attrs)["href"])

    AnchorParser().feed(html)
    return targets


class Portals:
    """The portal pages and files in a data directory, indexed by URL."""

    def __init__(self, data_dir):
        pages = read_rows(data_dir, "portal_listings")
        files = read_rows(data_dir, "portal_files")
        self.targets = {
            p["url"]: extract_anchor_targets(
                p["http_status"] == 200 and p["html"] or ""
            )
            for p in pages
        }
        self.files = {
            f["url"]: f["file_bytes"] if f["http_status"] == 200 else None
            for f in files
        }
        self.archives = {
            url: open_archive(data)
            for url, data in self.files.items()
            if url[-4:].upper() == ".ZIP"
        }

    def sites(self, folder):
        return [
            url.removesuffix(folder)
            for url in self.targets
            if url.endswith("/" + folder)
        ]

    def links(self, url, suffix):
        matching_targets = [
            target
            for target in self.targets.get(url, [])
            if target[-4:].lower() == "." + suffix
        ]
        return [
            target if target[:4] == "http" else url + target
            for target in matching_targets
        ]

    def registry_link(self, site):
        links = self.links(site + "operadoras/", "csv")
        preferred_links = [
            link for link in links if re.search("relatorio|cadop", link.lower())
        ]
        return (preferred_links + links + [None])[0], bool(preferred_links), len(links)

    def registry(self, site):
        return parse_registry_records(self.files.get(self.registry_link(site)[0]))

    def usable_links(self, site):
        root = site + "demonstracoes/"
        years = sorted(
            target
            for target in self.targets[root]
            if re.fullmatch("/*[0-9]+/*", target)
        )[::-1][:3]
        links = [
            link
            for year in years
            for link in sorted(self.links(root + year, "zip"))[::-1]
        ]
        return [
            link
            for link in links
            if link in self.archives and self.archives[link][0] == "usable"
        ]

    def records(self, link):
        return parse_statement_records(self.archives[link][2] or b"")


def parse_strict_records(content):
    """Return a load file's records without the header, or None if its encoding or quoting is invalid."""
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return None
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))(,|\r?\n|\Z)')
    records, record, offset = [], [], 0
    while offset < len(text) or record:
        if not (match := field_pattern.match(text, offset)):
            return None
        record.append(
            (match[2] or None) if match[1] is None else match[1].replace('""', '"')
        )
        offset = match.end()
        if match[3] != ",":
            records.append(record)
            record = []
    return records[1:]


def insurers_after_load(data_dir):
    insurers = [(*row.values(), None) for row in read_rows(data_dir, "operadoras")]
    seen_keys = {row[0] for row in insurers} | {None}
    for path, records in _read_load_files(data_dir, "operadoras"):
        keys = [record[0] for record in records or ()]
        matches_schema = all(
            len(record) == 5
            and all(
                len(value or "") <= width
                for value, width in zip(record, (20, 20, 255, 100, 2))
            )
            for record in records or ()
        )
        if records and matches_schema and len(set(keys) - seen_keys) == len(keys):
            insurers += [(*record, path) for record in records]
        seen_keys.update(keys)
    return insurers


def loaded_expenses(data_dir, extra_keys=()):
    valid_keys = {row["registro_ans"] for row in read_rows(data_dir, "operadoras")} | {
        None,
        *extra_keys,
    }

    def validate_and_cast(record):
        key, date_text, amount_text, description = record
        is_valid = (
            key in valid_keys
            and len(description or "") <= 255
            and (
                date_text is None
                or re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date_text)
            )
            and (
                amount_text is None
                or (
                    re.fullmatch(NUMBER_PATTERN, amount_text)
                    and round_to_cents(amount_text) is not None
                )
            )
        )
        if not is_valid:
            raise ValueError(record)
        return (
            key,
            date_text and date.fromisoformat(date_text),
            amount_text and round_to_cents(amount_text),
            description,
        )

    loaded_rows = []
    for path, records in _read_load_files(data_dir, "despesas_consolidadas"):
        try:
            loaded_rows += [
                (path, *validate_and_cast(record)) for record in records or ()
            ]
        except ValueError:
            continue
    return loaded_rows


def _read_load_files(data_dir, table):
    files = [
        row for row in read_rows(data_dir, "load_files") if row["target_table"] == table
    ]
    return sorted(
        (row["file_path"], parse_strict_records(row["file_bytes"])) for row in files
    )
