"""Test helpers for building small input tables and comparing results."""

import csv
import gzip
import io
import json
import math
import zipfile
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete import duckdb_sql
from balancete.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "decimal(15,2)": pa.decimal128(15, 2),
}
_SERIAL_COLUMNS = ("line_no", "row_no", "id", "request_id")
_DEFAULTS = {
    "source_file": "2024/1T2024_a.csv",
    "published_at": datetime(2024, 5, 1),
    "fetched_at": datetime(2024, 5, 1),
    "http_status": 200,
}


class DataFolder:
    """A data directory of initially empty tables. Each ``add`` call writes a new Parquet part file."""

    def __init__(self, root: Path, without_files=()):
        self.path = str(root)
        self._serial, self._deliveries = count(1), count()
        for table in SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)
            if table not in without_files:
                self.add(table, [])

    def add(self, table, rows, columns=None):
        """Append dicts, or tuples matching the space-separated ``columns``. Non-nullable columns get defaults."""
        schema = pa.schema(
            {
                name: _ARROW_TYPES[dtype]
                for name, dtype in map(str.split, SCHEMAS[table].split(", "))
            }
        )
        row_dicts = (
            dict(zip(columns.split(), row, strict=True)) if columns else row
            for row in rows
        )
        records = [
            {**_DEFAULTS, **dict.fromkeys(_SERIAL_COLUMNS, next(self._serial)), **row}
            for row in row_dicts
        ]
        part_path = (
            f"{self.path}/{table}.parquet/part-{next(self._deliveries):04d}.parquet"
        )
        pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from a mapping of member names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(query_name, data_dir, columns="*"):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(
            f"SELECT {columns} FROM ({duckdb_sql.build_query(query_name)})"
        ).fetchall()


def assert_matches_sql(df: DataFrame, query_name, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(duckdb_sql.build_query(query_name))
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, comparing floats within a tolerance and other values exactly."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows):
    normalized = map(
        _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(
        normalized,
        key=lambda row: [(value is not None, _sort_key(value)) for value in row],
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    return len(value) if isinstance(value, tuple) else value


def _values_match(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def explain_string(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_csv_export(export_dir):
    """Return the header and records of a CSV export, reading part files in filename order."""
    header, records = None, []
    for part in sorted(Path(export_dir).glob("part-*")):
        with (gzip.open if part.suffix == ".gz" else open)(
            part, "rt", encoding="utf-8", newline=""
        ) as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += part_records
    return header, records


def read_json_export(export_dir):
    lines = (
        line
        for part in Path(export_dir).glob("part-*")
        for line in part.read_bytes().splitlines()
    )
    return [json.loads(line, parse_float=Decimal) for line in lines]
