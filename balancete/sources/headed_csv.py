"""Permissive parser for the portals' CSV files: Latin-1, semicolon-delimited, with a per-file header.

Files are first split into record-aligned blocks (see :mod:`balancete.sources.file_blocks`), which
are then parsed into fields with built-in Spark functions, without a further shuffle.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    upper,
)

from balancete.functions.delimited import SEMICOLON_DIALECT, Dialect, unquote
from balancete.functions.text import strip
from balancete.operators.staging import evaluate_once
from balancete.sources.file_blocks import read_file_blocks, read_file_headers

ENCODING = "ISO-8859-1"

# Field values that are parsed as null, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def with_header(files: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Add ``header``, the text of each file's first non-empty record, or null."""
    return decode_blocks(read_file_headers(files, SEMICOLON_DIALECT), encoding)


def split_into_blocks(files: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Split each file into decoded text blocks, preserving its other columns."""
    return decode_blocks(read_file_blocks(files, SEMICOLON_DIALECT), encoding)


def decode_blocks(blocks: DataFrame, encoding: Column | str) -> DataFrame:
    """Decode the binary ``header`` and, if present, ``block`` columns to strings."""
    binary_columns = [name for name in ("header", "block") if name in blocks.columns]
    return blocks.withColumns(
        {name: call_function("decode", name, lit(encoding)) for name in binary_columns}
    )


def with_column_names(df: DataFrame, dialect: Dialect = SEMICOLON_DIALECT) -> DataFrame:
    """Add ``names``: the header's column names, stripped and upper-cased; null without a header."""
    names = transform(
        dialect.raw_fields(col("header")), lambda name: upper(strip(unquote(name)))
    )
    return evaluate_once(df, names=names)


def column_position(name: str) -> Column:
    """Return the 1-based position of the first entry in ``names`` equal to ``name``, or 0 if there is none."""
    return array_position("names", name)


def column_position_containing(keyword: str) -> Column:
    """Return the 1-based position of the first entry in ``names`` containing ``keyword``, or 0 if there is none."""
    return array_position(transform("names", lambda name: name.contains(keyword)), True)


def read_records(
    blocks: DataFrame,
    file_key: Sequence[str],
    columns: Mapping[str, Column],
    required: Sequence[str],
    dialect: Dialect = SEMICOLON_DIALECT,
) -> DataFrame:
    """Parse blocks into one row per data record, skipping files that lack a ``required`` column.

    ``file_key`` names the columns that identify a file. ``columns`` maps each output column to
    its position in the header. Values are untrimmed, and null if they are missing or the column
    is absent. The result also includes ``place`` (the sort key within a file), the raw ``record``,
    and ``surplus`` (the record's field count minus the header's, negative for short records).
    """
    indexed_blocks = _locate_columns(
        blocks.select(*file_key, "header", "block_no", "block"),
        columns,
        required,
        dialect,
    )
    records = (
        indexed_blocks.select(
            "*", posexplode(dialect.records("block")).alias("index", "record")
        )
        .where("block_no > 0 OR index > 0")
        .withColumn("place", struct("block_no", "index"))
    )
    return _extract_fields(records, columns, dialect).select(
        *file_key, "place", "record", "surplus", *columns
    )


def _locate_columns(
    blocks: DataFrame,
    columns: Mapping[str, Column],
    required: Sequence[str],
    dialect: Dialect,
) -> DataFrame:
    """Add the header's ``width`` and each column's 0-based index, dropping blocks that lack a required column."""
    indexes = {name: (position - 1).cast("int") for name, position in columns.items()}
    indexed_blocks = evaluate_once(
        with_column_names(blocks, dialect), width=size("names"), **indexes
    ).drop("names")
    return indexed_blocks.where(" AND ".join(f"{name} >= 0" for name in required))


def _extract_fields(
    records: DataFrame, columns: Collection[str], dialect: Dialect
) -> DataFrame:
    """Replace each column's index with the field value at that index, and add ``surplus``."""
    with_fields = evaluate_once(records, fields=dialect.raw_fields(col("record")))
    with_values = with_fields.withColumns(
        {name: unquote(get("fields", name)) for name in columns}
    )
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    normalized_columns = {
        name: expr(f"IF({name} IN ({null_tokens_sql}), NULL, {name})")
        for name in columns
    }
    return with_values.withColumns(
        {**normalized_columns, "surplus": expr("size(fields) - width")}
    )


def drop_overlong_records(records: DataFrame) -> DataFrame:
    """Drop records with too many fields, as their values can't be mapped to columns. Short records are kept."""
    return records.where("surplus <= 0").drop("record", "surplus")
