"""Strict parser for bulk-load files: UTF-8, comma-delimited, with fields mapped by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    make_valid_utf8,
    posexplode,
    size,
    when,
)

from balancete.functions.delimited import COMMA_DIALECT, unquote
from balancete.functions.text import null_if_empty
from balancete.operators.staging import evaluate_once
from balancete.sources.file_blocks import read_file_blocks


def parse_load_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse files into one row per data record, with ``file_path``, the ``columns`` as strings, and ``fault``.

    Values are not trimmed, and only an unquoted empty field is null. ``fault`` is null for a valid
    record, and otherwise ``encoding``, ``quoting`` or ``field_count``. The header is returned only if
    it has an encoding or quoting error. An invalid UTF-8 byte flags every record in its block.
    """
    text = col("block").cast("string")
    blocks = evaluate_once(
        read_file_blocks(files.select("file_path", "file_bytes"), COMMA_DIALECT),
        is_utf8=is_valid_utf8(text),
    )
    block_records = COMMA_DIALECT.records(make_valid_utf8(text), keep_empty=True)
    records = blocks.select(
        "file_path",
        "is_utf8",
        "block_no",
        posexplode(block_records).alias("index", "record"),
    )
    record = col("record")
    parse_error = when(~col("is_utf8"), "encoding").when(
        ~COMMA_DIALECT.is_well_quoted(record), "quoting"
    )
    parsed = evaluate_once(
        records, fields=COMMA_DIALECT.raw_fields(record), damage=parse_error
    )
    return parsed.filter("block_no > 0 OR index > 0 OR damage IS NOT NULL").select(
        "file_path",
        *(
            unquote(null_if_empty(get("fields", index))).alias(name)
            for index, name in enumerate(columns)
        ),
        coalesce("damage", when(size("fields") != len(columns), "field_count")).alias(
            "fault"
        ),
    )
