"""Recovery of statement files that the standard reader (Latin-1, semicolon-delimited) skips or garbles."""

from codecs import BOM_UTF8
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    is_valid_utf8,
    length,
    lit,
    when,
)

from balancete.functions.amounts import parse_amount, sum_amounts
from balancete.functions.delimited import COMMA_DIALECT, SEMICOLON_DIALECT, Dialect
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage
from balancete.sinks.folders import scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sources.file_blocks import (
    read_file_blocks,
    read_file_headers,
    strip_content_prefix,
)
from balancete.sources.headed_csv import (
    column_position,
    decode_blocks,
    drop_overlong_records,
    read_records,
    with_column_names,
)
from balancete.sources.statements import classify_header
from balancete.sources.tables import read_statement_files

COLUMNS = (
    "DATA",
    "REG_ANS",
    "CD_CONTA_CONTABIL",
    "DESCRICAO",
    "VL_SALDO_INICIAL",
    "VL_SALDO_FINAL",
)
# Candidate CSV dialects, in priority order.
DIALECTS = (SEMICOLON_DIALECT, COMMA_DIALECT)

_CHARSET_EXPR = "IF(encoding = 'utf-8', 'UTF-8', 'ISO-8859-1')"


def detect_formats(files: DataFrame) -> DataFrame:
    """Detect the ``encoding`` of each ``file_path`` from all its bytes, and its ``separator`` (null if unreadable)."""
    text = col("block").cast("string")
    # Blocks end on line boundaries, so a multi-byte character is never split across blocks.
    is_utf8 = bool_and(is_valid_utf8(text))
    is_ascii = bool_and(length(text) == length("block"))
    encoding = when(~is_utf8, "latin-1").when(is_ascii, "ascii").otherwise("utf-8")
    encodings = stage(
        read_file_blocks(files, SEMICOLON_DIALECT)
        .groupBy("file_path")
        .agg(encoding.alias("encoding"))
    )

    def find_readable_files(dialect: Dialect) -> DataFrame:
        headers = encodings.join(
            read_file_headers(files, dialect).select("file_path", "header"), "file_path"
        )
        valid_headers = with_column_names(
            decode_blocks(headers, expr(_CHARSET_EXPR)), dialect
        ).filter(classify_header() == "read")
        return valid_headers.select(
            "file_path", lit(DIALECTS.index(dialect)).alias("choice")
        )

    separator = lit([dialect.separator for dialect in DIALECTS])[F.min("choice")].alias(
        "separator"
    )
    separators = (
        reduce(DataFrame.union, map(find_readable_files, DIALECTS))
        .groupBy("file_path")
        .agg(separator)
    )
    return encodings.join(separators, "file_path", "left")


def recover_records(files: DataFrame, formats: DataFrame) -> DataFrame:
    """Parse each readable file in its detected format into ``file_path`` and ``COLUMNS``, dropping overlong records."""

    def read_with_dialect(dialect: Dialect) -> DataFrame:
        matching_files = Lookup(
            formats.filter(col("separator") == dialect.separator), "file_path"
        ).join(files)
        blocks = decode_blocks(
            read_file_blocks(matching_files, dialect), expr(_CHARSET_EXPR)
        )
        positions = {name: column_position(name) for name in COLUMNS}
        return drop_overlong_records(
            read_records(
                blocks, ["file_path"], positions, ["REG_ANS", "VL_SALDO_FINAL"], dialect
            )
        )

    return reduce(DataFrame.union, map(read_with_dialect, DIALECTS)).drop("place")


def statement_file_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise all statement files to one UTF-8 layout, and return each file's format and export statistics.

    Writes the ``statements`` CSV export, the ``file_formats`` table and the
    ``unreadable_files`` report. A leading byte order mark is stripped.
    """
    outputs = Outputs(spark, output_dir)
    files = strip_content_prefix(read_statement_files(spark, data_dir), BOM_UTF8)
    with scratch_scope():
        formats = outputs.write_table("file_formats", detect_formats(files))
        outputs.write_table(
            "unreadable_files", formats.filter("separator IS NULL").drop("separator")
        )
        records = recover_records(files, formats)
        outputs.write_csv("statements", records)

    file_stats = (
        outputs.read_csv("statements", records.schema)
        .groupBy("file_path")
        .agg(
            count("*").alias("lines"),
            count("DATA").alias("dated"),
            sum_amounts(parse_amount(col("VL_SALDO_FINAL"))).alias("total"),
            F.sum(length("DESCRICAO")).alias("text_chars"),
        )
    )
    return formats.join(file_stats, "file_path", "left").fillna(0)
