"""Read statement files, in which each record is one account balance of an insurer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from balancete.sources.headed_csv import (
    column_position,
    drop_overlong_records,
    read_records,
    with_column_names,
    with_header,
)

# Maps each output column to its name in a statement file's header.
HEADER_NAMES = {
    "data_txt": "DATA",
    "reg_ans": "REG_ANS",
    "conta": "CD_CONTA_CONTABIL",
    "valor_txt": "VL_SALDO_FINAL",
}
_REQUIRED_COLUMNS = ("reg_ans", "valor_txt")


def _column_positions() -> dict[str, Column]:
    return {column: column_position(name) for column, name in HEADER_NAMES.items()}


def classify_header() -> Column:
    """Return ``read`` if the header's ``names`` include the required columns, or else the skip reason."""
    return (
        when(col("names").isNull(), "empty")
        .when(column_position(HEADER_NAMES["valor_txt"]) == 0, "no_amount")
        .when(column_position(HEADER_NAMES["reg_ans"]) == 0, "no_key")
        .otherwise("read")
    )


def read_all_statement_records(blocks: DataFrame, *file_key: str) -> DataFrame:
    """Parse the files that have a key and an amount column, including records with too many fields."""
    return read_records(blocks, file_key, _column_positions(), _REQUIRED_COLUMNS)


def read_statement_records(blocks: DataFrame, *file_key: str) -> DataFrame:
    """Return the usable records, with ``file_key``, ``data_txt``, ``reg_ans``, ``conta`` and ``valor_txt``."""
    return drop_overlong_records(read_all_statement_records(blocks, *file_key)).drop(
        "place"
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Return each ``file_path`` with its ``outcome`` from :func:`classify_header`."""
    return with_column_names(with_header(files)).select(
        "file_path", classify_header().alias("outcome")
    )


def find_skipped_files(files: DataFrame) -> DataFrame:
    """Return the :func:`classify_files` rows for the files that can't be read."""
    return classify_files(files).filter("outcome != 'read'")


def find_skipped_archives(blocks: DataFrame, *archive_key: str) -> DataFrame:
    """Return the unpacked archives that are unusable or whose member can't be read, with their ``outcome``."""
    outcome = when(col("outcome") == "usable", classify_header()).otherwise(
        col("outcome")
    )
    classified = with_column_names(blocks.filter("block_no = 0")).select(
        *archive_key, "member", outcome.alias("outcome")
    )
    return classified.filter("outcome != 'read'")
