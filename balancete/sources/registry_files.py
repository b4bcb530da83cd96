"""Read the portals' registry files, whose headers have no fixed schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from balancete.sources.headed_csv import (
    column_position_containing,
    split_into_blocks,
    drop_overlong_records,
    read_records,
    with_column_names,
    with_header,
)
from balancete.sources.portals import find_registry_links, with_file_bytes

# Maps each output column to the keyword that identifies it in a registry file's header.
HEADER_KEYWORDS = {
    "registro_ans": "REGISTRO",
    "cnpj": "CNPJ",
    "razao_social": "RAZAO",
    "uf": "UF",
    "modalidade": "MODALIDADE",
}


def find_registry_files(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per ``site`` with the ``link`` and ``file_bytes`` of its registry; both may be null."""
    return with_file_bytes(find_registry_links(listings).select("site", "link"), files)


def read_registry_records(registry_files: DataFrame) -> DataFrame:
    """Parse the registry files that have all five columns into records, including ``site`` and ``place``."""
    columns = {
        column: column_position_containing(keyword)
        for column, keyword in HEADER_KEYWORDS.items()
    }
    return drop_overlong_records(
        read_records(
            split_into_blocks(registry_files), ["site"], columns, required=list(columns)
        )
    )


def find_unreadable_registries(registry_files: DataFrame) -> DataFrame:
    """Return the ``site``, ``link`` and failure ``reason`` of each registry that can't be read."""
    missing_columns = concat_ws(
        ", ",
        *(
            when(column_position_containing(keyword) == 0, keyword)
            for keyword in HEADER_KEYWORDS.values()
        )
    )
    reason = (
        when(col("link").isNull(), "no_link")
        .when(col("file_bytes").isNull(), "not_fetched")
        .when(col("names").isNull(), "empty")
        .when(missing_columns != "", concat(lit("no_column: "), missing_columns))
    )
    classified = with_column_names(with_header(registry_files)).select(
        "site", "link", reason.alias("reason")
    )
    return classified.filter("reason IS NOT NULL")
