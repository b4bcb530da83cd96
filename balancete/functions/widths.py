"""Width checks for the warehouse's text columns, since Parquet doesn't enforce declared widths."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, when

# Maximum length of each warehouse column, in characters.
MAX_COLUMN_WIDTHS = {
    "registro_ans": 20,
    "cnpj": 20,
    "razao_social": 255,
    "modalidade": 100,
    "uf": 2,
    "descricao_conta": 255,
}


def exceeds_max_width(column: str) -> Column:
    """Check whether a value exceeds its column's maximum width. Null input returns null and is not a violation."""
    return length(column) > MAX_COLUMN_WIDTHS[column]


def first_width_violation(columns: Iterable[str]) -> Column:
    """Return ``<column>_width`` for the first column that exceeds its maximum width, or null if none does."""
    return coalesce(
        *(when(exceeds_max_width(column), f"{column}_width") for column in columns)
    )
