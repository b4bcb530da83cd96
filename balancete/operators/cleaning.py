"""Parse, enrich and consolidate raw statement lines into expenses.

A *parsed line* is a raw line plus ``registro_ans``, its trimmed join key, and ``valor``, its closing
balance as a decimal (null if unparseable). It is an *expense* if that amount is positive and the
insurer is known. Lines are not filtered by account.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from balancete.functions.amounts import parse_amount
from balancete.functions.tax_ids import is_valid_cnpj
from balancete.functions.text import strip
from balancete.operators.lookup import Lookup
from balancete.operators.staging import evaluate_once

# Default attribute values for insurers that are missing from the registry.
PLACEHOLDERS = {
    "cnpj": "00000000000000",
    "razao_social": "DESCONHECIDO",
    "uf": "ND",
    "modalidade": "ND",
}

# The line outcomes that count as expenses.
EXPENSE_OUTCOMES = ("no_name_or_state", "summarised")


def typed_lines(
    raw_lines: DataFrame, amount_column: str = "vl_saldo_final"
) -> DataFrame:
    """Add ``registro_ans`` and ``valor`` to raw lines."""
    return evaluate_once(
        raw_lines, registro_ans=strip("reg_ans"), valor=parse_amount(col(amount_column))
    )


def has_placeholder_name() -> Column:
    """Return whether the insurer's name is the placeholder for unknown insurers. False for a null name."""
    return col("razao_social").eqNullSafe(PLACEHOLDERS["razao_social"])


def with_cnpj_flag(insurers: DataFrame) -> DataFrame:
    """Add ``cnpj_valido``. Flagging insurers rather than lines validates each tax id only once."""
    return insurers.withColumn("cnpj_valido", is_valid_cnpj("cnpj"))


def build_known_insurer_lookup(
    insurers: DataFrame, within: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of insurers without the placeholder name, keyed by ``within`` and ``registro_ans``."""
    return Lookup(insurers.filter(~has_placeholder_name()), *within, "registro_ans")


def consolidate(lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Filter parsed lines to expenses and join all columns of the insurer's master record."""
    return build_known_insurer_lookup(insurers).join(lines.filter("valor > 0"))


def aggregate_expenses_by_insurer(
    lines: DataFrame,
    insurers: DataFrame,
    *aggregates: Column,
    by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate the expenses in parsed lines by insurer and ``by``, then join the master record.

    Aggregating before the join avoids shuffling individual lines and keeps large insurers from
    causing skew.
    """
    aggregated = lines.filter("valor > 0").groupBy("registro_ans", *by).agg(*aggregates)
    return aggregated.join(insurers.filter(~has_placeholder_name()), "registro_ans")


def build_insurer_lookup(insurers: DataFrame) -> Lookup:
    """Build the lookup of master records used by :func:`enrich`."""
    return Lookup(
        with_cnpj_flag(insurers).withColumn("matched", lit(True)), "registro_ans"
    )


def enrich(lines: DataFrame, insurers: Lookup) -> DataFrame:
    """Add ``matched``, the insurer attributes and ``cnpj_valido`` to every parsed line.

    Only unmatched lines get placeholders. Null attributes of a matched insurer stay null.
    """
    joined = insurers.join(lines, "left").fillna(
        {"matched": False, "cnpj_valido": False}
    )
    return joined.withColumns(
        {
            name: when(col("matched"), col(name)).otherwise(value)
            for name, value in PLACEHOLDERS.items()
        }
    )


def line_outcome() -> Column:
    """Return the first reason an enriched line is excluded from the summary, or ``summarised``."""
    return (
        when(~col("matched"), "unknown_insurer")
        .when(has_placeholder_name(), "placeholder_name")
        .when(expr("valor IS NULL"), "bad_amount")
        .when(expr("valor <= 0"), "not_positive")
        .when(expr("razao_social IS NULL OR uf IS NULL"), "no_name_or_state")
        .otherwise("summarised")
    )
