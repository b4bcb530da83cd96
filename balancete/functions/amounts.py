"""Parsing, arithmetic and formatting for monetary amounts, always as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    greatest,
    lit,
    replace,
    translate,
    when,
)

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(20,2)"
PERCENT_TYPE = "decimal(25,2)"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_amount(text: Column) -> Column:
    """Parse a Brazilian-format amount such as ``1.234,56``, rounding half away from zero to cents.

    A dot is never a decimal separator, so ``12.50`` is 1250. Returns null for null input,
    non-numeric text, and magnitudes of 10^13 or more.
    """
    normalized = replace(replace(text, lit(".")), lit(","), lit("."))
    decimal_value = normalized.try_cast(AMOUNT_TYPE)
    # Check the magnitude first: an extreme exponent would make the decimal cast expand a huge power of ten.
    magnitude = F.abs(normalized.try_cast("double"))
    scientific_value = when(magnitude < 1e-3, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e14, decimal_value
    )
    # The cast validates the syntax itself, but would also accept non-ASCII digits.
    return when(text.rlike(r"\A[-+0-9.,\s]*+\z"), decimal_value).when(
        normalized.rlike(rf"\A\s*{_NUMBER_PATTERN}[eE][+-]?[0-9]+\s*\z"),
        scientific_value,
    )


def parse_plain_amount(text: Column) -> Column:
    """Parse a dot-decimal number with no surrounding characters. Returns null if invalid or out of range."""
    return when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast(AMOUNT_TYPE))


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return zero_if_null(sum_amounts(amount))


def sum_positive(amount: Column | str) -> Column:
    """Return the exact sum of a group's positive amounts, or 0 if it has none."""
    return sum_amounts(greatest(amount, lit(0)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimals. Returns null unless the denominator is positive.

    Spark's decimal division already rounds, and double rounding can be off by a cent.
    Subtracting the remainder first makes the division exact.
    """
    scaled_numerator = numerator * 200 + when(numerator < 0, -denominator).otherwise(
        denominator
    )
    divisor = denominator * Decimal(2)
    return when(
        denominator > 0,
        (scaled_numerator - scaled_numerator % divisor) / (divisor * 100),
    )


def growth_percent(previous: Column, current: Column) -> Column:
    """Return the percentage change to two decimals, or null unless ``previous`` is positive."""
    return rounded_ratio((current - previous) * 100, previous).cast(PERCENT_TYPE)


def format_reais(amount: Column | str) -> Column:
    """Format an amount as ``R$ 1.234,50``, regardless of the system locale."""
    return concat(lit("R$ "), translate(format_number(amount, 2), ",.", ".,"))
