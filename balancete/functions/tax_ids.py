"""Check-digit validation for the CNPJ, Brazil's 14-digit company tax ID."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from balancete.functions.text import extract_digits

# Modulo-11 weights for the two check digits, from left to right.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

ROOT_DIGITS = 8


def _check_digit_mismatch_sql(weights: tuple[int, ...]) -> str:
    """Build a SQL predicate that is true if the digit after the weighted digits is not their check digit."""
    weighted_sum = " + ".join(
        f"{weight} * int(substr(digits, {pos}, 1))"
        for pos, weight in enumerate(weights, 1)
    )
    return f"int(substr(digits, {len(weights) + 1}, 1)) != pmod(-({weighted_sum}), 11) % 10"


def cnpj_validation_status(column: str) -> Column:
    """Return the first validation check a CNPJ fails, or ``ok``. Only ASCII digits are considered."""
    # The single-element transform binds the digits to a variable so they are extracted only once.
    return expr(f"""
        transform(array(regexp_replace(`{column}`, '[^0-9]+', '')), digits -> CASE
            WHEN digits IS NULL THEN 'missing'
            WHEN length(digits) != 14 THEN 'length'
            WHEN digits = repeat(left(digits, 1), 14) THEN 'all_equal'
            WHEN {_check_digit_mismatch_sql(FIRST_CHECK_WEIGHTS)} THEN 'first_check'
            WHEN {_check_digit_mismatch_sql(SECOND_CHECK_WEIGHTS)} THEN 'second_check'
            ELSE 'ok'
        END)[0]
    """)


def is_valid_cnpj(column: str) -> Column:
    """Check whether a CNPJ passes validation. Never returns null."""
    return cnpj_validation_status(column) == "ok"


def valid_cnpj_digits(column: str) -> Column:
    """Return the 14 digits of a CNPJ, or null if it is invalid."""
    return when(is_valid_cnpj(column), extract_digits(column))


def cnpj_root(column: str) -> Column:
    """Return the CNPJ prefix shared by all branches of a company, or null if the CNPJ is invalid."""
    return valid_cnpj_digits(column).substr(1, ROOT_DIGITS)
