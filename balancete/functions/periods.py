"""Date and quarter helpers. A quarter is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    lit,
    make_date,
    regexp_substr,
    translate,
    trim,
    trunc,
    when,
    year,
)

# Quarter label used in file names and links: 2T2024 is the second quarter (trimestre) of 2024.
QUARTER_NAME_PATTERN = "[1-4][Tt]20[0-9]{2}"

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def named_quarter(name: Column | str) -> Column:
    """Parse the first quarter label in a file name. Returns null if there is none."""
    label = regexp_substr(name, lit(QUARTER_NAME_PATTERN))
    return make_date(
        label.substr(3, 4).cast("int"), label.substr(1, 1).cast("int") * 3 - 2, lit(1)
    )


def format_quarter(date: Column | str) -> Column:
    """Format a date as a quarter label such as ``2T2024``."""
    return concat(F.quarter(date).cast("string"), lit("T"), year(date).cast("string"))


def to_quarter(date: Column | str) -> Column:
    """Truncate a date to the start of its calendar quarter."""
    return trunc(date, "quarter")


def add_quarters(quarter: Column | str, count: int) -> Column:
    """Shift a quarter forward by ``count`` quarters, or backward if ``count`` is negative."""
    return add_months(quarter, 3 * count)


def quarter_index(date: Column | str) -> Column:
    """Return a sequential quarter number, for use in differences and window range frames."""
    return year(date) * 4 + F.quarter(date) - 1


def parse_iso_date(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd``. Returns null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_statement_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` (with an optional time), ``dd/MM/yyyy`` or ``yyyy/MM/dd``. Returns null otherwise."""
    text = trim(text)
    day_first_as_iso = concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return (
        when(
            text.rlike(rf"\A{_YEAR}-\d\d-\d\d(?: {_TIME_OF_DAY})?\z"),
            text.substr(1, 10),
        )
        .when(text.rlike(rf"\A\d\d/\d\d/{_YEAR}\z"), day_first_as_iso)
        .when(text.rlike(rf"\A{_YEAR}/\d\d/\d\d\z"), translate(text, "/", "-"))
        .try_cast("date")
    )
