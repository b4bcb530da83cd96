"""Parse delimited text stored in a column.

Spark's CSV reader takes paths and maps the columns of all files by position. Here the file contents
are column values and each file has its own header, so they are split with built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

# Repeated groups are possessive to avoid backtracking and recursion on long fields.
_QUOTED = '"(?:[^"]+|"")*+"'
_LINE_END = r"(?:\r?\n)"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect with LF or CRLF line endings and optionally double-quoted fields."""

    separator: str

    @property
    def record_pattern(self) -> str:
        """Regex for a non-empty record. Quoting can only begin at the start of a field."""
        return rf'(?:[^"\r\n]+|(?<![^{self.separator}\n]){_QUOTED}|"|\r(?!\n))++'

    @property
    def finished_record_pattern(self) -> str:
        """Regex for a complete record and its line feed. Does not match one truncated at a chunk boundary."""
        return rf'(?:[^"\n]+|(?<![^{self.separator}\n]){_QUOTED}|(?<=[^{self.separator}\n])")*+\n'

    def first_record(self, text: Column) -> Column:
        """Return the first non-empty record, or null if there is none."""
        return regexp_substr(text, lit(self.record_pattern))

    def records(self, text: Column | str, keep_empty: bool = False) -> Column:
        """Split text into an array of records without line endings."""
        if keep_empty:
            return regexp_extract_all(
                text, lit(rf"(?!\z)((?:{self.record_pattern})?+){_LINE_END}?+"), 1
            )
        return regexp_extract_all(text, lit(self.record_pattern), 0)

    def raw_fields(self, record: Column) -> Column:
        """Split a record into an array of fields, preserving their quotes."""
        field_pattern = f"((?:{_QUOTED})?+[^{self.separator}]*){self.separator}"
        quoted_fields = regexp_extract_all(
            concat(record, lit(self.separator)), lit(field_pattern), 1
        )
        return when(record.contains('"'), quoted_fields).otherwise(
            split(record, self.separator)
        )

    def is_well_quoted(self, record: Column) -> Column:
        """Check that every field is either fully quoted or contains no quotes."""
        field_pattern = f'(?:{_QUOTED}|[^"{self.separator}]*+)'
        return record.rlike(
            rf"\A{field_pattern}(?:{self.separator}{field_pattern})*+\z"
        )


SEMICOLON_DIALECT = Dialect(";")
COMMA_DIALECT = Dialect(",")


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a quoted field and unescape its doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
