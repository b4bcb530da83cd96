"""Column expression helpers for processing an entire text within a single row."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    greatest,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dictionaries as a single literal, which the optimizer parses once."""
    return from_json(
        lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    A projection doesn't guarantee this: the optimizer may inline its expression into a lambda,
    where it is re-evaluated for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, which by default gives its prefix sums.

    The stride doubles on each pass (Hillis-Steele), so n elements take O(n log n) steps. Appending
    to an accumulator would copy it n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def seeded_randint(upper_bound: Column | int, *seeds: Column | str | int) -> Column:
    """Return a deterministic pseudo-random integer in ``[0, upper_bound)``."""
    return pmod(xxhash64(*map(lit, seeds)), lit(upper_bound)).cast("int")


def seeded_choice(choices: Column, *seeds: Column | str | int) -> Column:
    """Return a deterministic pseudo-random element of an array."""
    return choices[seeded_randint(size(choices), *seeds)]
