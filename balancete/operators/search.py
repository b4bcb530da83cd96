r"""Search names using Perl-style regular expressions stored in a table.

Java's syntax differs from Perl's in POSIX classes, named groups, comments, literal braces and
more, and a pattern taken from a column would be recompiled for every row. Executors therefore use
the ``regex`` package. Matching is case-insensitive, including beyond ASCII, but accent-sensitive.
"""

from __future__ import annotations

import sys
from math import ceil

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode, lit, pmod, sequence

from balancete.operators.staging import stage_with_metrics

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of terms that a task evaluates against its rows.
TERMS_PER_TASK = 200

# Syntax where ``regex`` differs from Perl: \Q...\E literals, the two end anchors, code point escapes,
# and braces that aren't quantifiers. Other escapes are matched so that they are skipped as a unit.
_PERL_ONLY_SYNTAX = regex.compile(
    r"(?s)\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\x\{(?P<code>[0-9A-Fa-f]{1,6})\}|\\[gk][{<](?P<group>\w+)[}>]"
    r"|\\[pPN]\{[^}]*\}|\\.|\{(?!(?:\d+,?\d*|,\d+)\})"
)
_ESCAPE_TRANSLATIONS = {r"\z": r"\Z", r"\Z": r"(?=\n?\Z)", r"\E": "", "{": r"\{"}


def compile_term(term: str) -> regex.Pattern | None:
    """Compile a search term, returning None if it is not a valid regular expression."""

    def translate_syntax(match: regex.Match) -> str:
        if match["quoted"] is not None:
            return regex.escape(match["quoted"])
        if match["code"]:
            return rf"\U{match['code']:0>8}"
        return (
            rf"\g<{match['group']}>"
            if match["group"]
            else _ESCAPE_TRANSLATIONS.get(match[0], match[0])
        )

    try:
        return regex.compile(
            _PERL_ONLY_SYNTAX.sub(translate_syntax, term),
            regex.IGNORECASE | regex.VERSION0,
        )
    except (regex.error, ValueError, KeyError, OverflowError, RecursionError):
        return None


def is_valid_regex(term: Column) -> Column:
    """Return whether ``term`` is a valid regular expression. It must not be null."""

    @arrow_udf("boolean")
    def compiles(terms: pa.Array) -> pa.Array:
        return pa.array(
            [compile_term(text) is not None for text in terms.to_pylist()], pa.bool_()
        )

    return compiles(term)


def matches_term(name: Column, term: str) -> Column:
    """Return whether ``term``, which must be valid, matches anywhere in ``name``. Null names never match."""
    return arrow_udf(lambda names: _match_names(names.to_pylist(), term), "boolean")(
        name
    )


def search_terms(df: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every distinct ``term`` that matches its ``column``. Terms must be valid.

    Terms are hash-partitioned into groups and rows into tiles. Each task evaluates one group against one tile.
    """
    terms, metrics = stage_with_metrics(
        terms.select("term").distinct(), count=count("*")
    )
    n_groups = max(1, ceil(metrics["count"] / TERMS_PER_TASK))
    n_tiles = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def bucket_and_replicate(
        side: DataFrame,
        key: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ) -> DataFrame:
        bucketed = side.withColumn(hash_axis[0], pmod(F.hash(key), lit(hash_axis[1])))
        return bucketed.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )

    def search_tile(tile: pa.Table, group: pa.Table) -> pa.Table:
        tile, names = tile.drop_columns(["_group", "_tile"]), tile[column].to_pylist()
        results = [tile.slice(0, 0).append_column("term", group["term"].slice(0, 0))]
        for term in group["term"]:
            matches = tile.filter(_match_names(names, term.as_py()))
            results.append(matches.append_column("term", pa.repeat(term, len(matches))))
        return pa.concat_tables(results)

    grouped_rows = bucket_and_replicate(
        df, column, ("_tile", n_tiles), ("_group", n_groups)
    ).groupBy("_group", "_tile")
    grouped_terms = bucket_and_replicate(
        terms, "term", ("_group", n_groups), ("_tile", n_tiles)
    ).groupBy("_group", "_tile")
    return grouped_rows.cogroup(grouped_terms).applyInArrow(
        search_tile, df.withColumn("term", lit(None).cast("string")).schema
    )


def _match_names(names: list[str | None], term: str) -> pa.Array:
    pattern = compile_term(term)
    return pa.array(
        [name is not None and pattern.search(name) is not None for name in names],
        pa.bool_(),
    )
