"""Deduplicate statement lines and select the latest filing per insurer and quarter.

A *filing* is an insurer's lines in one statement file, for the quarter in the file name. Its
timestamp is that of its newest line. The latest filing for an insurer and quarter fully supersedes
earlier ones; the greater file name wins a tie. Rows with the same file and line number are
duplicate deliveries of one line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_substr, struct

from balancete.functions.amounts import parse_amount, sum_or_zero
from balancete.functions.periods import named_quarter
from balancete.functions.repeats import has_duplicates, bitmap_bucket
from balancete.functions.text import extract_digits, strip
from balancete.operators.lookup import Lookup
from balancete.operators.staging import evaluate_once

FILING_KEY = ("registro_ans", "source_file")


def closing_balance() -> Column:
    """Return a raw line's closing balance, or null if unparseable."""
    return parse_amount(col("vl_saldo_final"))


def opening_balance() -> Column:
    """Return a raw line's opening balance, or null if unparseable."""
    return parse_amount(col("vl_saldo_inicial"))


def account_code() -> Column:
    """Return a raw line's account code without padding or dots. It may be empty or null."""
    return extract_digits("cd_conta_contabil")


def account_group() -> Column:
    """Return the first two digits of a raw line's account code, or null if it has fewer."""
    return regexp_substr(account_code(), lit(r"\A.."))


def select_keyed_lines(
    raw_lines: DataFrame, *raw_columns: str, **values: Column
) -> DataFrame:
    """Select the identifying and given columns of lines with a non-empty insurer key. Duplicates are kept."""
    keyed = evaluate_once(raw_lines, registro_ans=strip("reg_ans"), **values).filter(
        "registro_ans != ''"
    )
    return keyed.select(*FILING_KEY, "line_no", "published_at", *raw_columns, *values)


def select_distinct_lines(raw_lines: DataFrame, **values: Column) -> DataFrame:
    """Like :func:`select_keyed_lines`, but deduplicated."""
    return deduplicate_lines(raw_lines, lambda df: select_keyed_lines(df, **values))


def deduplicate_lines(
    raw_lines: DataFrame, projection: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate lines after applying ``projection``, which must keep the file and line number.

    Duplicates are rare, and deduplicating all lines would shuffle the whole table. A first pass
    therefore finds the line ranges of each file that contain a duplicate line number. Only those
    ranges are shuffled, unless there are too many to broadcast.
    """
    with_range_id = raw_lines.withColumn(
        "stretch", expr("xxhash64(source_file, line_no >> 16)")
    )
    buckets = with_range_id.groupBy("stretch", bitmap_bucket("line_no")).agg(
        has_duplicates("line_no").alias("has_repeats")
    )
    duplicate_ranges = Lookup(
        buckets.filter("has_repeats").select("stretch").distinct(), "stretch"
    )
    if not duplicate_ranges.is_broadcast:
        return projection(raw_lines).distinct()
    unique_lines, candidate_lines = (
        projection(duplicate_ranges.join(with_range_id, how).drop("stretch"))
        for how in ("anti", "semi")
    )
    return unique_lines.union(candidate_lines.distinct())


def aggregate_by_filing(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per filing with ``filed_at``, ``aggregates`` and ``quarter``, skipping files with no quarter."""
    filings = lines.groupBy(*FILING_KEY).agg(
        F.max("published_at").alias("filed_at"), *aggregates
    )
    return evaluate_once(filings, quarter=named_quarter("source_file")).filter(
        "quarter IS NOT NULL"
    )


def keep_latest_filings(filings: DataFrame) -> DataFrame:
    """Keep the latest row of :func:`aggregate_by_filing` for each insurer and quarter.

    Adds ``filings``, the filing count, and ``first_file``, the source file of the earliest filing.
    """
    aggregate_columns = [
        name
        for name in filings.columns
        if name not in (*FILING_KEY, "quarter", "filed_at")
    ]
    return (
        filings.groupBy("registro_ans", "quarter")
        .agg(
            count("*").alias("filings"),
            F.min(struct("filed_at", "source_file"))["source_file"].alias("first_file"),
            F.max(struct("filed_at", "source_file", *aggregate_columns)).alias(
                "latest"
            ),
        )
        .select("registro_ans", "quarter", "filings", "first_file", "latest.*")
    )


def get_latest_files(raw_lines: DataFrame) -> DataFrame:
    """Run :func:`keep_latest_filings` without aggregates. Reads three columns and is unaffected by duplicates."""
    return keep_latest_filings(aggregate_by_filing(select_keyed_lines(raw_lines)))


def get_filing_lines(
    filings: DataFrame, raw_lines: DataFrame, **values: Column
) -> DataFrame:
    """Return :func:`select_distinct_lines` for the given filings, with their ``quarter``."""
    filing_lookup = Lookup(filings.select(*FILING_KEY, "quarter"), *FILING_KEY)
    return filing_lookup.join(
        select_distinct_lines(raw_lines, **values),
        skewed_like=select_keyed_lines(raw_lines),
    )


def aggregate_latest_accounts(raw_lines: DataFrame, **amounts: Column) -> DataFrame:
    """Count ``lines`` and sum ``amounts`` in the latest filings, by insurer, ``quarter`` and ``conta``."""
    lines = get_filing_lines(
        get_latest_files(raw_lines), raw_lines, conta=account_code(), **amounts
    ).filter("conta != ''")
    sums = (sum_or_zero(name).alias(name) for name in amounts)
    return lines.groupBy("registro_ans", "quarter", "conta").agg(
        count("*").alias("lines"), *sums
    )
