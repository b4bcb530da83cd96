"""Audits of the raw statement lines: amounts, dates, duplicates and rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from balancete.functions.amounts import zero_if_null, sum_or_zero
from balancete.functions.periods import named_quarter, parse_statement_date, to_quarter
from balancete.functions.repeats import bitmap_bit, bitmap_bucket
from balancete.operators.cleaning import (
    enrich,
    line_outcome,
    build_insurer_lookup,
    typed_lines,
)
from balancete.operators.filings import closing_balance
from balancete.operators.staging import evaluate_once
from balancete.plans.inputs import load_current_insurers
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table

_CONTENT_COLUMNS = (
    "data_txt",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)


def classify_amounts(raw_lines: DataFrame) -> DataFrame:
    """Parse each closing balance and set ``outcome`` to ``ok``, ``missing`` or ``junk``; the last two yield 0."""
    outcome = expr(
        "CASE WHEN vl_saldo_final IS NULL THEN 'missing' WHEN valor IS NULL THEN 'junk' ELSE 'ok' END"
    )
    parsed = evaluate_once(raw_lines, valor=closing_balance())
    return parsed.select(
        "source_file",
        "line_no",
        zero_if_null("valor").alias("valor"),
        outcome.alias("outcome"),
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amount as a decimal, with its parse status."""
    return classify_amounts(read_table(spark, data_dir, "statement_lines"))


def check_dates(raw_lines: DataFrame) -> DataFrame:
    """Classify each distinct line date in a file as earlier than, within or later than the file's quarter."""
    # A file has few distinct date strings, so aggregate before parsing.
    raw_date_counts = raw_lines.groupBy("source_file", "data_txt").count()
    date_counts = raw_date_counts.groupBy(
        "source_file", parse_statement_date(col("data_txt")).alias("own_date")
    ).agg(F.sum("count").alias("lines"))
    line_quarter = to_quarter("own_date")
    file_quarter = col("quarter")
    status = (
        when(line_quarter < file_quarter, "earlier")
        .when(line_quarter == file_quarter, "within")
        .when(line_quarter > file_quarter, "later")
    )
    return date_counts.withColumn("quarter", named_quarter("source_file")).select(
        "source_file",
        "own_date",
        "quarter",
        status.otherwise("unknown").alias("verdict"),
        "lines",
    )


def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter in each file's name with the dates on its lines."""
    return check_dates(read_table(spark, data_dir, "statement_lines"))


def count_duplicates(raw_lines: DataFrame) -> DataFrame:
    """Count duplicate lines per file and compute how much they overstate its positive amounts.

    A line is ``redelivered`` if its line number repeats, and ``reentered`` if its content repeats
    under another line number. Content columns are shuffled once, and line numbers only as bitmaps.
    """
    content_counts = raw_lines.groupBy("source_file", *_CONTENT_COLUMNS).count()
    duplicate_amount = when(
        col("count") > 1, greatest(closing_balance(), lit(0)) * (col("count") - 1)
    )
    file_stats = content_counts.groupBy("source_file").agg(
        F.sum("count").alias("lines"),
        count("*").alias("contents"),
        sum_or_zero(duplicate_amount).alias("overstated"),
    )
    bitmaps = raw_lines.groupBy("source_file", bitmap_bucket("line_no")).agg(
        bit_or(bitmap_bit("line_no")).alias("bits")
    )
    distinct_line_counts = bitmaps.groupBy("source_file").agg(
        F.sum(bit_count("bits")).alias("numbers")
    )
    return file_stats.join(distinct_line_counts, "source_file").selectExpr(
        "source_file",
        "lines",
        "lines - numbers AS redelivered",
        "numbers - contents AS reentered",
        "overstated",
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered and re-entered lines overstate each file's amounts."""
    return count_duplicates(read_table(spark, data_dir, "statement_lines"))


def cleaning_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report line counts and amounts per file and cleaning outcome: summarised, or the reason for rejection.

    Writes the report to ``reconciliation``, and the rejected lines, with their raw fields and
    outcome (``fate``), to ``quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    raw_lines = read_table(spark, data_dir, "statement_lines")
    insurers = build_insurer_lookup(load_current_insurers(spark, data_dir))
    lines = enrich(typed_lines(raw_lines), insurers).withColumn("fate", line_outcome())
    rejected_lines = lines.filter("fate != 'summarised'").select(
        *raw_lines.columns, "fate"
    )
    outcome_totals = lines.groupBy("source_file", "fate").agg(
        count("*").alias("lines"), sum_or_zero("valor").alias("amount")
    )
    with in_background(spark) as submit:
        submit(outputs.write_table, "quarantine", rejected_lines)
        return outputs.write_table("reconciliation", outcome_totals)
