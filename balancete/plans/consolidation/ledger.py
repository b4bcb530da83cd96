"""Merge statements from all channels into one ledger, keeping one filing per insurer and quarter.

A *delivery* is a source file of the raw lines, a downloaded archive or an extracted file. Its quarter
is parsed from the last segment of its path. A *filing* is one insurer's records in one delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from balancete.functions.amounts import sum_or_zero
from balancete.functions.periods import named_quarter
from balancete.operators.cleaning import typed_lines
from balancete.operators.filings import deduplicate_lines
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage, stage_partitioned
from balancete.plans.inputs import load_current_insurers
from balancete.session import with_defaults
from balancete.sinks.background import in_background
from balancete.sinks.folders import scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sources.archives import unpack_archives
from balancete.sources.headed_csv import split_into_blocks
from balancete.sources.portals import select_archive_downloads
from balancete.sources.statements import (
    HEADER_NAMES,
    find_skipped_archives,
    find_skipped_files,
    read_statement_records,
)
from balancete.sources.tables import read_statement_files, read_table

# Ordered from lowest to highest priority.
CHANNELS = ("file", "archive", "lines")

_FILING_KEY = ("registro_ans", "quarter", "channel", "delivery")

# Spark sorts a task's rows for a partitioned write, unless it may keep more files open than there are partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def select_preferred_filings(records: DataFrame) -> DataFrame:
    """Select one filing per insurer and quarter, with counts of all ``filings`` and of ``disagreeing`` ones.

    Filings are ranked by channel priority, then delivery time, then delivery name, all descending.
    A filing disagrees if its total differs from that of the selected filing.
    """
    filings = records.groupBy(*_FILING_KEY).agg(
        F.max("delivered_at").alias("delivered_at"),
        count("*").alias("lines"),
        sum_or_zero("valor").alias("total"),
    )
    priority = array_position(lit(list(CHANNELS)), col("channel"))
    by_total = filings.groupBy("registro_ans", "quarter", "total").agg(
        F.max(
            struct(priority, "delivered_at", "delivery", "channel", "lines", "total")
        ).alias("best"),
        count("*").alias("alike"),
    )
    preferred_filings = by_total.groupBy("registro_ans", "quarter").agg(
        F.max("best").alias("best"),
        F.sum("alike").alias("filings"),
        max_by("alike", "best").alias("agreeing"),
    )
    filing_columns = (
        f"best.{name}" for name in ("channel", "delivery", "lines", "total")
    )
    return preferred_filings.selectExpr(
        "registro_ans",
        "quarter",
        *filing_columns,
        "filings",
        "filings - agreeing AS disagreeing",
    )


def deliveries_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge raw lines, archives and extracted files into one ledger and return the selected filings.

    Writes their lines as ``ledger``, partitioned by quarter; the records without a quarter or a
    registered insurer as ``quarantine``; and the reports ``skipped_archives`` and ``skipped_files``.
    """
    outputs = Outputs(spark, output_dir)
    files = read_statement_files(spark, data_dir)
    with scratch_scope(), in_background(spark) as submit:
        submit(outputs.write_table, "skipped_files", find_skipped_files(files))
        blocks = unpack_archives(
            select_archive_downloads(
                read_table(spark, data_dir, "portal_files"), "fetched_at"
            )
        )
        submit(
            outputs.write_table,
            "skipped_archives",
            find_skipped_archives(blocks, "url"),
        )
        records = _union_channel_records(
            read_table(spark, data_dir, "statement_lines"), blocks, files
        )
        staged = _stage_by_rejection_reason(
            records, load_current_insurers(spark, data_dir).select("registro_ans")
        )
        submit(outputs.write_table, "quarantine", staged.filter("reason IS NOT NULL"))

        valid_records = staged.filter("reason IS NULL").drop("reason")
        preferred_filings = outputs.write_table(
            "filings", select_preferred_filings(valid_records)
        )
        lines = Lookup(preferred_filings.select(*_FILING_KEY), *_FILING_KEY).join(
            valid_records, "semi"
        )
        outputs.write_table(
            "ledger",
            lines.select(*_FILING_KEY, "data_txt", "conta", "valor"),
            partition_by=["quarter"],
        )
    return preferred_filings


def _stage_by_rejection_reason(
    records: DataFrame, insurer_keys: DataFrame
) -> DataFrame:
    """Stage the records partitioned by rejection ``reason``, which is null for valid records."""
    insurer_lookup = Lookup(
        insurer_keys.withColumn("is_registered", lit(True)), "registro_ans"
    )
    # A non-broadcast lookup scans the records twice, so stage them first to avoid repeating the expensive parsing.
    joined = insurer_lookup.join(
        records if insurer_lookup.is_broadcast else stage(records), "left"
    )
    reason = when(isnull("quarter"), "no_quarter").when(
        isnull("is_registered"), "unknown_insurer"
    )
    with with_defaults(records.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        return stage_partitioned(
            joined.select(*records.columns, reason.alias("reason")), "reason"
        )


def _union_channel_records(
    raw_lines: DataFrame, archive_blocks: DataFrame, files: DataFrame
) -> DataFrame:
    """Union and parse the records of all channels, adding ``channel``, ``delivery``, ``delivered_at`` and ``quarter``."""

    def with_source_metadata(
        records: DataFrame, channel: str, delivery_expr: str, delivered_at_expr: str
    ) -> DataFrame:
        source_columns = (
            f"'{channel}' AS channel",
            f"{delivery_expr} AS delivery",
            f"{delivered_at_expr} AS delivered_at",
        )
        return records.selectExpr(*source_columns, *HEADER_NAMES)

    lines = deduplicate_lines(
        raw_lines, lambda df: df.drop("descricao", "vl_saldo_inicial")
    )
    renamed = lines.withColumnsRenamed(
        {"cd_conta_contabil": "conta", "vl_saldo_final": "valor_txt"}
    )
    records = (
        with_source_metadata(renamed, "lines", "source_file", "published_at")
        .union(
            with_source_metadata(
                read_statement_records(archive_blocks, "url", "fetched_at"),
                "archive",
                "url",
                "fetched_at",
            )
        )
        .union(
            with_source_metadata(
                read_statement_records(split_into_blocks(files), "file_path"),
                "file",
                "file_path",
                "NULL",
            )
        )
    )
    quarter = named_quarter(substring_index("delivery", "/", -1))
    return typed_lines(records, "valor_txt").withColumn("quarter", quarter)
