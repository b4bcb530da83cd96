"""Ingest statement archives as they are downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from balancete.functions.amounts import sum_positive
from balancete.operators.cleaning import typed_lines
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.archives import unpack_archives
from balancete.sources.portals import select_archive_downloads
from balancete.sources.statements import find_skipped_archives, read_statement_records
from balancete.sources.tables import stream_table
from balancete.streaming.runner import run_stream


def land_archives(archives: DataFrame, store: TableStore) -> None:
    """Append a batch of archives to ``records``, ``quarantine`` and the ``archives`` ingestion log."""
    blocks = unpack_archives(archives)
    with in_background(blocks.sparkSession) as submit:
        submit(store.append, "quarantine", find_skipped_archives(blocks, "url"))
        ingested_records = store.append(
            "records",
            typed_lines(read_statement_records(blocks, "url", "member"), "valor_txt"),
        )

    archive_metrics = ingested_records.groupBy("url").agg(
        count("*").alias("lines"), sum_positive("valor").alias("positive_total")
    )
    ingestion_log = (
        blocks.filter("block_no = 0")
        .select("url", "outcome")
        .join(archive_metrics, "url", "left")
    )
    store.append("archives", ingestion_log.fillna(0))


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack and ingest each downloaded archive exactly once, and return its outcome and metrics."""
    archives = select_archive_downloads(stream_table(spark, data_dir, "portal_files"))
    return run_stream(archives, Outputs(spark, output_dir), land_archives).read(
        "archives"
    )
