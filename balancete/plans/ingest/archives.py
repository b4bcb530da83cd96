"""Validation of downloaded archives and ingestion of their records."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from balancete.functions.amounts import zero_if_null, sum_amounts
from balancete.functions.periods import named_quarter, parse_statement_date
from balancete.operators.cleaning import typed_lines
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage, stage_with_metrics
from balancete.sinks.background import in_background
from balancete.sinks.folders import scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.archives import inspect_archives, unpack_archives
from balancete.sources.portals import (
    find_archive_links,
    select_archive_downloads,
    with_file_bytes,
)
from balancete.sources.statements import find_skipped_archives, read_statement_records
from balancete.sources.tables import read_table

# Minimum default group size: the number of archives per cluster core that a backfill ingests per commit.
GROUP_ARCHIVES_PER_CORE = 64
# Each group costs a scan of the downloads and several Spark jobs, so a longer backlog gets larger groups, not more.
MAX_GROUPS = 8

_ARCHIVE_KEY = ["site", "link"]


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded archive is usable and which member contains its data."""
    return inspect_archives(
        select_archive_downloads(read_table(spark, data_dir, "portal_files"))
    )


def zip_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and return the statement records of all downloaded archives.

    Writes the ``archive_records`` table and the ``skipped_archives`` report.
    """
    outputs = Outputs(spark, output_dir)
    with scratch_scope(), in_background(spark) as submit:
        blocks = unpack_archives(
            select_archive_downloads(read_table(spark, data_dir, "portal_files"))
        )
        submit(
            outputs.write_table,
            "skipped_archives",
            find_skipped_archives(blocks, "url"),
        )
        return outputs.write_table(
            "archive_records", read_statement_records(blocks, "url", "member")
        )


def ingest_new_archives(
    links: DataFrame, files: DataFrame, store: TableStore, group_size: int | None = None
) -> None:
    """Incrementally ingest unprocessed archives as typed lines partitioned by quarter.

    Archives are processed in groups of ``group_size``; the default yields at most ``MAX_GROUPS``
    groups. A group's lines and its ``finished_archives`` entries are committed atomically, so an
    interrupted run loses at most one group's work and no archive is ingested twice. Unusable
    links are written to ``unusable_links`` and retried on the next run.
    """
    pending = links.select(*_ARCHIVE_KEY).distinct()
    if "finished_archives" in store:
        pending = pending.join(store.read("finished_archives"), _ARCHIVE_KEY, "anti")
    pending, metrics = stage_with_metrics(pending, count=count("*"))
    min_group_size = (
        GROUP_ARCHIVES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    group_size = group_size or max(min_group_size, ceil(metrics["count"] / MAX_GROUPS))
    group_col = F.ceil(col("position") / group_size).alias("group")
    grouped_links = stage(
        with_position(pending, ["link", "site"]).select(*_ARCHIVE_KEY, group_col)
    )
    link_ranges = (
        grouped_links.groupBy("group").agg(F.min("link"), F.max("link")).collect()
    )

    store.forget("unusable_links")
    for group_id, min_link, max_link in sorted(link_ranges) or [(0, "", "")]:
        with scratch_scope():
            # The URL range predicate lets the scan skip the downloads of other groups.
            files_in_range = files.filter(col("url").between(min_link, max_link))
            _land(
                grouped_links.filter(col("group") == group_id).drop("group"),
                files_in_range,
                store,
            )
            store.commit()


def _land(links: DataFrame, files: DataFrame, store: TableStore) -> None:
    links_with_quarter = links.withColumn(
        "quarter", named_quarter(substring_index("link", "/", -1))
    )
    blocks = unpack_archives(with_file_bytes(links_with_quarter, files))
    lines = typed_lines(
        read_statement_records(blocks, *_ARCHIVE_KEY, "quarter"), "valor_txt"
    ).select(
        *_ARCHIVE_KEY,
        "quarter",
        "registro_ans",
        parse_statement_date(col("data_txt")).alias("data"),
        "conta",
        "valor"
    )
    appended_lines = store.append("lines", lines, partition_by="quarter")

    archive_stats = appended_lines.groupBy(*_ARCHIVE_KEY).agg(
        count("*").alias("lines"), sum_amounts("valor").alias("total")
    )
    archive_outcomes = blocks.filter("block_no = 0")
    finished_archives = (
        archive_outcomes.filter("outcome = 'usable'")
        .join(archive_stats, _ARCHIVE_KEY, "left")
        .select(
            *_ARCHIVE_KEY,
            "quarter",
            zero_if_null("lines").alias("lines"),
            zero_if_null("total").alias("total")
        )
    )
    store.append("finished_archives", finished_archives)
    store.append(
        "unusable_links",
        archive_outcomes.filter("outcome != 'usable'").select(*_ARCHIVE_KEY, "outcome"),
    )


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group_size: int | None = None,
) -> DataFrame:
    """Ingest every usable archive from each site's three latest years, skipping those already ingested.

    Returns the ``finished_archives`` table, with the line count and total of each archive.
    """
    store = Outputs(spark, output_dir).open_store()
    links = find_archive_links(read_table(spark, data_dir, "portal_listings"))
    ingest_new_archives(
        links, read_table(spark, data_dir, "portal_files"), store, group_size
    )
    return store.read("finished_archives")
