"""Maintain each insurer's latest registry record from editions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from balancete.operators.registry import build_master_records
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import stream_table
from balancete.streaming.runner import run_stream


def get_latest_records(editions: DataFrame) -> DataFrame:
    """Return the latest attributes for every key, with the dates of the first and last editions that list it."""
    date_aggregates = F.min("edition_date").alias("first_seen"), F.max(
        "edition_date"
    ).alias("last_seen")
    return build_master_records(
        editions, *date_aggregates, order=struct("edition_date", "row_no")
    )


def stream_registry_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the ``insurers`` table. A late edition never overwrites a newer one."""

    def upsert_batch(updates: DataFrame, store: TableStore) -> None:
        store.upsert("insurers", updates, ["registro_ans"])

    records = get_latest_records(stream_table(spark, data_dir, "registry_editions"))
    return run_stream(records, Outputs(spark, output_dir), upsert_batch).read(
        "insurers"
    )
