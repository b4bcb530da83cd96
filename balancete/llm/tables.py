"""Readers for the text tables. Each table is a Parquet file or directory named ``<table>.parquet`` in a data directory.

``documents`` has ``doc_id``, ``text`` and ``source``; ``benchmark`` has ``item_id`` and ``text``;
``pages`` has ``page_id`` and ``url``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from balancete.sinks.folders import SharedPath
from balancete.sources.tables import REPARTITION_THRESHOLD_BYTES


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_table_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a digest of the names, sizes and modification times of a table's files, without reading any data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    files_df = (
        spark.read.schema(StructType())
        .parquet(f"{data_dir}/{table}.parquet")
        .select(*metadata_cols)
        .distinct()
    )
    file_count, digest = files_df.agg(
        count("*"), F.hex(bit_xor(xxhash64(*files_df.columns)))
    ).first()
    return f"{table}: {file_count} files, digest {digest or 0}"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is one large file that could end up in a single task."""
    docs = read_text_table(spark, data_dir, "documents")
    is_single_large_file = (
        SharedPath(spark, f"{data_dir}/documents.parquet").file_size()
        > REPARTITION_THRESHOLD_BYTES
    )
    return docs.repartition("doc_id") if is_single_large_file else docs
