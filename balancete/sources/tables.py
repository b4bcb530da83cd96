"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from balancete.sinks.folders import SharedPath
from balancete.sources.file_blocks import list_folder

_INSURER_SCHEMA = "registro_ans string, cnpj string, razao_social string, modalidade string, uf string"

SCHEMAS = {
    "statement_lines": (
        "source_file string, line_no bigint, published_at timestamp_ntz, data_txt string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    ),
    "registry_rows": f"row_no bigint, {_INSURER_SCHEMA}, nome_fantasia string, cidade string, data_registro_ans string",
    "registry_editions": f"edition_date date, row_no bigint, {_INSURER_SCHEMA}",
    "portal_listings": "url string, http_status int, fetched_at timestamp_ntz, html string",
    "portal_files": "url string, http_status int, fetched_at timestamp_ntz, file_bytes binary",
    "statement_files": "file_path string, file_bytes binary",
    "operadoras": _INSURER_SCHEMA,
    "despesas_consolidadas": (
        "id bigint, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string"
    ),
    "load_files": "file_path string, target_table string, file_bytes binary",
    "listing_requests": "request_id bigint, page_no int, page_size int, search_term string",
}

# Approximate micro-batch size per core when a stream processes a backlog of files.
STREAM_BYTES_PER_CORE = 256 * 1024 * 1024

REPARTITION_THRESHOLD_BYTES = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = SharedPath(spark, f"{data_dir}/{table}.parquet")
    return _repartition_if_large_file(
        spark.read.schema(SCHEMAS[table]).parquet(path.uri), path
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream of the files that are added to it."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    df = reader.parquet(f"{data_dir}/{{{table}.parquet}}")
    return _repartition_if_large_file(
        df, SharedPath(spark, f"{data_dir}/{table}.parquet")
    )


def _repartition_if_large_file(df: DataFrame, path: SharedPath) -> DataFrame:
    """Repartition a table of HTML pages or file contents if it is a single large Parquet file.

    Its few, large rows tend to share a single row group, which only one task can read. A table
    stored as a folder of files is already read in parallel.
    """
    has_contents = "file_bytes" in df.columns or "html" in df.columns
    return (
        df.repartition(df.columns[0])
        if has_contents and path.file_size() > REPARTITION_THRESHOLD_BYTES
        else df
    )


def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted statement files from the ``statement_files`` folder, or else the table of that name."""
    folder = SharedPath(spark, f"{data_dir}/statement_files")
    return (
        list_folder(spark, folder.uri)
        if folder.exists()
        else read_table(spark, data_dir, "statement_files")
    )
