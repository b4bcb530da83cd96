"""Reading, validation and schema profiling of statement and registry CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from balancete.functions.amounts import zero_if_null
from balancete.operators.ranking import with_position
from balancete.operators.staging import stage
from balancete.sinks.outputs import Outputs
from balancete.sources.headed_csv import (
    split_into_blocks,
    with_column_names,
    with_header,
)
from balancete.sources.registry_files import (
    HEADER_KEYWORDS,
    find_registry_files,
    read_registry_records,
    find_unreadable_registries,
)
from balancete.sources.statements import (
    HEADER_NAMES,
    read_all_statement_records,
    classify_files,
    find_skipped_files,
    read_statement_records,
)
from balancete.sources.tables import read_statement_files, read_table


def statement_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of all statement files, resolving columns from each file's own header.

    Writes the ``skipped_files`` report.
    """
    files = read_statement_files(spark, data_dir)
    Outputs(spark, output_dir).write_table("skipped_files", find_skipped_files(files))
    return read_statement_records(split_into_blocks(files), "file_path")


def statement_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each statement file is readable, with counts of kept, padded and dropped records.

    Writes the report to ``file_report`` and the dropped records to ``dropped_records``.
    """
    outputs = Outputs(spark, output_dir)
    files = read_statement_files(spark, data_dir)
    records = read_all_statement_records(split_into_blocks(files), "file_path")
    # Keep the raw text only for dropped records; the others are just counted.
    staged_records = stage(
        records.selectExpr(
            "file_path", "surplus", "IF(surplus > 0, record, NULL) AS record"
        )
    )
    outputs.write_table("dropped_records", staged_records.filter("surplus > 0"))

    predicates = {
        "kept": "surplus <= 0",
        "padded": "surplus < 0",
        "dropped": "surplus > 0",
    }
    counts = staged_records.groupBy("file_path").agg(
        *(count_if(expr(sql)).alias(name) for name, sql in predicates.items())
    )
    report = (
        classify_files(files)
        .join(counts, "file_path", "left")
        .withColumns(
            {
                name: when(col("outcome") == "read", zero_if_null(name))
                for name in predicates
            }
        )
    )
    return outputs.write_table("file_report", report)


def profile_headers(files: DataFrame) -> DataFrame:
    """Return the distinct statement file headers, with the missing and extra columns of each."""
    expected_columns = list(HEADER_NAMES.values())
    headers = with_column_names(with_header(files)).filter("names IS NOT NULL")
    layouts = headers.groupBy(array_join("names", ";").alias("layout")).agg(
        count("*").alias("files"),
        F.min("file_path").alias("first_file"),
        min_by("names", "file_path").alias("names"),
    )
    return layouts.select(
        "layout",
        "files",
        "first_file",
        array_join(array_except(lit(expected_columns), "names"), ";").alias("missing"),
        array_join(
            F.filter("names", lambda name: ~name.isin(expected_columns)), ";"
        ).alias("extra"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts across statement files to detect schema drift in the source."""
    return profile_headers(read_statement_files(spark, data_dir))


def registry_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of each site's registry file, numbered in file order.

    Writes the ``skipped_sites`` report.
    """
    listings = read_table(spark, data_dir, "portal_listings")
    files = read_table(spark, data_dir, "portal_files")
    registries = stage(find_registry_files(listings, files))
    Outputs(spark, output_dir).write_table(
        "skipped_sites", find_unreadable_registries(registries)
    )
    numbered_records = with_position(
        read_registry_records(registries), ["place"], within=["site"]
    )
    return numbered_records.select(
        "site", col("position").alias("record_no"), *HEADER_KEYWORDS
    )
