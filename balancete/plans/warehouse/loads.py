"""Bulk loads of prepared CSV files. Each file is loaded atomically and at most once.

A file's rows are committed together with its entry in ``loaded_files``. Rejected files are
reported in ``refused_files`` and retried on the next run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    when,
)

from balancete.functions.amounts import parse_plain_amount
from balancete.functions.periods import parse_iso_date
from balancete.functions.widths import first_width_violation
from balancete.operators.lookup import Lookup
from balancete.operators.staging import evaluate_once, stage
from balancete.plans.inputs import load_fact_and_dimension
from balancete.plans.warehouse.rankings import write_rankings
from balancete.plans.warehouse.tables import (
    DIMENSION_TABLE,
    DIMENSION_COLUMNS,
    FACT_TABLE,
    LOADED_FILES_TABLE,
    Warehouse,
)
from balancete.sinks.background import in_background
from balancete.sinks.store import TableStore
from balancete.sources.load_files import parse_load_files
from balancete.sources.tables import read_table

_EXPENSE_COLUMNS = ("registro_ans", "data_evento", "valor", "descricao_conta")


def load_insurers(files: DataFrame, warehouse: Warehouse) -> None:
    """Append the valid insurer files to the dimension table.

    A key must not already exist in the table. If several files contain it, the first by path owns it,
    whether or not that file loads, so accepting one file never depends on accepting another.
    """
    files = _filter_unloaded_files(files, warehouse.store)
    records = stage(parse_load_files(files, DIMENSION_COLUMNS))
    row_error = coalesce(
        "fault",
        first_width_violation(DIMENSION_COLUMNS),
        _error_if("registro_ans IS NULL", "key_missing"),
    )

    key_counts = (
        records.dropna(subset="registro_ans")
        .groupBy("registro_ans", "file_path")
        .count()
    )
    key_owners = (
        key_counts.groupBy("registro_ans")
        .agg(F.min("file_path").alias("owner"))
        .join(
            warehouse.insurers().selectExpr("registro_ans", "true AS is_stored"),
            "registro_ans",
            "left",
        )
    )
    key_error = coalesce(
        _error_if("is_stored", "key_taken"),
        _error_if("count > 1", "key_repeated"),
        _error_if("owner != file_path", "key_in_earlier_file"),
    )
    errors = records.select("file_path", row_error.alias("fault")).union(
        Lookup(key_owners, "registro_ans")
        .join(key_counts)
        .select("file_path", key_error)
    )
    warehouse.add_insurers(
        _accept_valid_files(files, errors, warehouse.store, DIMENSION_TABLE).join(
            records
        )
    )
    warehouse.store.commit()


def bulk_load_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the prepared insurer files into a stored copy of the dimension table, and return that table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    load_insurers(_read_files_for_table(spark, data_dir, DIMENSION_TABLE), warehouse)
    return warehouse.insurers()


def load_expenses(files: DataFrame, warehouse: Warehouse) -> None:
    """Append the valid expense files to the fact table, assigning new ids. All fields are nullable."""
    new_id = warehouse.unused_id()
    files = _filter_unloaded_files(files, warehouse.store)
    raw_records = parse_load_files(
        files, ("registro_ans", "date_text", "amount_text", "descricao_conta")
    )
    typed_records = evaluate_once(
        raw_records,
        data_evento=parse_iso_date(col("date_text")),
        valor=parse_plain_amount(col("amount_text")),
    )
    row_error = coalesce(
        "fault",
        _error_if("date_text IS NOT NULL AND data_evento IS NULL", "bad_date"),
        _error_if("amount_text IS NOT NULL AND valor IS NULL", "bad_amount"),
        first_width_violation(["descricao_conta"]),
    )
    records = stage(
        typed_records.select("file_path", *_EXPENSE_COLUMNS, row_error.alias("fault"))
    )

    foreign_keys = records.select("file_path", "registro_ans").dropna().distinct()
    unmatched_keys = Lookup(
        warehouse.insurers().select("registro_ans"), "registro_ans"
    ).join(foreign_keys, "anti")
    errors = records.select("file_path", "fault").union(
        unmatched_keys.select("file_path", lit("key_unknown"))
    )
    warehouse.add_facts(
        _accept_valid_files(files, errors, warehouse.store, FACT_TABLE)
        .join(records)
        .withColumn("id", new_id)
    )
    warehouse.store.commit()


def bulk_load_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the prepared expense files into a stored copy of the fact table, and return the loaded rows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    load_expenses(_read_files_for_table(spark, data_dir, FACT_TABLE), warehouse)
    return (
        warehouse.facts()
        .filter("file_path IS NOT NULL")
        .select("id", "file_path", *_EXPENSE_COLUMNS)
    )


def warehouse_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending insurer files, then the expense files, and compare the three rankings before and after.

    An expense may reference an insurer loaded in the same run. Rankings of the tables in ``data_dir``
    are written to ``old_ranking_<report>``, and rankings after the load to ``ranking_<report>``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with in_background(spark) as submit:
        old_rankings_future = submit(
            write_rankings,
            *load_fact_and_dimension(spark, data_dir),
            warehouse.outputs,
            "old_ranking"
        )
        load_insurers(
            _read_files_for_table(spark, data_dir, DIMENSION_TABLE), warehouse
        )
        load_expenses(_read_files_for_table(spark, data_dir, FACT_TABLE), warehouse)
        new_rankings = write_rankings(
            warehouse.facts(), warehouse.insurers(), warehouse.outputs
        )
    all_rankings = (
        old_rankings_future.result()
        .withColumn("side", lit("old"))
        .union(new_rankings.withColumn("side", lit("new")))
    )
    pivoted = all_rankings.groupBy("report", "subject").pivot("side", ["old", "new"])
    return pivoted.agg(
        F.max("position").alias("position"), F.max("figure").alias("figure")
    )


def _read_files_for_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, "load_files").filter(
        col("target_table") == table
    )


def _error_if(condition: str, error_code: str) -> Column:
    return when(expr(condition), error_code)


def _filter_unloaded_files(files: DataFrame, store: TableStore) -> DataFrame:
    return (
        Lookup(store.read(LOADED_FILES_TABLE), "file_path").join(files, "anti")
        if LOADED_FILES_TABLE in store
        else files
    )


def _accept_valid_files(
    files: DataFrame, errors: DataFrame, store: TableStore, table: str
) -> Lookup:
    """Report files with errors in ``refused_files``, mark the rest as loaded and return a lookup of those valid files."""
    reasons = array_join(sort_array(collect_set("fault")), ", ").alias("reason")
    rejected_files = (
        errors.filter("fault IS NOT NULL")
        .groupBy("file_path")
        .agg(reasons, count("*").alias("faults"))
    )
    store.replace_partitions(
        "refused_files",
        rejected_files.withColumn("target_table", lit(table)),
        "target_table",
        [table],
    )
    valid_files = files.select("file_path").join(
        store.read("refused_files", [table]), "file_path", "anti"
    )
    return Lookup(store.append(LOADED_FILES_TABLE, valid_files), "file_path")
