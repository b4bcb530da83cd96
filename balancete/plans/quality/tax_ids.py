"""Data quality checks on the registry's company tax ids (CNPJ)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by, when

from balancete.functions.amounts import sum_amounts, sum_or_zero
from balancete.functions.tax_ids import cnpj_validation_status, valid_cnpj_digits
from balancete.functions.text import extract_digits, null_if_empty, strip
from balancete.operators.cleaning import aggregate_expenses_by_insurer, with_cnpj_flag
from balancete.operators.staging import evaluate_once
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sources.tables import read_table


def flag_tax_ids(registry: DataFrame) -> DataFrame:
    """Return the tax id digits, a validity flag and the validation status for each registry row."""
    validated = registry.select(
        "row_no",
        extract_digits("cnpj").alias("digits"),
        cnpj_validation_status("cnpj").alias("reason"),
    )
    return validated.selectExpr(
        "row_no", "digits", "reason = 'ok' AS cnpj_valido", "reason"
    )


def cnpj_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each registry row by whether its tax id has valid check digits."""
    return flag_tax_ids(read_table(spark, data_dir, "registry_rows"))


def find_shared_tax_ids(registry: DataFrame) -> DataFrame:
    """Return valid tax ids that have multiple keys or names, with their latest name. Superseded rows count too."""
    valid_rows = evaluate_once(registry, digits=valid_cnpj_digits("cnpj")).filter(
        "digits IS NOT NULL"
    )
    return (
        valid_rows.groupBy("digits")
        .agg(
            count_distinct(null_if_empty(strip("registro_ans"))).alias("key_count"),
            count_distinct(null_if_empty(strip("razao_social"))).alias("name_count"),
            max_by("razao_social", "row_no").alias("current_name"),
        )
        .filter("key_count > 1 OR name_count > 1")
    )


def cnpj_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax ids that appear in the registry under multiple names or keys."""
    return find_shared_tax_ids(read_table(spark, data_dir, "registry_rows"))


def invalid_tax_id_exposure_by_state(
    lines: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Aggregate insurer counts and expenses by state, both overall and for invalid or missing tax ids."""
    insurer_expenses = aggregate_expenses_by_insurer(
        lines, with_cnpj_flag(insurers), sum_amounts("valor").alias("spent")
    )
    is_invalid = ~col("cnpj_valido")
    state_metrics = insurer_expenses.groupBy("uf").agg(
        count("*").alias("insurers"),
        count_if(is_invalid).alias("invalid_insurers"),
        sum_amounts("spent").alias("total"),
        sum_or_zero(when(is_invalid, col("spent"))).alias("invalid_total"),
    )
    return state_metrics.selectExpr(
        "*", "double(invalid_total) / double(total) AS invalid_share"
    )


def invalid_cnpj_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each state's expenses that comes from insurers with an invalid tax id."""
    return invalid_tax_id_exposure_by_state(*load_lines_and_insurers(spark, data_dir))
