"""Jobs that check the key, column width and type constraints of a relational warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from balancete.functions.amounts import zero_if_null, sum_positive
from balancete.functions.text import null_if_empty, strip
from balancete.functions.widths import exceeds_max_width
from balancete.operators.cleaning import typed_lines
from balancete.operators.lookup import Lookup
from balancete.operators.registry import ATTRIBUTE_COLUMNS, clean_registry_keys
from balancete.plans.inputs import load_fact_and_dimension, load_lines_and_insurers
from balancete.sources.tables import read_table


def find_orphan_facts(facts: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return fact rows whose foreign key is missing from the dimension table. Null keys are not violations."""
    insurer_keys = Lookup(insurers.select("registro_ans"), "registro_ans")
    return insurer_keys.join(facts.filter("registro_ans IS NOT NULL"), "anti")


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse fact rows that reference an insurer missing from the dimension table."""
    return find_orphan_facts(*load_fact_and_dimension(spark, data_dir)).select(
        "id", "registro_ans", "data_evento", "valor"
    )


def count_constraint_violations(registry: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return one row per ``rule``, with its ``violations`` and the number of rows ``checked``.

    Each table is first aggregated by key, so the key rules are evaluated once per key.
    """
    registry_key_counts = registry.groupBy(
        null_if_empty(strip("registro_ans")).alias("registro_ans")
    ).agg(
        F.count("*").alias("rows"),
        *(count_if(exceeds_max_width(name)).alias(name) for name in ATTRIBUTE_COLUMNS),
    )
    registry_rules = {
        "key_missing": _row_count_if(expr("registro_ans IS NULL")),
        "key_repeated": expr("IF(registro_ans IS NULL, 0, rows - 1)"),
        "key_width": _row_count_if(exceeds_max_width("registro_ans")),
        **{f"{name}_width": col(name) for name in ATTRIBUTE_COLUMNS},
    }

    lines = typed_lines(raw_lines).withColumnRenamed("descricao", "descricao_conta")
    line_key_counts = lines.groupBy("registro_ans").agg(
        F.count("*").alias("rows"),
        count_if(exceeds_max_width("descricao_conta")).alias("wide_descriptions"),
        expr("count_if(vl_saldo_final IS NOT NULL AND valor IS NULL) AS junk_amounts"),
    )
    known_keys = (
        clean_registry_keys(registry)
        .selectExpr("registro_ans", "true AS known")
        .distinct()
    )
    line_key_counts = line_key_counts.join(known_keys, "registro_ans", "left")
    line_rules = {
        "line_key_width": _row_count_if(exceeds_max_width("registro_ans")),
        "line_key_unknown": _row_count_if(expr("registro_ans != '' AND known IS NULL")),
        "descricao_width": col("wide_descriptions"),
        "amount_type": col("junk_amounts"),
    }
    return _count_rule_violations(registry_key_counts, registry_rules).union(
        _count_rule_violations(line_key_counts, line_rules)
    )


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("rows"))


def _count_rule_violations(
    key_counts: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    counts = {"checked": col("rows"), **rules}
    totals = key_counts.agg(
        *(zero_if_null(F.sum(count)).alias(name) for name, count in counts.items())
    )
    return totals.unpivot("checked", list(rules), "rule", "violations").select(
        "rule", "violations", "checked"
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each warehouse constraint if loaded."""
    registry = read_table(spark, data_dir, "registry_rows")
    lines = read_table(spark, data_dir, "statement_lines")
    return count_constraint_violations(registry, lines)


def explain_unmatched_keys(
    lines: DataFrame, insurers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return keys of parsed lines missing from the current registry, with dropped expenses and diagnostics.

    ``last_listed`` is the date of the latest earlier registry snapshot with the key, which suggests the
    insurer has closed. ``similar_key`` is the smallest registered key that differs only in leading zeros.
    """
    unpadded_key = expr("trim(LEADING '0' FROM registro_ans) AS without_zeros")
    key_totals = (
        lines.filter("registro_ans != ''")
        .groupBy("registro_ans")
        .agg(F.count("*").alias("lines"), sum_positive("valor").alias("positive_total"))
    )
    last_listed = (
        clean_registry_keys(snapshots)
        .groupBy("registro_ans")
        .agg(F.max("edition_date").alias("last_listed"))
    )
    similar_keys = insurers.groupBy(unpadded_key).agg(
        F.min("registro_ans").alias("similar_key")
    )
    return (
        key_totals.join(insurers, "registro_ans", "anti")
        .join(last_listed, "registro_ans", "left")
        .select("*", unpadded_key)
        .join(similar_keys, "without_zeros", "left")
        .drop("without_zeros")
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statement keys that cleaning drops as unknown, with the amount affected and the likely cause."""
    snapshots = read_table(spark, data_dir, "registry_editions")
    return explain_unmatched_keys(*load_lines_and_insurers(spark, data_dir), snapshots)
