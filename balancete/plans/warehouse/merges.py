"""Merging new registry and statement data into the stored warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, struct

from balancete.functions.amounts import sum_amounts
from balancete.functions.widths import first_width_violation
from balancete.operators.filings import (
    FILING_KEY,
    closing_balance,
    get_latest_files,
    get_filing_lines,
)
from balancete.operators.lookup import Lookup
from balancete.operators.registry import ATTRIBUTE_COLUMNS
from balancete.operators.staging import stage, stage_with_metrics
from balancete.plans.inputs import load_current_insurers
from balancete.plans.warehouse.tables import DIMENSION_COLUMNS, Warehouse
from balancete.sources.tables import read_table

_INSURER_QUARTER_KEY = ["registro_ans", "quarter"]


def upsert_insurers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert insurers into the dimension and return the result with each row's ``change_kind``.

    An incoming insurer overwrites all existing attributes. An existing insurer missing from
    ``incoming`` is ``retained``, because facts may still reference it.
    """
    target = existing.select(
        "registro_ans", "file_path", struct(*ATTRIBUTE_COLUMNS).alias("old")
    )
    source = incoming.select("registro_ans", struct(*ATTRIBUTE_COLUMNS).alias("new"))
    change_kind = expr("""
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
             WHEN old = new THEN 'unchanged' ELSE 'updated' END
    """)
    return (
        target.join(source, "registro_ans", "full")
        .withColumn("merged", coalesce("new", "old"))
        .select(
            "registro_ans", "merged.*", "file_path", change_kind.alias("change_kind")
        )
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current registry into a stored copy of the dimension table, and return that table.

    Insurers with a value that exceeds its column width are quarantined in ``rejected_insurers``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    incoming = load_current_insurers(spark, data_dir).withColumn(
        "reason", first_width_violation(DIMENSION_COLUMNS)
    )
    merged = stage(
        upsert_insurers(warehouse.insurers(), incoming.filter("reason IS NULL"))
    )
    warehouse.replace_insurers(merged)
    warehouse.store.replace("rejected_insurers", incoming.filter("reason IS NOT NULL"))
    warehouse.store.commit()
    return merged.drop("file_path")


def merge_filings(raw_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the facts for each filed insurer and quarter with the positive lines of its latest filing.

    Only the quarter partitions with a filing are rewritten. Filings from insurers missing from the
    dimension are quarantined in ``unknown_filings``. Returns the merged insurer and quarter keys.
    """
    known_keys = warehouse.insurers().selectExpr("registro_ans", "true AS known")
    filings, metrics = stage_with_metrics(
        get_latest_files(raw_lines)
        .select(*FILING_KEY, "quarter", "filed_at")
        .join(known_keys, "registro_ans", "left"),
        quarters=collect_set(expr("IF(known, string(quarter), NULL)")),
    )
    incoming = filings.filter("known")
    affected_quarters = list(metrics["quarters"])

    existing_facts = warehouse.facts().filter(
        col("quarter").cast("string").isin(affected_quarters)
    )
    retained_facts = Lookup(
        incoming.select(*_INSURER_QUARTER_KEY), *_INSURER_QUARTER_KEY
    ).join(existing_facts, "anti")
    lines = get_filing_lines(
        incoming, raw_lines, valor=closing_balance(), descricao_conta=col("descricao")
    )
    new_facts = lines.filter("valor > 0").withColumns(
        {"data_evento": col("quarter"), "id": warehouse.unused_id()}
    )

    warehouse.replace_quarters(
        affected_quarters,
        retained_facts.unionByName(new_facts, allowMissingColumns=True),
    )
    warehouse.store.replace(
        "unknown_filings", filings.filter("known IS NULL").drop("known")
    )
    warehouse.store.commit()
    return incoming.select(*_INSURER_QUARTER_KEY)


def refiling_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and refiled statements into a stored copy of the fact table.

    Returns the merged facts aggregated by insurer and quarter, each labeled as kept, replaced or added.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    previous_facts = warehouse.facts()
    merged_keys = merge_filings(
        read_table(spark, data_dir, "statement_lines"), warehouse
    )

    previous_counts = previous_facts.groupBy(*_INSURER_QUARTER_KEY).count()
    origins = merged_keys.join(
        previous_counts, _INSURER_QUARTER_KEY, "left"
    ).selectExpr(
        *_INSURER_QUARTER_KEY, "IF(count IS NULL, 'added', 'replaced') AS origin"
    )
    return (
        warehouse.facts()
        .groupBy(*_INSURER_QUARTER_KEY)
        .agg(count("*").alias("lines"), sum_amounts("valor").alias("total"))
        .join(origins, _INSURER_QUARTER_KEY, "left")
        .selectExpr(
            *_INSURER_QUARTER_KEY,
            "coalesce(origin, 'kept') AS origin",
            "lines",
            "total"
        )
    )
