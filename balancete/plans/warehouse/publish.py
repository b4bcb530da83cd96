"""Build the warehouse's dimension, fact and summary tables from raw statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    length,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    when,
)

from balancete.functions.amounts import AMOUNT_TYPE, rounded_ratio
from balancete.functions.periods import named_quarter
from balancete.functions.repeats import has_duplicates, bitmap_bucket
from balancete.functions.statistics import (
    merge_moments,
    moment_aggregates,
    stddev_from_moments,
)
from balancete.functions.widths import (
    MAX_COLUMN_WIDTHS,
    exceeds_max_width,
    first_width_violation,
)
from balancete.operators.cleaning import consolidate
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage_with_metrics
from balancete.operators.summary import GROUP_COLUMNS
from balancete.plans.inputs import load_lines_and_insurers
from balancete.plans.warehouse.rankings import write_rankings
from balancete.plans.warehouse.tables import (
    DIMENSION_TABLE,
    FACT_TABLE,
    FACT_COLUMNS,
    LOADED_FILES_TABLE,
    SUMMARY_TABLE,
    Warehouse,
)
from balancete.sinks.background import in_background


class IntegrityError(ValueError):
    """Raised when the tables being published violate a key constraint."""


def publish(lines: DataFrame, insurers: DataFrame, warehouse: Warehouse) -> None:
    """Validate key constraints and replace the dimension, fact and summary tables in one commit.

    Each fact row is dated by the quarter in its source file name. Oversized strings are reported in
    the ``wide_values`` table, never truncated. Previous bulk loads are discarded and can be rerun.
    """
    dimension = warehouse.replace_insurers(insurers)
    expenses = consolidate(
        lines, dimension.select("registro_ans", "razao_social")
    ).select(
        "registro_ans",
        named_quarter("source_file").alias("data_evento"),
        "valor",
        col("descricao").alias("descricao_conta"),
    )
    # Range partitioning colocates each insurer's quarter in one file; including the amount splits skewed keys.
    partitioned = expenses.repartitionByRange("data_evento", "registro_ans", "valor")
    facts = warehouse.replace_facts(
        partitioned.withColumn("id", monotonically_increasing_id() + 1)
    )
    insurer_stats, metrics = stage_with_metrics(
        facts.groupBy("registro_ans").agg(
            *moment_aggregates("valor"),
            count_if(exceeds_max_width("descricao_conta")).alias("wide"),
        ),
        wide=F.sum("wide"),
    )
    group_stats = (
        insurer_stats.join(dimension, "registro_ans")
        .dropna(subset=GROUP_COLUMNS)
        .groupBy(*GROUP_COLUMNS)
        .agg(*merge_moments())
    )
    summary = group_stats.select(
        *GROUP_COLUMNS,
        col("total").alias("total_despesas"),
        rounded_ratio(col("total"), col("lines"))
        .cast(AMOUNT_TYPE)
        .alias("media_trimestral"),
        stddev_from_moments().cast(AMOUNT_TYPE).alias("desvio_padrao"),
        localtimestamp().alias("data_atualizacao"),
    )
    facts_to_check = facts if metrics["wide"] else facts.limit(0)
    oversized_values = wide_values(DIMENSION_TABLE, dimension, "registro_ans").union(
        wide_values(FACT_TABLE, facts_to_check, "id")
    )
    with in_background(facts.sparkSession) as submit:
        submit(warehouse.store.replace, SUMMARY_TABLE, summary)
        submit(warehouse.store.replace, "wide_values", oversized_values)
        check_key_constraints(facts, dimension, insurer_stats)
    warehouse.store.forget(LOADED_FILES_TABLE)
    warehouse.store.commit()


def wide_values(table: str, df: DataFrame, key_column: str) -> DataFrame:
    """Return one row per value that exceeds its column's maximum width."""
    columns = [name for name in df.columns if name in MAX_COLUMN_WIDTHS]
    lengths = df.filter(first_width_violation(columns).isNotNull()).select(
        lit(table).alias("table_name"),
        col(key_column).cast("string").alias("row_key"),
        *(when(exceeds_max_width(name), length(name)).alias(name) for name in columns),
    )
    return lengths.unpivot(
        ["table_name", "row_key"], columns, "column_name", "characters"
    ).dropna(subset="characters")


def check_key_constraints(
    facts: DataFrame, dimension: DataFrame, insurer_stats: DataFrame
) -> None:
    """Raise :class:`IntegrityError` on null or duplicate primary keys, or on orphaned fact rows.

    ``insurer_stats`` has one row per foreign key in ``facts``, so only ``id`` is read from ``facts``.
    """
    invalid_keys = (
        dimension.groupBy("registro_ans")
        .count()
        .filter("count > 1 OR registro_ans IS NULL")
    )
    id_buckets = facts.groupBy(bitmap_bucket("id")).agg(
        has_duplicates("id").alias("is_bad"), F.min("id").alias("id")
    )
    orphan_keys = (
        insurer_stats.select("registro_ans")
        .dropna()
        .join(dimension, "registro_ans", "anti")
    )
    violations = (
        invalid_keys.select(
            format_string("null or repeated registro_ans %s", "registro_ans").alias(
                "fault"
            )
        )
        .union(
            id_buckets.filter("is_bad").select(
                format_string("null or repeated id %s, or one just above", "id")
            )
        )
        .union(orphan_keys.select(format_string("orphan key %s", "registro_ans")))
    )
    count, example = violations.agg(F.count("*"), F.min("fault")).first()
    if count:
        raise IntegrityError(f"At least {count} key violation(s), such as: {example}")


def star_schema_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return the fact table enriched with insurer name and state."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    publish(*load_lines_and_insurers(spark, data_dir), warehouse)
    insurer_lookup = Lookup(
        warehouse.insurers().select("registro_ans", *GROUP_COLUMNS), "registro_ans"
    )
    return insurer_lookup.join(warehouse.facts()).select(*FACT_COLUMNS, *GROUP_COLUMNS)


def statements_to_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the warehouse from raw statements and return the union of its three rankings.

    Also writes the full rankings to ``ranking_growth``, ``ranking_states`` and ``ranking_above_average``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    publish(*load_lines_and_insurers(spark, data_dir), warehouse)
    return write_rankings(
        warehouse.facts(), warehouse.insurers(), warehouse.outputs
    ).drop("subject")
