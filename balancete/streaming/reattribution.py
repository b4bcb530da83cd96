"""Aggregate expenses by each insurer's current name and state from streams of lines and registry editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from balancete.functions.amounts import sum_amounts
from balancete.operators.cleaning import has_placeholder_name, typed_lines
from balancete.operators.registry import clean_registry_keys
from balancete.operators.staging import stage
from balancete.operators.summary import GROUP_COLUMNS
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore
from balancete.sources.tables import stream_table
from balancete.streaming.runner import run_stream


def reattribute(arrivals: DataFrame, store: TableStore) -> None:
    """Merge a batch's ``lines``, ``total`` and ``record`` into ``insurers``, and apply the deltas to ``groups``."""
    aggregates = F.sum("lines").alias("lines"), sum_amounts("total").alias("total")

    def aggregate_by_insurer(df: DataFrame) -> DataFrame:
        # Pre-aggregate the lines, which needs no sort, before combining them with the registry records.
        partial_sums = df.groupBy("registro_ans", "record").agg(*aggregates)
        return partial_sums.groupBy("registro_ans").agg(
            F.max("record").alias("record"), *aggregates
        )

    changes = stage(aggregate_by_insurer(arrivals))
    previous_insurers = (
        store.read("insurers").join(changes, "registro_ans", "semi")
        if "insurers" in store
        else changes.limit(0)
    )
    updated_insurers = store.upsert(
        "insurers",
        aggregate_by_insurer(changes.union(previous_insurers)),
        ["registro_ans"],
    )
    deltas = _signed_contributions(updated_insurers, 1).union(
        _signed_contributions(previous_insurers, -1)
    )
    groups = deltas.union(store.read("groups")) if "groups" in store else deltas
    totals = groups.groupBy("status", *GROUP_COLUMNS).agg(
        F.sum("insurers").alias("insurers"), *aggregates
    )
    store.replace("groups", totals.filter("lines > 0"))


def stream_registry_reattribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate expenses by each insurer's latest name and state, and return the ``groups`` table.

    Lines with a positive amount are ``waiting`` until their insurer has a registry record, ``excluded`` while
    that record lacks a name or state or has the placeholder name, and otherwise ``summarised``.
    """
    lines = typed_lines(stream_table(spark, data_dir, "statement_lines")).filter(
        "registro_ans != '' AND valor > 0"
    )
    editions = clean_registry_keys(stream_table(spark, data_dir, "registry_editions"))
    records = editions.select(
        "registro_ans", struct("edition_date", "row_no", *GROUP_COLUMNS).alias("record")
    )
    amounts = lines.selectExpr("registro_ans", "1 AS lines", "valor AS total")
    combined_stream = amounts.unionByName(records, allowMissingColumns=True)
    return run_stream(combined_stream, Outputs(spark, output_dir), reattribute).read(
        "groups"
    )


def _signed_contributions(insurers: DataFrame, sign: int) -> DataFrame:
    """Return the group contribution of each insurer with lines, multiplied by ``sign`` (1 to add, -1 to retract)."""
    is_excluded = has_placeholder_name() | expr("razao_social IS NULL OR uf IS NULL")
    status = (
        when(isnull("record"), "waiting")
        .when(is_excluded, "excluded")
        .otherwise("summarised")
    )
    return (
        insurers.filter("lines > 0")
        .select("*", "record.*")
        .select(
            status.alias("status"),
            *(
                when(status == "summarised", col(name)).alias(name)
                for name in GROUP_COLUMNS
            ),
            lit(sign).alias("insurers"),
            *((col(name) * sign).alias(name) for name in ("lines", "total")),
        )
    )
