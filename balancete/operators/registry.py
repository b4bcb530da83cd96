"""Build master records from the raw insurer registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from balancete.functions.text import strip

ATTRIBUTE_COLUMNS = ("cnpj", "razao_social", "modalidade", "uf")


def clean_registry_keys(registry: DataFrame) -> DataFrame:
    """Trim ``registro_ans`` and drop rows where it is null or empty. Keys stay strings to preserve leading zeros."""
    return registry.withColumn("registro_ans", strip("registro_ans")).filter(
        "registro_ans != ''"
    )


def build_master_records(
    registry: DataFrame,
    *aggregates: Column,
    within: Sequence[str] = (),
    order: Column | str = "row_no"
) -> DataFrame:
    """Deduplicate the registry by key, taking all attributes, including nulls, from the last row by ``order``.

    ``within`` adds grouping columns that separate registries, such as editions or sites.
    ``aggregates`` are additional aggregations over the rows that share a key.
    """
    latest_attributes = max_by(struct(*ATTRIBUTE_COLUMNS), order).alias("last")
    grouped = (
        clean_registry_keys(registry)
        .groupBy(*within, "registro_ans")
        .agg(latest_attributes, *aggregates)
    )
    return grouped.select(
        *("last.*" if name == "last" else name for name in grouped.columns)
    )
