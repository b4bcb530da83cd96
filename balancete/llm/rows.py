"""Helpers for adding columns, filtering and sampling that work regardless of a DataFrame's other columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from balancete.llm.expressions import make_struct
from balancete.operators.lookup import Lookup


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of an expensive struct as columns, evaluating the struct once per row."""
    temp_col = f"values_{uuid.uuid4().hex}"
    # Use explode as an optimization barrier: Catalyst inlines projections into downstream filters, but never generators.
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def identity() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return make_struct(
        unnamed=isnull("doc_id"), doc_id=col("doc_id"), text_hash=xxhash64("text")
    )


def filter_by_identity(docs: DataFrame, identities: Lookup, how: str) -> DataFrame:
    """Return the documents whose ``identity`` is in the lookup (``semi`` join) or not in it (``anti`` join)."""
    return identities.join(
        docs.select(identity().alias("identity"), struct("*").alias("row")), how
    ).select("row.*")


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``text`` of a uniform, deterministic sample of ``sample_size`` documents, or all if there are fewer."""
    # Downsample before the sort and limit, so that each task doesn't emit its own ``sample_size`` rows.
    num_buckets = max(1, docs.count() // (2 * sample_size))
    hashed_df = docs.select("text", xxhash64("doc_id", "text").alias("lot"))
    return (
        hashed_df.filter(pmod("lot", lit(num_buckets)) == 0)
        .orderBy("lot")
        .limit(sample_size)
        .select("text")
    )
