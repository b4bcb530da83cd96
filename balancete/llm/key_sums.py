"""Count keys extracted from texts, such as words or byte n-grams, and sum per-key values for each text.

Key frequencies are heavily skewed. The most frequent keys, up to a fixed byte budget, are sent to
every executor and summed map-side. Only the remaining keys are joined, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from balancete.llm.batches import find_indices, slice_by_text_bytes
from balancete.operators.staging import stage_with_metrics

COMMON_KEY_BYTES = 16 * 1024 * 1024

# Maps each text to a non-empty list of keys.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

_TEXT_BYTES_AT_ONCE = 2 * 1024 * 1024


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in ``text`` across all rows (``seen``) and across rows not ``held_out`` (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, _TEXT_BYTES_AT_ONCE):
            keys = extract_keys(batch["text"])
            encoded_keys = keys.flatten().dictionary_encode()
            key_indices = encoded_keys.indices.to_numpy()
            held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False),
                keys.value_lengths().to_numpy(),
            )
            total_counts = np.bincount(key_indices)
            train_counts = total_counts - np.bincount(
                key_indices[held_out], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {
                    "key": encoded_keys.dictionary,
                    "seen": total_counts,
                    "trained": train_counts,
                }
            )

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_partition, f"key {key_type}, seen long, trained long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def sum_values(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    values: DataFrame,
    common_bytes: int = COMMON_KEY_BYTES,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_keys`` and the sums of its keys' values.

    ``values`` is read three times. It must contain every ``key`` in the texts, its frequency (``seen``),
    and the double columns to sum. The result doesn't depend on ``common_bytes``.
    """
    value_columns = [name for name in values.columns if name not in ("key", "seen")]
    values = values.withColumn("tier", floor(4 * log2("seen")))
    is_common = col("tier") > _find_max_rare_tier(
        values, 8 * len(value_columns), common_bytes
    )
    common_values = (
        values.filter(is_common)
        .select("key", *value_columns)
        .toArrow()
        .combine_chunks()
    )

    def sum_common_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        value_arrays = {
            name: np.append(common_values[name].to_numpy(), 0.0)
            for name in value_columns
        }
        for batch in slice_by_text_bytes(batches, _TEXT_BYTES_AT_ONCE):
            keys = extract_keys(batch["text"])
            flat_keys, offsets = keys.flatten(), keys.offsets.to_numpy()
            encoded_keys = flat_keys.dictionary_encode()
            lookup_indices = find_indices(
                encoded_keys.dictionary, common_values["key"]
            ).take(encoded_keys.indices.to_numpy())
            rare_indices = np.flatnonzero(lookup_indices < 0)
            new_columns = {
                name: np.add.reduceat(array.take(lookup_indices), offsets[:-1])
                for name, array in value_arrays.items()
            }
            new_columns["n_keys"] = np.diff(offsets).astype(np.int64)
            rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
            new_columns["rare"] = pa.ListArray.from_arrays(
                rare_offsets, flat_keys.take(rare_indices)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.column_names
                        if name != "text"
                    },
                    **new_columns,
                }
            )

    passthrough = texts.drop("text")
    schema = StructType(
        [*passthrough.schema, *values.select(*value_columns).schema]
    ).add("n_keys", "long")
    common_sums = texts.mapInArrow(
        sum_common_values, schema.add("rare", ArrayType(values.schema["key"].dataType))
    )
    with_row_ids = common_sums.withColumn("row", monotonically_increasing_id())
    partial_sums, metrics = stage_with_metrics(with_row_ids, rare=F.max(size("rare")))
    if not metrics["rare"]:
        return partial_sums.select(*passthrough.columns, "n_keys", *value_columns)
    rare_values = partial_sums.select("row", explode("rare").alias("key")).join(
        values.filter(~is_common), "key"
    )
    rare_sums = rare_values.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in value_columns)).alias("rest")
    )
    totals = (
        (col(name) + coalesce(col("rest")[name], lit(0.0))).alias(name)
        for name in value_columns
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        *passthrough.columns, "n_keys", *totals
    )


def _find_max_rare_tier(values: DataFrame, value_bytes: int, budget_bytes: int) -> int:
    """Return the first tier, in descending frequency, that overflows the byte budget, or -1 if all tiers fit."""
    row_bytes = greatest(octet_length(col("key").cast("string")), lit(8)) + value_bytes
    for tier, tier_bytes in sorted(
        values.groupBy("tier").agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        budget_bytes -= tier_bytes
        if budget_bytes < 0:
            return tier
    return -1
