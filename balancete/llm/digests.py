"""Per-conversation counts and SHA-256 digests of the content parsed from training windows."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from balancete.llm.batches import slice_by_size
from balancete.llm.chat import extract_loss_text, parse_turns

_TEXT_BYTES_AT_ONCE = 1 << 20


def compute_digests_in_memory(windows: DataFrame) -> DataFrame:
    """Compute one digest row per conversation with built-in functions, collecting all its text into a single value."""
    conversations = (
        _parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            sort_array(collect_list(struct("first_turn", "turns", "loss"))).alias(
                "windows"
            ),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(concat_ws('', windows.turns), 256) AS turns_sha256",
        "bigint(length(concat_ws('', windows.loss))) AS loss_chars",
        "sha2(concat_ws('', windows.loss), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )


def compute_digests_streaming(windows: DataFrame) -> DataFrame:
    """Compute the same result as :func:`compute_digests_in_memory` for conversations of any size.

    SHA-256 is sequential, so a single task reads each conversation's sorted windows, holding one batch in memory at a time.
    """
    schema = compute_digests_in_memory(windows).schema
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_windows in groupby(
            _iter_rows(batches), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for window in conv_windows:
                turns_hash.update(window["turns"].encode())
                loss_hash.update(window["loss"].encode())
                n_turns += window["n_turns"]
                loss_chars += len(window["loss"])
                formatted_chars += window["formatted_chars"]
                n_windows += 1
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
                n_windows,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    sorted_windows = (
        _parse_windows(windows)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return sorted_windows.mapInArrow(digest_partition, schema)


def _parse_windows(windows: DataFrame) -> DataFrame:
    """Extract each window's position, counts, text of new turns (``turns``) and text covered by the loss mask (``loss``)."""
    formatted = col("formatted")
    turn_list = col("turn_list")
    new_turns = F.filter(
        parse_turns(formatted), lambda turn, index: index >= col("n_repeated")
    )
    lines = transform(
        turn_list, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return windows.withColumn("turn_list", new_turns).select(
        "conv_id",
        "first_turn",
        size(turn_list).alias("n_turns"),
        length(formatted).alias("formatted_chars"),
        concat_ws("", lines).alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for batch_slice in slice_by_size(
            batch, pc.binary_length(batch["turns"]), _TEXT_BYTES_AT_ONCE
        ):
            yield from batch_slice.to_pylist()
