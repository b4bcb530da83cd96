"""Read and write a corpus as compressed token ids, sorted by document id.

A token folder holds two Parquet tables, so that Spark can commit, split and read it on any file system:

- ``segments``: one file per shard, where a shard is a range of document ids. Each row holds
  consecutive whole documents: their ``doc_ids`` and ``lengths``, their token ``offset`` in the shard,
  a frequency table, and the ``blocks`` encoded with it (see :mod:`balancete.llm.rans`).
- ``shards``: the global token offset of each shard.

Both are stored in the subfolder of the committed attempt (see :mod:`balancete.llm.attempts`).
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from balancete.llm.attempts import get_committed_attempt, new_attempt
from balancete.llm.batches import lengths_to_offsets, slice_by_text_bytes
from balancete.llm.expressions import empty_if_null
from balancete.llm.rans import (
    IDS_PER_BLOCK,
    EncodedBlock,
    FrequencyTable,
    decode,
    encode,
    build_frequency_table,
)
from balancete.llm.tokenizing import TextEncoder
from balancete.session import with_defaults
from balancete.sinks.folders import SharedPath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MIN_SEGMENT_IDS = 24 * IDS_PER_BLOCK

_TEXT_BYTES_AT_ONCE = 4 * 1024 * 1024
_BLOCK_TYPE = pa.struct(
    {
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "states": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "words": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "symbols": pa.list_(pa.int32()),
        "frequencies": pa.list_(pa.int32()),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
# Rows are megabytes each, so Parquet must check page and row group sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 1 << 27,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the result to a new token folder.

    ``tokenizer_file`` is a ``tokenizers`` definition and defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``. Executors don't need the file. The output has one shard per ``shard_bytes``
    of text, and at least one per core.

    A null text is treated as empty and yields only the end id. Null document ids sort last, and ties
    are broken by a hash of the text. Duplicate rows are kept, and extra columns are ignored. A very long
    text enlarges its segment instead of being split. Empty input produces an empty but readable folder.

    An incomplete folder left by an interrupted run can be rewritten. Writing to a committed one fails.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    spark = docs.sparkSession
    with new_attempt(SharedPath(spark, folder)) as attempt:
        _write_segments(docs, attempt, tokenizer_json, end_id, shard_bytes)
        shard_sizes = (
            _read_segments(attempt).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        )
        start_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
        shard_sizes.withColumn("start", start_offset).write.parquet(
            (attempt / "shards").uri
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id. An uncommitted folder or a block checksum mismatch raises an error.
    """
    attempt = get_committed_attempt(SharedPath(spark, folder))
    # Small enough to broadcast: one row per segment file.
    shards = broadcast(
        spark.read.schema("shard int, start long").parquet((attempt / "shards").uri)
    )
    segments = _read_segments(attempt).join(shards, "shard")
    return segments.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_segments(
    docs: DataFrame,
    attempt: SharedPath,
    tokenizer_json: str,
    end_id: int,
    shard_bytes: int,
) -> None:
    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_ids, lengths, ids in _tokenize_into_segments(
            batches, tokenizer_json, end_id
        ):
            table = build_frequency_table(ids)
            blocks = [block._asdict() for block in encode(ids, table)]
            metadata = {
                "shard": shard,
                "offset": offset,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "lengths": lengths,
            }
            yield pa.RecordBatch.from_pylist(
                [{**metadata, **table._asdict(), "blocks": blocks}], _SEGMENT_SCHEMA
            )
            offset += len(ids)

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    n_cores = spark.sparkContext.defaultParallelism
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    n_shards = n_cores * (1 + (text_bytes or 0) // (n_cores * shard_bytes))
    # The input partition id is the last sort key, so even many identical rows are spread across shards.
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "text_hash", "origin"
    shards = (
        keyed.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    segments = shards.mapInArrow(encode_shard, from_arrow_schema(_SEGMENT_SCHEMA))
    with with_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BYTES_AT_ONCE)}
    ):
        segments.write.options(**_PARQUET_OPTIONS).parquet((attempt / "segments").uri)


def _read_segments(attempt: SharedPath) -> DataFrame:
    return attempt.spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        (attempt / "segments").uri
    )


def _tokenize_into_segments(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Yield document ids, token counts and token ids in segments large enough to amortize a frequency table."""
    encoder, doc_ids, lengths, ids = None, [], [], []
    for batch in slice_by_text_bytes(batches, _TEXT_BYTES_AT_ONCE):
        encoder = encoder or TextEncoder(tokenizer_json)
        encoded, offsets = encoder.encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(offsets) + 1)
        ids.append(
            np.insert(
                encoded.astype(np.result_type(encoded, np.min_scalar_type(end_id))),
                offsets[1:],
                end_id,
            )
        )
        if sum(map(len, ids)) >= MIN_SEGMENT_IDS:
            yield doc_ids, np.concatenate(lengths), np.concatenate(ids)
            doc_ids, lengths, ids = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(ids)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        table = FrequencyTable(
            segment["symbols"].values.to_numpy(),
            segment["frequencies"].values.to_numpy(),
        )
        ids = decode(
            [EncodedBlock(**block) for block in segment["blocks"].as_py()], table
        )
        lengths = segment["lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py()
                + segment["offset"].as_py()
                + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
