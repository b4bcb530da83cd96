"""Split files into record-aligned *blocks* so that a large file can be parsed in parallel.

Each input row either stores a file inline in ``file_bytes`` or references it by ``location``, as
returned by :func:`list_folder`. Each output row has the file's other columns plus the binary columns
``header`` (the first non-empty record) and ``block``; ``block_no`` gives the block order. Every file has
a block 0, even if it is empty. The resulting records do not depend on the file's storage or size.
"""

import io
import os
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    decode,
    desc,
    encode,
    explode,
    expr,
    lag,
    lead,
    length,
    lit,
    regexp_substr,
    sequence,
    substr,
    substring,
    when,
)

from balancete.functions.delimited import Dialect
from balancete.operators.staging import evaluate_once
from balancete.sources import cutting
from balancete.sources.cutting import (
    BLOCK_COLUMNS,
    LineChunk,
    iter_block_rows,
    split_at_record_boundaries,
    expand_files,
    first_record,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 16 * 1024 * 1024

_TYPICAL_HEADER_BYTES = 4096
_LOCATION_TYPE = pa.struct(
    {"folder": pa.string(), "name": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RANGE_METADATA_COLUMNS = {
    **dict.fromkeys(["start_if_closed", "start_if_open"], pa.int64()),
    **dict.fromkeys(["leaves_open", "settles", "can_close", "has_record"], pa.bool_()),
}


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder recursively, returning each file's relative ``file_path`` and ``location``.

    Spark's readers skip empty files and names that start with ``_`` or ``.``, so files are accessed
    through PyArrow instead. It supports mounted folders, HDFS, S3, GCS and Azure, using its own configuration.
    """
    folder = (
        re.sub(r"\As3[an]:", "s3:", folder)
        if re.match(r"\w+:/", folder)
        else os.path.abspath(folder)
    )
    file_system, root = FileSystem.from_uri(folder)
    file_infos = file_system.get_file_info(FileSelector(root, recursive=True))
    sizes = {
        info.path.removeprefix(root).lstrip("/"): info.size
        for info in file_infos
        if info.is_file
    }
    locations = pa.array(
        [(folder, name, 0, size) for name, size in sizes.items()], _LOCATION_TYPE
    )
    return spark.createDataFrame(
        pa.table({"file_path": locations.field("name"), "location": locations})
    )


def read_file_headers(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Add a binary ``header`` column (null if there is none), reading only as much of each file as needed."""
    if "location" in files.columns:
        header = {"header": pa.binary()}
        return expand_files(
            _force_repartition(files, "location"),
            lambda file: [{"header": _read_header(file, dialect)}],
            header,
        )
    # Latin-1 maps each byte to one character, so decoding and re-encoding is lossless.
    leading_text = decode(
        substring("file_bytes", 1, _TYPICAL_HEADER_BYTES), "ISO-8859-1"
    )
    header_match = regexp_substr(
        leading_text, lit(rf"\A(?:\r?\n)*+{dialect.finished_record_pattern}")
    )
    header = dialect.first_record(
        coalesce(header_match, decode("file_bytes", "ISO-8859-1"))
    )
    return evaluate_once(files, header=encode(header, "ISO-8859-1"))


def read_file_blocks(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each file into one row per block. Only the blocks of large inline files are shuffled."""
    if "location" in files.columns:
        ranges = _force_repartition(
            _compute_record_ranges(files, dialect), "location", "start"
        )
        blocks = expand_files(
            ranges, partial(_read_range_blocks, dialect=dialect), BLOCK_COLUMNS
        )
        return blocks.drop("location", "start", "end")

    def split_file(file: dict) -> Iterator[dict]:
        return iter_block_rows(partial(io.BytesIO, file["file_bytes"]), dialect)

    is_large = coalesce(length("file_bytes"), lit(0)) > cutting.BLOCK_BYTES
    small_file_blocks = read_file_headers(
        files.filter(~is_large), dialect
    ).withColumnRenamed("file_bytes", "block")
    large_file_blocks = expand_files(files.filter(is_large), split_file, BLOCK_COLUMNS)
    repartitioned = large_file_blocks.repartition(
        *large_file_blocks.drop("header", "block").columns
    )
    return small_file_blocks.withColumn("block_no", lit(0).cast("long")).unionByName(
        repartitioned
    )


def strip_content_prefix(files: DataFrame, prefix: bytes) -> DataFrame:
    """Remove a leading ``prefix`` from each file's content, if present."""
    if "location" not in files.columns:
        stripped_bytes = substr("file_bytes", lit(len(prefix) + 1))
        has_prefix = substring("file_bytes", 1, len(prefix)) == lit(prefix)
        return files.withColumn(
            "file_bytes", when(has_prefix, stripped_bytes).otherwise(col("file_bytes"))
        )

    def get_prefix_length(file: dict) -> list[dict]:
        with _open_byte_range(file) as stream:
            return [
                {"skipped": len(prefix) if stream.read(len(prefix)) == prefix else 0}
            ]

    with_offsets = expand_files(
        _force_repartition(files, "location"),
        get_prefix_length,
        {"skipped": pa.int64()},
    )
    adjusted_location = col("location").withField(
        "start", expr("location.start + skipped")
    )
    return with_offsets.withColumn("location", adjusted_location).drop("skipped")


def _compute_record_ranges(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per byte range, with ``start`` and ``end`` aligned to record boundaries.

    Whether a line starts inside quotes depends on all preceding content. Each range of a large file
    is therefore scanned for both initial quote states, and window functions then resolve the actual one.
    """
    is_large = expr("location.end - location.start") > RANGE_BYTES
    small_file_ranges = files.filter(~is_large).selectExpr(
        "*", "location.start", "location.end"
    )
    split_offsets = sequence(
        "location.start", col("location.end") - 1, lit(RANGE_BYTES)
    )
    splits = _force_repartition(
        files.filter(is_large).withColumn("mark", explode(split_offsets)),
        "location",
        "mark",
    )
    range_metadata = expand_files(
        splits, partial(_scan_range_metadata, dialect=dialect), _RANGE_METADATA_COLUMNS
    )

    file_window = Window.partitionBy("location").orderBy("mark")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = file_window.orderBy(desc("mark"))
    # A range with `settles` set ends in the same quote state however it starts. Others toggle or preserve the state.
    segment_window = Window.partitionBy("location", "settled").orderBy("mark")
    quote_states = range_metadata.withColumn(
        "settled", count_if("settles").over(file_window)
    ).withColumn("ends_open", count_if("leaves_open").over(segment_window) % 2 == 1)
    starts_in_quotes = lag("ends_open").over(file_window) & bool_or("can_close").over(
        remaining_window
    )
    start = when(expr("mark = location.start"), col("mark")).when(
        bool_or("has_record").over(preceding_window),
        when(starts_in_quotes, col("start_if_open")).otherwise(col("start_if_closed")),
    )
    range_starts = quote_states.withColumn("start", start).filter("start IS NOT NULL")
    large_file_ranges = range_starts.withColumn(
        "end", coalesce(lead("start").over(file_window), "location.end")
    )
    return small_file_ranges.union(large_file_ranges.select(*small_file_ranges.columns))


def _scan_range_metadata(file: dict, dialect: Dialect) -> list[dict]:
    """Return boundary and quote-state metadata for the lines starting within ``RANGE_BYTES`` after offset ``mark``."""
    start = max(file["mark"] - 1, file["location"]["start"])
    limit = file["mark"] + RANGE_BYTES
    with _open_byte_range(file, start) as stream:
        if start < file["mark"]:
            start += len(stream.readline(limit - start))
        text = (
            stream.read(limit - start - 1) + stream.readline() if start < limit else b""
        )
    lines = LineChunk(text, dialect)
    (_, leaves_open), (record_ends_if_open, stays_open) = lines.record_ends(
        False
    ), lines.record_ends(True)
    metadata = {
        "start_if_closed": start if text else None,
        "start_if_open": (
            start + int(record_ends_if_open[0]) if len(record_ends_if_open) else None
        ),
        "leaves_open": leaves_open,
        "settles": leaves_open == stays_open,
        "can_close": lines.can_close,
        "has_record": first_record(text, dialect) is not None,
    }
    return [metadata]


def _read_range_blocks(file: dict, dialect: Dialect) -> Iterator[dict]:
    open_range = partial(_open_byte_range, file, file["start"], file["end"])
    if file["start"] == file["location"]["start"]:
        return iter_block_rows(open_range, dialect)
    header = _read_header(file, dialect)
    numbered_blocks = enumerate(
        split_at_record_boundaries(open_range, dialect), file["start"]
    )
    return (
        {"header": header, "block_no": block_no, "block": block}
        for block_no, block in numbered_blocks
    )


def _read_header(file: dict, dialect: Dialect) -> bytes | None:
    return next(iter_block_rows(partial(_open_byte_range, file), dialect))["header"]


@contextmanager
def _open_byte_range(
    file: dict, start: int | None = None, end: int | None = None
) -> Iterator[IO[bytes]]:
    location = file["location"]
    start = start or location["start"]
    end = end or location["end"]
    file_system, root = FileSystem.from_uri(location["folder"])
    with file_system.open_input_file(
        f"{root.rstrip('/')}/{location['name']}"
    ) as input_file:
        yield io.BufferedReader(input_file.get_stream(start, end - start))


def _force_repartition(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition with an explicit count so that AQE doesn't coalesce small but expensive rows into one task."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *key)
