"""Split delimited byte streams at record boundaries within a task.

Only an odd-length run of quotes can change the quoting state. At the start of a field it toggles the
state; anywhere else it leaves the parser outside quotes. An opening quote that is never closed does
not start a quoted field. These rules match ``Dialect.record_pattern``.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from balancete.functions import delimited
from balancete.functions.delimited import Dialect

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(delimited)

BLOCK_BYTES = 512 * 1024
BLOCK_COLUMNS = {"header": pa.binary(), "block_no": pa.int64(), "block": pa.binary()}

StreamOpener = Callable[[], IO[bytes]]

_BATCH_BYTES = 16 * 1024 * 1024


class LineChunk:
    """A chunk of complete lines of delimited text, which may start or end inside a quoted field."""

    def __init__(self, text: bytes, dialect: Dialect) -> None:
        self.text, self._dialect = text, dialect

    @property
    def can_close(self) -> bool:
        """Whether this chunk would close a quoted field left open by an earlier chunk."""
        return len(self._odd_runs[0]) > 0

    def record_ends(self, starts_in_quotes: bool) -> tuple[np.ndarray, bool]:
        """Return the offset after each record-ending newline, and whether the chunk ends inside quotes."""
        run_offsets, at_field_start = self._odd_runs
        toggle_counts = np.cumsum(at_field_start) + starts_in_quotes
        in_quotes = np.append(
            starts_in_quotes,
            (toggle_counts - np.maximum.accumulate(toggle_counts * ~at_field_start)) & 1
            == 1,
        )
        newline_offsets = np.flatnonzero(
            np.frombuffer(self.text, np.uint8) == ord("\n")
        )
        return newline_offsets[
            ~in_quotes[np.searchsorted(run_offsets, newline_offsets)]
        ] + 1, bool(in_quotes[-1])

    @cached_property
    def _odd_runs(self) -> tuple[np.ndarray, np.ndarray]:
        padded = np.frombuffer(b"\n" + self.text + b"\n", np.uint8)
        starts, ends = np.flatnonzero(np.diff(padded == ord('"'))).reshape(-1, 2).T
        run_offsets = starts[(ends - starts) & 1 == 1]
        return run_offsets, (padded[run_offsets] == ord("\n")) | (
            padded[run_offsets] == ord(self._dialect.separator)
        )


def iter_block_rows(open_stream: StreamOpener, dialect: Dialect) -> Iterator[dict]:
    """Yield a stream as rows of ``BLOCK_COLUMNS``. Block 0 always exists and holds the first record, if any."""
    blocks = split_at_record_boundaries(open_stream, dialect)
    leading_blocks = []
    header = None
    for block in blocks:
        leading_blocks.append(block)
        if header := first_record(block, dialect):
            break
    for block_no, block in enumerate(chain([b"".join(leading_blocks)], blocks)):
        yield {"header": header, "block_no": block_no, "block": block}


def first_record(text: bytes, dialect: Dialect) -> bytes | None:
    """Return the first non-empty record, or ``None`` if there is none."""
    match = re.search(dialect.record_pattern.encode(), text)
    return match and match.group()


def split_at_record_boundaries(
    open_stream: StreamOpener, dialect: Dialect
) -> Iterator[bytes]:
    """Yield blocks of complete records from a stream, regardless of record length.

    The stream is read a second time only if a quote stays open for more than one block. That pass
    determines whether the quote is ever closed, without buffering the rest of the stream.
    """
    buffer = []
    in_quotes = False
    last_closing_index = None
    for index, (chunk, next_chunk) in enumerate(
        pairwise(chain(_read_line_chunks(open_stream, dialect), [None]))
    ):
        if next_chunk is None:
            yield b"".join([*buffer, chunk.text])
            return
        end_offsets, in_quotes = chunk.record_ends(in_quotes)
        if in_quotes and not next_chunk.can_close:
            if last_closing_index is None:
                last_closing_index = max(
                    i
                    for i, candidate in enumerate(
                        _read_line_chunks(open_stream, dialect)
                    )
                    if candidate.can_close
                )
            if last_closing_index <= index:
                end_offsets, in_quotes = [len(chunk.text)], False
        if len(end_offsets):
            yield b"".join([*buffer, chunk.text[: end_offsets[-1]]])
            buffer = [chunk.text[end_offsets[-1] :]]
        else:
            buffer.append(chunk.text)


def expand_files(
    files: DataFrame,
    expand_fn: Callable[[dict], Iterable[dict]],
    columns: dict[str, pa.DataType],
) -> DataFrame:
    """Flat-map each row through ``expand_fn``, streaming the output in small Arrow batches.

    Output rows have all input columns except ``file_bytes``, followed by ``columns``.
    """
    passthrough_schema = files.drop("file_bytes").schema
    added_schema = pa.schema(columns)

    def build_output_batch(batch: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
        passthrough = batch.select(passthrough_schema.names).take(
            [row["source"] for row in rows]
        )
        added = pa.RecordBatch.from_pylist(rows, added_schema)
        return pa.record_batch(
            passthrough.columns + added.columns,
            passthrough_schema.names + added_schema.names,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for source_index, file in enumerate(batch.to_struct_array()):
                for row in expand_fn(file.as_py()):
                    rows.append({**row, "source": source_index})
                    buffered_bytes += len(row.get("block", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_output_batch(batch, rows)

    return files.mapInArrow(
        expand_batches,
        StructType([*passthrough_schema, *from_arrow_schema(added_schema)]),
    )


def _read_line_chunks(
    open_stream: StreamOpener, dialect: Dialect
) -> Iterator[LineChunk]:
    with open_stream() as stream:
        while text := stream.read(BLOCK_BYTES):
            yield LineChunk(text + stream.readline(), dialect)
