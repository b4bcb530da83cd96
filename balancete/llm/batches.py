"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches into about ``max_bytes`` of ``text`` each, never splitting a row. ``text`` must not be null."""
    return (
        chunk
        for batch in batches
        for chunk in slice_by_size(batch, pc.binary_length(batch["text"]), max_bytes)
    )


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch whose row ``sizes`` sum to about ``target_size``."""
    slice_ids = lengths_to_offsets(sizes.to_numpy() + 1)[:-1] // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)
        # Arrow's pool would otherwise retain the slice's working memory on top of NumPy's allocations.
        pa.default_memory_pool().release_unused()


def find_indices(queries: pa.Array, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of each query in ``values``, or -1 if absent. Neither input may contain duplicates."""
    # Build the hash table on the few queries and probe it with the many values, to keep it small.
    query_indices = pc.index_in(values, queries).fill_null(-1).to_numpy()
    matched = np.flatnonzero(query_indices >= 0)
    indices = np.full(len(queries), -1)
    indices[query_indices[matched]] = matched
    return indices


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
