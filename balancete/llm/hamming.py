"""Sliding-window SimHash fingerprints and an index for searching them within a Hamming radius."""

from collections.abc import Iterator, Sequence

import numpy as np

from balancete.llm.batches import lengths_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def window_fingerprints(
    hashes: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width that fits, with the SimHash (bitwise majority) of every window of that many 64-bit hashes."""
    counter_dtype = np.min_scalar_type(max(widths))
    bits = np.unpackbits(np.insert(hashes, 0, 0).view(np.uint8)).astype(
        counter_dtype, copy=False
    )
    # Sum several counters at once as a packed uint64. Carries between them cancel when prefix sums are subtracted.
    prefix_sums = np.cumsum(bits.reshape(-1, 64).view(np.uint64), axis=0)
    for width in widths:
        if width <= len(hashes):
            bit_counts = (prefix_sums[width:] - prefix_sums[:-width]).view(
                counter_dtype
            )
            yield width, np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Each fingerprint is split into four blocks, and ``radius + 1`` is divided into per-block thresholds.
    By the pigeonhole principle, two fingerprints within the radius differ by less than the threshold in at
    least one block, so each block's table indexes a fingerprint under every value at such a distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        for block_index, block in enumerate(
            _split_into_blocks(fingerprints)[: radius + 1]
        ):
            flip_masks = np.flatnonzero(
                popcounts < (radius + _NUM_BLOCKS - block_index) // _NUM_BLOCKS
            ).astype(np.uint16)
            bucket_keys = (flip_masks[:, None] ^ block).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(bucket_keys, kind="stable") % len(block)).astype(
                np.int32
            )
            bucket_starts = lengths_to_offsets(bucket_sizes).astype(np.int32)
            has_next = np.ones(len(entries), bool)
            has_next[bucket_starts - 1] = False
            self._tables.append((bucket_sizes > 0, bucket_starts, entries, has_next))

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of query and fingerprint indices for pairs within the radius. Pairs may be duplicated."""
        for block, (is_nonempty, bucket_starts, entries, has_next) in zip(
            _split_into_blocks(queries), self._tables, strict=False
        ):
            bucket_keys = block.astype(np.intp)
            active_queries = np.flatnonzero(is_nonempty.take(bucket_keys))
            cursor = bucket_starts.take(bucket_keys.take(active_queries)).astype(
                np.intp
            )
            # Probe one entry per query in each iteration, so memory use is independent of bucket size.
            while len(active_queries):
                candidates = entries.take(cursor)
                within_radius = (
                    np.bitwise_count(
                        queries.take(active_queries)
                        ^ self._fingerprints.take(candidates)
                    )
                    <= self._radius
                )
                if within_radius.any():
                    yield active_queries[within_radius], candidates[within_radius]
                remaining = np.flatnonzero(has_next.take(cursor))
                active_queries = active_queries.take(remaining)
                cursor = cursor.take(remaining) + 1


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
