"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter holds the listed keys (the set's members). The second holds the first's false positives,
the third holds the listed keys that pass the second, and so on until a filter has no false positives.
A key is listed if it passes an odd number of consecutive filters. This is exact for every key in the
universe the cascade was built over, and takes a few bytes per listed key however large the universe is.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or

from balancete.llm.batches import lengths_to_offsets
from balancete.operators.staging import stage_with_metrics

DEFAULT_NUM_HASHES = 8


class BloomFilter(NamedTuple):
    """A Bloom filter with about half its bits set, so each of its ``n_hashes`` halves the false positive rate."""

    seed: int
    n_hashes: int
    words: np.ndarray

    def admits(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter, meaning all their bits are set."""
        word_indices, bit_masks = _bit_positions(
            keys, self.seed, self.n_hashes, len(self.words)
        )
        return (self.words[word_indices] & bit_masks != 0).all(axis=1)


def build_cascade(
    listed_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    n_hashes: int = DEFAULT_NUM_HASHES,
) -> list[BloomFilter]:
    """Build the cascade from two DataFrames with a non-null string column ``key``. Both may contain duplicates.

    ``universe_size`` is an estimate used only to size the first filter. The universe is scanned once, and
    only the keys that pass the first filter are shuffled.
    """
    include_df, count = _stage_and_count(listed_df.select("key").distinct())
    exclude_df = universe_df.select("key")
    cascade = []
    while count:
        level_hashes = (
            n_hashes
            if cascade
            else first_level_num_hashes(count, universe_size, n_hashes)
        )
        cascade.append(_build_filter(include_df, count, len(cascade), level_hashes))
        hits_df = _apply_filter(exclude_df, cascade[-1])
        exclude_df = include_df
        include_df, count = _stage_and_count(
            hits_df.distinct().subtract(include_df) if len(cascade) == 1 else hits_df
        )
    return cascade


def first_level_num_hashes(
    n_listed: int, universe_size: int, n_hashes: int = DEFAULT_NUM_HASHES
) -> int:
    """Return a hash count that gives the first filter fewer expected false positives than listed keys."""
    return max(n_hashes, (universe_size // max(n_listed, 1)).bit_length())


def filter_size_bytes(n_keys: int, n_hashes: int) -> int:
    """Return the size in bytes of a Bloom filter for ``n_keys`` keys."""
    return 8 * math.ceil(n_keys * n_hashes / math.log(2) / 64)


def filter_listed_keys(keys: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Filter an array column to its listed keys. Every key must belong to the cascade's universe."""

    @arrow_udf("array<string>")
    def probe(arrays: pa.Array) -> pa.Array:
        encoded = arrays.flatten().dictionary_encode()
        is_listed = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(encoded.dictionary))
        for bloom_filter in cascade:
            candidates = candidates[
                bloom_filter.admits(encoded.dictionary.take(candidates))
            ]
            is_listed[candidates] ^= True
        hits = np.flatnonzero(is_listed[encoded.indices.to_numpy()])
        offsets = np.searchsorted(
            hits, lengths_to_offsets(arrays.value_lengths().to_numpy())
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), encoded.take(hits).dictionary_decode()
        )

    return probe(keys)


def _stage_and_count(keys_df: DataFrame) -> tuple[DataFrame, int]:
    staged_df, metrics = stage_with_metrics(keys_df, count=F.count("*"))
    return staged_df, metrics["count"]


def _build_filter(
    keys_df: DataFrame, n_keys: int, seed: int, n_hashes: int
) -> BloomFilter:
    n_words = filter_size_bytes(n_keys, n_hashes) // 8

    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bit_masks = _bit_positions(
                batch["key"], seed, n_hashes, n_words
            )
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bit": bit_masks.ravel()}
            )

    word_table = (
        keys_df.mapInArrow(hash_keys, "word long, bit long")
        .groupBy("word")
        .agg(bit_or("bit"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_table[0].to_numpy()] = word_table[1].to_numpy()
    return BloomFilter(seed, n_hashes, words)


def _apply_filter(keys_df: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.filter(bloom_filter.admits(batch["key"])) for batch in batches)

    return keys_df.mapInArrow(filter_batches, "key string")


def _bit_positions(
    keys: pa.Array, seed: int, n_hashes: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key and hash function, using double hashing."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.large_binary()).to_pylist(),
            repeat(seed),
        )
    )
    base_hash, stride = np.frombuffer(digests, "<u8").reshape(-1, 2, 1).swapaxes(0, 1)
    positions = (
        (base_hash + stride * np.arange(n_hashes, dtype=np.uint64)) >> 16
    ).astype(np.int64) % (64 * n_words)
    return positions >> 6, 1 << (positions & 63)
