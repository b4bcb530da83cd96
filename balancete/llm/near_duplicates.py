"""Detect near-duplicate documents using SimHash and covering locality-sensitive hashing (LSH).

For any ``radius`` bit positions, a covering family of bit masks has a mask that ignores them all
(Pagh, "Locality-sensitive hashing without false negatives", 2016). Fingerprints within the Hamming
radius therefore share a bucket under at least one mask, so there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively, using masks
over the bits in which their members differ, until every bucket is within the size limit. Each bucket
emits only enough edges to connect its matching members, rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    struct,
)

from balancete.llm.expressions import nested_literal, empty_if_null
from balancete.llm.rows import identity, filter_by_identity
from balancete.operators.components import connected_components
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage

DEFAULT_SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 2048
HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    identified by its smallest id. Null texts and texts without words have fingerprint zero and are
    linked like any other. Duplicate rows are preserved. ``component_id`` is null only if all ids in
    the component are null. Texts are not truncated, extra columns are ignored, and empty input gives
    empty output.
    """
    clustered = _with_representatives(docs, shingle_words, radius)
    return clustered.select(
        "identity.doc_id",
        "fingerprint",
        coalesce("leader", "identity").doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the row with the smallest id in each component, with its columns unchanged.

    Ties are broken by a hash of the text. Rows with the same id and hash are deduplicated to one.
    """
    clustered = _with_representatives(docs, shingle_words, radius).filter(
        "leader IS NOT NULL"
    )
    member_counts = clustered.groupBy(
        "identity", expr("identity = leader").alias("leads")
    ).count()
    duplicates = Lookup(member_counts.filter("NOT leads OR count > 1"), "identity")
    unique_docs = filter_by_identity(docs, duplicates, "anti")
    duplicated_representatives = duplicates.rows.filter("leads")
    if duplicated_representatives.isEmpty():
        return unique_docs
    representative_copies = filter_by_identity(
        docs, Lookup(duplicated_representatives, "identity"), "semi"
    )
    return unique_docs.union(
        representative_copies.groupBy(identity())
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Repeated shingles count each time, and A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(empty_if_null(text).cast("binary"))


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build masks that clear subsets of ``free_bits``, such that any ``radius`` of them are cleared by some mask.

    Each free bit is labelled with a binary vector of length ``radius + 1``, and the mask for a
    vector keeps the bits whose label isn't orthogonal to it. Any ``radius`` labels have a non-zero
    vector that is orthogonal to them all. Masks are signed, like the fingerprints.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if free_bits & bit
    ]
    labels = [vectors[index % len(vectors)] for index in range(len(bits))]
    return [
        ~sum(
            bit
            for bit, label in zip(bits, labels, strict=True)
            if (label & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Assign a ``component`` to each ``fingerprint`` that has a neighbour within the Hamming radius.

    The input fingerprints must be distinct. ``bucket_size`` limits how many of them are compared with
    each other and doesn't affect the result.
    """
    if bucket_size < 1 << radius:
        raise ValueError(
            f"Buckets can't always be split below {1 << radius} fingerprints at radius {radius}."
        )

    @arrow_udf("array<long>")
    def compute_masks(free_bits: pa.Array) -> pa.Array:
        return pa.array(
            [covering_masks(bits, radius) for bits in free_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [
                group
                for bucket in batch[0]
                for group in _find_bucket_components(bucket.values.to_numpy(), radius)
            ]
            if groups:
                roots = np.repeat(
                    [min(group) for group in groups], [len(group) for group in groups]
                )
                yield pa.record_batch(
                    {
                        "node": np.concatenate(groups).view(np.int64),
                        "tie": roots.view(np.int64),
                    }
                )

    pending = fingerprints.select(
        "fingerprint",
        nested_literal(covering_masks(-1, radius), "array<long>").alias("masks"),
    )
    edge_dfs = []
    while True:
        exploded = pending.selectExpr("fingerprint", "explode(masks) AS mask")
        bucketed = exploded.withColumn("bits", expr("fingerprint & mask"))
        differing_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias(
            "free_bits"
        )
        bucket_stats = bucketed.groupBy("mask", "bits").agg(
            count("*").alias("size"), differing_bits
        )
        oversized = Lookup(
            bucket_stats.filter(col("size") > bucket_size), "mask", "bits"
        )
        buckets = (
            oversized.join(bucketed, "anti")
            .groupBy("mask", "bits")
            .agg(collect_list("fingerprint").alias("all"))
        )
        edge_dfs.append(
            buckets.filter("size(all) > 1")
            .select("all")
            .mapInArrow(build_edges, "node long, tie long")
        )
        if not oversized.count:
            break
        refined_masks = Lookup(
            oversized.rows.select(
                "mask", "bits", compute_masks("free_bits").alias("masks")
            ),
            "mask",
            "bits",
        )
        reassigned = (
            refined_masks.join(bucketed)
            .selectExpr("fingerprint", "explode(masks) AS mask")
            .distinct()
        )
        pending = stage(reassigned).selectExpr("fingerprint", "array(mask) AS masks")
    components = connected_components(
        stage(reduce(DataFrame.union, edge_dfs).distinct())
    )
    return components.withColumnRenamed("node", "fingerprint")


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader``: its component's minimum identity, or null for singletons."""
    fingerprint = simhash(col("text"), shingle_words)
    doc_fingerprints = stage(
        docs.select(identity().alias("identity"), fingerprint.alias("fingerprint"))
    )
    fingerprint_groups = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("least"), count("*").alias("rows")
        )
    )
    with_components = Lookup(
        link_fingerprints(fingerprint_groups, radius), "fingerprint"
    ).join(fingerprint_groups, "left")
    duplicates = with_components.filter("component IS NOT NULL OR rows > 1")
    duplicates = duplicates.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives = Lookup(
        duplicates.groupBy("component").agg(F.min("least").alias("leader")), "component"
    )
    return Lookup(
        representatives.join(duplicates).select("fingerprint", "leader"), "fingerprint"
    ).join(doc_fingerprints, "left")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_bucket_components(
    bucket: np.ndarray, radius: int
) -> Iterator[list[np.uint64]]:
    """Yield a bucket's connected components of two or more fingerprints, using breadth-first search."""
    unvisited = bucket.view(np.uint64)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        cursor = 0
        while cursor < len(component) and len(unvisited):
            within_radius = np.bitwise_count(unvisited ^ component[cursor]) <= radius
            component.extend(unvisited[within_radius])
            unvisited = unvisited[~within_radius]
            cursor = cursor + 1
        if len(component) > 1:
            yield component
