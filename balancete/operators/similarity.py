"""Exact similarity self-join of names by trigram Jaccard index, using prefix filtering.

Each name's trigrams are sorted by ascending frequency. If two names meet the threshold, each has at
most ``slack`` trigrams that the other lacks. Their first shared trigram is therefore among the first
``slack + 1`` of both, their second among the first ``slack + 2``, and so on. The smaller set of a
pair has a tighter bound, ``lead_slack``, which defines its indexing prefix (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008).

A name is assigned to one bucket per prefix trigram, and is compared only with the names that have
that trigram in their indexing prefix. A bucket with many such names is split by the next possible
shared trigram, which loses no pairs. A bucket that stays large is tiled across tasks.

Long names would produce too many bucket entries, so their trigram sets are hash-partitioned first.
Two names can only meet the threshold if at least one pair of corresponding partitions does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from balancete.functions.text import trigrams
from balancete.operators.components import (
    connected_components,
    links_to_spanning_memberships,
)
from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage

BUCKET_LIMIT = 256
MAX_DEPTH = 3
PART_SIZE = 64

# Prevents floating-point error from making a filter too strict.
_TOLERANCE = 1e-9


def find_similar_pairs(
    names: DataFrame, threshold: float, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all pairs ``name_a`` < ``name_b`` from column ``name`` with ``similarity`` of at least ``threshold``.

    Names must be distinct and normalized. Names shorter than three characters never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    token_sets = Lookup(_build_trigram_sets(names), "id")
    prefixes = stage(
        _build_prefix_signatures(
            _partition_token_sets(
                token_sets.rows.withColumn("block", lit(0)), threshold
            ),
            threshold,
        )
    )
    bucket_pairs = _generate_candidate_pairs(
        _assign_buckets(prefixes, bucket_limit), threshold
    )
    candidates = stage(
        bucket_pairs.selectExpr(
            "least(a.id, b.id) AS id", "greatest(a.id, b.id) AS partner"
        ).distinct()
    )
    left_sets = token_sets.join(candidates).selectExpr(
        "partner AS id", "name AS other_name", "tokens AS other_tokens"
    )
    overlaps = token_sets.join(left_sets).withColumn(
        "shared", F.size(array_intersect("tokens", "other_tokens"))
    )
    return overlaps.selectExpr(
        "least(name, other_name) AS name_a",
        "greatest(name, other_name) AS name_b",
        "shared / (size(tokens) + size(other_tokens) - shared) AS similarity",
    ).filter(col("similarity") >= threshold)


def cluster_similar_names(
    names: DataFrame, threshold: float, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Assign a cluster ID, ``family``, to each distinct (``block``, ``name``) with a similar name in its block.

    Clusters are the connected components of the similarity graph and never span blocks. Candidate
    pairs are verified inline and never materialized: each task emits at most one edge per name.
    """
    token_sets = Lookup(
        _build_trigram_sets(names.select("name").distinct()).drop("id"), "name"
    )
    nodes = Lookup(
        token_sets.join(names).withColumn("id", monotonically_increasing_id()), "id"
    )
    entries = _assign_buckets(
        stage(
            _build_prefix_signatures(
                _partition_token_sets(nodes.rows, threshold), threshold
            )
        ),
        bucket_limit,
    ).drop("rest")
    overlap = expr("size(array_intersect(a.tokens, b.tokens))")
    is_similar = (
        overlap / (expr("size(a.tokens) + size(b.tokens)") - overlap) >= threshold
    )
    edges = _generate_candidate_pairs(nodes.join(entries), threshold).filter(
        expr("a.block = b.block") & is_similar
    )
    clusters = connected_components(
        links_to_spanning_memberships(edges.select("a.id", "b.id"))
    ).toDF("id", "family")
    return clusters.join(nodes.rows, "id").select("block", "name", "family")


def _build_trigram_sets(names: DataFrame) -> DataFrame:
    """Return each name's ``id`` and ``tokens``: its trigrams encoded as integers that sort by ascending frequency."""
    occurrences = names.select("name", explode(trigrams("name")).alias("trigram"))
    token = expr(
        "shiftleft(count(*), 24) + bigint(conv(hex(trigram), 16, 10)) AS token"
    )
    # Normalized names use a 37-character alphabet, so there are at most 37^3 trigrams to broadcast.
    vocabulary = broadcast(occurrences.groupBy("trigram").agg(token))
    # collect_list sorts by the grouping key, and a hash sorts faster than names with a common prefix.
    by_name = occurrences.join(vocabulary, "trigram").groupBy(xxhash64("name"), "name")
    token_sets = by_name.agg(expr("sort_array(collect_list(token)) AS tokens"))
    return token_sets.select(
        monotonically_increasing_id().alias("id"), "name", "tokens"
    )


def _partition_token_sets(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Hash-partition each set's ``tokens`` into a power-of-two number of parts, each with an initial ``bucket``.

    The smaller set of a pair determines the number of parts, so each set is partitioned once for
    every part count that a matching set could require.
    """

    def log2_part_count(size: Column) -> Column:
        return ceil(log2(greatest(size / PART_SIZE, lit(1)))).cast("int")

    size = F.size("tokens")
    return (
        token_sets.withColumn(
            "halvings",
            explode(
                sequence(
                    log2_part_count(floor(size * threshold)), log2_part_count(size)
                )
            ),
        )
        .selectExpr(
            "*",
            "1 << halvings AS parts",
            "explode(sequence(0, (1 << halvings) - 1)) AS part",
        )
        .selectExpr(
            "id",
            "IF(parts = 1, tokens, filter(tokens, token -> pmod(xxhash64(token), parts) = part)) AS tokens",
            "xxhash64(block, parts, part) AS bucket",
        )
    )


def _build_prefix_signatures(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Reduce each set to its ``size``, a 64-bit bitmap, its two slack bounds and a prefix of its rarest tokens."""
    size = F.size("tokens")
    slack = floor(size * (1 - threshold) + _TOLERANCE).cast("int")
    # Pad every set with the same sentinel tokens, so that even tiny sets share enough tokens for bucket splitting.
    padded = concat("tokens", sequence(lit(-1).cast("bigint"), lit(-MAX_DEPTH)))
    return token_sets.select(
        "id",
        "bucket",
        size.alias("size"),
        expr(
            "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token) & 63)) AS bits"
        ),
        slack.alias("slack"),
        floor(size * _max_symmetric_difference_ratio(threshold)).alias("lead_slack"),
        F.slice(padded, 1, slack + MAX_DEPTH).alias("rest"),
    )


def _assign_buckets(
    prefixes: DataFrame, bucket_limit: int, depth: int = 1
) -> DataFrame:
    """Return one row per set and ``bucket``, with its number of ``tiles``. Skewed buckets are split recursively."""
    entries = prefixes.selectExpr(
        "*", "posexplode(slice(rest, 1, slack + 1)) AS (skipped, token)"
    ).selectExpr(
        "id",
        "xxhash64(bucket, token) AS bucket",
        "size",
        "bits",
        "slack - skipped AS slack",
        "lead_slack - skipped AS lead_slack",
        "slice(rest, skipped + 2, size(rest)) AS rest",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        ceil(count("*") / bucket_limit).alias("tiles"),
        (expr("count_if(lead_slack >= 0)") > bucket_limit).alias("is_crowded"),
    )
    large_buckets = Lookup(bucket_stats.filter("tiles > 1"), "bucket")
    entries = large_buckets.join(entries, "left").fillna(
        {"tiles": 1, "is_crowded": False}
    )
    if depth == MAX_DEPTH or large_buckets.rows.filter("is_crowded").isEmpty():
        return entries
    return entries.filter("NOT is_crowded").union(
        _assign_buckets(entries.filter("is_crowded"), bucket_limit, depth + 1)
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of entries, aliased ``a`` and ``b``, that share a bucket and pass the length and bitmap filters."""
    index_entries = entries.filter("lead_slack >= 0").withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    )
    probe_entries = entries.withColumn("tile", expr("pmod(xxhash64(id), tiles)"))
    # Each token flips one bit of a set's bitmap, so the Hamming distance is a lower bound on the symmetric difference.
    min_difference = expr("greatest(bit_count(a.bits ^ b.bits), b.size - a.size)")
    return (
        index_entries.alias("a")
        .join(probe_entries.alias("b").hint("merge"), ["bucket", "tile"])
        .filter("a.size < b.size OR (a.size = b.size AND a.id < b.id)")
        .filter(
            min_difference
            <= expr("a.size + b.size") * _max_symmetric_difference_ratio(threshold)
        )
        .filter("a.id != b.id")
    )


def _max_symmetric_difference_ratio(threshold: float) -> float:
    """Return the largest symmetric difference of two similar sets, as a fraction of the sum of their sizes."""
    return (1 - threshold) / (1 + threshold) + _TOLERANCE
