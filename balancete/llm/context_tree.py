"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a context tree keyed by the
byte's bit prefix and the preceding 0, 1, ... ``depth`` bytes. Every node computes a Krichevsky-Trofimov
(KT) estimate from its zero and one counts and mixes it with its child's prediction, weighted by their
likelihoods on the training text. This is equivalent to averaging over all prunings of the tree.

An *n-gram* is packed into an integer with the predicted byte above its ``depth`` context bytes, the
oldest being least significant. A *node* ID packs a sentinel 1 bit and the bit prefix above the context,
so its parent is ``node >> 8``.

The two deepest levels contain most of the nodes and are weighted in NumPy per *subtree*: a group of at
most 65,536 n-grams whose contexts differ only in the oldest byte. Each higher level is a DataFrame in
which a node has at most 256 children. Group sizes are therefore bounded regardless of corpus size or skew.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, shiftright, struct

from balancete.llm.batches import slice_by_size
from balancete.operators.staging import stage

SUPPORTED_DEPTHS = range(2, 7)

_GRAM_BATCH_SIZE = 1 << 17


class _BitDecision(NamedTuple):
    """Weighting results for one of the eight bit positions in a batch of subtrees.

    Per n-gram: the bit value (``bits``), its probability mixed over the two deepest levels (``chances``),
    and an index into ``nodes`` (``places``), which holds the nodes of the second-deepest level.
    Per node: the zero and one ``counts`` and the log of the weighted probability (``log_weighted``).
    """

    bits: np.ndarray
    chances: np.ndarray
    places: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray


def score_ngrams(ngrams: DataFrame, depth: int) -> DataFrame:
    """Score rows of ``key``, ``seen`` and ``trained``, returning ``key``, ``seen`` and ``score``.

    ``score`` is the log10 probability of the n-gram's byte given its context. N-grams that do not
    occur in the training data are scored too.
    """

    def summarize_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for decision in (
            decision
            for batch in _slice_subtrees(batches)
            for decision in _weight_subtrees(batch, depth)
        ):
            columns = [decision.nodes, *decision.counts.T, decision.log_weighted]
            yield pa.record_batch(columns, ["node", "zeros", "ones", "log_weighted"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_subtrees(batches):
            nodes, *ancestor_probs, residual_weights = (
                field.to_numpy() for field in batch["above"].flatten().flatten()
            )
            batch_ngrams = batch["grams"].flatten()
            sort_order = np.argsort(nodes)
            log_probs = 0.0
            for decision in _weight_subtrees(batch, depth):
                idx = sort_order[
                    np.searchsorted(nodes, decision.nodes >> 8, sorter=sort_order)
                ][decision.places]
                log_probs += np.log10(
                    np.where(
                        decision.bits, ancestor_probs[1][idx], ancestor_probs[0][idx]
                    )
                    + residual_weights[idx] * decision.chances
                )
            yield pa.record_batch(
                {
                    "key": batch_ngrams.field("key"),
                    "seen": batch_ngrams.field("seen"),
                    "score": log_probs,
                }
            )

    context = (shiftright("key", 8) % 256 ** (depth - 1)).alias("context")
    subtrees = stage(
        ngrams.groupBy(context).agg(
            collect_list(struct("key", "seen", "trained")).alias("grams")
        )
    )
    subtree_roots = subtrees.mapInArrow(
        summarize_subtrees, "node long, zeros double, ones double, log_weighted double"
    )
    parent_context = (col("node") % 256 ** (depth - 2)).alias("shorter")
    ancestors = (
        _mix_ancestor_levels(subtree_roots, depth - 1)
        .groupBy(parent_context)
        .agg(expr("collect_list((node, zero, one, share)) AS above"))
    )
    joined = subtrees.join(ancestors, expr("context >> 8 = shorter"))
    return joined.mapInArrow(score_batches, "key long, seen long, score double")


def _mix_ancestor_levels(children: DataFrame, n_levels: int) -> DataFrame:
    """Recursively weight the ``n_levels`` tree levels above ``children``.

    Returns one row per parent ``node``. ``zero`` and ``one`` are the probability mass that it and its
    ancestors contribute to each bit value, and ``share`` is the mixture weight left for deeper nodes.
    """

    def weight_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_weighted, kt_weights = _weight_nodes(
                np.column_stack([batch["zeros"], batch["ones"]]),
                batch["below"].to_numpy(),
            )
            yield batch.drop_columns("below").append_column(
                "log_weighted", log_weighted
            ).append_column("own", kt_weights)

    aggregations = (
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("below"),
    )
    parents = children.groupBy(shiftright("node", 8).alias("node")).agg(*aggregations)
    level = stage(
        parents.mapInArrow(
            weight_batches,
            "node long, zeros double, ones double, log_weighted double, own double",
        )
    )
    if n_levels > 1:
        level = level.join(
            _mix_ancestor_levels(level, n_levels - 1).withColumnRenamed("node", "up"),
            expr("node >> 8 = up"),
        )
    else:
        level = level.selectExpr("*", "0D AS zero", "0D AS one", "1D AS share")
    return level.selectExpr(
        "node",
        "zero + share * own * (zeros + 0.5) / (zeros + ones + 1) AS zero",
        "one + share * own * (ones + 0.5) / (zeros + ones + 1) AS one",
        "share * (1 - own) AS share",
    )


def _slice_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch_slice
        for batch in batches
        for batch_slice in slice_by_size(
            batch, batch["grams"].value_lengths(), _GRAM_BATCH_SIZE
        )
    )


def _weight_subtrees(subtrees: pa.RecordBatch, depth: int) -> Iterator[_BitDecision]:
    ngrams, _, train_counts = (
        field.to_numpy() for field in subtrees["grams"].flatten().flatten()
    )
    bytes_with_sentinel = (ngrams >> (8 * depth)) | 256
    contexts = ngrams % 256**depth
    for shift in range(8):
        bits = (bytes_with_sentinel >> shift) & 1
        prefixes = bytes_with_sentinel >> (shift + 1)
        leaves, leaf_idx = np.unique(
            (prefixes << (8 * depth)) | contexts, return_inverse=True
        )
        nodes, parent_idx = np.unique(leaves >> 8, return_inverse=True)
        node_idx = parent_idx[leaf_idx]
        leaf_counts = np.bincount(
            2 * leaf_idx + bits, train_counts, 2 * len(leaves)
        ).reshape(-1, 2)
        counts = np.bincount(2 * node_idx + bits, train_counts, 2 * len(nodes)).reshape(
            -1, 2
        )
        log_weighted, kt_weights = _weight_nodes(
            counts, np.bincount(parent_idx, _kt_log_probability(leaf_counts))
        )
        probs = kt_weights[node_idx] * _kt_bit_probabilities(counts)[node_idx, bits]
        probs += (1 - kt_weights[node_idx]) * _kt_bit_probabilities(leaf_counts)[
            leaf_idx, bits
        ]
        yield _BitDecision(bits, probs, node_idx, nodes, counts, log_weighted)


def _weight_nodes(
    counts: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of each node's weighted probability and the mixture weight of its KT estimate.

    The weighted probability is the mean of the node's KT probability and the product of its
    children's weighted probabilities.
    """
    log_kt = _kt_log_probability(counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return log_sum - math.log(2), np.exp(log_kt - log_sum)


def _kt_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given zero and one counts."""
    gamma_args = np.column_stack([counts + 0.5, counts.sum(axis=1) + 1])
    log_gamma = np.fromiter(
        map(math.lgamma, gamma_args.ravel().tolist()), float
    ).reshape(-1, 3)
    return log_gamma[:, 0] + log_gamma[:, 1] - log_gamma[:, 2] - math.log(math.pi)
