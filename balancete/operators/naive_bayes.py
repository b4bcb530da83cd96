"""A naive Bayes classifier with leave-one-out predictions.

The model is a table of token counts per label, so an item's own contribution can be subtracted
from it. That gives exact leave-one-out predictions from a single aggregation, whereas
cross-validation would train several models on less data. Every label is a class, with no minimum
frequency and no limit on the number of classes or of tokens per item.

Every item is scored against every class, but the scores are never materialized as rows. Each task
processes one block of items against one shard of classes and emits one row per item.
"""

import sys
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from balancete.operators.lookup import Lookup
from balancete.operators.staging import stage, stage_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTHING = 0.5
# Target number of tokens per item block, and of count rows per class shard.
TOKENS_AT_ONCE = 1 << 20

_ITEM_BATCH_SIZE = 512
_CELLS_AT_ONCE = 1 << 21
_BEST_CLASS_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
        "mass": pa.float64(),
    }
)


def predict_held_out(items: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add the leave-one-out prediction, ``predicted``, and its probability, ``confidence``.

    ``items`` has a unique ``id`` and a nullable string ``label``; extra columns are preserved.
    ``tokens`` has distinct rows of an ``id`` and a non-empty ``token``. If no other item has a
    label, the prediction is null and the confidence is 0. The smallest label wins a tie.
    """
    indexed_items = stage(items.withColumn("item", monotonically_increasing_id()))
    labels = indexed_items.selectExpr("id", "item", "label AS own")
    # Add an empty sentinel token to every item. Its counts are the class sizes, and it joins every class to every block.
    item_tokens = Lookup(labels, "id").join(tokens).select("item", "own", "token")
    occurrences, metrics = stage_with_metrics(
        item_tokens.union(labels.select("item", "own", lit(""))), count=count("*")
    )

    scores = stage(_predict_per_shard(occurrences, metrics["count"]))
    predicted = expr("min_by(label, struct(-score, label)) AS predicted")
    best_scores = scores.groupBy("item").agg(predicted, F.max("score").alias("best"))
    confidence = expr("1 / sum(mass * exp(score - best)) AS confidence")
    predictions = (
        best_scores.join(scores, "item").groupBy("item", "predicted").agg(confidence)
    )
    return (
        indexed_items.join(predictions, "item", "left")
        .drop("item")
        .fillna({"confidence": 0.0})
    )


def _predict_per_shard(occurrences: DataFrame, size: int) -> DataFrame:
    """Fit a model to the ``size`` token occurrences and run :func:`_find_best_class` per item block and class shard."""
    labelled = occurrences.where("own IS NOT NULL").groupBy(
        "token", col("own").alias("label")
    )
    counts, metrics = stage_with_metrics(labelled.count(), count=count("*"))
    vocabulary = Lookup(
        counts.groupBy("token").agg(F.sum("count").alias("uses")), "token"
    )
    class_totals = counts.groupBy("label").agg(
        expr("sum(IF(token = '', 0, count)) AS class_tokens")
    )
    classes = Lookup(
        class_totals.withColumn("class_no", monotonically_increasing_id()), "label"
    )

    n_blocks = max(
        occurrences.sparkSession.sparkContext.defaultParallelism,
        ceil(size / TOKENS_AT_ONCE),
    )
    n_shards = max(1, ceil(metrics["count"] / TOKENS_AT_ONCE))
    block_expr = f"int(pmod(xxhash64(item), {n_blocks})) AS block"
    shard_expr = f"int(pmod(xxhash64(label), {n_shards})) AS shard"
    # A token that occurs only in the held-out item is out of vocabulary for that item's model.
    bags = (
        vocabulary.join(occurrences)
        .groupBy("item", "own")
        .agg(
            expr("collect_list(nullif(token, '')) AS tokens"),
            expr("count_if(token != '' AND uses > int(own IS NOT NULL)) AS known"),
            expr(
                f"{vocabulary.count - 1} - count_if(token != '' AND uses = 1 AND own IS NOT NULL) AS vocabulary"
            ),
        )
    )
    bags = bags.selectExpr(
        "*", block_expr, f"explode(sequence(0, {n_shards - 1})) AS shard"
    )
    # Send each block only the counts for its own tokens, and each label string only once.
    entries = classes.join(counts).selectExpr(
        shard_expr,
        "token",
        "class_no",
        "count",
        "class_tokens",
        "IF(token = '', label, NULL) AS label",
    )
    model = Lookup(entries, "token").join(
        occurrences.selectExpr(block_expr, "token").distinct()
    )

    group_key = ("block", "shard")
    bags, model = (
        df.repartition(n_blocks * n_shards, *group_key).groupBy(*group_key)
        for df in (bags, model)
    )
    return bags.cogroup(model).applyInArrow(
        _find_best_class, from_arrow_schema(_BEST_CLASS_SCHEMA)
    )


def _find_best_class(bags: pa.Table, model: pa.Table) -> pa.Table:
    """Return each item's best ``label`` and ``score`` in this shard, and the shard's relative probability ``mass``.

    A score is ``log(prior * likelihood)``, with the item excluded from all counts. ``mass`` is the
    sum of ``exp(score - best_score)`` over the shard's classes.
    """
    if not len(bags) or not len(model):
        return _BEST_CLASS_SCHEMA.empty_table()
    classes = model.filter(pc.field("token") == "").sort_by("label")
    entries = model.filter(pc.field("token") != "")
    class_sizes = classes["count"].to_numpy()
    class_tokens = classes["class_tokens"].to_numpy()
    tokens = pc.unique(pc.list_flatten(bags["tokens"]))
    token_indices = _find_indices(pc.list_flatten(bags["tokens"]), tokens)
    sparse_counts = {
        "token": _find_indices(entries["token"], tokens),
        "class": _find_indices(entries["class_no"], classes["class_no"]),
    }
    sparse_counts = pa.table({**sparse_counts, "count": entries["count"]}).sort_by(
        "token"
    )
    offsets = np.searchsorted(
        sparse_counts["token"].to_numpy(), np.arange(len(tokens) + 1)
    )
    counts_by_token = pa.LargeListArray.from_arrays(
        offsets, sparse_counts.to_struct_array().combine_chunks()
    )

    results = []
    batch_size = min(_ITEM_BATCH_SIZE, 1 + _CELLS_AT_ONCE // len(classes))
    for batch in (
        bags.slice(start, batch_size) for start in range(0, len(bags), batch_size)
    ):
        lengths = pc.list_value_length(batch["tokens"]).to_numpy()
        true_classes = _find_indices(batch["own"], classes["label"])
        is_true_class = true_classes[:, None] == np.arange(len(classes))
        weight_sums = _sum_token_weights(
            lengths,
            token_indices[: lengths.sum()],
            true_classes,
            counts_by_token,
            len(classes),
        )
        token_indices = token_indices[lengths.sum() :]
        n_known_tokens, vocab_size = (
            batch[name].to_numpy()[:, None] for name in ("known", "vocabulary")
        )
        log_normalizer = np.log(
            (class_tokens - is_true_class * lengths[:, None]) / SMOOTHING
            + np.maximum(vocab_size, 1)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = (
                np.log(class_sizes - is_true_class)
                + weight_sums
                - n_known_tokens * log_normalizer
            )
            best_scores = scores.max(axis=1)
            mass = np.exp(scores - best_scores[:, None]).sum(axis=1)
        best_labels = classes["label"].take(scores.argmax(axis=1))
        results.append(
            pa.table(
                [batch["item"], best_labels, best_scores, mass],
                schema=_BEST_CLASS_SCHEMA,
            ).filter(np.isfinite(best_scores))
        )
    return pa.concat_tables(results)


def _sum_token_weights(
    lengths: np.ndarray,
    tokens: np.ndarray,
    true_classes: np.ndarray,
    counts_by_token: pa.LargeListArray,
    n_classes: int,
) -> np.ndarray:
    """Sum token weights per item and class, with each token's count reduced by one in the item's true class.

    ``tokens`` holds the items' flattened tokens as indices into ``counts_by_token``, which lists their counts by class.
    """
    rows, (unique_tokens, columns) = np.repeat(
        np.arange(len(true_classes)), lengths
    ), np.unique(tokens, return_inverse=True)
    weight_sums = np.zeros((len(true_classes), n_classes))
    chunk_size = 1 + _CELLS_AT_ONCE // max(len(true_classes), n_classes)
    for start in range(0, len(unique_tokens), chunk_size):
        chunk = counts_by_token.take(unique_tokens[start : start + chunk_size])
        coords = (
            pc.list_parent_indices(chunk).to_numpy(),
            chunk.flatten().field("class").to_numpy(),
        )
        counts, weights = np.zeros((2, len(chunk), n_classes))
        counts[coords] = chunk.flatten().field("count").to_numpy()
        weights[coords] = _token_weight(counts[coords])

        mask = (start <= columns) & (columns < start + chunk_size)
        indicators = np.zeros((len(true_classes), len(chunk)))
        indicators[rows[mask], columns[mask] - start] = 1
        weight_sums += indicators @ weights

        mask &= true_classes[rows] >= 0
        item_indices = rows[mask]
        full_counts = counts[columns[mask] - start, true_classes[item_indices]]
        np.add.at(
            weight_sums,
            (item_indices, true_classes[item_indices]),
            _token_weight(full_counts - 1) - _token_weight(full_counts),
        )
    return weight_sums


def _token_weight(counts: np.ndarray) -> np.ndarray:
    """Return a token's contribution to a class score, quantized so sums are exact in any order and equal classes tie."""
    return np.rint(np.log1p(counts / SMOOTHING) * 2.0**38) / 2.0**38


def _find_indices(
    values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
