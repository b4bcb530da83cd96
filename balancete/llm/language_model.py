"""Score texts by their likelihood under language models trained on the corpus.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. Models train
on all rows that aren't ``held_out`` (null counts as held out) and score all rows. To score one
corpus with a model trained on another, pass their union. Duplicate rows are counted and returned
once per occurrence, regardless of id. A null text is treated as empty and has only the end-of-text
token. Long texts are not truncated, extra columns are ignored, and empty input gives empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, signum

from balancete.llm.batches import lengths_to_offsets
from balancete.llm.context_tree import SUPPORTED_DEPTHS, score_ngrams
from balancete.llm.expressions import empty_if_null
from balancete.llm.key_sums import COMMON_KEY_BYTES, count_keys, sum_values
from balancete.operators.staging import stage, stage_with_metrics

_END_OF_TEXT = b"\n"


def score_by_context_tree(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    common_bytes: int = COMMON_KEY_BYTES,
) -> DataFrame:
    """Score each row with a context-tree weighting model that uses ``depth`` bytes of context.

    Returns ``doc_id``, ``held_out``, ``n_bytes``, the log10 probability ``score``, and ``bits_per_byte``.
    The model encodes the UTF-8 bytes of the words, separated by spaces and terminated by a line feed.
    Without training rows, every byte costs 8 bits. ``common_bytes`` limits the part of the model that
    is sent to every executor.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"The depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]} bytes."
        )
    texts = _prepare_texts(docs, held_out)
    extract_ngrams = partial(_extract_ngrams, depth=depth)
    model = stage(score_ngrams(count_keys(texts, extract_ngrams, "long"), depth))
    return sum_values(texts, extract_ngrams, model, common_bytes).selectExpr(
        "doc_id",
        "held_out",
        "n_keys AS n_bytes",
        "score",
        "-score * log2(10) / n_keys AS bits_per_byte",
    )


def score_by_word_counts(
    docs: DataFrame, held_out: Column, common_bytes: int = COMMON_KEY_BYTES
) -> DataFrame:
    """Score each row with a baseline unigram model that uses add-0.5 smoothing.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, the number of in-vocabulary tokens (``n_known``), the
    total ``train_tokens``, and the log10 probability ``score``. Out-of-vocabulary tokens share one extra
    vocabulary entry.
    """
    texts = _prepare_texts(docs, held_out)
    counts, metrics = stage_with_metrics(
        count_keys(texts, _tokenize, "binary"),
        tokens=F.sum("trained"),
        distinct=count_if(col("trained") > 0),
    )
    train_tokens = metrics["tokens"] or 0
    probability = (col("trained") + 0.5) / (
        train_tokens + 0.5 * (metrics["distinct"] + 1)
    )
    token_scores = counts.select(
        "key",
        "seen",
        log10(probability).alias("score"),
        signum("trained").alias("known"),
    )
    return sum_values(texts, _tokenize, token_scores, common_bytes).select(
        "doc_id",
        "held_out",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "score",
    )


def _prepare_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    text = empty_if_null("text").cast("binary").alias("text")
    return docs.select("doc_id", coalesce(held_out, lit(True)).alias("held_out"), text)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(
        pa.array(
            [
                b" ".join([*text.lower().split(), _END_OF_TEXT])
                for text in texts.to_pylist()
            ]
        ),
        b" ",
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each normalized byte and its context into an int64, left-padding texts with end-of-text bytes."""
    normalized = [
        b" ".join(text.lower().split()) + _END_OF_TEXT for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in normalized])
    buffer = (_END_OF_TEXT * depth).join([b"", *normalized]) + bytes(8)
    ngrams = (
        np.ndarray(len(buffer) - 8 - depth, "<i8", buffer, strides=(1,))
        & (1 << 8 * (depth + 1)) - 1
    )
    padding_indices = (offsets[1:-1] + depth * np.arange(len(normalized) - 1))[
        :, None
    ] + np.arange(depth)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.delete(ngrams, padding_indices.ravel())
    )
