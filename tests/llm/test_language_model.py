import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from balancete.llm.context_tree import score_ngrams
from balancete.llm.jobs import language_model_scores
from balancete.llm.language_model import score_by_context_tree, score_by_word_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, make_df

TEXTS = [*EDGE_CASE_TEXTS, *(generate_prose(seed % 20, 25) for seed in range(30))]


def bits_with_context(text, depth):
    """Yield (node, bit) pairs. A node is the bit's prefix within its byte, then the preceding bytes, most recent first."""
    data = b"\n" * depth + " ".join(split_words(lower_ascii(text))).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                (bits[:bit_index], *data[offset - depth : offset][::-1]),
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def reference_context_tree(training_texts, depth):
    """Return a context tree weighting scorer that computes the log10 probability of a text.

    Each bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts, children = Counter(), defaultdict(set)
    for node, bit in (
        observation
        for text in training_texts
        for observation in bits_with_context(text, depth)
    ):
        for length in range(1, depth + 2):
            counts[node[:length], bit] += 1
            children[node[: length - 1]].add(node[:length])

    def weighted_log_prob(node, children_log_prob, extra_bit=None):
        zeros, ones = (counts[node, bit] + (bit == extra_bit) for bit in (0, 1))
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        return (
            kt_log_prob
            if len(node) > depth
            else np.logaddexp(kt_log_prob, children_log_prob) - math.log(2)
        )

    @cache
    def log_prob_before(node):
        return weighted_log_prob(node, sum(map(log_prob_before, children[node])))

    def log_prob_after(leaf, bit, length=1):
        node, child = leaf[:length], leaf[: length + 1]
        children_log_prob = (
            0
            if length > depth
            else sum(map(log_prob_before, children[node] - {child}))
            + log_prob_after(leaf, bit, length + 1)
        )
        return weighted_log_prob(node, children_log_prob, bit)

    return lambda text: sum(
        log_prob_after(node, bit) - log_prob_before(node[:1])
        for node, bit in bits_with_context(text, depth)
    ) / math.log(10)


def reference_word_scores(texts, is_held_out):
    tokenized = [[*split_words(lower_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in enumerate(tokenized):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize("depth, common_bytes", [(2, 0), (4, 10_000), (6, 1 << 20)])
def test_context_tree_matches_reference(spread_spark, depth, common_bytes):
    score = reference_context_tree(TEXTS[::2], depth)
    scored = score_by_context_tree(
        make_documents(spread_spark, TEXTS), col("doc_id") % 2 == 1, depth, common_bytes
    )
    assert_same_rows(
        scored.select("doc_id", "score"),
        [(doc_id, score(text)) for doc_id, text in enumerate(TEXTS)],
    )


def test_next_byte_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"the", b"she", b"tie", b"new")
    ]
    rows = [
        (byte << 24 | context, 1, rng.choice([0, 0, 0, 1, 10**9]))
        for context in contexts
        for byte in range(256)
    ]
    scores = score_ngrams(make_df(spark, rows, "key long, seen long, trained long"), 3)
    totals = scores.groupBy(col("key") % 2**24).agg(F.sum(F.pow(10, "score"))).collect()
    assert [total for _, total in totals] == pytest.approx([1] * 4)


@pytest.mark.parametrize("common_bytes", [0, 2000])
def test_word_scores_match_reference_when_rare_words_are_joined(
    spread_spark, common_bytes
):
    scored = score_by_word_counts(
        make_documents(spread_spark, TEXTS), col("doc_id") % 2 == 1, common_bytes
    )
    assert_same_rows(
        scored, list(reference_word_scores(TEXTS, lambda doc_id: doc_id % 2 == 1))
    )


def test_held_out_prose_has_fewer_bits_per_byte_than_noise(
    spark, tmp_path, sample_texts
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    texts = [*EDGE_CASE_TEXTS, " ".join(sample_texts[:150]), *sample_texts[150:500]]
    noise_id = next(filter(is_held_out, range(len(texts))))
    texts.insert(noise_id, random.Random(1).randbytes(500).hex())
    rows = sorted(
        language_model_scores(spark, write_documents(tmp_path, texts)).collect()
    )
    assert_same_rows(
        [row[:6] for row in rows], list(reference_word_scores(texts, is_held_out))
    )
    assert (
        np.median([row.bits_per_byte for row in rows if row.held_out])
        < 2.5
        < 4
        < rows[noise_id].bits_per_byte
    )


def test_scores_eight_bits_per_byte_without_training_rows(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
        )
    )
    null_held_out = lit(None).cast("boolean")
    scored = score_by_context_tree(docs, null_held_out, common_bytes=0).drop("score")
    assert_same_rows(
        scored, [(1, True, 4, 8.0), (1, True, 4, 8.0), (None, True, 1, 8.0)]
    )
    assert_same_rows(
        score_by_word_counts(docs, null_held_out),
        [(1, True, 3, 0, 0, 0.0)] * 2 + [(None, True, 1, 0, 0, 0.0)],
    )
