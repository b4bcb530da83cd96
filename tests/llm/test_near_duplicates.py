import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from balancete.llm.jobs import near_duplicates
from balancete.llm.near_duplicates import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_and_components_match_brute_force(spark, tmp_path, sample_texts):
    long_text = generate_prose(1, 70_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " more", *sample_texts[:500]]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        range(len(texts)),
        (f"{value:016x}" for value in fingerprints),
        reference_components(fingerprints),
        strict=True,
    )
    assert_same_rows(
        near_duplicates(spark, write_documents(tmp_path, texts)), list(expected)
    )


@pytest.mark.parametrize(
    "free_bits, radius", [(-1, 0), (-1, 1), (-1, 3), (0xF0F00FF1, 3), (0b10110, 2)]
)
def test_masks_cover_all_bit_differences_within_radius(free_bits, radius):
    masks = covering_masks(free_bits, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(mask & free_bits and mask | free_bits == -1 for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if free_bits >> bit & 1], radius
    ):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [8, 2048])
def test_oversized_buckets_preserve_connected_components(spread_spark, bucket_size):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 6)))
        for _ in range(600)
    }
    for step in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), 4 if step % 20 == 0 else 3))
        )
    fingerprints = [*cluster, *chain]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spread_spark, [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    components = dict(
        collect_tuples(link_fingerprints(fingerprints_df, bucket_size=bucket_size))
    )
    labels = [components.get(value, value) for value in signed_fingerprints]
    assert [labels.index(label) for label in labels] == reference_components(
        fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spread_spark):
    first = generate_prose(1, 3000)
    second = generate_prose(2)
    third = generate_prose(3)
    rows = [
        (5, first),
        (4, first + " end"),
        (None, first),
        (7, second),
        (7, second),
        (7, third),
        (9, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(
        make_df(
            spread_spark, [*rows, (None, generate_prose(4))], "doc_id long, text string"
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, [collect_tuples(docs)[i] for i in (1, 3, 5, 7, 8)])
    expected_groups = [
        (5, 4),
        (4, 4),
        (None, 4),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 8),
        (8, 8),
        (None, None),
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        expected_groups,
    )


def test_many_exact_duplicates_form_one_component(spread_spark):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id % 3 else 0)) for doc_id in range(900)
    ]
    groups = collect_by_id(
        find_near_duplicate_groups(
            make_df(spread_spark, rows, "doc_id long, text string").repartition(4)
        )
    )
    assert all(
        row.component_id == (doc_id if doc_id % 3 else 0)
        for doc_id, row in groups.items()
    )
