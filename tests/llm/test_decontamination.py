import random
import re
from collections import Counter

import numpy as np
import pytest

from balancete.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
    select_window_width,
)
from balancete.llm.hamming import HammingIndex, window_fingerprints
from balancete.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples


def casefolded_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def reference_similarity(text, item):
    """Return the maximum length-weighted fraction of the item's shingles found in any item-length window of the text."""

    def count_shingles(words):
        return Counter(
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        )

    words, item = casefolded_words(text), casefolded_words(item)
    overlaps = (
        count_shingles(words[start : start + len(item)]) & count_shingles(item)
        for start in range(len(words))
    )
    return max(len("".join(overlap.elements())) for overlap in overlaps) / len(
        "".join(count_shingles(item).elements())
    )


def make_benchmark(spark, items):
    return make_df(spark, list(enumerate(items)), "item_id long, text string")


def collect_matches(docs, items, **options):
    matches = find_benchmark_items(docs, items, **options).collect()
    return {
        (row.identity.doc_id, row.item_id): (row.similarity, row.first_word)
        for row in matches
    }


@pytest.mark.parametrize("widths", [[1, 4, 7], [255], [3, 256, 700]])
def test_window_fingerprints_match_bitwise_majority_vote(widths):
    hashes = np.random.default_rng(1).integers(0, 2**64, 600, np.uint64) | np.uint64(3)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    fingerprints_by_width = dict(window_fingerprints(hashes, widths))
    assert list(fingerprints_by_width) == [width for width in widths if width <= 600]
    for width, fingerprints in fingerprints_by_width.items():
        votes = np.lib.stride_tricks.sliding_window_view(bits, width, axis=0).sum(
            axis=2
        )
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(2 * row > width))
            for row in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(100)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(4000)
    )
    queries, indexed = np.array(
        [rng.choice(indexed) ^ mask for mask in flip_masks], np.uint64
    ), np.array(indexed, np.uint64)
    matches = {
        pair
        for pairs in HammingIndex(indexed, radius).search(queries)
        for pair in zip(*pairs, strict=True)
    }
    assert matches == set(
        map(tuple, np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def test_window_width_is_close_to_item_length():
    assert all(
        0.8 * length <= select_window_width(length) <= length
        for length in range(1, 3000)
    )


@pytest.mark.parametrize("block_bytes", [2500, 1 << 21])
def test_finds_verbatim_items_at_any_offset(spark, block_bytes):
    items = [
        generate_prose(length, length) for length in (3, 5, 14, 23, 37, 59, 300, 400)
    ]
    offsets = [0, 1, 17, 16_380, 5, 70_000, 3, 0]
    texts = [
        f"{generate_prose(-1, n)} «{item.upper()}»! {generate_prose(-2, n % 7)}"
        for n, item in zip(offsets, items, strict=True)
    ]
    matches = collect_matches(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        make_benchmark(spark, items),
        block_bytes=block_bytes,
    )
    assert matches == {(i, i): (1.0, offset) for i, offset in enumerate(offsets)}


def test_edited_item_similarity_matches_reference(spark):
    rng = random.Random(1)
    items = [generate_prose(seed, 30 + seed % 50) for seed in range(150)]
    texts = []
    for i, item in enumerate(items):
        words, position = item.split(), rng.randrange(30)
        words[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        texts.append(
            " ".join(
                [generate_prose(1000 + i, 20), *words, generate_prose(2000 + i, 20)]
            )
        )
    matches = collect_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    reference = {
        (i, i): reference_similarity(*pair)
        for i, pair in enumerate(zip(texts, items, strict=True))
    }
    assert all(
        similarity == pytest.approx(reference[pair])
        for pair, (similarity, _) in matches.items()
    )
    assert len(matches) >= 0.95 * sum(
        similarity >= 0.8 for similarity in reference.values()
    )


def test_full_recall_on_items_truncated_at_one_end(spark):
    rng = random.Random(1)
    items = [generate_prose(seed, 15 + seed % 60) for seed in range(300)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        n_removed = rng.randint(1, len(words) // 5)
        remaining_words = (
            words[n_removed:] if rng.random() < 0.5 else words[:-n_removed]
        )
        texts.append(
            " ".join(
                [
                    generate_prose(1000 + i, rng.choice([0, 20])),
                    *remaining_words,
                    generate_prose(2000 + i, i % 7),
                ]
            )
        )
    reference = {
        (i, i): reference_similarity(*pair)
        for i, pair in enumerate(zip(texts, items, strict=True))
    }
    matches = collect_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert set(matches) == {
        pair for pair, similarity in reference.items() if similarity >= 0.8
    }


@pytest.mark.parametrize(
    "loss, around", [("ends", 0), ("ends", 20), ("middle", 0), ("scattered", 0)]
)
def test_full_recall_on_inner_substrings_and_short_documents(spark, loss, around):
    # The items and their partial copies are synthetic.
    rng = random.Random(1)
    items = [generate_prose(seed, 20 + seed % 60) for seed in range(300)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        n_removed = rng.randint(2, len(words) // 5)
        position = rng.randrange(1, len(words) * 3 // 4)
        remaining_words = {
            "ends": words[n_removed // 2 : n_removed // 2 - n_removed],
            "middle": words[:position] + words[position + n_removed // 2 :],
            "scattered": words[1 : len(words) // 3]
            + words[len(words) // 3 + 1 : -8]
            + words[-7:],
        }[loss]
        texts.append(
            " ".join(
                [
                    generate_prose(1000 + i, around),
                    *remaining_words,
                    generate_prose(2000 + i, around),
                ]
            )
        )
    reference = {
        (i, i): reference_similarity(*pair)
        for i, pair in enumerate(zip(texts, items, strict=True))
    }
    expected = {
        pair: similarity for pair, similarity in reference.items() if similarity >= 0.8
    }
    matches = collect_matches(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert len(matches) == len(expected) > 0
    assert {
        pair: similarity for pair, (similarity, _) in matches.items()
    } == pytest.approx(expected)


def test_ignores_reordered_words_and_items_split_across_documents(spark):
    words = generate_prose(1, 40).split()
    texts = [" ".join(words[::-1]), " ".join(words[:20]), " ".join(words[20:])]
    assert not collect_matches(
        make_documents(spark, texts).coalesce(1),
        make_benchmark(spark, [" ".join(words)]),
    )


def test_tokenizes_each_ideograph_as_a_word(spark):
    docs = make_documents(spark, ["前文天地玄黄宇宙洪荒后文"])
    assert collect_matches(docs, make_benchmark(spark, ["天地玄黄，宇宙洪荒"])) == {
        (0, 0): (1.0, 2)
    }


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    items = [
        f" {' '.join(casefolded_words(row['text']))} "
        for row in read_rows(sample_dir, "benchmark")
    ]
    result = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert any(row.contaminated for row in result.values())
    for row in read_rows(sample_dir, "documents"):
        text = f" {' '.join(casefolded_words(row['text']))} "
        assert result[row["doc_id"]].n_items == sum(item in text for item in items)


def test_handles_nulls_duplicates_and_empty_benchmark(spread_spark):
    item = generate_prose(1, 30)
    rows = [
        (1, item),
        (1, item),
        (1, generate_prose(2)),
        (None, item),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spread_spark, rows, "doc_id long, text string")
    )
    items = make_df(
        spread_spark,
        [(9, item), (8, item), (8, item), (7, None), (None, "?!")],
        "item_id long, text string",
    )
    contaminated = (True, 2, 8, 1.0)
    clean = (False, 0, None, None)
    expected = [
        (doc_id, *(contaminated if text == item else clean)) for doc_id, text in rows
    ]
    assert_same_rows(flag_contaminated(docs, with_conflicting_columns(items)), expected)
    assert_same_rows(
        drop_contaminated(docs, items),
        [row for row in collect_tuples(docs) if row[1] != item],
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
