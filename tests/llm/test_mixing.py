import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from balancete.llm.jobs import source_mix
from balancete.llm.mixing import assign_weights_round_robin, mix_sources, plan_mix
from tests.llm.corpus import (
    collect_by_id,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_tuples

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for source in capped_sources:
            targets[source], budget = 2 * sizes[source], budget - 2 * sizes[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


def make_weights(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weight double")


def test_sample_sources_reach_target_sizes(spark, sample_dir):
    result = collect_by_id(source_mix(spark, sample_dir))
    assert {doc_id: row.size for doc_id, row in result.items()} == {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    sizes = sum_by_source(result.values(), lambda row: row.size)
    sampled_sizes = sum_by_source(result.values(), lambda row: row.taken)
    targets = reference_targets(sizes)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.03)
    for row in result.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)


def test_plan_is_independent_of_partitioning_with_skewed_and_null_sources(
    spark, spread_spark
):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["Zed", "école", "", None]
    rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(5, 1.2)))
        for doc_id in range(6000)
    ]
    plans = []
    for docs in make_df(spark, rows, SIZED_DOCS_SCHEMA), make_df(
        spread_spark, rows[::-1], SIZED_DOCS_SCHEMA
    ).repartition(7):
        plans.append(sorted(plan_mix(docs, assign_weights_round_robin(docs)).collect()))
    assert plans[0] == plans[1]
    targets = reference_targets(sum_by_source(plans[0], lambda row: row.size))
    assert dict(
        sum_by_source(plans[0], lambda row: row.size * row.copies)
    ) == pytest.approx(targets, rel=0.01)


@pytest.mark.parametrize("seed", [0, 1])
def test_sample_has_fixed_size_and_is_weighted_by_priority(spark, seed):
    docs = make_df(
        spark, [(doc_id, "a", 10) for doc_id in range(8000)], SIZED_DOCS_SCHEMA
    )
    priority = F.pow(2, col("doc_id") % 4)
    planned = plan_mix(
        docs, make_weights(spark, a=1), share=1.025, priority=priority, seed=seed
    ).collect()
    assert sum(row.copies for row in planned) == 8200
    copies_by_priority = [
        [row.copies for row in planned if row.doc_id % 4 == remainder]
        for remainder in range(4)
    ]
    assert [sum(copies) / 2000 for copies in copies_by_priority] == pytest.approx(
        [0.3, 0.6, 1.2, 2], abs=0.03
    )
    assert [set(copies) for copies in copies_by_priority] == [
        {0, 1},
        {0, 1},
        {1, 2},
        {2},
    ]


@pytest.mark.parametrize("shared_id", [7, None])
def test_rows_with_heavily_duplicated_id_are_sampled_like_other_rows(
    spark, spread_spark, shared_id
):
    rows = [(doc_id, "a", 50 + doc_id % 100, "") for doc_id in range(10, 6010)]
    rows += [(shared_id, "a", 400, f"note {i % 5}") for i in range(3000)]
    schema = f"{SIZED_DOCS_SCHEMA}, note string"
    plans = []
    for docs in make_df(spark, rows, schema), make_df(
        spread_spark, rows[::-1], schema
    ).repartition(7):
        plans.append(
            Counter(plan_mix(docs, assign_weights_round_robin(docs)).collect())
        )
    assert plans[0] == plans[1]
    planned = list(plans[0].elements())
    assert Counter(row[:4] for row in planned) == Counter(rows)
    assert sum(row.size * row.copies for row in planned) == pytest.approx(
        planned[0].target, rel=0.002
    )
    assert {row.copies for row in planned if row.doc_id == shared_id} == {1, 2}


def test_excludes_unweighted_sources_and_rows_with_zero_or_null_size(spark):
    rows = [
        (1, "a", 5),
        (2, "a", 0),
        (3, "a", None),
        (4, "b", 5),
        (5, "c", 5),
        (6, "empty", 0),
        (7, "d", 5),
    ]
    planned = collect_by_id(
        plan_mix(
            make_df(spark, rows, SIZED_DOCS_SCHEMA),
            make_weights(spark, a=1, b=0, d=None, empty=1, absent=1),
        )
    )
    assert [planned[doc_id].copies for doc_id in range(1, 8)] == [2, 0, 0, 0, 0, 0, 0]
    assert [planned[doc_id].target for doc_id in (1, 2, 4, 5, 6, 7)] == [
        10,
        10,
        0,
        0,
        0,
        0,
    ]


def test_upsampling_preserves_all_columns(spark):
    rows = [
        (1, None, generate_prose(1)),
        (1, None, generate_prose(1)),
        (None, "a", generate_prose(2, 50_000)),
        (2, "a", None),
        (3, "a", ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, source string, text string")
    )
    mixed = mix_sources(docs, assign_weights_round_robin(docs), share=2)
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, collect_tuples(docs)[:3] * 2)
