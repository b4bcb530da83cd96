"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from balancete import jobs
from balancete.plans.estimates.sketches import (
    merge_sketches,
    find_frequent_values,
    build_insurer_sketches,
)
from tests.support import collect_tuples, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_state = defaultdict(list)
    for *_, state, amount in fetch_sql_rows("consolidate_expenses", data_dir):
        amounts_by_state[state].append(amount)
    for row in jobs.approx_amount_quantiles(spark, data_dir).collect():
        amounts = sorted(amounts_by_state.pop(row.uf))
        assert (row.lines, row.min_valor, row.max_valor) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = row.lines / 500 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.lines <= max_rank + tolerance
            )
    assert not amounts_by_state


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in fetch_sql_rows("exact_distinct_insurers", data_dir)
    }
    estimated = {
        row[:3]: row[3]
        for row in jobs.approx_distinct_insurers(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_high_cardinality_sketches_merge_across_overlapping_quarters(spark):
    lines_df = spark.range(200_000).selectExpr(
        "concat(id % 2 + 1, 'T2024') AS source_file",
        "id AS line_no",
        "NULL AS published_at",
        "string(id div 2 + id % 2 * 50000) AS reg_ans",
        "'41' AS cd_conta_contabil",
    )
    estimates = dict(
        merge_sketches(build_insurer_sketches(lines_df))
        .select("period", "insurers")
        .collect()
    )
    assert estimates == pytest.approx(
        {"1T2024": 100_000, "2T2024": 100_000, "2024": 150_000, "all": 150_000},
        rel=0.05,
    )


def test_finds_frequent_value_at_threshold_in_long_tail(spark):
    value = expr(
        "CASE WHEN id < 1000 THEN 'early' WHEN id % 101 = 0 THEN 'just short' ELSE string(id) END"
    )
    df = spark.range(0, 100_000, numPartitions=7).select(value.alias("text"))
    assert collect_tuples(find_frequent_values(df, ["text"])) == [
        ("text", "early", 1000, 100_000)
    ]
