"""Tests for the generic operators, focusing on code paths triggered by large or skewed data."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations
from threading import Event

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, spark_partition_id

from balancete.operators import lookup, naive_bayes, spreading, staging
from balancete.operators.components import (
    connected_components,
    links_to_spanning_memberships,
)
from balancete.operators.filings import select_distinct_lines
from balancete.operators.lookup import Lookup
from balancete.operators.naive_bayes import predict_held_out
from balancete.operators.ranking import with_position
from balancete.operators.similarity import cluster_similar_names, find_similar_pairs
from balancete.plans.quality.lines import duplicate_lines
from balancete.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, make_df, collect_tuples


def test_staging_computes_metrics_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    monkeypatch.setattr(staging, "OBSERVATION_WAIT_SECONDS", 0.1)
    assert staging.stage_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }


def make_skewed_facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END AS key"
    return spark.range(0, 6000, numPartitions=12).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spread_spark, how):
    fact_df = make_skewed_facts(spread_spark)
    dim_df = spread_spark.range(80).selectExpr("id % 60 AS key", "id AS detail")
    assert_same_rows(
        Lookup(dim_df, "key").join(fact_df, how), fact_df.join(dim_df, "key", how)
    )


def test_lookup_over_broadcast_limit_salts_hot_keys(spread_spark):
    session = spread_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = Lookup(session.range(100).toDF("key"), "key").join(
        make_skewed_facts(session), "left"
    )
    tasks_per_key = Counter(
        row.key
        for row in joined_df.select("key", spark_partition_id()).distinct().collect()
    )
    assert tasks_per_key[7] > 2 and tasks_per_key[None] > 2 and tasks_per_key[8] == 1


@pytest.mark.parametrize("key", ["key", "id % 2000"])
def test_lookup_parallelism_scales_with_fact_row_count(spark, monkeypatch, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    fact_df = make_skewed_facts(session).withColumn("key", expr(key))
    dim_df = session.range(1500).toDF("key")
    joined_rows = (
        Lookup(dim_df, "key")
        .join(fact_df, "semi")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows], fact_df.join(dim_df, "key", "semi")
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 1000


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 10_000)
    assert Lookup(spark.range(10).selectExpr("id", "'x' AS text"), "id").is_broadcast
    assert not Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 2000) AS text"), "id"
    ).is_broadcast


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
@pytest.mark.parametrize("within", [[], ["state"]])
def test_positions_and_running_totals_span_partition_boundaries(
    request, session, within
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["SP"] * 6 + ["RJ", "AC", None]), Decimal(rng.randrange(4)), n)
        for n in range(500)
    ]
    expected = []
    for group in {row[0] if within else "all" for row in rows}:
        group_rows = sorted(
            (row for row in rows if group in ("all", row[0])),
            key=lambda row: (-row[1], row[2]),
        )
        running_totals = accumulate(row[1] for row in group_rows)
        expected += [
            (*row, position, total)
            for position, (row, total) in enumerate(zip(group_rows, running_totals), 1)
        ]

    df = make_df(
        request.getfixturevalue(session),
        rows,
        "state string, amount decimal(20,2), id int",
    )
    order_by = [desc("amount"), "id"]
    assert_same_rows(
        with_position(df, order_by, within, running_total_of="amount"), expected
    )
    assert_same_rows(
        with_position(df, order_by, within), [row[:-1] for row in expected]
    )


def test_deduplication_removes_only_redelivered_lines(spark, tables):
    line_numbers = [-65, -1, 0, 1, 63, 64, 65, 2**16, 2**16 + 1, 2**62]
    lines = [(name, line_no, "1") for name in ("a", "b") for line_no in line_numbers]
    duplicates = [("a", -1, "1"), ("a", 63, "1"), ("b", 2**62, "1")]
    tables.add("statement_lines", lines + duplicates, "source_file line_no reg_ans")
    deduplicated_df = select_distinct_lines(
        read_table(spark, tables.path, "statement_lines")
    )
    assert_same_rows(
        deduplicated_df.select("source_file", "line_no", "registro_ans"), lines
    )


def test_duplicate_counts_match_sql_with_broadcast_enabled(spark, awkward_dir):
    assert_matches_sql(
        duplicate_lines(spark, awkward_dir), "duplicate_lines", awkward_dir
    )


def test_connected_components_with_long_chain_large_group_and_isolated_nodes(spark):
    chain = [(node, f"link {link}") for node in range(150) for link in (node, node + 1)]
    large_group = [(node, "giant") for node in range(1000, 4000)]
    others = [
        (5000, "alone"),
        (5000, "alone"),
        (5001, None),
        (5002, None),
        (6000, "pair"),
        (6001, "pair"),
    ]
    components_df = connected_components(
        make_df(spark, chain + large_group + others, "node int, tie string")
    )
    actual_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(actual_df, [(0, 149, 150), (1000, 3999, 3000), (6000, 6001, 2)])


@pytest.mark.parametrize(
    ("threshold", "bucket_limit"), [(0.8, 256), (0.8, 2), (0.6, 5)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_limit(
    spark, threshold, bucket_limit
):
    rng = random.Random(2)
    names = {"AB", "AAA", "AAAA", "AAAAA", "AAAAAA", "ABAB", "BABA"}
    for length in (6, 12, 30, 55, 64, 75, 140, 300):
        stem = "".join(rng.choices("ABCDEFGHIJKL", k=length))
        for _ in range(12):
            offset = rng.randrange(length)
            names.add(
                stem[:offset]
                + rng.choice("XYZ")
                + stem[offset + rng.randrange(length // 5 + 1) :]
                + " SAUDE"
            )

    trigrams = {
        name: {name[n : n + 3] for n in range(len(name) - 2)} for name in sorted(names)
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    ]
    actual_df = find_similar_pairs(
        make_df(spark, [(name,) for name in [*names, None]], "name string"),
        threshold,
        bucket_limit,
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] >= threshold])


def test_large_name_cluster_stays_within_its_block(spread_spark):
    name_expr = (
        "'COOPERATIVA DE TRABALHO MEDICO DO VALE DO RIO DOCE NUMERO ' || id AS name"
    )
    names_df = spread_spark.range(300).selectExpr(
        "IF(id < 2, string(id), IF(id < 5, 'few', 'many')) AS block", name_expr
    )
    clusters_df = cluster_similar_names(
        names_df.union(
            make_df(spread_spark, [("many", "OUTRA")], "block string, name string")
        ),
        0.8,
    )
    assert_same_rows(
        clusters_df.groupBy("family", "block").count().drop("family"),
        [("few", 3), ("many", 295)],
    )


def test_each_task_emits_one_membership_per_node(spark):
    edges_df = spark.range(10_000, numPartitions=1).selectExpr("id div 100", "id % 100")
    assert collect_tuples(
        links_to_spanning_memberships(edges_df).groupBy("tie").count().drop("tie")
    ) == [(100,)]


def test_templated_names_avoid_all_pairs_comparison(spark):
    # An all-pairs comparison would evaluate 200 million pairs.
    name_expr = "'COOPERATIVA DE TRABALHO MEDICO DO ESTADO ' || right(conv(xxhash64(id), 10, 36), 8) AS name"
    names_df = (
        spark.range(20_000)
        .selectExpr(name_expr)
        .union(make_df(spark, [("VIDA PLENA",), ("VIDA PLENAS",)], "name string"))
    )
    assert ("VIDA PLENA", "VIDA PLENAS", 8 / 9) in collect_tuples(
        find_similar_pairs(names_df, 0.8)
    )


def predict_items(spark, items):
    df = make_df(spark, items, "id int, label string, tokens array<string>")
    return predict_held_out(
        df.drop("tokens"), df.select("id", explode("tokens").alias("token"))
    )


def test_held_out_predictions_match_leave_one_out_retraining(spark):
    rng = random.Random(3)
    items = [
        (
            n,
            rng.choice(["a", "a", "b", "c", None]),
            rng.sample("pqrstuvw", rng.randrange(5)),
        )
        for n in range(40)
    ]
    items += [(40, "lonely", ["p", "unique"]), (41, None, ["unseen"])]

    def retrain_and_predict(held_out):
        training = [item for item in items if item[1] and item is not held_out]
        vocabulary = {token for item in training for token in item[2]}
        scores = {}
        for label, class_size in Counter(item[1] for item in training).items():
            counts = Counter(
                token for item in training if item[1] == label for token in item[2]
            )
            likelihoods = (
                (counts[t] + 0.5) / (counts.total() + len(vocabulary) / 2)
                for t in vocabulary & {*held_out[2]}
            )
            scores[label] = class_size * math.prod(likelihoods)
        return max(scores, key=scores.get), max(scores.values()) / sum(scores.values())

    assert_same_rows(
        predict_items(spark, items),
        [(*item[:2], *retrain_and_predict(item)) for item in items],
    )


def test_single_labelled_item_gets_no_prediction(spark):
    predictions_df = predict_items(spark, [(1, "a", ["x"]), (2, None, [])])
    assert collect_tuples(predictions_df.orderBy("id")) == [
        (1, "a", None, 0.0),
        (2, None, "a", 1.0),
    ]


@pytest.mark.parametrize(
    "labels",
    [[f"kind {n % 120}" for n in range(600)], ["common"] * 6000 + ["rare"] * 5],
)
def test_predictions_handle_high_cardinality_and_imbalanced_labels(
    spread_spark, labels
):
    predictions_df = predict_items(
        spread_spark,
        [(n, label, [f"sign of {label}"]) for n, label in enumerate(labels)],
    )
    assert predictions_df.filter("predicted = label").count() == len(labels)


def test_item_by_class_score_matrix_is_never_materialised(spark, monkeypatch):
    def spy_stage(df):
        staged_df = staging.stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    row_counts = []
    monkeypatch.setattr(naive_bayes, "stage", spy_stage)
    predictions_df = predict_items(
        spark, [(n, f"kind {n:03}", ["shared"]) for n in range(200)]
    ).drop("label")
    assert_same_rows(
        predictions_df,
        [(n, "kind 000" if n else "kind 001", 1 / 199) for n in range(200)],
    )
    assert max(row_counts) == 200


def test_predictions_are_independent_of_block_and_shard_size(
    spark, spread_spark, monkeypatch
):
    rng = random.Random(4)
    items = [
        (n, rng.choice([*"abcde", f"rare {n}", None]), rng.sample("pqrstuvw", n % 6))
        for n in range(90)
    ]
    baseline = predict_items(spark, items).collect()
    monkeypatch.setattr(naive_bayes, "TOKENS_AT_ONCE", 40)
    monkeypatch.setattr(naive_bayes, "_CELLS_AT_ONCE", 12)
    assert_same_rows(predict_items(spread_spark, items), baseline)
