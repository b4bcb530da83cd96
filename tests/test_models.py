"""Model tests based on held-out accuracy and small synthetic datasets."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from balancete import jobs
from balancete.operators import spreading
from balancete.operators.neighbours import find_nearest_neighbours
from balancete.plans.inputs import load_lines_and_insurers
from balancete.plans.models.peers import find_peers
from balancete.plans.registry.linkage import resolve_entities
from tests.support import assert_same_rows, make_df, read_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(columns, query_name, data_dir):
    return fetch_sql_rows(query_name, data_dir, columns)


def test_insurer_type_classifier(spark, data_dir, sample_dir):
    rows = jobs.insurer_type_classifier(spark, data_dir).collect()
    filer_keys = {
        key for (key,) in select("DISTINCT registro_ans", "typed_lines", data_dir)
    }
    registry_rows = select("registro_ans, modalidade", "registry_dedup", data_dir)
    labels = {key: label for key, label in registry_rows if key in filer_keys}
    assert_same_rows([row[:2] for row in rows], labels.items())
    assert all(
        row.predicted in set(labels.values()) - {None} and 0 <= row.confidence <= 1
        for row in rows
    )

    if data_dir == sample_dir:
        label_counts = Counter(filter(None, labels.values()))
        accuracy = statistics.mean(
            row.predicted == row.modalidade for row in rows if row.modalidade
        )
        assert accuracy > max(label_counts.values()) / label_counts.total() + 0.5


def test_account_group_classifier(spark, data_dir, sample_dir):
    rows = jobs.account_group_classifier(spark, data_dir).collect()
    votes = defaultdict(list)
    for text, code in select("descricao, coalesce(conta, '')", "typed_lines", data_dir):
        votes[text] += [code[:2]] if code[1:] else []
    counts = Counter(
        row["descricao_conta"] for row in read_rows(data_dir, "despesas_consolidadas")
    )
    labels = {
        text: min(statistics.multimode(votes[text]), default=None)
        for text in {*votes, *counts} - {None}
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(text, counts[text], group) for text, group in labels.items()],
    )
    assert {row.predicted_group for row in rows} <= set(labels.values()) - {None}

    if data_dir == sample_dir:
        assert (
            statistics.mean(
                row.predicted_group == row.known_group
                for row in rows
                if row.known_group
            )
            > 0.95
        )


def test_insurer_segments(spark, data_dir, sample_dir):
    rows = jobs.insurer_segments(spark, data_dir).collect()
    totals = defaultdict(Counter)
    for key, code, amount in select(
        "registro_ans, coalesce(conta, ''), valor", "expense_lines", data_dir
    ):
        if code[1:]:
            totals[key][int(code[:2])] += amount
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, by_group.total()) for key, by_group in totals.items()],
    )

    profiles = np.array(
        [
            [float(totals[row.registro_ans][group] / row.total) for group in range(100)]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    for row, profile in zip(rows, profiles):
        assert row.distance == pytest.approx(
            math.dist(profile, centroids[row.segment]), abs=1e-9
        )

    if data_dir == sample_dir:
        assert set(centroids) == set(range(8))
        nearest = [
            min(centroids, key=lambda segment: math.dist(profile, centroids[segment]))
            for profile in profiles
        ]
        assert (segments == nearest).mean() >= 0.99
        assert (
            sum(row.distance**2 for row in rows)
            <= 0.3 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_equal_profiles_share_a_segment(spark, tables):
    tables.add("registry_rows", [("a",), ("b",)], "registro_ans")
    tables.add(
        "statement_lines",
        [("a", "41", "1"), ("b", "411", "900")],
        "reg_ans cd_conta_contabil vl_saldo_final",
    )
    assert_same_rows(
        jobs.insurer_segments(spark, tables.path), [("a", 1, 0, 0), ("b", 900, 0, 0)]
    )


def check_peer_accuracy(peers_df, data_dir):
    """Validate each row against the expense profiles and return the accuracy of the search.

    Accuracy is the fraction of rows within 0.01 of the exact cosine similarity at the same rank.
    """
    profiles = defaultdict(Counter)
    for key, code, amount in select(
        "registro_ans, conta, valor", "expense_lines", data_dir
    ):
        if code:
            profiles[key][code] += amount
    keys = list(profiles)
    codes = list({code for profile in profiles.values() for code in profile})
    vectors = np.array(
        [[float(profiles[key][code]) for code in codes] for key in keys]
    ).reshape(len(keys), len(codes))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 2 * np.eye(len(keys))
    rows = peers_df.collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, n) for key in keys for n in range(1, min(6, len(keys)))],
    )
    assert len({(row.registro_ans, row.peer) for row in rows}) == len(rows)
    within_tolerance = []
    for key, position, peer, similarity, total, peer_total in rows:
        exact_similarities = cosines[keys.index(key)]
        assert (total, peer_total) == (profiles[key].total(), profiles[peer].total())
        assert similarity == pytest.approx(
            exact_similarities[keys.index(peer)], abs=1e-12
        )
        within_tolerance.append(
            similarity >= np.sort(exact_similarities)[-position] - 0.01
        )
    return np.mean(within_tolerance or [1])


def test_nearest_peers(spark, data_dir):
    assert check_peer_accuracy(jobs.nearest_peers(spark, data_dir), data_dir) >= 0.99


def test_peer_search_stays_accurate_when_most_cells_are_skipped(
    spread_spark, sample_dir
):
    peers_df = find_peers(
        *load_lines_and_insurers(spread_spark, sample_dir), cell_size=3
    )
    assert check_peer_accuracy(peers_df, sample_dir) >= 0.95


def test_peer_ranking_parallelism_scales_with_candidate_count(spark, monkeypatch):
    rows = [(str(n), ["a", "b"], [n + 1.0, 50.0]) for n in range(200)]
    vectors_df = make_df(
        spark, rows, "id string, keys array<string>, weights array<double>"
    )
    baseline = find_nearest_neighbours(vectors_df, 5).collect()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 200)
    actual = (
        find_nearest_neighbours(vectors_df, 5)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in actual], baseline)
    assert max(Counter(row.task for row in actual).values()) < len(baseline) / 10


def test_expense_forecast(spark, data_dir, sample_dir):
    rows = jobs.expense_forecast(spark, data_dir).collect()
    series = defaultdict(dict)
    for key, quarter, total, _ in fetch_sql_rows("quarter_totals", data_dir):
        series[key][quarter] = total
    target = max(map(max, series.values()), default=None)
    actuals = {key: totals.pop(target, None) for key, totals in series.items()}
    expected = [
        (key, target, totals[max(totals)], actuals[key])
        for key, totals in series.items()
        if len(totals) >= 4
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row.forecast) for row in rows)

    if data_dir == sample_dir:
        eval_rows = [row for row in rows if row.actual and row.actual > 0]
        model_error = statistics.median(
            abs(row.forecast / float(row.actual) - 1) for row in eval_rows
        )
        assert model_error < 0.8 * statistics.median(
            abs(float(row.last_total / row.actual) - 1) for row in eval_rows
        )


def test_forecast_captures_seasonality_without_target_leakage(spark, tables):
    quarters = [
        date(year, month, 1) for year in (2021, 2022, 2023) for month in (1, 4, 7, 10)
    ]
    history = [
        (str(n), day, n * (200 if day.month == 10 else 100))
        for n in range(1, 21)
        for day in quarters[:-1]
    ]
    tables.add(
        "despesas_consolidadas",
        [*history, ("1", quarters[-1], 10**9)],
        "registro_ans data_evento valor",
    )
    forecasts = dict(
        jobs.expense_forecast(spark, tables.path)
        .select("registro_ans", "forecast")
        .collect()
    )
    assert forecasts == pytest.approx({str(n): n * 200 for n in range(1, 21)})


def test_every_filing_is_scored_and_ranked(spark, data_dir):
    rows = jobs.filing_anomaly_scores(spark, data_dir).orderBy("position").collect()
    filings = select("registro_ans, quarter, source_file", "latest_filings", data_dir)
    assert_same_rows(
        [(row.registro_ans, row.quarter, row.source_file) for row in rows], filings
    )
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    scores = [row.score for row in rows]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < math.inf for score in scores
    )


def test_injected_anomalies_rank_highest(spark, tables):
    rng, lines = random.Random(6), []
    for key in range(40):
        base_amount = 10 ** rng.uniform(3, 6)
        for quarter in range(1, 5):
            # All insurers triple in the last quarter; a market-wide shift is not an anomaly.
            scale = (
                base_amount
                * (3 if quarter == 4 else 1)
                * (1000 if (key, quarter) == (7, 2) else 1)
            )
            for account in ["311", "312", "411", "461"]:
                is_unparseable = (key, quarter, account[0]) == (9, 3, "3")
                amount = (
                    "n/d"
                    if is_unparseable
                    else str(round(scale * rng.uniform(0.9, 1.1)))
                )
                lines.append((f"{quarter}T2024", str(key), account, amount))
    tables.add(
        "statement_lines", lines, "source_file reg_ans cd_conta_contabil vl_saldo_final"
    )

    spike, unparseable, normal = (
        jobs.filing_anomaly_scores(spark, tables.path).orderBy("position").take(3)
    )
    assert (spike.registro_ans, spike.source_file, spike.reason) == (
        "7",
        "2T2024",
        "volume_shift",
    )
    assert (unparseable.registro_ans, unparseable.source_file) == ("9", "3T2024")
    assert unparseable.score > 1.5 * normal.score


def test_every_registry_record_belongs_to_one_entity(spark, data_dir):
    rows = jobs.registry_entity_resolution(spark, data_dir).collect()
    sources = ("registry_rows", "registry_editions", "operadoras")
    assert (
        len({row.record_id for row in rows})
        == len(rows)
        == sum(len(read_rows(data_dir, name)) for name in sources)
    )

    entities, entity_by_key = defaultdict(list), {}
    for row in rows:
        entities[row.entity_id].append(row)
    for entity_id, members in entities.items():
        keys = {(row.registro_ans or "").strip() for row in members} - {""}
        assert entity_id == min(row.record_id for row in members)
        assert {row[-2:] for row in members} == {(len(members), len(keys))}
        assert all(
            entity_by_key.setdefault(key, entity_id) == entity_id for key in keys
        )


def test_entity_resolution_links_dirty_records_without_merging_similar_companies(spark):
    # The companies, tax IDs, typos and mis-encoded name are all synthetic.
    name = "COOPERATIVA MÉDICA VALE DO RIO DOCE LTDA"
    tax_id = "11222333000181"
    companies = {
        "a": [
            ("100", tax_id, name, "Cooperativa", "MG"),
            (" 100\t", None, "NOME NOVO", None, None),
            ("00100", "11.222.333/0001-81", "OUTRO NOME", None, None),
            ("100 (provisório)", "191", name.encode().decode("latin-1"), None, None),
            ("777", tax_id, name.replace("VALE", "VALLE").lower(), None, "ES"),
            ("777", None, None, None, None),
            (None, None, name, "cooperativa", "mg"),
        ],
        "namesake": [("200", "00000000000191", name, "Cooperativa", "BA")],
        "namesake's neighbour": [("201", "00000009000100", name, "Cooperativa", "BA")],
        "twin": [("210", "11444777000161", name, "Cooperativa", "PE")],
        "twin with wrong check digits": [
            ("211", "98765432000100", name + "S", "Cooperativa", "PE")
        ],
        "sister": [("300", tax_id, "ODONTO SERRA AZUL", "Odontologia", "MG")],
        "sister's neighbour": [
            ("301", tax_id, "DENTAL CAMPO BELO", "Odontologia", "MG")
        ],
        "unknown 1": [("400", "11111111111111", "DESCONHECIDO", "Cooperativa", "SP")],
        "unknown 2": [("500", "11111111111111", "DESCONHECIDO", "Cooperativa", "SP")],
        "blank 1": [("", None, None, None, None)],
        "blank 2": [("", None, None, None, None)],
    }
    records = [
        (f"{company}/{n}", *row)
        for company, rows in companies.items()
        for n, row in enumerate(rows)
    ]
    schema = "record_id string, registro_ans string, cnpj string, razao_social string, modalidade string, uf string"
    resolved_df = resolve_entities(make_df(spark, records, schema)).select(
        "record_id", "entity_id"
    )
    assert dict(resolved_df.collect()) == {
        record[0]: record[0][:-1] + "0" for record in records
    }
