"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from balancete import jobs
from balancete.jobs import JOBS
from balancete.operators.staging import stage
from balancete.operators.summary import summarise_lines
from balancete.plans.inputs import load_lines_and_insurers
from balancete.plans.quality import formats
from tests.support import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan as (tree, details)."""

    def get_final_plan(df):
        df.collect()
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree.partition("== Initial Plan ==")[0], details

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "page_links",
        "preferred_registry_link",
        "parse_amounts",
        "cnpj_audit",
        "enrich_defaults",
        "orphan_audit",
    ],
)
def test_row_level_jobs_avoid_python_udfs_and_shuffles(
    spark, sample_dir, plan_of, name
):
    tree, _ = plan_of(JOBS[name](spark, sample_dir))
    assert not re.search(r"\bExchange|Python|Arrow|Cartesian|NestedLoop", tree)


def test_summary_prunes_columns_and_aggregates_before_join(spark, sample_dir, plan_of):
    tree, details = plan_of(
        summarise_lines(*load_lines_and_insurers(spark, sample_dir))
    )
    assert "ReadSchema: struct<reg_ans:string,vl_saldo_final:string>" in details
    assert re.search(
        r"Join.*HashAggregate.*Exchange.*HashAggregate.*Generate", tree, re.DOTALL
    )


def test_growth_pushes_down_date_filter(spark, sample_dir, plan_of):
    _, details = plan_of(jobs.growth_top5(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*Or\(EqualTo\(data_evento,[-\d]+\),EqualTo\(data_evento,[-\d]+\)\)",
        details,
    )


@pytest.mark.parametrize(
    "name",
    [
        "period_benchmarks",
        "above_average_streaks",
        "quarter_growth",
        "quarter_outliers",
    ],
)
def test_fact_table_is_scanned_once(spark, sample_dir, plan_of, name):
    tree, _ = plan_of(JOBS[name](spark, sample_dir))
    assert tree.count("Scan parquet") == 1


def test_distributed_ranking_avoids_single_partition_shuffle(
    spread_spark, sample_dir, plan_of
):
    _, details = plan_of(jobs.money_report(spread_spark, sample_dir))
    assert "SinglePartition" not in details


def test_format_profile_preaggregates_before_sorting(
    spark, tables, plan_of, monkeypatch
):
    def spy_stage(df):
        trees.append(plan_of(df)[0])
        return stage(df)

    values = [None, "", "1,5", "-0,25", "10,0", "é1", "Z9", "a10", "\U0001f600"]
    lines = [
        (name, value, value)
        for name in ("1T2024", "2T2024", "undated")
        for value in values * 2
    ]
    tables.add("statement_lines", lines, "source_file reg_ans vl_saldo_final")
    trees, session = [], spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(formats, "stage", spy_stage)
    assert_matches_sql(
        jobs.value_format_profile(session, tables.path),
        "value_format_profile",
        tables.path,
    )
    assert "MapInArrow" in trees[0].rpartition("Sort")[2]
