"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from balancete.cli import main
from balancete.jobs import JOBS


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


@pytest.mark.parametrize(
    ("job", "written"),
    [("state_top5", {"result"}), ("expense_summary", {"result", "despesas_agregadas"})],
)
def test_run_shows_and_writes_result(spark, sample_dir, out, capsys, job, written):
    main(["run", job, sample_dir, "--output", out, "--show", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert {path.name for path in Path(out).iterdir()} == written


def test_job_options_paginate_existing_export(spark, sample_dir, tmp_path, out):
    export_dir = str(tmp_path / "export")
    missing_data_dir = str(tmp_path / "nothing")
    ranked_df = (
        JOBS["expense_summary"](spark, sample_dir, export_dir)
        .filter("razao_social ILIKE '%vida%'")
        .orderBy("position")
    )
    options = [
        "--export-dir",
        export_dir,
        "--page",
        "2",
        "--limit",
        "3",
        "--search",
        "vida",
    ]
    main(["run", "insurer_listing", missing_data_dir, "--output", out, *options])
    page_df = spark.read.parquet(f"{out}/result").orderBy("item").select("razao_social")
    assert page_df.collect() == ranked_df.select("razao_social").collect()[3:6] != []


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "data"])
