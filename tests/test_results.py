"""Compare every job that has an exact result with an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from balancete.jobs import JOBS
from tests import expected
from tests.result_columns import assert_result_schema

SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spread_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request):
    """Yield a future per selected job's check. Checks run concurrently because each uses only a few cores."""
    spark, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]

    def check_job(name):
        expected.assert_matches_reference(name, JOBS[name](spark, data_dir), data_dir)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", expected.exact_job_names())
def test_job_returns_expected_rows(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - {*expected.exact_job_names(), "stored_summary_serving"})
)
def test_approximate_and_model_jobs_return_expected_schema(spark, empty_dir, name):
    assert_result_schema(name, JOBS[name](spark, empty_dir))


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("position > 1"),
        lambda df: df.union(df.filter("position = 5")),
        lambda df: df.withColumn("qtd_operadoras", df.qtd_operadoras + 1),
        lambda df: df.withColumnRenamed("uf", "state"),
        lambda df: df.withColumn("qtd_operadoras", df.qtd_operadoras.cast("int")),
    ],
)
def test_reference_check_detects_incorrect_result(spark, sample_dir, spoil):
    with pytest.raises(AssertionError):
        expected.assert_matches_reference(
            "state_top5", spoil(JOBS["state_top5"](spark, sample_dir)), sample_dir
        )
