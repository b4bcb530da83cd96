"""Compare the text jobs that are fully expressible in SQL against their reference ``.sql`` queries."""

import duckdb
import pytest

from balancete.duckdb_sql import build_query
from balancete.llm.jobs import quality_verdicts, url_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_tables
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    "a " * 9,
    generate_prose(1),
    generate_prose(1),
    generate_prose(2).upper(),
    "://",
    "HTTP://A.Net/",
    "x://me@ads:1/",
]
EDGE_CASE_IDS = [None if i % 4 == 0 else i // 2 for i in range(len(EDGE_CASE_ROWS))]


@pytest.fixture
def odd_dir(tmp_path):
    return write_tables(
        tmp_path,
        documents={"doc_id": EDGE_CASE_IDS, "text": EDGE_CASE_ROWS},
        pages={"page_id": EDGE_CASE_IDS, "url": EDGE_CASE_ROWS},
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "table"), [(quality_verdicts, "documents"), (url_verdicts, "pages")]
)
def test_job_matches_reference_sql(spark, request, folder, job, table):
    data_dir = request.getfixturevalue(folder)
    result = job(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(build_query(job.__name__))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
