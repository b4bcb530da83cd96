from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest

import corpus_pipeline
from balancete.cli import main
from balancete.llm import jobs
from balancete.llm.token_files import read_token_files
from balancete.operators.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_documents,
    write_tables,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEM = generate_prose(-1, 30)
BENCHMARK = {"item_id": [0], "text": [BENCHMARK_ITEM]}
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_pipeline_applies_every_stage(spark, tmp_path, out):
    clean_texts = [
        generate_prose(seed, 3000 if seed == 100 else 80) for seed in range(100, 190)
    ]
    rejected_texts = [
        None,
        "too short",
        generate_prose(3).upper(),
        clean_texts[1],
        clean_texts[0] + " again",
        f"{generate_prose(4)} {BENCHMARK_ITEM} {generate_prose(5)}",
    ]
    result = corpus_pipeline.run(
        spark,
        write_documents(tmp_path, clean_texts + rejected_texts, benchmark=BENCHMARK),
        out,
    ).collect()
    copies = Counter(row.doc_id for row in result)
    assert max(copies) < len(clean_texts) and set(copies.values()) == {1, 2}
    assert all(copies[doc_id] for doc_id in range(0, len(clean_texts), 3))
    sorted_rows = sorted(result, key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == sorted(copies.elements())
    assert read_token_files(spark, f"{out}/tokens").count() == len(result)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_documents(
        tmp_path, [generate_prose(1), "junk", generate_prose(2)], benchmark=BENCHMARK
    )
    first_stage = Mock(wraps=corpus_pipeline.apply_quality_rules)
    second_stage = Mock(side_effect=InterruptedError)
    last_stage = Mock(wraps=corpus_pipeline.write_tokens)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("second", second_stage), ("last", last_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, out)

    second_stage.side_effect = lambda spark, docs, data_dir: docs
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run(spark, data_dir, out).select("doc_id"), [(0,), (2,)]
        )
    assert (first_stage.call_count, second_stage.call_count, last_stage.call_count) == (
        1,
        2,
        1,
    )

    write_documents(tmp_path, [generate_prose(3)], benchmark=BENCHMARK)
    with pytest.raises(FileExistsError, match="other inputs"):
        corpus_pipeline.run(spark, data_dir, out)


def test_cli_writes_redacted_documents_and_training_windows(spark, tmp_path):
    # The email address, password and conversation turns are synthetic.
    texts = [
        "Ask jo@example.org about password=hunter22 today",
        "Nothing to hide",
        None,
    ]
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["Hello", "Good day"],
    }
    data_dir = write_documents(tmp_path, texts, conversations=turns)

    def run_job(job, *options):
        main(
            ["run", job, data_dir, "--output", str(tmp_path / job), *options], jobs.JOBS
        )
        return spark.read.parquet(str(tmp_path / job / "result"))

    expected_docs = enumerate(["Ask [EMAIL] about [ASSIGN] today", *texts[1:]])
    assert_same_rows(
        run_job("redacted_documents"),
        [(doc_id, text, f"source {doc_id}") for doc_id, text in expected_docs],
    )
    assert_same_rows(
        run_job("training_windows", "--window-tokens", "12").select("first_turn"),
        [(0,), (1,)],
    )


def test_filtering_stages_keep_exactly_the_clean_documents(spark, tmp_path):
    data_dir = write_documents(tmp_path, [], benchmark=BENCHMARK)
    texts = [
        generate_prose(11),
        generate_prose(12),
        "junk",
        generate_prose(11),
        f"{generate_prose(13)} {BENCHMARK_ITEM}",
    ]
    docs, ids_per_stage = (
        make_df(
            spark,
            [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        ),
        [],
    )
    for _, stage_fn in corpus_pipeline.STAGES[:3]:
        docs = stage(stage_fn(spark, docs, data_dir))
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[0, 1, 3, 4], [0, 1, 4], [0, 1]]


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, tmp_path, name, function):
    data_dir = write_documents(tmp_path, [], benchmark=BENCHMARK)
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, generate_prose(7, 30_000), "a")] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    result = stage(function(spark, docs, data_dir))
    assert result.count() > 0
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    assert function(spark, stage(docs.limit(0)), data_dir).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_ids,
        jobs.source_mix,
        jobs.personal_data_spans,
        jobs.language_model_scores,
        jobs.secret_spans,
        jobs.benchmark_contamination,
        jobs.url_verdicts,
        jobs.near_duplicates,
        jobs.quality_verdicts,
    ],
)
@pytest.mark.parametrize("n_rows", [0, 5])
def test_jobs_return_one_row_per_input_row(spark, tmp_path, job, n_rows):
    ids = pa.array([1, 1, 1, None, None])[:n_rows]
    texts = pa.array([BENCHMARK_ITEM, BENCHMARK_ITEM, "", "other", None])[:n_rows]
    tables = {
        "benchmark": {"item_id": ids, "text": texts},
        "pages": {"page_id": ids, "url": texts},
    }
    data_dir = write_tables(
        tmp_path, documents={"doc_id": ids, "text": texts, "source": texts}, **tables
    )
    assert Counter(row[0] for row in job(spark, data_dir).collect()) == Counter(
        ids.to_pylist()
    )
