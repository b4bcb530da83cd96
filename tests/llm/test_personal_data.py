import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, forall

from balancete.llm.boosting import fit_calibration, fit_trees
from balancete.llm.jobs import personal_data_spans
from balancete.llm.personal_data import (
    find_candidate_spans,
    find_personal_data,
    train_personal_data_model,
)
from balancete.llm.personal_data_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.plain_spans import assert_digests, assert_no_python_udfs
from tests.support import make_df, collect_tuples

# All addresses and numbers in this file are synthetic test data.


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(generate_synthetic_examples(spark))


def redacted(spark, model, texts):
    result = collect_by_id(find_personal_data(make_documents(spark, texts), model))
    return [result[doc_id].redacted for doc_id in range(len(texts))]


def test_strict_formats_match_python_reference(spark, tmp_path, sample_texts):
    rng = random.Random(1)
    parts = [
        *"..  -+@_(é😀\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "999.1.1.1.1",
        *fuzz_texts,
        *sample_texts,
    ]
    result = personal_data_spans(spark, write_documents(tmp_path, texts))
    assert_no_python_udfs(result)
    rows = collect_by_id(result)
    assert_digests(rows, texts, FORMATS)
    assert not any(
        rows[doc_id].spans
        for doc_id, text in enumerate(texts)
        if not re.search("[0-9@]", text or "")
    )


def test_classifies_candidates_by_context_and_format(spark, model):
    cases = {
        "Please call 555-0134 today": "Please call [PHONE] today",
        "Your order 555-0134 has left": None,
        "I am on (212) 555-0134.": "I am on [PHONE].",
        "Try jo [at] example [dot] org, or not": "Try [EMAIL], or not",
        "It is hosted at example.org now": None,
        "A login from 2001:db8::8a2e at 12:30:45": "A login from [IP] at 12:30:45",
        "My card 4111 1111 1111 1112 failed": "My card [CARD] failed",
        "My card 4111111111111112 failed": "My card [CARD] failed",
        "The counter stood on 4111111111111112 then": None,
        "The counter stood on 4111111111111111 then": "The counter stood on [CARD] then",
        "ISBN 9780306406158 of 2021-03-14, pages 120-135": None,
        "Licensed under the Apache License, Version 2.0.": None,
    }
    assert redacted(spark, model, list(cases)) == [
        expected or text for text, expected in cases.items()
    ]


def test_false_positive_does_not_suppress_overlapping_candidate(spark, model):
    cases = {
        "reach me at john.doe [at] example [dot] com": "john.doe [at] example [dot] com",
        "😀 reach me at john.doe at example dot com\nor not": "john.doe at example dot com",
        "card of 2021 4111 1111 1111 1112": "4111 1111 1111 1112",
        "1." * 40 + "10[.]0[.]0[.]7": "10[.]0[.]0[.]7",
    }
    rows = collect_by_id(
        make_documents(spark, cases).withColumn(
            "found", find_candidate_spans(col("text"))
        )
    )
    for doc_id, (text, expected_value) in enumerate(cases.items()):
        assert expected_value in [candidate.value for candidate in rows[doc_id].found]
        for _, start, end, *value_and_context in rows[doc_id].found:
            assert value_and_context == [
                text[start:end],
                text[:start][-32:],
                text[end:][:32],
            ]
    assert "example" not in redacted(spark, model, list(cases)[:1])[0]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = (
        find_personal_data(examples, model)
        .filter(forall("spans", lambda span: span.score.isNotNull()))
        .collect()
    )
    predicted = {(i, *span[:3]) for i, row in enumerate(rows) for span in row.spans}
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = ["😀 a@b.co\ufeff é 1.2.3.4", "x@10.0.0.1 y", "a@b.c_d@e.f", None, ""]
    assert redacted(spark, model, texts) == [
        "😀 [EMAIL]\ufeff é [IP]",
        "[EMAIL] y",
        "[EMAIL][EMAIL]",
        None,
        "",
    ]


def test_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "é a@b.co " * 20_000,
    ]
    assert redacted(spark, model, texts) == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_preserves_other_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "a@b.co")] * 2, "doc_id long, text string")
    )
    scanned = find_personal_data(docs, model)
    assert collect_tuples(scanned.drop("spans", "redacted")) == collect_tuples(
        docs.drop("spans", "redacted")
    )
    assert (
        collect_tuples(scanned.select("spans", "redacted"))
        == [([("email", 0, 6, None)], "[EMAIL]")] * 2
    )


def test_trees_learn_feature_interaction_and_predict_as_column_expression(spark):
    features = np.random.default_rng(1).integers(0, 10, (600, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = fit_trees(features[:400], labels[:400].astype(float), n_trees=20, depth=3)
    held_out_df = make_df(
        spark, [(row,) for row in features[400:].tolist()], "features array<int>"
    )
    assert [
        row[0]
        for row in held_out_df.select(trees.margin(col("features")) > 0).collect()
    ] == labels[400:].tolist()


def test_calibration_recovers_logistic_parameters():
    margins = np.linspace(-6, 6, 25)
    positives = 10_000 / (1 + np.exp(-(0.5 * margins - 1)))
    assert fit_calibration(margins, positives, 10_000 - positives) == pytest.approx(
        (0.5, -1), abs=0.01
    )
    assert fit_calibration(*np.empty((3, 0))) == (1, 0)
