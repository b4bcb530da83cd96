import base64
import math
import random
import string
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from balancete.llm.jobs import secret_spans
from balancete.llm.secret_examples import (
    generate_synthetic_strings,
    generate_identifiers_from_documents,
)
from balancete.llm.secret_scan import (
    ALPHABET,
    find_secrets,
    find_known_formats,
    train_randomness_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.plain_spans import (
    assert_digests,
    assert_no_python_udfs,
    reference_digest,
)
from tests.support import make_df, explain_string, collect_tuples

# All keys and passwords in this file are synthetic test data.

FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


@pytest.fixture(scope="module")
def model(spark, sample_texts):
    return train_randomness_model(
        generate_synthetic_strings(spark).union(
            generate_identifiers_from_documents(make_documents(spark, sample_texts))
        )
    )


def flagged_fraction(spark, model, values):
    return find_secrets(make_documents(spark, values), model).filter(
        "size(spans) > 0"
    ).count() / len(values)


def test_known_formats_match_python_reference(spark, tmp_path, sample_texts):
    rng = random.Random(1)
    parts = [
        *" =:\"'é😀\n",
        "token",
        "API_KEY",
        "paſſwd",
        "Secret=",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "abc",
    ]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)),
    ]
    result = secret_spans(spark, write_documents(tmp_path, texts))
    assert_no_python_udfs(result)
    rows = collect_by_id(result)
    assert_digests(rows, texts, FORMATS)
    assert not any(
        rows[doc_id].spans
        for doc_id, text in enumerate(sample_texts)
        if "=" not in text
    )


def test_assignment_prefilter_is_applied_without_false_negatives(spark):
    key_names = [
        "password",
        "PASSWD",
        "Secret",
        "😀token",
        "apikey",
        "API_key",
        "other",
    ]
    spaces = ["", " ", "  ", " " * 40]
    parts = product(key_names, ["", "'", '"'], spaces, ":=", ["abcdef", " 'abcdef😀"])
    texts = [*map("".join, parts), None, "", ":", "  ="]
    spans_df = (
        make_documents(spark, texts)
        .repartition(2)
        .select("doc_id", find_known_formats(col("text")).alias("spans"))
    )
    assert "RLIKE" in explain_string(spans_df)
    rows = collect_by_id(spans_df)
    for doc_id, text in enumerate(texts):
        spans = {f"{span.kind}:{span.start}:{span.end}" for span in rows[doc_id].spans}
        assert spans == reference_digest(text, FORMATS)[1], text


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(15, 40))).decode()
        for _ in range(300)
    ]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=32))
        for _ in range(100)
    ]
    keys += [rng.randbytes(16).hex().upper() for _ in range(100)]
    identifiers = [
        name
        for namespace in (F, spark, pytest, __builtins__)
        for name in dir(namespace)
        if len(name) >= 16
    ]
    assert flagged_fraction(spark, model, keys) >= 0.98
    assert (
        flagged_fraction(
            spark,
            model,
            [*identifiers, "src/main/resources/application", "-" * 40, "0" * 20],
        )
        <= 0.02
    )


def test_generates_identifiers_from_every_document(spark):
    assert (
        generate_identifiers_from_documents(
            make_documents(spark, ["Three plain words"] * 1000)
        ).count()
        == 1000
    )


def test_learns_rare_language_from_large_corpus_without_outweighing_labelled_identifiers(
    spark,
):
    # Both languages are synthetic.
    docs = make_documents(
        spark,
        ["banana salami tomato pirate " * 50] * 2000 + ["qzjxq zjxqz jxqzj " * 200],
    )
    values = [
        "qzjxqzjxqzjxqzjxqzjxqzjx",
        "applicationcontextproviderfactory",
        "q8Zk3VxW0pLr7TnB2yHc9JdF",
    ]

    def train_and_flag(*training_dfs):
        scanned = collect_by_id(
            find_secrets(
                make_documents(spark, values), train_randomness_model(*training_dfs)
            )
        )
        return [bool(scanned[doc_id].spans) for doc_id in range(len(values))]

    assert train_and_flag(generate_synthetic_strings(spark)) == [True, False, True]
    assert train_and_flag(
        generate_synthetic_strings(spark), generate_identifiers_from_documents(docs)
    ) == [False, False, True]


def test_score_is_the_log_likelihood_ratio(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_randomness_model(
        make_df(spark, rows, "value string, is_random boolean")
    )
    prior = 0.5 * (len(ALPHABET) + 1)
    expected = math.log2((2.5 / (2 + prior)) ** 2 / (1.5 * 0.5 / (1 + prior) ** 2))
    assert spark.range(1).select(model.bits(lit("ab"))).first()[0] == pytest.approx(
        expected, abs=0.01
    )


def test_training_plan_contains_value_expression_once(spark):
    identifiers = spark.range(5).selectExpr(
        "concat_ws('_', 'name', id) AS value", "false AS is_random"
    )
    with patch.object(
        type(identifiers),
        "collect",
        autospec=True,
        side_effect=type(identifiers).collect,
    ) as collect_spy:
        train_randomness_model(identifiers)
    assert (
        explain_string(collect_spy.call_args.args[0].select("*")).count("concat_ws")
        == 1
    )


def test_training_evaluates_nullable_value_once_per_row(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf
    def make_identifier(row_id):
        call_count.add(1)
        return f"name_{row_id}"

    ids_df = spark.range(5, numPartitions=1)
    train_randomness_model(
        ids_df.withColumns({"value": make_identifier("id"), "is_random": lit(False)})
    )
    assert call_count.value == 5


def test_training_ignores_nulls_and_empty_values_but_counts_duplicates(spark):
    def train(rows):
        labelled = make_df(spark, rows, "value string, is_random boolean")
        return train_randomness_model(labelled, background=labelled)

    rows = [("aé😀 b", True), ("a", False)]
    ignored_rows = [(None, True), (None, None), ("zz", None), ("", False)]
    assert train(rows + ignored_rows) == train(rows) != train(rows * 2)
    assert set(train(ignored_rows).step_bits) == {0}


def test_redaction_handles_edge_cases_and_very_long_texts(spark, model):
    cases = {
        "use q8Zk3VxW0pLr7TnB2yHc9JdF== here": "use [RANDOM] here",
        'é token = "0123456789abcdef0123456789abcdef";': 'é [ASSIGN]";',
        "f" * 300_000: "[HEX]",
        "secret" + " " * 300_000: "secret" + " " * 300_000,
        "é passwd=hunter2 " * 20_000: "é [ASSIGN] " * 20_000,
        None: None,
        "": "",
    }
    result = collect_by_id(find_secrets(make_documents(spark, cases), model))
    assert [result[doc_id].redacted for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_preserves_other_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        make_df(spark, [(None, "token=abcdef")] * 2, "doc_id long, text string")
    )
    scanned = find_secrets(docs, model)
    assert collect_tuples(scanned.drop("spans", "redacted")) == collect_tuples(
        docs.drop("spans", "redacted")
    )
    assert collect_tuples(scanned.select("spans")) == [([("assign", 0, 12, None)],)] * 2
