import re
from collections import Counter

from pyspark.sql.functions import raise_error

from balancete.llm.jobs import quality_verdicts
from balancete.llm.quality import (
    RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_documents,
)
from tests.support import make_df, read_rows, collect_tuples


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark, tmp_path, sample_texts):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "x\nx\n \n \nx\r\nx",
        f"{generate_prose(1, 9)} {generate_prose(2, 50)} {generate_prose(1, 9)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_prose(3, 60_000) + " " + generate_prose(3, 100),
        *sample_texts[:400],
    ]
    result = collect_by_id(quality_verdicts(spark, write_documents(tmp_path, texts)))
    assert [tuple(result[doc_id])[1:7] for doc_id in range(len(texts))] == [
        reference_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in result.values())


def test_each_rule_rejects_violating_text(spark):
    words = split_words(generate_prose(1, 200))
    text_by_rule = {
        "too_short": generate_prose(1, 19),
        "repeated_passages": " ".join(words * 2),
        "symbols": " ".join(word + "##" for word in words),
        "shouting": generate_prose(1).upper(),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "word_length": " ".join(word * 9 for word in words),
        "repeated_lines": "".join(
            f"{word} and {word}s\nmenu\nhome\n" for word in words
        ),
        None: generate_prose(1, 20),
    }
    result = collect_by_id(
        evaluate_quality(make_documents(spark, text_by_rule.values()))
    )
    assert [
        (result[doc_id].rejected_by, result[doc_id].kept)
        for doc_id in range(len(text_by_rule))
    ] == [(name, name is None) for name in text_by_rule]


def test_verdicts_match_sample_labels(spark, sample_dir):
    result = collect_by_id(quality_verdicts(spark, sample_dir))
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if not result[row["doc_id"]].base_failed
    ]
    assert sum(
        result[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_profile(name, cost, rejected):
        return RuleProfile(Rule(name, None), cost, frozenset(rejected))

    profiles = [
        make_profile("idle", 30, []),
        make_profile("costly", 100, range(50, 80)),
        make_profile("redundant", 11, range(10)),
        make_profile("cheap", 10, range(10)),
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "costly",
        "redundant",
        "idle",
    ]


def test_profiles_measure_cost_and_selectivity(spark):
    docs = make_documents(
        spark, [*(generate_prose(seed, 2000) for seed in range(30)), "short", None]
    )
    profiles = {profile.rule.name: profile for profile in profile_rules(docs, RULES)}
    assert len(profiles["too_short"].rejected) == 2
    assert (
        profiles["repeated_passages"].nanoseconds
        > 3 * profiles["too_short"].nanoseconds
    )


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    rules = [
        Rule("all", lambda metric: metric("n_words") >= 0),
        Rule("never", lambda metric: raise_error("reached").isNull()),
    ]
    profiles = [
        RuleProfile(rules[1], 9, frozenset()),
        RuleProfile(rules[0], 1, frozenset([0])),
    ]
    monkeypatch.setattr("balancete.llm.quality.profile_rules", lambda *args: profiles)
    assert (
        evaluate_quality(make_documents(spark, ["text"]), rules).first().rejected_by
        == "all"
    )


def test_drop_low_quality_preserves_columns_duplicates_and_null_ids(spark):
    rows = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (None, generate_prose(2)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    assert collect_tuples(drop_low_quality(docs)) == collect_tuples(docs)[:3]
    assert evaluate_quality(docs).columns == docs.columns
    assert drop_low_quality(docs.limit(0)).count() == 0
    assert drop_low_quality(docs, rules=[]).count() == len(rows)
