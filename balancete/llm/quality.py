"""Text quality rules, applied as a cascade that short-circuits on the first rejection.

Rules are profiled on a sample and ordered greedily, so that each one rejects the most remaining
texts per unit of time. The order affects the cost and which rule is reported, but never whether a
text is kept. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from balancete.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    empty_if_null,
    make_struct,
)
from balancete.llm.rows import sample_texts, with_struct_fields

REPEAT_WINDOW_WORDS = 8

MetricGetter = Callable[[str], Column]


class Rule(NamedTuple):
    """A named rejection predicate over a text's ``METRICS``, looked up by name. A null result doesn't reject."""

    name: str
    rejects: Callable[[MetricGetter], Column]


class RuleProfile(NamedTuple):
    """A rule's results on a sample: its median time per text and the indices of the texts it rejected."""

    rule: Rule
    nanoseconds: float
    rejected: frozenset[int]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    ngram_size = lit(REPEAT_WINDOW_WORDS)
    starts = sequence(lit(1), size(words) - ngram_size + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, ngram_size)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(start - get(duplicate_starts, i - 1), ngram_size),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    # Most texts have no repeated n-grams, so run a cheap hash check first and only sort on a hit.
    may_repeat = (
        _count_duplicates(transform(starts, lambda start: xxhash64(ngram_at(start))))
        > 0
    )
    ngrams = transform(
        starts,
        lambda start: make_struct(words=concat_ws(" ", ngram_at(start)), start=start),
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(words) <= ngram_size, 0).when(may_repeat, exact_count).otherwise(0)


# Each metric computes a count from a text and its words.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: count_matches(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: count_matches(text, r"\p{Lu}"),
    "n_lettered_words": lambda text, words: count_matches(
        text, rf"\p{{L}}(?:{WORD_PATTERN})?"
    ),
    "n_echo_words": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}

BASE_RULES = (
    Rule("too_short", lambda metric: metric("n_words") < 20),
    Rule(
        "repeated_passages",
        lambda metric: 100 * metric("n_repeat_words") > 30 * metric("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda metric: 10 * metric("n_symbols") > metric("n_words")),
    Rule(
        "shouting", lambda metric: 5 * metric("n_capitals") > 2 * metric("word_chars")
    ),
    Rule("stutter", lambda metric: 10 * metric("n_echo_words") > 3 * metric("n_words")),
    Rule(
        "few_letters",
        lambda metric: 10 * metric("n_lettered_words") < 6 * metric("n_words"),
    ),
    Rule(
        "word_length",
        lambda metric: ~try_divide(metric("word_chars"), metric("n_words")).between(
            2, 15
        ),
    ),
    Rule(
        "repeated_lines", lambda metric: 2 * metric("n_dup_lines") > metric("n_lines")
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule to reject the text) and the metrics listed in ``report``.

    Reported metrics are computed for every text; the rest are computed only when the cascade reaches
    them. Rules are ordered by profiling ``sample_size`` texts. Each row is evaluated independently on
    its full text, so duplicate rows get the same result. Null text is treated as empty, and therefore
    too short. Existing columns with the same names are overwritten. Empty input yields empty output.
    """
    cascade = order_rules(profile_rules(docs, rules, report, sample_size))

    def apply_rules(metric: MetricGetter) -> Column:
        first_rejection = coalesce(
            *(when(rule.rejects(metric), rule.name) for rule in cascade),
            lit(None).cast("string"),
        )
        return make_struct(
            **{name: metric(name) for name in report}, rejected_by=first_rejection
        )

    evaluated_df = with_struct_fields(
        docs, _with_metrics(report, apply_rules), [*report, "rejected_by"]
    )
    return evaluated_df.withColumn("kept", isnull("rejected_by"))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return evaluate_quality(packed_df, rules).filter("kept").select("row.*")


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> list[RuleProfile]:
    """Run every rule on a sample, timing each by reading the executor's clock between rules."""

    def time_rules(metric: MetricGetter) -> Column:
        outcomes = (lit(False), *(rule.rejects(metric) for rule in rules))
        return F.array(
            *(make_struct(rejects=outcome, clock=_nano_time()) for outcome in outcomes)
        )

    samples = [
        row[0]
        for row in sample_texts(docs, sample_size)
        .select(_with_metrics(report, time_rules))
        .collect()
    ]
    profiles = []
    for rule_idx, rule in enumerate(rules, start=1):
        durations = sorted(
            sample[rule_idx].clock - sample[rule_idx - 1].clock for sample in samples
        ) or [0]
        rejected = frozenset(
            sample_idx
            for sample_idx, sample in enumerate(samples)
            if sample[rule_idx].rejects
        )
        profiles.append(
            RuleProfile(rule, max(1, durations[len(durations) // 2]), rejected)
        )
    return profiles


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules greedily by rejections per unit cost, counting only texts that no earlier rule rejects."""
    remaining, already_rejected, ordered_rules = list(profiles), set(), []
    while remaining:
        # Smooth the count by 0.5 so that rules with no rejections are still ordered by cost.
        best = max(
            remaining,
            key=lambda profile: (len(profile.rejected - already_rejected) + 0.5)
            / profile.nanoseconds,
        )
        remaining.remove(best)
        already_rejected |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def _nano_time() -> Column:
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")


def _with_metrics(
    eager_metrics: Sequence[str], body: Callable[[MetricGetter], Column]
) -> Column:
    """Evaluate ``body``, computing the words and ``eager_metrics`` once and all other metrics on demand."""
    text = empty_if_null("text")

    def bind_words(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, words).cast("long")

        def bind_eager_metrics(precomputed: Column) -> Column:
            return body(
                lambda name: (
                    precomputed[eager_metrics.index(name)]
                    if name in eager_metrics
                    else compute_metric(name)
                )
            )

        return let(F.array(*map(compute_metric, eager_metrics)), bind_eager_metrics)

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), bind_words)
