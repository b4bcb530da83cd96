"""Detection and redaction of passwords, keys and tokens.

Known formats are always flagged. In addition, every long run of key characters is scored by two
character-level Markov chains, trained on random strings and on ordinary identifiers, and is flagged
if it is far more likely under the random chain. Scanning uses only built-in Spark functions.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    rtrim,
    sequence,
    split,
    substring,
    transform,
    when,
)

from balancete.llm.expressions import nested_literal, let, empty_if_null
from balancete.llm.spans import (
    combine_spans,
    find_matches,
    find_valid_matches,
    with_redactions,
)

FORMAT_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*FORMAT_KINDS, "random")
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = rf"""(?i)({_SECRET_KEYWORD_PATTERN})["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
# Prefilter: an assignment's operator always follows a keyword or two spaces, so keywords are tried only at operators, not at every character.
_ASSIGNMENT_OPERATOR_PATTERN = (
    rf"""[:=](?<=(?:(?i:{_SECRET_KEYWORD_PATTERN})["']?\x20?|\x20\x20)[:=])"""
)


class RandomnessModel(NamedTuple):
    """The log-likelihood ratio, in bits, of each state transition in random versus ordinary strings."""

    step_bits: list[float]

    def bits(self, value: Column) -> Column:
        """Return the log-likelihood ratio of a string, which is positive if it looks random."""
        log_ratios = nested_literal(self.step_bits, "array<double>")
        return aggregate(
            _encode_transitions(value),
            lit(0.0),
            lambda total, transition: total + log_ratios[transition],
        )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 14.0,
) -> DataFrame:
    """Scan each full ``text`` for secrets, and add their ``spans`` and the ``redacted`` text.

    A span has ``kind``, ``start``, ``end`` and ``score``. The kinds ``assign``, ``access`` and ``hex``
    are known formats and have no score. A ``random`` span is a run of at least ``min_length`` key
    characters whose score (log-likelihood ratio) is at least ``min_bits``; the default offsets
    prior odds of about 1 in 16,000. A ``random`` span contained in another span is dropped.

    Rows are scanned independently, so ids and duplicates have no effect. Null text has no spans and
    stays null. Existing columns with the same names are overwritten. Empty input yields empty output.
    """
    text = empty_if_null("text")
    candidates = find_matches(
        text, "random", f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}+={{0,2}}"
    )
    scored_candidates = transform(
        candidates,
        lambda span: span.withField("score", model.bits(rtrim(span.value, lit("=")))),
    )
    spans = combine_spans(
        find_known_formats(text),
        F.filter(scored_candidates, lambda span: span.score >= min_bits),
        SECRET_KINDS,
    )
    return with_redactions(docs, spans)


def find_known_formats(text: Column) -> Column:
    """Find assignments of 6 or more characters to a secret keyword, access key ids, and long hex strings."""

    def has_long_value(assignment: Column) -> Column:
        return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6

    return concat(
        find_valid_matches(
            text,
            "assign",
            _ASSIGNMENT_PATTERN,
            has_long_value,
            needs=_ASSIGNMENT_OPERATOR_PATTERN,
        ),
        find_matches(text, "access", "AKIA[A-Z0-9]{16,}+"),
        find_matches(text, "hex", "[0-9a-f]{24,}+"),
    )


def train_randomness_model(
    labelled_df: DataFrame, background: DataFrame | None = None
) -> RandomnessModel:
    """Train a model from the transition counts of ``value`` and ``is_random`` rows, ignoring rows where either is null.

    ``background`` supplies extra rows, such as identifiers from a whole corpus. All are counted, but their weight
    per source state is capped at that of the labelled rows, if any, so that a large corpus doesn't dominate.
    """
    counts = _count_transitions(labelled_df)
    if background is not None:
        background_counts = _count_transitions(background)
        labelled_totals = _sum_by_source_state(counts)
        background_totals = _sum_by_source_state(background_counts)
        for (is_random, transition), count in background_counts.items():
            state = is_random, transition // _NUM_STATES
            counts[is_random, transition] += count * (
                min(1, labelled_totals[state] / background_totals[state])
                if labelled_totals[state]
                else 1
            )
    state_totals = _sum_by_source_state(counts)

    def smoothed_probability(is_random: bool, transition: int) -> float:
        return (counts[is_random, transition] + 0.5) / (
            state_totals[is_random, transition // _NUM_STATES] + 0.5 * _NUM_STATES
        )

    ratios = (
        smoothed_probability(True, transition) / smoothed_probability(False, transition)
        for transition in range(_NUM_STATES**2)
    )
    return RandomnessModel([round(math.log2(ratio), 2) for ratio in ratios])


def _count_transitions(labelled_df: DataFrame) -> Counter:
    """Count transitions, keyed by ``is_random`` and transition index."""
    # Null values explode to no rows. An explicit filter would be pushed down and recompute a derived ``value`` column.
    prefixed_df = labelled_df.filter("is_random IS NOT NULL").select(
        "is_random", concat(lit(" "), "value").alias("value")
    )
    # Same transitions as _encode_transitions, but without lambdas, which Spark can't codegen. The leading space is the start state.
    num_bigrams = length("value") - 1
    positions_df = prefixed_df.withColumn(
        "at", explode(when(num_bigrams > 0, sequence(lit(1), num_bigrams)))
    )
    bigram_counts_df = positions_df.groupBy(
        "is_random", substring("value", col("at"), 2).alias("pair")
    ).count()
    transition = _char_to_state(substring("pair", 1, 1)) * _NUM_STATES + _char_to_state(
        substring("pair", 2, 1)
    )
    # Safe to collect: there are at most two rows per pair of states.
    transition_counts_df = bigram_counts_df.groupBy(
        "is_random", transition.alias("step")
    ).sum("count")
    return Counter(
        {
            (is_random, transition): count
            for is_random, transition, count in transition_counts_df.collect()
        }
    )


def _sum_by_source_state(counts: Counter) -> Counter:
    """Sum transition counts by ``is_random`` and source state."""
    totals = Counter()
    for (is_random, transition), count in sorted(counts.items()):
        totals[is_random, transition // _NUM_STATES] += count
    return totals


def _char_to_state(character: Column) -> Column:
    ascii_to_state = nested_literal(
        [ALPHABET.find(chr(code)) + 1 for code in range(128)], "array<int>"
    )
    return coalesce(get(ascii_to_state, F.ascii(character)), lit(0))


def _encode_transitions(value: Column) -> Column:
    """Encode each of a string's transitions as the index ``source_state * _NUM_STATES + target_state``."""

    def to_transition_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(array_remove(split(value, ""), ""), _char_to_state),
        to_transition_indices,
    )
