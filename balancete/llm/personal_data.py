"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict format matches are always accepted. In addition, loose patterns generate overlapping
candidates: obfuscated addresses, IPv6, national phone numbers, mistyped card numbers, and many false
positives. Boosted trees score each candidate from its format and surrounding words, and it is
accepted if its calibrated probability meets the threshold. Scanning uses only built-in Spark functions.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    exp,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    when,
    xxhash64,
)

from balancete.llm.boosting import BoostedTrees, fit_calibration, fit_trees
from balancete.llm.expressions import (
    nested_literal,
    count_matches,
    seeded_randint,
    let,
    empty_if_null,
    make_struct,
)
from balancete.llm.spans import (
    combine_spans,
    find_matches,
    find_overlapping_matches,
    find_valid_matches,
    with_redactions,
)
from balancete.operators.staging import stage

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of characters.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOCAL_PART_CHAR = r"[\p{L}0-9._%+-]"
_DIALLING_CODE = r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
# (kind, pattern, prefilter). The prefilter is a cheaper pattern that any text with a candidate must match.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+{_AT}[\p{{L}}0-9-]{{1,63}}+(?:{_DOT}[\p{{L}}0-9-]{{1,63}}+){{1,8}}+",
        r"(?i)@|[\[(](?:at|dot)[\])]| dot |\.[\p{L}0-9-]",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])", "[0-9]"),
    (
        "ip",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z])",
        ":",
    ),
    (
        "card",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{3,6}){2,3})(?![0-9])",
        "[0-9]",
    ),
    (
        "phone",
        rf"(?<![0-9]){_DIALLING_CODE}(?:[ ./-]?[0-9]{{2,5}}){{1,4}}(?![0-9])",
        "[0-9]",
    ),
)

# Each feature counts a pattern's matches in the candidate, or in the context before or after it.
_FORMAT_FEATURE_PATTERNS = (
    "(?s).",
    "[0-9]",
    r"\p{L}",
    "[0-9]+",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    "::",
    "@",
    r"[\[(]",
    r"^\+",
    "^0",
    "(?i)dot",
    r"\G\(?[0-9]",
    "[0-9](?=[0-9]*$)",
    "(?<![0-9])(?:19|20)[0-9][0-9](?![0-9])",
    r"(?i)\b(?:com|org|net|edu|gov|io|br|de|es|fr|uk)$",
    rf"^(?:{_OCTET}(?:\[?\.\]?|$)){{4}}$",
)
_CUES_BEFORE = (
    r"(?iu)\b(?:e-?mail|mail|write|contact|reach|correo|courriel)",
    r"(?iu)\b(?:ip|ipv6|host|address|server|client|login|connect)",
    r"(?iu)\b(?:card|visa|mastercard|amex|credit|debit|cartão|carte|karte|tarjeta)",
    r"(?iu)\b(?:phone|tel|tél|call|mobile|cell|celular|fax|whatsapp|dial|ligue)",
    r"(?iu)\b(?:order|invoice|isbn|serial|tracking|ticket|sku|part|barcode|item|pedido|timestamp)",
    r"(?iu)\b(?:version|release|build|section|chapter|pages|total|price|date|visit|hosted|available|look)",
    r"(?:[$€£#=] ?|[\p{L}0-9_][./-]?)\z",
)
_CUES_AFTER = (
    r"^[.,/:-]?[\p{L}0-9_]",
    r"(?i)^ ?(?:[%€]|(?:usd|eur|km|kg|ms|bytes|units|people)\b)",
)
_MAX_FEATURE_VALUE = 63


class PersonalDataModel(NamedTuple):
    """Boosted trees, with a slope and intercept per PII kind to calibrate their margins."""

    trees: BoostedTrees
    calibration: dict[str, tuple[float, float]]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its kind."""
        coefficients = nested_literal(self.calibration, "map<string, array<double>>")[
            candidate.kind
        ]
        return 1 / (
            1
            + exp(
                -(
                    coefficients[0]
                    * let(_extract_features(candidate), self.trees.margin)
                    + coefficients[1]
                )
            )
        )


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, min_probability: float = 0.5
) -> DataFrame:
    """Scan each ``text`` in full and add its PII ``spans`` and the ``redacted`` text.

    A span has ``kind``, ``start``, ``end`` and ``score``: null for a strict match, otherwise the
    model's probability. Lower ``min_probability`` when false negatives cost more than false positives.
    Candidates contained in another span are dropped. Rows are scanned independently, so ids and
    duplicates don't matter. A null text has no spans and stays null. Existing columns with the output
    names are overwritten, and empty input gives empty output.
    """
    text = empty_if_null("text")
    scored_spans = transform(
        find_candidate_spans(text),
        lambda span: span.withField("score", model.probability(span)),
    )
    spans = combine_spans(
        find_strict_spans(text),
        F.filter(scored_spans, lambda span: span.score >= min_probability),
        PII_KINDS,
    )
    return with_redactions(docs, spans)


def train_personal_data_model(
    labelled_docs: DataFrame, max_fit_rows: int = 10_000
) -> PersonalDataModel:
    """Train on rows of ``text`` and ground-truth ``spans``. A candidate is positive if it exactly matches a span.

    The trees are fitted on at most ``max_fit_rows`` candidates from two thirds of the texts. All
    candidates from the held-out third are used for calibration.
    """
    candidates = labelled_docs.select(
        "text",
        "spans",
        explode_outer(find_candidate_spans(empty_if_null("text"))).alias("found"),
    )
    candidate = col("found")
    is_positive = exists(
        "spans", lambda span: _span_bounds(span) == _span_bounds(candidate)
    )
    examples = stage(
        candidates.filter(candidate.isNotNull()).select(
            candidate.kind.alias("kind"),
            _extract_features(candidate).alias("features"),
            coalesce(is_positive, lit(False)).alias("label"),
            (seeded_randint(3, col("text")) == 0).alias("held_out"),
            xxhash64("text", _span_bounds(candidate)).alias("lot"),
        )
    )
    train_rows = (
        examples.filter("NOT held_out")
        .orderBy("lot", "label")
        .limit(max_fit_rows)
        .collect()
    )
    if not train_rows:
        raise ValueError("The labelled texts hold no candidates to learn from.")
    trees = fit_trees(
        np.array([row.features for row in train_rows]),
        np.array([row.label for row in train_rows], float),
    )

    margin = F.round(
        least(greatest(trees.margin(col("features")), lit(-20)), lit(20)), 1
    )
    label_counts = (
        examples.filter("held_out")
        .groupBy("kind", margin)
        .agg(count_if("label"), count_if(~col("label")))
    )
    bins = sorted(label_counts.collect())
    bins_by_kind = {
        kind: np.array([row[1:] for row in bins if row.kind == kind], float).reshape(
            -1, 3
        )
        for kind in PII_KINDS
    }
    return PersonalDataModel(
        trees,
        {kind: fit_calibration(*counts.T) for kind, counts in bins_by_kind.items()},
    )


def find_strict_spans(text: Column) -> Column:
    """Return the strict format matches that pass validation. Spans of different kinds may overlap."""

    def is_valid_card(value: Column) -> Column:
        return when(
            length(_extract_digits(value)).between(14, 19), luhn_remainder(value) == 0
        ).otherwise(False)

    numeric_spans = concat(
        find_valid_matches(
            text,
            "ip",
            _IP_PATTERN,
            lambda value: value.rlike(rf"^(?:{_OCTET}(?:\.|$)){{4}}$"),
        ),
        find_valid_matches(text, "card", _CARD_PATTERN, is_valid_card),
        find_valid_matches(
            text,
            "phone",
            _PHONE_PATTERN,
            lambda value: length(_extract_digits(value)).between(10, 15),
        ),
    )
    return concat(
        find_matches(text, "email", _EMAIL_PATTERN, "@"),
        when(text.rlike("[0-9]"), numeric_spans).otherwise(array()),
    )


def find_candidate_spans(text: Column) -> Column:
    """Match ``CANDIDATE_PATTERNS`` at every start offset, so a false positive can't hide an overlapping match."""
    return concat(
        *(
            find_overlapping_matches(text, *pattern_spec)
            for pattern_spec in CANDIDATE_PATTERNS
        )
    )


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a value's digits modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _span_bounds(span: Column) -> Column:
    return make_struct(
        kind=span.kind, start=span.start.cast("long"), end=span.end.cast("long")
    )


def _extract_features(candidate: Column) -> Column:
    counts = (
        *(
            count_matches(candidate.value, pattern)
            for pattern in _FORMAT_FEATURE_PATTERNS
        ),
        *(count_matches(candidate.before, pattern) for pattern in _CUES_BEFORE),
        *(count_matches(candidate.after, pattern) for pattern in _CUES_AFTER),
    )
    flags = array(
        *(candidate.kind == kind for kind in PII_KINDS),
        luhn_remainder(candidate.value) == 0,
    )
    capped_counts = transform(
        array(*counts), lambda count: least(count, lit(_MAX_FEATURE_VALUE))
    )
    return concat(flags.cast("array<int>"), capped_counts.cast("array<int>"))
