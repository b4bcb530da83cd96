"""Synthetic labelled sentences for training a personal data (PII) model when no annotated texts are available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from balancete.llm.expressions import (
    nested_literal,
    seeded_randint,
    let,
    seeded_choice,
    make_struct,
)
from balancete.llm.personal_data import luhn_remainder
from balancete.llm.rows import with_struct_fields

_NEUTRAL_PREFIXES = ["", "and ", "as noted, ", "it was ", "see ", "this is "]
_EMAIL_PREFIXES = [
    "e-mail: ",
    "write to ",
    "contact ",
    "reach me: ",
    "mail ",
    "correo ",
    "courriel : ",
]
_IP_PREFIXES = [
    "IP ",
    "the host ",
    "login from ",
    "client address ",
    "server: ",
    "connected to ",
]
_CARD_PREFIXES = [
    "card ",
    "Visa ",
    "credit card no. ",
    "paid by debit card ",
    "cartão ",
    "Karte: ",
    "tarjeta ",
]
_PHONE_PREFIXES = [
    "call ",
    "phone: ",
    "Tel. ",
    "my mobile is ",
    "fax ",
    "WhatsApp ",
    "dial ",
    "celular ",
    "téléphone : ",
]
_PRODUCT_PREFIXES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial ",
    "tracking number ",
    "ticket #",
    "SKU ",
    "part ",
    "barcode ",
]
_VERSION_PREFIXES = ["version ", "release ", "build ", "section ", "v", "chapter "]
_AMOUNT_PREFIXES = ["total ", "$", "pages "]
_WEBSITE_PREFIXES = ["visit ", "hosted ", "available ", "look ", "it is "]

_UNAMBIGUOUS_PHONE_TEMPLATES = [
    "(N##) N##-####",
    "N##-N##-####",
    "N##.N##.####",
    "(N#) 9####-####",
    "0N ## ## ## ##",
    "0N# #### ####",
]
_AMBIGUOUS_PHONE_TEMPLATES = [
    "N##-####",
    "N#########",
    "N## ### ###",
    "N###-####",
    "0N##/######",
    "N## N## ####",
    "+N# ### ###",
]
_UNAMBIGUOUS_CARD_TEMPLATES = [
    "#### #### #### ####",
    "####-####-####-####",
    "N##############L",
    "N###.####.####.###L",
]
# Without digit grouping or a valid check digit, only the context can identify a number as a card.
_BARE_NUMBER_TEMPLATES = ["N##############", "################"]
_AMBIGUOUS_CARD_TEMPLATES = [
    "4###########L",
    "3### ###### #####",
    *_BARE_NUMBER_TEMPLATES,
]

# Each group is (kind, templates, prefixes); kind is None for hard negatives. Template placeholders: # is a digit,
# N a digit from 2 to 9, H a hex digit, L a Luhn check digit, O an octet, W a word and T a top-level domain.
_TEMPLATE_GROUPS = (
    (
        "email",
        ["W@W.T", "W.W##@W#.W.T", "Wé@W.T", "W @ W.T", "W@Wü.T"],
        _EMAIL_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        "email",
        [
            "W [at] W [dot] T",
            "W(at)W(dot)T",
            "W.W[at]W.T",
            "W at W dot T",
            "W (at) W.T",
        ],
        _EMAIL_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    ("email", ["W at W.T", "W.W at W.T"], _EMAIL_PREFIXES),
    (None, ["W at W.T", "W at W.W.T"], _WEBSITE_PREFIXES + _NEUTRAL_PREFIXES),
    (
        None,
        ["W at N.##", "W@#.#.#", "W @ #.##", "W at W dot W", "## @ N#.##", "W at W.W"],
        _NEUTRAL_PREFIXES + _WEBSITE_PREFIXES,
    ),
    ("ip", ["O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O"], _IP_PREFIXES + _NEUTRAL_PREFIXES),
    (
        "ip",
        [
            "2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
            "2HHH:HHH::HHHH",
            "fe80::HHH:HHHH:HHHH:HHHH",
        ],
        _IP_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (None, ["#.#.#.#", "#.##.#.O", "1#.#.###.##"], _VERSION_PREFIXES),
    (
        None,
        [
            "1#:3#:0#",
            "#:1#:2#",
            "H::H",
            "add::face",
            "N.3##.4##.9##",
            "#:#:#",
            "0#:1#:2#:##",
        ],
        _NEUTRAL_PREFIXES + _IP_PREFIXES,
    ),
    ("card", _UNAMBIGUOUS_CARD_TEMPLATES, _CARD_PREFIXES + _NEUTRAL_PREFIXES),
    ("card", _AMBIGUOUS_CARD_TEMPLATES, _CARD_PREFIXES),
    (None, _UNAMBIGUOUS_CARD_TEMPLATES + _AMBIGUOUS_CARD_TEMPLATES, _PRODUCT_PREFIXES),
    (None, _BARE_NUMBER_TEMPLATES, _NEUTRAL_PREFIXES),
    (
        None,
        ["978##########", "17###########", "19## 19## 20## 20##", "N###########"],
        _NEUTRAL_PREFIXES + _PRODUCT_PREFIXES,
    ),
    (
        None,
        ["#.################", "W################W", "1##################"],
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["N### ### ###", "20## 20## 20##", "N###-###-###"],
        _NEUTRAL_PREFIXES + _PRODUCT_PREFIXES,
    ),
    ("phone", _UNAMBIGUOUS_PHONE_TEMPLATES, _PHONE_PREFIXES + _NEUTRAL_PREFIXES),
    ("phone", _AMBIGUOUS_PHONE_TEMPLATES, _PHONE_PREFIXES),
    (
        None,
        _AMBIGUOUS_PHONE_TEMPLATES[:4] + _UNAMBIGUOUS_PHONE_TEMPLATES[1:3],
        _PRODUCT_PREFIXES,
    ),
    (
        None,
        [
            "20##-0N-1#",
            "1#/0N/19##",
            "2#.0N.20##",
            "19##-20##",
            "20##",
            "20##-1#-0N 1#",
        ],
        [*_NEUTRAL_PREFIXES, "date: "],
    ),
    (
        None,
        ["N###", "N#####", "N#########", "N# ### ###", "N##.##", "N##-N##", "## ## ##"],
        _NEUTRAL_PREFIXES + _AMOUNT_PREFIXES,
    ),
)
_FILLER_WORDS = "ana bruno clara house team office lima north paper river silva garden meeting und les por the of".split()
_TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "br", "de", "fr"]
_SUFFIXES = ["", ".", ", ", " ", " ", "\n", "! ", "; ", ") "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, each with one PII value or hard negative."""
    row_seed = xxhash64("id", lit(seed))
    words = nested_literal(_FILLER_WORDS, "array<string>")
    groups = [
        {"kind": kind, "shapes": templates, "leads": prefixes}
        for kind, templates, prefixes in _TEMPLATE_GROUPS
    ]
    group = seeded_choice(
        nested_literal(
            groups,
            "array<struct<kind: string, shapes: array<string>, leads: array<string>>>",
        ),
        row_seed,
    )
    filler = when(
        seeded_randint(4, row_seed, "opening") > 0,
        concat_ws(
            " ",
            seeded_choice(words, row_seed, 1),
            seeded_choice(words, row_seed, 2),
            lit(""),
        ),
    )
    left_context = concat_ws("", filler, seeded_choice(group.leads, row_seed, "lead"))
    suffix = seeded_choice(
        nested_literal(_SUFFIXES, "array<string>"), row_seed, "ending"
    )
    right_context = concat_ws(
        "", suffix, when(suffix.rlike(r"\s"), seeded_choice(words, row_seed, 3))
    )

    def build_example(value: Column) -> Column:
        span = make_struct(
            kind=group.kind,
            start=length(left_context),
            end=length(left_context) + length(value),
        )
        return make_struct(
            text=concat(left_context, value, right_context),
            spans=F.filter(array(span), lambda s: s.kind.isNotNull()),
        )

    example = let(
        _fill_template(seeded_choice(group.shapes, row_seed, "shape"), words, row_seed),
        build_example,
    )
    return with_struct_fields(spark.range(count), example, ["text", "spans"]).drop("id")


def _fill_template(template: Column, words: Column, row_seed: Column) -> Column:
    def fill_placeholder(char: Column, i: Column) -> Column:
        seeds = row_seed, "mark", i
        return (
            when(char == "#", seeded_randint(10, *seeds).cast("string"))
            .when(char == "N", (2 + seeded_randint(8, *seeds)).cast("string"))
            .when(char == "H", lower(F.hex(seeded_randint(16, *seeds))))
            .when(char == "O", seeded_randint(256, *seeds).cast("string"))
            .when(char == "W", seeded_choice(words, *seeds))
            .when(
                char == "T",
                seeded_choice(
                    nested_literal(_TOP_LEVEL_DOMAINS, "array<string>"), *seeds
                ),
            )
            .otherwise(char)
        )

    def fill_check_digit(value: Column) -> Column:
        check_digit = (10 - luhn_remainder(translate(value, "L", "0"))) % 10
        return replace(value, lit("L"), check_digit.cast("string"))

    return let(
        concat_ws("", transform(split(template, ""), fill_placeholder)),
        fill_check_digit,
    )
