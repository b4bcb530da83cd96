"""Synthetic labelled strings for training a randomness model when no annotated secrets are available."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    left,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    repeat,
    sequence,
    shiftrightunsigned,
    size,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from balancete.llm.expressions import (
    nested_literal,
    seeded_randint,
    let,
    empty_if_null,
    seeded_choice,
)

# Character sets of common key encodings.
_ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
]
# Words that are common in source code identifiers.
_PROGRAM_WORDS = """
    abstract account adapter add amount application array async auth backup base block buffer build byte cache
    callback check child class client column config connection context controller copy count create current data
    default delete display document element empty error event exception execute factory field file find format
    function get global group handler header helper http image index input item java job json key layout length
    library list load lock manager map max message method model module name network next node number object offset
    option output page parse path policy project property provider proxy query queue read request response result
    row schema service session set size source start state stream string system table task test text thread time
    type update url user utils value version view widget window worker write xml year zone
""".split()
_PLAIN_WORD = "(?<![A-Za-z0-9+/_-])[A-Z]?[a-z]{2,24}+(?![A-Za-z0-9+/_-])"
_WORDS_PER_IDENTIFIER = 3


def generate_synthetic_strings(
    spark: SparkSession, count: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate ``value`` and ``is_random`` rows: ``count`` random keys, ``count`` identifiers, and some numbers and separator lines."""
    row_seed = xxhash64("id", lit(seed))

    def generate_key(alphabet: Column) -> Column:
        positions = sequence(lit(1), 16 + seeded_randint(33, row_seed, "length"))
        return concat_ws(
            "",
            transform(
                positions, lambda position: seeded_choice(alphabet, row_seed, position)
            ),
        )

    alphabets = nested_literal(
        [list(alphabet) for alphabet in _ALPHABETS], "array<array<string>>"
    )
    keys_df = spark.range(count).select(
        let(seeded_choice(alphabets, row_seed), generate_key).alias("value"),
        lit(True).alias("is_random"),
    )
    vocabulary = nested_literal(_PROGRAM_WORDS, "array<string>")
    words = array(
        *(seeded_choice(vocabulary, row_seed, i) for i in range(_WORDS_PER_IDENTIFIER))
    )
    identifiers_df = _format_identifiers(
        spark.range(count).select(words.alias("words"))
    )
    number = lpad(shiftrightunsigned(row_seed, 16).cast("string"), 20, "0")
    separator_line = repeat(
        seeded_choice(nested_literal(list("-_/+x"), "array<string>"), row_seed), 20
    )
    other_negatives_df = spark.range(count // 10).select(
        when(seeded_randint(4, row_seed) > 0, number).otherwise(separator_line),
        lit(False),
    )
    return keys_df.union(identifiers_df).union(other_negatives_df)


def generate_identifiers_from_documents(docs: DataFrame) -> DataFrame:
    """Generate non-random identifiers from the plain words of all documents.

    These adapt the model to the corpus's languages, whose long words it would otherwise score as random.
    """

    def chunk_words(words: Column) -> Column:
        # Avoid F.slice, which would copy the document's entire word array for every identifier.
        starts = sequence(
            lit(0), greatest(size(words) - 1, lit(0)), lit(_WORDS_PER_IDENTIFIER)
        )
        return transform(
            starts,
            lambda start: array(
                *(get(words, start + i) for i in range(_WORDS_PER_IDENTIFIER))
            ),
        )

    words = regexp_extract_all(empty_if_null("text"), lit(_PLAIN_WORD), 0)
    chunks_df = docs.select(explode(let(words, chunk_words)).alias("words"))
    lowercase_words = array(
        *(lower(get("words", i)) for i in range(_WORDS_PER_IDENTIFIER))
    )
    return _format_identifiers(
        chunks_df.filter("words[0] IS NOT NULL").select(lowercase_words.alias("words"))
    )


def _format_identifiers(words_df: DataFrame) -> DataFrame:
    """Join each row's non-null ``words`` using a common naming convention, sometimes with a numeric suffix."""
    words = col("words")
    word_cols = [get(words, i) for i in range(_WORDS_PER_IDENTIFIER)]
    capitalized = [
        concat(upper(left(word, lit(1))), substr(word, lit(2))) for word in word_cols
    ]
    styles = (
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        concat_ws("", *capitalized),
        concat_ws("", word_cols[0], *capitalized[1:]),
    )
    identifier = coalesce(
        *(
            when(seeded_randint(len(styles), words) == i, style)
            for i, style in enumerate(styles)
        )
    )
    number = when(
        seeded_randint(2, words, "year") == 0,
        1990 + seeded_randint(40, words, "number"),
    ).otherwise(seeded_randint(100, words, "number"))
    delimiter = seeded_choice(
        nested_literal(["", "", "_", "-", "/", "_v"], "array<string>"), words, "mark"
    )
    suffix = when(
        seeded_randint(4, words, "numbered") == 0,
        concat(delimiter, number.cast("string")),
    )
    return words_df.select(
        concat_ws("", identifier, suffix).alias("value"), lit(False).alias("is_random")
    )
