"""Text cleaning and normalization for keys, codes and names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    encode,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Every letter whose canonical decomposition starts with A to Z, mapped to that base letter. None is above U+21FF.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x80, 0x2200))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
    and base.isalpha()
    and base.upper().isascii()
}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and no-break spaces."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with a visible ASCII character, and checking is cheaper than trimming.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def extract_digits(text: Column | str) -> Column:
    """Keep only the characters 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def normal_form(text: Column | str) -> Column:
    """Normalize text to uppercase ASCII words, so that comparisons ignore case, accents and punctuation."""
    unaccented = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    uppercased = upper(regexp_replace(unaccented, r"\p{M}+", ""))
    return trim(regexp_replace(uppercased, "[^A-Z0-9]+", " "))


def repair_encoding(text: Column) -> Column:
    """Fix mojibake from UTF-8 decoded as Latin-1, as in ``prÃ³pria``. Other text is unchanged."""
    as_utf8 = try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    return coalesce(when(~text.rlike(r"[^\x00-\xff]"), as_utf8), text)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
