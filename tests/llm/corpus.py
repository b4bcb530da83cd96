"""Helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ß",
    "no\u00a0break\u2003em\u0085next\u2028line \x1c \x00 end  ",
    "😀 astral 𝒳𝒴 \ufeff 漢字のテキスト",
    "a  b   c \n\n d \n",
]
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"row identity size spans redacted kept rejected_by fingerprint copies target host path rule verdict".split(),
    *"tokens piece count position key keys hits lot score held_out document _key _salt a.b".split(),
    "with space",
]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ão ée".split()
)


def generate_prose(seed, n_words=60):
    """Generate synthetic sentences that resemble clean text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_documents(spark, texts):
    """Create a documents DataFrame from the texts, with ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_tables(folder, **tables):
    """Write each dictionary of columns as a Parquet table and return the data directory."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder, texts, **tables):
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    sources = pa.array(
        [f"source {doc_id % 3}" for doc_id in range(len(texts))], pa.string()
    )
    return write_tables(folder, documents={**columns, "source": sources}, **tables)
