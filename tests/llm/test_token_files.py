import os
import random
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from balancete.llm import rans, tokenizing
from balancete.llm.jobs import token_ids
from balancete.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, make_df


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def skewed_ids(count):
    return (np.random.default_rng(count).zipf(1.2, count) % 70_000).astype(np.uint32)


@pytest.mark.parametrize(
    "count",
    [
        1,
        32,
        33,
        rans.IDS_PER_RUN,
        rans.IDS_PER_RUN + 1,
        rans.IDS_PER_BLOCK,
        3 * rans.IDS_PER_BLOCK + 5,
    ],
)
def test_blocks_decode_together_and_independently(count):
    ids = skewed_ids(count)
    table = rans.build_frequency_table(ids)
    blocks = rans.encode(ids, table)
    assert np.array_equal(rans.decode(blocks, table), ids)
    assert np.array_equal(
        np.concatenate([rans.decode([block], table) for block in blocks]), ids
    )


@pytest.mark.parametrize("ids", [skewed_ids(400_000), np.full(100_000, 7, np.uint32)])
def test_code_length_is_close_to_entropy(ids):
    counts = np.unique_counts(ids).counts
    table = rans.build_frequency_table(ids)
    blocks = rans.encode(ids, table)
    assert (
        8 * sum(len(block.words) for block in blocks)
        <= 1.01 * (counts * np.log2(len(ids) / counts)).sum()
    )
    assert np.array_equal(rans.decode(blocks, table), ids)


def test_corrupted_block_fails_checksum():
    ids = skewed_ids(50_000)
    table = rans.build_frequency_table(ids)
    (block,) = rans.encode(ids, table)
    # Deliberately corrupt one byte.
    corrupted = block._replace(
        words=block.words[:99] + bytes([block.words[99] ^ 0xFF]) + block.words[100:]
    )
    with pytest.raises(ValueError, match="checksum"):
        rans.decode([corrupted], table)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 60_000)
    rng = random.Random(1)
    encoder = tokenizing.TextEncoder(read_tokenizer_definition(name))
    fragments = [
        *"    \n\t\r\x0b\x1c\x7f\u00a0\u0085\u1680\u2003\u3000'.é漢😀7",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(700)]
        for _ in range(5)
    ]
    for texts in [[""], ["", " ", ""], *batches, ["the"], ["the"]]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_token_files_round_trip_documents_in_order(spark, tmp_path, sample_texts):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000), *sample_texts[:200]]
    encoded = [np.array([*ids, 0], "<u4") for ids in reference_token_ids(texts)]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(encoded)
    ]
    assert_same_rows(token_ids(spark, write_documents(tmp_path, texts)), expected)


def test_duplicate_and_null_doc_ids_across_segments(spark, out, monkeypatch):
    monkeypatch.setattr("balancete.llm.token_files.MIN_SEGMENT_IDS", 300)
    monkeypatch.setattr("balancete.llm.token_files._TEXT_BYTES_AT_ONCE", 500)
    rows = [(None, "last"), *((i // 3 - 5, generate_prose(i // 2)) for i in range(200))]
    docs_df = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    write_token_files(docs_df, out, end_id=50_256)
    stored = sorted(read_token_files(spark, out).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored] == [*(doc_id for doc_id, _ in rows[1:]), None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    encoded = (
        np.array([*ids, 50_256], "<u4").tobytes()
        for ids in reference_token_ids(text for _, text in rows)
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [(doc_id, next(encoded)) for doc_id, _ in rows],
    )
    with pytest.raises(FileExistsError, match="exists"):
        write_token_files(docs_df, out)


def test_interrupted_write_is_unreadable_until_retried(spark, out, monkeypatch):
    docs_df = make_df(
        spark,
        [(1, generate_prose(1)), (2, generate_prose(2))],
        "doc_id long, text string",
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "balancete.llm.token_files._read_segments",
            Mock(side_effect=InterruptedError),
        )
        write_token_files(docs_df, out)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, out)
    write_token_files(docs_df, out)
    assert_same_rows(read_token_files(spark, out).select("doc_id"), [(1,), (2,)])
