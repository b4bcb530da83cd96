"""Encode texts as token ids with the ``tokenizers`` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from balancete.llm.batches import lengths_to_offsets, find_indices

_REMEMBERED_BYTES = 24 * 1024 * 1024
_CHUNKS_PER_CALL = 256

# UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START = np.zeros(256, bool)
_IS_WORD_START[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


class TextEncoder:
    """Encodes texts in full without adding special tokens. Special token strings are treated as ordinary text.

    A plain byte-level tokenizer always starts a new token at a space that precedes a word. Texts
    are split into pieces at those points and the ids of each distinct piece are cached, which gives
    the same ids several times faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = (
            np.uint32
            if self._token_bytes is None
            else np.min_scalar_type(len(self._token_bytes))
        )
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets. Texts must not be null."""
        if self._token_bytes is None:
            encoded = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets([len(ids) for ids in encoded])
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )

        data, text_offsets = _to_byte_buffer(texts)
        is_split_point = _split_point_mask(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        dict_encoded = _to_string_array(data, split_points).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ].astype(np.int64)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces in the cache, encoding and caching any misses."""
        cache_indices = find_indices(pieces, self._pieces)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_pieces(pieces.take(misses))]
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        return self._ids.take(cache_indices)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches concatenated at safe split points, then split the ids by byte offset."""
        data, byte_offsets = _to_byte_buffer(pieces)
        is_batch_start = ~_split_point_mask(data, byte_offsets)[byte_offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        batch_texts = _to_string_array(data, byte_offsets[is_batch_start]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, batch_texts)), self._id_type
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(not token["special"] for token in config.get("added_tokens", ())),
    )
    if not is_byte_level or any(unsupported_options):
        return None
    byte_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    byte_lengths[list(model["vocab"].values())] = [
        len(token) for token in model["vocab"]
    ]
    return byte_lengths if np.count_nonzero(byte_lengths == 1) == 256 else None


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_point_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that precede a word in the same text."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]]
    is_split_point[offsets[1:] - 1] = False
    return is_split_point
