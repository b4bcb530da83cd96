"""Static range asymmetric numeral system (rANS) coding of token ids (Duda, 2013; Giesen, 2014).

Ids are encoded in independent blocks that share one frequency table. Within a block, ids are assigned
round-robin to ``NUM_LANES`` coders, which interleave their 32-bit words in a single stream. Each block
stores a CRC-32 of its ids and checkpoints the coder states and stream position at regular intervals,
so the runs between checkpoints can be decoded in parallel. All numbers are stored little-endian.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from balancete.llm.batches import lengths_to_offsets

NUM_LANES = 32
STEPS_PER_RUN = 512
IDS_PER_RUN = NUM_LANES * STEPS_PER_RUN
IDS_PER_BLOCK = 4 * IDS_PER_RUN

# Frequencies sum to 2 ** _PRECISION_BITS, and coder states stay between 2 ** 31 and 2 ** 63.
_PRECISION_BITS = 20
_TOTAL_FREQUENCY = 1 << _PRECISION_BITS
_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable(NamedTuple):
    """The encodable ids, in ascending order, and their normalized frequencies."""

    symbols: np.ndarray
    frequencies: np.ndarray


class EncodedBlock(NamedTuple):
    """A block of encoded ids. Each checkpoint has ``NUM_LANES`` 64-bit ``states`` and a ``positions`` offset into ``words``."""

    n_ids: int
    crc32: int
    states: bytes
    positions: list[int]
    words: bytes


def build_frequency_table(ids: np.ndarray) -> FrequencyTable:
    """Build a table of frequencies proportional to each id's count, with a minimum of 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > _TOTAL_FREQUENCY:
        raise ValueError(f"A table holds at most {_TOTAL_FREQUENCY} distinct ids.")
    frequencies = 1 + counts * (_TOTAL_FREQUENCY - len(symbols)) // len(ids)
    frequencies[frequencies.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return FrequencyTable(symbols.astype(np.int64), frequencies)


def encode(ids: np.ndarray, table: FrequencyTable) -> list[EncodedBlock]:
    """Encode ids in blocks of ``IDS_PER_BLOCK``, vectorized across blocks. Every id must be in the table."""
    # Pad the last block with an id that spans the whole coding range, so encoding it leaves the state unchanged.
    pad_id = table.symbols[-1] + 1
    freqs, cum_freqs = np.zeros((2, pad_id + 1), np.uint64)
    freqs[table.symbols], freqs[pad_id] = table.frequencies, _TOTAL_FREQUENCY
    cum_freqs[table.symbols] = lengths_to_offsets(table.frequencies)[:-1]

    n_steps = -(-min(len(ids), IDS_PER_BLOCK) // NUM_LANES)
    padded = np.full(
        len(ids) + -len(ids) % (n_steps * NUM_LANES), pad_id, np.min_scalar_type(pad_id)
    )
    padded[: len(ids)] = ids
    ids_by_step = padded.reshape(-1, n_steps, NUM_LANES).swapaxes(0, 1)
    words = np.empty(ids_by_step.shape, "<u4")
    is_emitted = np.empty(ids_by_step.shape, bool)
    state = np.full(ids_by_step.shape[1:], _STATE_LOWER_BOUND, np.uint64)
    checkpoints = []
    for step in reversed(range(n_steps)):
        step_ids = ids_by_step[step].astype(np.intp)
        step_freqs = freqs.take(step_ids)
        words[step], is_emitted[step] = (
            state,
            state >> (63 - _PRECISION_BITS) >= step_freqs,
        )
        quotient, remainder = np.divmod(
            np.where(is_emitted[step], state >> 32, state), step_freqs
        )
        state = (quotient << _PRECISION_BITS) + remainder + cum_freqs.take(step_ids)
        if step % STEPS_PER_RUN == 0:
            checkpoints.insert(0, state)

    blocks = []
    for block_idx, states in enumerate(np.stack(checkpoints, axis=1).astype("<u8")):
        block_ids, emit_mask = (
            ids[block_idx * IDS_PER_BLOCK : (block_idx + 1) * IDS_PER_BLOCK],
            is_emitted[:, block_idx].ravel(),
        )
        positions = [
            int(np.count_nonzero(emit_mask[:start]))
            for start in range(0, len(block_ids), IDS_PER_RUN)
        ]
        stream = words[:, block_idx].ravel().compress(emit_mask)
        blocks.append(
            EncodedBlock(
                len(block_ids),
                _checksum(block_ids),
                states[: len(positions)].tobytes(),
                positions,
                stream.tobytes(),
            )
        )
    return blocks


def decode(blocks: Sequence[EncodedBlock], table: FrequencyTable) -> np.ndarray:
    """Decode any blocks encoded with ``table``, vectorized across checkpoints. Raise ``ValueError`` on corrupt data."""
    freqs = table.frequencies.astype(np.int64)
    cum_freqs = lengths_to_offsets(table.frequencies)
    slot_to_symbol_idx = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
    )
    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), "<u4")
    word_offsets = lengths_to_offsets([len(block.words) // 4 for block in blocks])
    cursor = np.concatenate(
        [
            word_offsets[block_idx] + block.positions
            for block_idx, block in enumerate(blocks)
        ]
    )
    state = np.frombuffer(b"".join(block.states for block in blocks), "<i8")

    decoded = np.zeros(
        (len(cursor), STEPS_PER_RUN, NUM_LANES), slot_to_symbol_idx.dtype
    )
    for step in range(
        min(STEPS_PER_RUN, -(-max(block.n_ids for block in blocks) // NUM_LANES))
    ):
        slot = state & (_TOTAL_FREQUENCY - 1)
        symbol_idx = slot_to_symbol_idx.take(slot)
        decoded[:, step] = symbol_idx.reshape(-1, NUM_LANES)
        state = (
            freqs.take(symbol_idx) * (state >> _PRECISION_BITS)
            + slot
            - cum_freqs.take(symbol_idx)
        )
        # Renormalize: lanes whose state fell below the lower bound read their run's next words in lane order.
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        reads_per_run = np.bincount(renorm_lanes // NUM_LANES, minlength=len(cursor))
        cursor += reads_per_run
        read_positions = np.arange(len(renorm_lanes)) + np.repeat(
            cursor - np.cumsum(reads_per_run), reads_per_run
        )
        state[renorm_lanes] = state.take(renorm_lanes) << 32 | words.take(
            read_positions, mode="clip"
        )

    ids = table.symbols.astype("<u4").take(decoded.ravel())
    id_offsets = lengths_to_offsets(
        [len(block.positions) * IDS_PER_RUN for block in blocks]
    )
    ids_by_block = [
        ids[id_offsets[block_idx] : id_offsets[block_idx] + block.n_ids]
        for block_idx, block in enumerate(blocks)
    ]
    if [_checksum(block_ids) for block_ids in ids_by_block] != [
        block.crc32 for block in blocks
    ]:
        raise ValueError("A block of token ids fails its checksum.")
    return np.concatenate(ids_by_block)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
