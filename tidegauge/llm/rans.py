"""A static range asymmetric numeral system (rANS) coder, based on Duda (2013) and Giesen (2014).

Symbols are split into independent blocks that share one frequency table. Within a block, symbol ``i`` belongs to
lane ``i % LANES``; each lane is a 64-bit coder, and the lanes interleave their 32-bit words in one stream. Each block
can be decoded from its own checkpoint, so coding is vectorized across all lanes of many blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from tidegauge.llm.batches import sizes_to_offsets

LANES = 32
BLOCK_SIZE = 32_768
BLOCKS_PER_BATCH = 64
# A lane's state stays within [STATE_LOWER_BOUND, STATE_LOWER_BOUND << 32).
STATE_LOWER_BOUND = 1 << 31
CHECKPOINT = np.dtype(
    [
        ("n_words", "<u4"),
        ("words_crc32", "<u4"),
        ("ids_crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)


@dataclass(frozen=True)
class FrequencyTable:
    """Distinct ids in ascending order, with positive frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray) -> FrequencyTable:
        """Count each id and normalize the counts to a total of at least 16 times the number of distinct ids."""
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        for start in range(0, len(ids), BLOCK_SIZE * BLOCKS_PER_BATCH):
            counts += np.bincount(
                ids[start : start + BLOCK_SIZE * BLOCKS_PER_BATCH],
                minlength=len(counts),
            )
        distinct_ids = np.flatnonzero(counts)
        n_slots = 1 << max(16, len(distinct_ids).bit_length() + 4)
        frequencies = 1 + counts[distinct_ids] * (n_slots - len(distinct_ids)) // len(
            ids
        )
        frequencies[frequencies.argmax()] += n_slots - frequencies.sum()
        return cls(distinct_ids.astype("<u4"), frequencies.astype("<u4"))

    @property
    def bits(self) -> int:
        """The base-2 logarithm of the total frequency."""
        return int(self.frequencies.sum()).bit_length() - 1


def encode(
    ids: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Encode uint32 ids and return each block's checkpoint and words. Every id must be in ``table``."""
    # Add a padding symbol that spans the full range. It leaves the state unchanged, so padding the last block is free.
    frequencies = np.append(table.frequencies, 1 << table.bits).astype(np.uint64)
    starts = np.append(sizes_to_offsets(table.frequencies)[:-1], 0).astype(np.uint64)
    id_to_symbol = np.zeros(int(table.ids[-1]) + 1, np.int32)
    id_to_symbol[table.ids] = np.arange(len(table.ids))

    checkpoints, streams = np.zeros(-(-len(ids) // BLOCK_SIZE), CHECKPOINT), []
    for first_block in range(0, len(checkpoints), BLOCKS_PER_BATCH):
        batch = ids[
            first_block * BLOCK_SIZE : (first_block + BLOCKS_PER_BATCH) * BLOCK_SIZE
        ]
        symbols = np.full(_block_shape(len(batch)), len(table.ids), np.int32)
        symbols.reshape(-1)[: len(batch)] = id_to_symbol[batch]
        states, words = _encode_blocks(symbols, frequencies, starts, table.bits)
        checkpoints["states"][first_block : first_block + BLOCKS_PER_BATCH] = states
        streams += words
    checkpoints["n_words"] = [len(words) for words in streams]
    checkpoints["words_crc32"] = [zlib.crc32(words) for words in streams]
    checkpoints["ids_crc32"] = _block_checksums(ids)
    return checkpoints, streams


def decode(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable, n_ids: int
) -> np.ndarray:
    """Decode consecutive blocks containing ``n_ids`` ids in total. Raises ``ValueError`` on a checksum mismatch."""
    offsets = sizes_to_offsets(checkpoints["n_words"])
    if [
        zlib.crc32(block) for block in np.split(words, offsets[1:])[:-1]
    ] != checkpoints["words_crc32"].tolist():
        raise ValueError("A block's words do not match their checksum")
    slot_to_symbol = np.repeat(
        np.arange(len(table.ids), dtype=np.min_scalar_type(len(table.ids))),
        table.frequencies,
    )
    ids = np.empty(n_ids, "<u4")
    for first_block in range(0, len(checkpoints), BLOCKS_PER_BATCH):
        blocks = slice(first_block, first_block + BLOCKS_PER_BATCH)
        batch = ids[
            first_block * BLOCK_SIZE : (first_block + BLOCKS_PER_BATCH) * BLOCK_SIZE
        ]
        n_steps = _block_shape(len(batch))[1]
        symbols = _decode_blocks(
            checkpoints["states"][blocks],
            words,
            offsets[:-1][blocks],
            n_steps,
            table,
            slot_to_symbol,
        )
        batch[:] = table.ids[symbols.reshape(-1)[: len(batch)]]
    if _block_checksums(ids) != checkpoints["ids_crc32"].tolist():
        raise ValueError("A block's ids do not match their checksum")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int, int]:
    return -(-n_ids // BLOCK_SIZE), -(-min(n_ids, BLOCK_SIZE) // LANES), LANES


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start : start + BLOCK_SIZE].astype("<u4", copy=False))
        for start in range(0, len(ids), BLOCK_SIZE)
    ]


def _encode_blocks(
    symbols: np.ndarray, frequencies: np.ndarray, starts: np.ndarray, bits: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    n_blocks, n_steps, _ = symbols.shape
    states = np.full((n_blocks, LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    is_written = np.empty(symbols.shape, bool)
    # rANS is last-in, first-out: encode in reverse so the decoder can read symbols and words in forward order.
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        frequency = frequencies[symbol]
        needs_renorm = states >= frequency << (63 - bits)
        words[:, step], is_written[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> (needs_renorm * np.uint64(32)), frequency
        )
        states = (quotient << bits) + remainder + starts[symbol]
    return states, [
        np.compress(is_written[block].ravel(), words[block])
        for block in range(n_blocks)
    ]


def _decode_blocks(
    states: np.ndarray,
    words: np.ndarray,
    cursors: np.ndarray,
    n_steps: int,
    table: FrequencyTable,
    slot_to_symbol: np.ndarray,
) -> np.ndarray:
    bits, n_blocks = table.bits, len(cursors)
    frequencies = table.frequencies.astype(np.int64)
    starts = sizes_to_offsets(table.frequencies)
    states = states.astype(np.int64).ravel()
    symbols = np.empty((n_blocks, n_steps, LANES), slot_to_symbol.dtype)
    for step in range(n_steps):
        slot = states & ((1 << bits) - 1)
        symbol = slot_to_symbol[slot].astype(np.intp)
        symbols[:, step] = symbol.reshape(n_blocks, LANES)
        states = frequencies[symbol] * (states >> bits) + slot - starts[symbol]
        renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
        if len(words):
            block_indices = renorm_lanes // LANES
            words_needed = np.bincount(block_indices, minlength=n_blocks)
            word_indices = (cursors - sizes_to_offsets(words_needed)[:-1])[
                block_indices
            ] + np.arange(len(renorm_lanes))
            # Lanes keep reading once they reach the last block's padding; that output is discarded.
            states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
                word_indices, mode="clip"
            )
            cursors = cursors + words_needed
    return symbols
