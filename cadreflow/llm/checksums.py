"""Vectorized CRC-32C for batches of byte strings.

A CRC is linear, so the strings are split into blocks whose checksums are all computed at once.
Each block's checksum is then advanced over the bytes that follow it, and the results are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from cadreflow.llm.arrays import lengths_to_offsets

# The reflected (LSB-first) Castagnoli polynomial, and the constant added to masked checksums.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_BLOCK_BYTES = 64


def _advance_zero_bits(states: np.ndarray, count: int) -> np.ndarray:
    for _ in range(count):
        states = (states >> 1) ^ (states & 1) * _POLYNOMIAL
    return states


@cache
def _build_zero_byte_tables(count: int) -> np.ndarray:
    """Build lookup tables that advance a CRC state by `count` zero bytes.

    There is one table per byte of the state. `count` must be a power of two.
    """
    if count > 1:
        return _advance_zero_bytes(_build_zero_byte_tables(count // 2), count // 2)
    shifts = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return _advance_zero_bits(np.arange(256, dtype=np.uint32) << shifts, 8)


def _advance_zero_bytes(states: np.ndarray, count: int) -> np.ndarray:
    next_states = np.zeros_like(states)
    for byte_index, table in enumerate(_build_zero_byte_tables(count)):
        next_states ^= table.take((states >> 8 * byte_index) & 0xFF)
    return next_states


@cache
def _compute_initial_states() -> np.ndarray:
    """Return the all-ones initial state advanced by 0 through `_BLOCK_BYTES` zero bytes."""
    states = [np.uint32(0xFFFFFFFF)]
    for _ in range(_BLOCK_BYTES):
        states.append(_advance_zero_bits(states[-1], 8))
    return np.array(states)


def crc32c(payloads: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each payload."""
    lengths = np.fromiter(map(len, payloads), np.int64, len(payloads))
    # Leading zeros do not change a zero state, so each payload's first block can be left-padded.
    padded = b"".join(
        bytes(_BLOCK_BYTES - len(data) % _BLOCK_BYTES) + data for data in payloads
    )
    block_counts = lengths // _BLOCK_BYTES + 1
    offsets = lengths_to_offsets(block_counts)
    states = np.zeros(offsets[-1], np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        states = _advance_zero_bytes(states ^ word, 4)
    states[offsets[:-1]] ^= _compute_initial_states()[lengths % _BLOCK_BYTES]
    remaining_blocks = np.repeat(offsets[1:] - 1, block_counts) - np.arange(len(states))
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(remaining_blocks >> bit & 1)
        states[indices] = _advance_zero_bytes(states[indices], _BLOCK_BYTES << bit)
    return ~np.bitwise_xor.reduceat(states, offsets[:-1])


def masked_crc32c(payloads: Sequence[bytes]) -> np.ndarray:
    """Compute masked (rotated and offset) checksums, safe for data that embeds its own CRC."""
    crcs = crc32c(payloads)
    return ((crcs >> 15) | (crcs << 17)) + _MASK_DELTA
