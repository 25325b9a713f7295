"""Vectorized word splitting and character n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cadreflow.llm.arrays import to_code_points, lengths_to_offsets

# 2^64 divided by the golden ratio. Multiplying by it mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashes use about 100 times the memory of their text, so they are computed in small chunks.
_CHARACTERS_AT_ONCE = 1 << 15


class Words(NamedTuple):
    """Word occurrences in order, each with a `text` index and a `vocabulary` index (`entry`)."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray


class Ngrams(NamedTuple):
    """N-gram occurrences with their 64-bit `hashes`, ordered by source `string` index."""

    string: np.ndarray
    hashes: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Ngrams]) -> Ngrams:
        return cls(*map(np.concatenate, zip(*chunks)))

    def buckets(self, bits: int) -> np.ndarray:
        """Return the top `bits` bits of each hash as its bucket index."""
        return (self.hashes >> np.uint64(64 - bits)).view(np.int64)


class NgramIndex:
    """An index of distinct `hashes`. A prefix table rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._places = np.argsort(hashes)
        self._sorted = hashes[self._places]
        self._bits = len(hashes).bit_length() + 5
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[hashes >> np.uint64(64 - self._bits)] = True

    def find(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching n-gram's string index and its position in the indexed hashes."""
        candidates = np.flatnonzero(self._occupied.take(ngrams.buckets(self._bits)))
        hashes = ngrams.hashes[candidates]
        ranks = np.searchsorted(self._sorted, hashes)
        is_match = self._sorted.take(ranks, mode="clip") == hashes
        return ngrams.string[candidates[is_match]], self._places[ranks[is_match]]


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Split `texts` into lowercase runs of `char_class`, the body of a regex character class."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{char_class} ]+", " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        text_indices.to_numpy(),
    )


def iter_character_ngrams(
    strings: pa.Array, orders: Sequence[int], seed: int = 1
) -> Iterator[Ngrams]:
    """Yield each string's n-grams for every n in `orders`, padding it with a space on both sides.

    The output is one or more chunks of bounded size, regardless of string length.
    """
    max_order = max(orders)
    code_points = to_code_points(
        f" {'  '.join(strings.to_pylist())} " + " " * max_order
    )
    offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy() + 2)
    for start in range(0, max(1, offsets[-1]), _CHARACTERS_AT_ONCE):
        positions = np.arange(start, min(start + _CHARACTERS_AT_ONCE, offsets[-1]))
        string_indices = np.searchsorted(offsets, positions, "right") - 1
        rolling, hashes = (
            np.full(len(positions), seed, np.uint64) * _HASH_MULTIPLIER,
            {},
        )
        for shift in range(max_order):
            hashes[shift + 1] = rolling = (
                rolling ^ code_points[start + shift :][: len(positions)]
            ) * _HASH_MULTIPLIER
        in_bounds = (offsets[string_indices + 1] - positions)[:, None] >= orders
        hash_matrix = np.column_stack([hashes[order] for order in orders])
        yield Ngrams(
            string_indices.repeat(in_bounds.sum(axis=1)), hash_matrix[in_bounds]
        )
