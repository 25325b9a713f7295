"""Approximate passage search using a q-gram filter followed by banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of n characters that matches with at most
k edits shares at least n + 1 - q (k + 1) q-grams with the match, on at most k + 1 adjacent
diagonals. Shared q-grams are therefore counted in overlapping bands of diagonals, as in Rasmussen,
Stoye and Myers, "Efficient q-gram Filters for Finding All Epsilon-matches" (2006), and only bands
that reach the bound are aligned. The filter has no false negatives, and the alignment removes all
false positives.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from cadreflow.llm.arrays import (
    iter_bounded_slices,
    to_code_points,
    distinct,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Repetitive text can produce any number of q-gram hits, so hits and bands are processed in batches.
_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings, applied to lowercased words separated by single spaces.

    Each item is split into passages of `length` characters, starting every `stride` characters. A
    match may have up to `error_rate` edits per character, but fewer than one per `q` characters,
    which keeps the filter lossless. A shorter item forms a single passage. Items under
    `min_length` are skipped because they are too common to indicate copying.
    """

    length: int = 64
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def __post_init__(self) -> None:
        if not (
            1 < self.q <= self.min_length <= self.length and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 1 < q <= min_length <= length and 0 <= error_rate < 1"
            )
        if not 0 < self.stride <= self.length:
            raise ValueError("need 0 < stride <= length")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given `length`."""
        return np.minimum(
            np.floor(length * self.error_rate), length // self.q - 1
        ).astype(np.int64)


class ContaminationSpan(NamedTuple):
    """A span of text, in zero-based character offsets, that matches passages of an item.

    `edits` is the edit distance of the best match, and `coverage` is the fraction of the item's
    passages found in the span.
    """

    item: int
    start: int
    end: int
    edits: int
    coverage: float


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to its lowercase, or to a space if it is not a letter, mark or digit."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    # Only the first four Unicode planes contain letters.
    for code in range(0x40000):
        if unicodedata.category(character := chr(code))[0] in "LMN":
            table[code] = ord(character.lower()[0])
    return table


class _NormalizedTexts:
    """Concatenated texts, normalized to lowercase words each followed by a single space."""

    def __init__(self, texts: Sequence[str]) -> None:
        codes = _build_case_fold_table().take(to_code_points(" ".join([*texts, ""])))
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self._origins = np.flatnonzero(keep_mask)
        self._text_origins = lengths_to_offsets([len(text) + 1 for text in texts])
        self.codes = codes.take(self._origins)
        offsets = np.searchsorted(self._origins, self._text_origins)
        self.starts = offsets[:-1]
        self.ends = np.maximum(offsets[1:] - 1, offsets[:-1])

    def source_position(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map a normalized `position`, clipped to the bounds of `text`, to its original offset."""
        clipped = np.clip(position, self.starts[text], self.ends[text] - 1)
        return self._origins[clipped] - self._text_origins[text]

    def qgram_slots(self, q: int, bits: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add candidates to verify."""
        hashes = np.zeros(max(0, len(self.codes) - q + 1), np.uint32)
        for shift in range(q):
            hashes += self.codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - bits)


class PassageIndex:
    """An inverted index from q-grams to their positions in the items' passages."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance) -> None:
        normalized = _NormalizedTexts(items)
        stride = tolerance.stride
        lengths = normalized.ends - normalized.starts
        max_start = np.maximum(lengths - tolerance.length, 0)
        self._tolerance = tolerance
        self._codes = normalized.codes
        self._per_item = np.where(
            lengths >= tolerance.min_length, 1 - -max_start // stride, 0
        )

        # Per-passage arrays. An item's last passage is shifted back to end where the item ends.
        self._item = get_parent_indices(self._per_item)
        item_offset = np.minimum(
            stride * concat_ranges(0, self._per_item), max_start[self._item]
        )
        self._start = normalized.starts[self._item] + item_offset
        self._length = np.minimum(lengths[self._item], tolerance.length)
        self._budget = tolerance.edits(self._length)
        self._needed = self._length + 1 - tolerance.q * (self._budget + 1)
        # A band is two adjacent strips of diagonals, so any k + 1 adjacent diagonals share a band.
        self._strip = max(1, int(tolerance.edits(tolerance.length)))

        # Per-q-gram arrays, sorted by hash slot.
        qgram_counts = self._length - tolerance.q + 1
        passage = get_parent_indices(qgram_counts)
        offset = concat_ranges(0, qgram_counts)
        self._bits = min(22, len(passage).bit_length() + 3)
        slots = normalized.qgram_slots(tolerance.q, self._bits)[
            self._start[passage] + offset
        ]
        order = np.argsort(slots)
        self._passage = passage[order].astype("i4")
        self._offset = offset[order].astype("i4")
        slot_sizes = np.bincount(slots, minlength=1 << self._bits)
        self._occupied = slot_sizes > 0
        self._slot_starts = lengths_to_offsets(slot_sizes).astype("i4")

    def search(self, texts: Sequence[str]) -> list[list[ContaminationSpan]]:
        """Return each text's spans, sorted by item and start, merging overlaps of the same item."""
        normalized, matches = _NormalizedTexts(texts), []
        for passage, diagonal in self._dense_bands(normalized):
            for batch_start in range(0, len(passage), _BANDS_AT_ONCE):
                batch = slice(batch_start, batch_start + _BANDS_AT_ONCE)
                matches += self._verify(normalized, passage[batch], diagonal[batch])
        spans: list[list[ContaminationSpan]] = [[] for _ in texts]
        covered: set[int] = set()
        for text, item, start, end, edits, passage in sorted(matches):
            if (
                spans[text]
                and spans[text][-1].item == item
                and start <= spans[text][-1].end
            ):
                prev = spans[text].pop()
                start = prev.start
                end = max(end, prev.end)
                edits = min(edits, prev.edits)
            else:
                covered = set()
            covered.add(passage)
            spans[text].append(
                ContaminationSpan(
                    item, start, end, edits, len(covered) / self._per_item[item]
                )
            )
        return spans

    def _dense_bands(
        self, normalized: _NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and lowest diagonal of each band with enough hits for a match."""
        length = self._tolerance.length
        slots = normalized.qgram_slots(self._tolerance.q, self._bits)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions].astype(np.int64)
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        for batch in iter_bounded_slices(counts, _HITS_AT_ONCE):
            # Batches overlap by the maximum match length, so every match fits within one batch.
            batch = slice(batch.start, batch.stop + length + self._strip)
            hits = concat_ranges(slot_starts[batch], counts[batch])
            diagonals = (
                np.repeat(positions[batch] + length, counts[batch]) - self._offset[hits]
            )
            strips = np.sort(
                self._passage[hits].astype(np.int64) << 32 | diagonals // self._strip
            )
            # A band has n hits if the nth hit from its first is in the same strip or the next.
            last_hit = np.arange(len(strips)) + (self._needed - 1)[strips >> 32]
            is_dense = (strips.take(last_hit, mode="clip") - strips <= 1) & (
                last_hit < len(strips)
            )
            bands = distinct(strips[is_dense])
            yield bands >> 32, (bands & 0xFFFFFFFF) * self._strip - length

    def _verify(
        self, normalized: _NormalizedTexts, passage: np.ndarray, diagonal: np.ndarray
    ) -> list[list]:
        """Align candidate bands and return [text, item, start, end, edits, passage] per match."""
        # Edits before the first hit or after the last can shift the alignment a strip either way.
        left = diagonal - self._strip
        width = 4 * self._strip
        region_length = width + self._tolerance.length
        # A band that spans several texts is aligned against each one separately.
        first_text = np.searchsorted(normalized.ends, left, "right")
        n_texts = np.searchsorted(normalized.starts, left + region_length) - first_text
        text = concat_ranges(first_text, n_texts)
        passage = passage.repeat(n_texts)
        left = left.repeat(n_texts)

        positions = left + np.arange(region_length)[:, None]
        in_bounds = (positions >= normalized.starts[text]) & (
            positions < normalized.ends[text]
        )
        regions = normalized.codes.take(positions, mode="clip") * in_bounds
        pattern_positions = (
            self._start[passage] + np.arange(self._tolerance.length)[:, None]
        )
        patterns = self._codes.take(pattern_positions, mode="clip")
        edits, start, end = align_in_band(
            patterns, self._length[passage], regions, width
        )

        is_match = edits <= self._budget[passage]
        text, passage = text[is_match], passage[is_match]
        start = normalized.source_position(text, (left + start)[is_match])
        end = normalized.source_position(text, (left + end)[is_match] - 1) + 1
        return np.stack(
            [text, self._item[passage], start, end, edits[is_match], passage]
        ).T.tolist()


def align_in_band(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each pattern's best match within its region.

    Patterns and regions are stored as columns and aligned in one vectorized pass. An alignment is
    restricted to the first `width` diagonals and may start and end on any of them.
    """
    # Each cell packs the edit distance times `width`, plus the alignment's starting diagonal.
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    edit_cost = np.int32(width)
    cells = diagonals.repeat(len(lengths), axis=1)
    final_cells = cells.copy()
    for row, characters in enumerate(patterns):
        deletion_costs = cells[1:] + edit_cost
        cells += edit_cost * (regions[row : row + width] != characters)
        np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
        # Handle runs of insertions by doubling the gap length at each step.
        for gap in (1 << power for power in range((width - 1).bit_length())):
            np.minimum(cells[gap:], cells[:-gap] + gap * edit_cost, out=cells[gap:])
        if (is_last_row := lengths == row + 1).any():
            final_cells[:, is_last_row] = cells[:, is_last_row]
    edits, start = np.divmod(final_cells.min(axis=0), width)
    return edits, start, final_cells.argmin(axis=0) + lengths
