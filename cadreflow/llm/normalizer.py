"""SentencePiece text normalization that tracks the source byte offset of each output character."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cadreflow.llm.arrays import to_code_points

# The character that represents a space in SentencePiece tokens.
SPACE_MARK = "▁"


class AlignedText(NamedTuple):
    """Text with the source byte offset of each character, followed by the end offset."""

    text: str
    origins: np.ndarray


class CharacterMap:
    """A model's precompiled rules: a double-array trie over UTF-8, then the replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._strings = compiled[trie_end:]
        # Each unit packs a byte label, an end-of-key flag and the offset to its children.
        self._labels = self._units & 0x800000FF
        self._ends_key = (self._units >> 8 & 1).astype(bool)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, str]]:
        """Map each matching offset in `starts` to its longest match's end offset and replacement.

        The trie is traversed from all offsets at once, one byte at a time.
        """
        matches: dict[int, tuple[int, str]] = {}
        if not len(self._units):
            return matches
        nodes = np.full(len(starts), self._jumps[0])
        length = 0
        while len(starts):
            byte = data.take(starts + length, mode="clip")
            length += 1
            children = nodes ^ byte
            is_active = (
                (self._labels[children] == byte)
                & (starts + length <= len(data))
                & (byte > 0)
            )
            starts = starts[is_active]
            children = children[is_active]
            nodes = children ^ self._jumps[children]
            is_terminal = self._ends_key[children]
            offsets = self._units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, offset in zip(starts[is_terminal].tolist(), offsets.tolist()):
                replacement = self._strings[offset : self._strings.index(0, offset)]
                matches[start] = (start + length, replacement.decode())
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalization rules. The `protected` symbols are never replaced."""

    character_map: CharacterMap
    protected: tuple[str, ...]
    squeezes_spaces: bool
    adds_space: bool
    space_goes_last: bool

    def normalize(self, source: bytes) -> AlignedText:
        """Normalize UTF-8 `source` for tokenization, without converting spaces to `SPACE_MARK`."""
        text, origins = self._replace(source)
        if self.squeezes_spaces:
            text, origins = _collapse_spaces(text, origins)
        if not self.adds_space or not (text if self.squeezes_spaces else source):
            return AlignedText(text, origins)
        if self.space_goes_last:
            return AlignedText(text + " ", np.append(origins, origins[-1]))
        return AlignedText(" " + text, np.append(origins[0], origins))

    def _replace(self, source: bytes) -> AlignedText:
        """Apply the replacement rules from left to right using longest-prefix matching."""
        data = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        matches = self.character_map.longest_matches(data, starts)
        for symbol in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=(%s))" % re.escape(symbol.encode()), source):
                matches[match.start()] = (match.end(1), symbol)
        # Number of output characters that originate at each source byte.
        char_counts = np.ones(len(source), np.int32)
        parts = []
        position = 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= position:
                parts += [source[position:start].decode(), replacement]
                char_counts[start:end], char_counts[start], position = (
                    0,
                    len(replacement),
                    end,
                )
        origins = np.repeat(starts, char_counts[starts]) if matches else starts
        return AlignedText(
            "".join([*parts, source[position:].decode()]),
            np.append(origins, len(source)),
        )


def _collapse_spaces(text: str, origins: np.ndarray) -> AlignedText:
    """Trim outer spaces, and drop those that continue a run from an earlier source character."""
    is_space = np.append(to_code_points(text) == ord(" "), False)
    non_space_ends = np.where(is_space, 0, np.arange(1, len(origins) + 1))
    run_start = np.maximum.accumulate(non_space_ends)
    begins_run = (run_start > 0) & (origins.take(run_start, mode="clip") == origins)
    keep_mask = ~is_space | begins_run
    collapsed = (
        to_code_points(text)[keep_mask[:-1]]
        .tobytes()
        .decode("utf-32-le")
        .rstrip(" " + SPACE_MARK)
    )
    return AlignedText(collapsed, origins[keep_mask][: len(collapsed) + 1])
