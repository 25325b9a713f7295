"""Word-level encoding cache for tokenizers whose tokens never span word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cadreflow.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

# The flattened token ids of several strings, and the offsets of each string.
Encoded = tuple[np.ndarray, np.ndarray]


class WordMemory:
    """A cache of `encode_words` results for the first words seen, which include the frequent ones.

    It is capped at `most_words` words and at `most_bytes` in total, because in a script without
    spaces a word can be a whole text. The limits never affect results: cache misses are re-encoded.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Encoded],
        most_words: int = 400_000,
        most_bytes: int = 8 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._most_words = most_words
        self._most_bytes = most_bytes
        self._known = (
            pa.array([], pa.large_binary()),
            np.zeros(0, np.uint32),
            lengths_to_offsets([]),
        )

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, word_offsets: np.ndarray
    ) -> Encoded:
        """Encode the texts in `data` as token ids. `word_offsets` must include `text_offsets`."""
        cached_words, ids, offsets = self._known
        words = pa.concat_arrays(
            [cached_words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        new_ids, new_offsets = self._encode_words(words.dictionary[len(cached_words) :])
        offsets = np.append(offsets[:-1], len(ids) + new_offsets)
        ids = np.append(ids, new_ids)
        word_sizes = pc.binary_length(words.dictionary[: self._most_words]).to_numpy()
        num_cached = int(
            np.searchsorted(np.cumsum(word_sizes), self._most_bytes, "right")
        )
        self._known = (
            words.dictionary[:num_cached],
            ids[: offsets[num_cached]],
            offsets[: num_cached + 1],
        )

        word_indices = words.indices[len(cached_words) :].to_numpy()
        token_counts = np.diff(offsets).take(word_indices)
        output_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            ids.take(concat_ranges(offsets.take(word_indices), token_counts)),
            output_offsets,
        )


def concat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and the offsets of each string."""
    encoded = strings.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"".join(encoded), np.uint8), lengths_to_offsets(
        list(map(len, encoded))
    )
