"""Test the word encoding cache with a stub tokenizer that uses byte values as token IDs."""

import numpy as np
import pyarrow as pa
import pytest

from cadreflow.llm.word_memory import WordMemory, concat_bytes


@pytest.mark.parametrize(
    ("bounds", "forgotten"),
    [
        ({}, []),
        ({"most_words": 2}, [b" longest"]),
        ({"most_bytes": 4}, [b" two", b" longest"]),
        ({"most_bytes": 0}, [b"one", b" two", b" longest"]),
    ],
)
def test_reencodes_only_words_exceeding_cache_limits(bounds, forgotten):
    encode_calls = []

    def encode_words(words):
        encode_calls.append(words.to_pylist())
        return concat_bytes(words)

    cache = WordMemory(encode_words, **bounds)
    data, text_offsets = concat_bytes(pa.array(["one two two", "", "one longest"]))
    word_offsets = np.union1d(np.flatnonzero(data == ord(" ")), text_offsets)
    for _ in range(2):
        ids, offsets = cache.encode(data, text_offsets, word_offsets)
        assert (ids.tolist(), offsets.tolist()) == (
            data.tolist(),
            text_offsets.tolist(),
        )
    assert encode_calls == [[b"one", b" two", b" longest"], forgotten]
