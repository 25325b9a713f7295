"""Text-to-token-ID encoding with the ``tokenizers`` library, caching results per distinct word."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cadreflow.llm.arrays import to_binary_array, lengths_to_offsets
from cadreflow.llm.tasks import iter_text_slices
from cadreflow.llm.word_memory import Encoded, WordMemory, concat_bytes

# Tokenizer output is much larger than its input, so keep each call small to bound memory.
_BYTES_PER_CALL = 1 << 16
_WORDS_PER_STRING = 256


class TextEncoder:
    """Encodes full texts with the underlying tokenizer, without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self.highest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Encoded:
        """Return a flat array of token IDs for `texts` and the offsets delimiting each text."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for chunk in iter_text_slices(texts, _BYTES_PER_CALL):
            batch = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(lengths)


class CachedWordEncoder(TextEncoder):
    """Produces the same IDs as `TextEncoder` for byte-level vocabularies, using a per-word cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._memory = WordMemory(self._encode_words)

    def encode(self, texts: pa.Array) -> Encoded:
        data, offsets = concat_bytes(texts)
        return self._memory.encode(
            data, offsets, np.flatnonzero(_find_word_starts(data, offsets))
        )

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words, concatenating them where IDs are unaffected, as long strings encode faster."""
        data, offsets = concat_bytes(words)
        split_mask = np.ones(len(offsets), bool)
        boundaries = offsets[1:-1]
        split_mask[1:-1] = (data[boundaries] != 0x20) | ~_is_visible_ascii(
            data[boundaries - 1]
        )
        split_mask[::_WORDS_PER_STRING] = True
        ids, _ = super().encode(
            to_binary_array(data, offsets[split_mask]).cast(pa.large_string())
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), offsets
        )


@lru_cache(maxsize=2)
def load_encoder(definition: str) -> TextEncoder:
    """Load an encoder from a tokenizer's JSON definition. Each worker caches it across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        CachedWordEncoder if _supports_word_level_encoding(tokenizer) else TextEncoder
    )(tokenizer)


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokenization is byte-exact and never crosses a `_find_word_starts` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of text boundaries (`offsets`) and spaces adjacent to a visible ASCII character.

    The byte-level regex always starts a new pre-token at such a space, regardless of context.
    """
    is_visible = np.append(_is_visible_ascii(data), False)
    follows_visible = np.roll(is_visible, 1)
    # A text's first character must not count as adjacent to a trailing space in the previous text.
    is_visible[offsets] = False
    is_word_start = np.append(data == 0x20, False) & (
        follows_visible | np.roll(is_visible, -1)
    )
    is_word_start[offsets] = True
    return is_word_start
