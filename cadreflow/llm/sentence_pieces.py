"""SentencePiece encoding and decoding, with byte offsets into the original text.

This module normalizes text with the model's compiled character map, tracking the source byte of
every character. The ``sentencepiece`` library then segments the normalized text with its own
normalization disabled, and each piece is mapped back to a byte span. The ids match the library's
output for the original text. For BPE models, each distinct word is encoded only once, which is safe
because a merge cannot join two characters unless they are adjacent in some piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cadreflow.llm.arrays import iter_bounded_slices, to_list_array, lengths_to_offsets
from cadreflow.llm.normalizer import SPACE_MARK, AlignedText, CharacterMap, Normalizer
from cadreflow.llm.tasks import SLICE_BYTES, map_arrays, map_texts, iter_text_slices
from cadreflow.llm.word_memory import Encoded, WordMemory, concat_bytes
from cadreflow.sources.folders import Folder

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec, respectively.
_PIECE, _TRAINING, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_GOES_LAST, _FALLS_BACK_ON_BYTES = 3, 24, 35
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES = 2, 3, 4

# Enum values for the piece types and model type used here.
_USER_DEFINED, _UNUSED, _BYTE = 4, 5, 6
_BPE_MODEL_TYPE = 2

# Appended to a model, these fields disable its character map and its space insertion and removal.
_NO_NORMALIZATION = bytes(
    [_NORMALIZER << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0, _ADDS_SPACE << 3, 0]
    + [_SQUEEZES_SPACES << 3, 0]
)


@dataclass(frozen=True)
class PieceTokenizer:
    """Column functions for a SentencePiece model. None of them requires a shuffle.

    Results depend only on the input column: duplicate rows get the same output, no other column is
    read or modified, and long texts are not truncated.
    """

    model: bytes = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> PieceTokenizer:
        """Load a model from any file system Spark supports. Executors do not need a local copy."""
        return cls(Folder(spark, model_file).read_bytes())

    def encode(
        self, text: Column | str = "text", *, marks: bool = True, decoded: bool = False
    ) -> Column:
        """Encode text as a struct of ``ids``, ``offsets`` and, optionally, the ``decoded`` text.

        Piece i covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. If `marks` is
        set, BOS and EOS ids are added with empty spans. When one source character produces several
        pieces, the last gets its span and the others are empty. Null is treated as an empty string.
        """

        def encode_texts(texts: pa.Array) -> pa.Array:
            codec = _load_codec(self.model)
            raw_texts = texts.cast(pa.large_binary()).to_pylist()
            ids, offsets = zip(*codec.encode(raw_texts, marks))
            fields = {
                "ids": _to_int_list_array(ids),
                "offsets": _to_int_list_array(offsets),
            }
            if decoded:
                fields["decoded"] = pa.array(map(codec.decode, ids), pa.string())
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        schema = "ids array<int>, offsets array<int>" + (
            ", decoded string" if decoded else ""
        )
        return map_texts(text, encode_texts, schema, SLICE_BYTES // 2)

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode ids to text. Null ids are skipped, and a null array is treated as empty."""

        def decode_lists(id_lists: pa.ListArray) -> Iterator[pa.Array]:
            codec = _load_codec(self.model)
            for batch in iter_bounded_slices(
                pc.list_value_length(id_lists).to_numpy(), SLICE_BYTES
            ):
                texts = (
                    codec.decode(id_list.values.to_numpy())
                    for id_list in id_lists[batch]
                )
                yield pa.array(texts, pa.string())

        non_null_ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
        return map_arrays(non_null_ids, decode_lists, "string")


def _to_int_list_array(arrays: tuple[np.ndarray, ...]) -> pa.ListArray:
    return to_list_array(np.concatenate(arrays, dtype=np.int32), list(map(len, arrays)))


class _TextSegmenter:
    """Segments normalized texts into pieces."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)

    def encode(self, texts: pa.Array) -> Encoded:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch in iter_text_slices(texts, SLICE_BYTES // 16):
            id_lists = self.library.encode(texts[batch].to_pylist(), num_threads=1)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(lengths)


class _WordSegmenter(_TextSegmenter):
    """Produces the same pieces as `_TextSegmenter`, using a per-word cache.

    A word boundary falls between any two bytes that are never adjacent in a piece.
    """

    def __init__(self, model: bytes, pieces: Iterable[str]) -> None:
        super().__init__(model)
        # Each slice is matched against the whole cache, so small slices need a small cache.
        self._memory = WordMemory(super().encode, most_words=100_000)
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        marker = SPACE_MARK.encode()
        vocab = b"\xff".join(piece.encode() for piece in pieces)
        vocab_bytes = np.frombuffer(vocab.replace(marker, b" "), np.uint8)
        self._joined = np.zeros((256, 256), bool)
        self._joined[vocab_bytes[:-1], vocab_bytes[1:]] = True
        # Treat a literal space marker like a space, and never split a multi-byte character.
        self._joined[:, marker[0]] |= self._joined[:, ord(" ")]
        self._joined[marker[-1]] |= self._joined[ord(" ")]
        self._joined[:, 0x80:0xC0] = True

    def encode(self, texts: pa.Array) -> Encoded:
        data, ends = concat_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[ends] = True
        return self._memory.encode(data, ends, np.flatnonzero(is_boundary))


class _Codec:
    """The executor-side encoder and decoder for a serialized model."""

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)
        pieces = []
        options = {_TRAINING: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(model):
            if field_number == _PIECE:
                piece = dict(_iter_protobuf_fields(value))
                pieces.append((piece[_PIECE_TEXT].decode(), piece.get(_PIECE_KIND)))
            elif field_number in options:
                options[field_number].update(_iter_protobuf_fields(value))
        # Runs of unknown characters and resegmentation of unused pieces can cross word boundaries.
        use_word_cache = (
            options[_TRAINING].get(_MODEL_KIND) == _BPE_MODEL_TYPE
            and options[_TRAINING].get(_FALLS_BACK_ON_BYTES)
            and all(kind != _UNUSED for _, kind in pieces)
        )
        self._cutter = (
            _WordSegmenter(model, dict(pieces))
            if use_word_cache
            else _TextSegmenter(model)
        )
        self._normalizer = Normalizer(
            CharacterMap(options[_NORMALIZER].get(_CHARACTER_MAP, b"")),
            protected=tuple(text for text, kind in pieces if kind == _USER_DEFINED),
            squeezes_spaces=bool(options[_NORMALIZER].get(_SQUEEZES_SPACES, True)),
            adds_space=bool(options[_NORMALIZER].get(_ADDS_SPACE, True)),
            space_goes_last=bool(options[_TRAINING].get(_SPACE_GOES_LAST, False)),
        )
        self._characters = np.array(
            [1 if kind == _BYTE else len(text) for text, kind in pieces]
        )
        # Byte pieces have the form <0x9F>.
        self._continues_character = np.array(
            [
                kind == _BYTE and int(text[1:-1], 16) & 0xC0 == 0x80
                for text, kind in pieces
            ]
        )
        bos_id = self._library.bos_id()
        eos_id = self._library.eos_id()
        self._begin, self._end = (
            np.array([i] * (i >= 0), np.int32) for i in (bos_id, eos_id)
        )

    def encode(
        self, texts: list[bytes], marks: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece ids and their byte offsets for each text."""
        normalized = list(map(self._normalizer.normalize, texts))
        ids, ends = self._cutter.encode(
            pa.array((n.text for n in normalized), pa.large_string())
        )
        for aligned, text_ids in zip(
            normalized, np.split(ids.view(np.int32), ends[1:-1])
        ):
            yield self._with_offsets(text_ids, aligned, marks)

    def _with_offsets(
        self, ids: np.ndarray, aligned: AlignedText, marks: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        text, source_offsets = aligned
        char_counts = self._characters.take(ids)
        char_counts[:-1] -= self._continues_character.take(ids[1:])
        if len(unk_indices := np.flatnonzero(ids == self._library.unk_id())):
            piece_texts = self._cutter.library.encode(text, out_type=str)
            char_counts[unk_indices] = [len(piece_texts[i]) for i in unk_indices]
        offsets = source_offsets[lengths_to_offsets(char_counts)]
        if not marks:
            return ids, offsets
        prefix = offsets[:1].repeat(len(self._begin))
        suffix = offsets[-1:].repeat(len(self._end))
        ids_with_bos_eos = np.concatenate([self._begin, ids, self._end])
        return ids_with_bos_eos, np.concatenate([prefix, offsets, suffix])

    def decode(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=2)
def _load_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
