"""Test token IDs, spans and decoding against the sentencepiece library with several normalisers."""

import random
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cadreflow.llm.corpus import load_piece_tokenizer
from cadreflow.llm.sentence_pieces import PieceTokenizer
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    prose,
    table,
)


def field(field_number, payload):
    """Serialize a protobuf field. Appending it to a model overrides or adds that field."""
    size = len(payload)
    encoded = bytes([field_number << 3 | 2])
    while size > 0x7F:
        size, encoded = size >> 7, encoded + bytes([size & 0x7F | 0x80])
    return encoded + bytes([size]) + payload


def serialize_piece(text, piece_type):
    return field(1, field(1, text.encode()) + bytes([3 << 3, piece_type]))


def normalizer(rule_name, adds_space, squeezes):
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    return field(3, spec + bytes([3 << 3, adds_space, 4 << 3, squeezes, 5 << 3, 1]))


def generate_random_texts():
    rng = random.Random(1)
    parts = [
        *"    \t\nabAé😀ﬁ㈱Ａ½ｶﾞ▁¨\xa0",
        "e\N{COMBINING ACUTE ACCENT}",
        "각",
        "the",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(3000)]


def encode_texts(spark, tokenizer, texts, **options):
    df = add_conflicting_columns(make_documents(spark, texts)).select(
        "doc_id", tokenizer.encode(**options)
    )
    return [pieces for _, pieces in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_piece_tokenizer(spark)


@pytest.mark.parametrize(
    "variant",
    [
        lambda model: model,
        lambda model: model + normalizer("nmt_nfkc", adds_space=True, squeezes=True),
        lambda model: model + normalizer("nfkc_cf", adds_space=False, squeezes=False),
        lambda model: model
        + normalizer("nfkc", adds_space=True, squeezes=True)
        + serialize_piece("Ａﬁ", 4),
        lambda _: serialize_piece("<unk>", 2)
        + serialize_piece("a", 1)
        + serialize_piece("▁", 1)
        + normalizer("nfkc", 1, 1),
    ],
    ids=[
        "as it is",
        "compatibility forms",
        "case folding",
        "a protected symbol",
        "unknown pieces",
    ],
)
def test_ids_and_spans_match_sentencepiece(spark, tokenizer, variant):
    model = variant(tokenizer.model)
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts()]
    reference = SentencePieceProcessor(model_proto=model)
    for text, pieces in zip(
        texts, encode_texts(spark, PieceTokenizer(model), texts, marks=False)
    ):
        expected = reference.encode_as_offset_mapping((text or "").encode())
        assert (pieces.ids, [*pairwise(pieces.offsets)]) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_spans_cover_text_and_decoding_round_trips(spark, tokenizer):
    reference = SentencePieceProcessor(model_proto=tokenizer.model)
    texts = [*EDGE_CASE_TEXTS * 2, prose(random.Random(2), 150_000, "bb")]
    for text, (ids, offsets, decoded) in zip(
        texts, encode_texts(spark, tokenizer, texts, decoded=True)
    ):
        source = (text or "").encode()
        assert ids == reference.encode(source, add_bos=True, add_eos=True)
        assert len(offsets) == len(ids) + 1 and offsets == sorted(offsets)
        assert (offsets[:2], offsets[-2:]) == ([0, 0], [len(source)] * 2)
        assert decoded == reference.decode(ids) == source.decode().replace("▁", " ")


@pytest.mark.parametrize(
    "added",
    [b"", serialize_piece("a▁a", 1) + serialize_piece("b▁the", 4)],
    ids=["plain", "wide"],
)
def test_word_level_encoding_does_not_split_pieces(spark, tokenizer, added):
    model = tokenizer.model + added
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_proto=model)
    pieces = reference.id_to_piece([*range(reference.get_piece_size())])
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(2000)] + [
        "a a b the",
        "a▁a",
    ]
    texts += [text.replace("▁", " ") for text in texts]
    encodings = encode_texts(spark, PieceTokenizer(model), texts, marks=False)
    assert [encoding.ids for encoding in encodings] == reference.encode(texts)


def test_decodes_stored_ids_without_source_text(spark, tokenizer):
    df = table(
        spark, "n int, ids array<long>", enumerate([None, [], [1, 264, None, 287, 2]])
    )
    assert collect_sorted_rows(df.select("n", tokenizer.decode())) == [
        (0, ""),
        (1, ""),
        (2, "a b"),
    ]
    assert encode_texts(spark, tokenizer, []) == []
