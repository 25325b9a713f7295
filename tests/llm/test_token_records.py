"""Test token record framing, exact round trips, shuffled reads and corruption detection."""

import json
import random
import struct
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cadreflow.llm import token_ids
from cadreflow.llm.checksums import crc32c
from cadreflow.llm.corpus import resolve_tokenizer_path
from cadreflow.llm.token_records import TokenRecords, write_token_records
from tests.builders import fail_first_task_attempt, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    prose,
    table,
)

EOS_TOKEN_ID = 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(random.Random(n), 1 + 7 * n, "bb") for n in range(80)),
]


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def compute_masked_crc(data):
    crc = plain_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")


@pytest.fixture(scope="module")
def expected(vocabulary):
    reference = Tokenizer.from_file(vocabulary)
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in TEXTS
    ]
    return list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )


@pytest.fixture(scope="module")
def records(spark, vocabulary, tmp_path_factory):
    docs_df = add_conflicting_columns(make_documents(spark, TEXTS)).repartition(3)
    path = tmp_path_factory.mktemp("t")
    return write_token_records(
        docs_df, f"{path}/a b", vocabulary, end_id=EOS_TOKEN_ID, shards=4
    )


def test_crc32c_matches_reference_across_lengths():
    rng = random.Random(1)
    payloads = [rng.randbytes(length) for length in [*range(200), 4096, 70_001]]
    assert crc32c([b"123456789"])[0] == 0xE3069283
    assert crc32c(payloads).tolist() == [*map(plain_crc32c, payloads)]


@pytest.mark.parametrize(
    "changes", [{}, {"normalizer": {"type": "Prepend", "prepend": "x"}}]
)
def test_word_level_encoding_matches_full_text_encoding(
    vocabulary, changes, monkeypatch
):
    monkeypatch.setattr(
        token_ids, "WordMemory", partial(token_ids.WordMemory, most_words=5000)
    )
    rng = random.Random(2)
    parts = [*"    \n\tab1.é😀'\xa0\x1c\x85\N{EM SPACE}", "'s", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    tokenizer_json = json.dumps(json.loads(Path(vocabulary).read_text()) | changes)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = token_ids.load_encoder(tokenizer_json)
    assert isinstance(encoder, token_ids.CachedWordEncoder) == (not changes)
    for batch in ([""], texts[:100], texts[:100], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected_ids = [
            encoding.ids
            for encoding in reference.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected_ids


def test_shards_contain_framed_records_in_id_order(records, expected):
    actual = []
    for shard in sorted(Path(records.folder.path).glob("*.records")):
        with shard.open("rb") as file:
            while length_bytes := file.read(8):
                assert file.read(4) == compute_masked_crc(length_bytes)
                payload = file.read(*struct.unpack("<Q", length_bytes))
                assert file.read(4) == compute_masked_crc(payload)
                actual.append([token for (token,) in struct.iter_unpack("<H", payload)])
    assert actual == [ids for *_, ids in expected]


def test_read_returns_all_documents_with_start_offsets(spark, records, expected):
    reopened = TokenRecords.open(spark, records.folder.path)
    assert [*map(tuple, reopened.read().collect())] == expected
    packed = [(*row, struct.pack(f"<{len(ids)}I", *ids)) for *row, ids in expected]
    assert collect_sorted_rows(reopened.read(packed=True)) == packed


def test_shuffled_read_is_deterministic_per_seed(records, expected):
    first, same_seed, other_seed = (
        [*map(tuple, records.read(shuffle_seed=s).collect())] for s in (1, 1, 2)
    )
    assert first == same_seed != other_seed and first != expected == sorted(first)


def test_task_retries_preserve_null_and_duplicate_doc_ids_and_32_bit_tokens(
    spark, vocabulary, work
):
    docs_df = table(
        spark, "doc_id long, text string", [(7, "a")] * 50 + [(None, "b"), (-1, None)]
    )
    records = write_token_records(
        fail_first_task_attempt(docs_df), work.path, vocabulary, end_id=70_000
    )
    duplicate_rows = [(7, 3 + 2 * n, 2, [64, 70_000]) for n in range(50)]
    assert collect_sorted_rows(records.read()) == [
        (None, 0, 2, [65, 70_000]),
        (-1, 2, 1, [70_000]),
        *duplicate_rows,
    ]


def test_detects_corruption_anywhere_in_record(spark, vocabulary, work):
    records = write_token_records(
        make_documents(spark, ["a b c"]), work.path, vocabulary, end_id=EOS_TOKEN_ID
    )
    [shard] = Path(work.path).glob("*.records")
    original = shard.read_bytes()
    flipped = [
        original[:i] + bytes([original[i] ^ 1]) + original[i + 1 :]
        for i in (0, 9, 13, 22)
    ]
    for corrupted in [*flipped, original[:-3]]:
        shard.write_bytes(corrupted)
        with pytest.raises(Exception, match="is damaged at byte 0"):
            records.read().collect()


def test_empty_input_creates_dataset_that_cannot_be_overwritten(
    spark, vocabulary, work
):
    with pytest.raises(FileNotFoundError):
        TokenRecords.open(spark, work.path)
    records = write_token_records(
        make_documents(spark, []), work.path, vocabulary, end_id=EOS_TOKEN_ID
    )
    assert collect_sorted_rows(records.read()) == []
    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents(spark, ["a"]), work.path, vocabulary, end_id=EOS_TOKEN_ID
        )
