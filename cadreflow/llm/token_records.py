"""Tokenized documents stored as length-delimited binary records, with an index for shuffled reads.

Dataset directory layout::

    shard-00000.records ...   records, sorted by ascending document ID
    index/                    Parquet: each document's ID, shard, byte offset and token counts
    manifest.json             token ID width and token count per shard; written last

Records use TFRecord framing, with all numbers little-endian::

    length (8 bytes) | masked CRC-32C of the length (4) | token IDs | masked CRC-32C of the IDs (4)

Token IDs are unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cadreflow.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    to_list_array,
    lengths_to_offsets,
    iter_run_slices,
)
from cadreflow.llm.checksums import masked_crc32c
from cadreflow.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    sanitize_text,
    iter_text_slices,
)
from cadreflow.llm.token_ids import load_encoder
from cadreflow.sources.folders import Folder
from cadreflow.sources.workspace import save

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")
_FRAME_OVERHEAD_BYTES = _HEADER.size + _FOOTER.size

# Each slice is matched against the entire word cache, so use larger slices to amortize the cost.
_ENCODING_BYTES = 4 * SLICE_BYTES
_TOKENS_PER_READER = 32 << 20


class CorruptRecordError(OSError):
    """Raised when a record is truncated, fails checksum validation or does not match the index."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload as a record with a length header and checksums."""
    length_crcs = masked_crc32c(
        [len(payload).to_bytes(8, "little") for payload in payloads]
    ).tolist()
    payload_crcs = masked_crc32c(payloads).tolist()
    return [
        _HEADER.pack(len(payload), length_crc) + payload + _FOOTER.pack(payload_crc)
        for payload, length_crc, payload_crc in zip(payloads, length_crcs, payload_crcs)
    ]


@dataclass(frozen=True)
class TokenRecords:
    """A fully written dataset. `shard_starts` holds each shard's token offset, then the total count."""

    folder: Folder
    id_column: str
    id_bytes: int
    shard_starts: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenRecords:
        """Open the dataset written to `path` by `write_token_records`."""
        folder = Folder(spark, path)
        if not (folder / "manifest.json").exists():
            raise FileNotFoundError(f"{path} holds no finished token records")
        manifest = (folder / "manifest.json").read_json()
        starts = lengths_to_offsets(manifest["shard_tokens"])
        return cls(folder, manifest["id_column"], manifest["id_bytes"], starts)

    def index(self) -> DataFrame:
        """Return each record's ``id``, ``shard``, ``offset``, ``shard_position`` and ``n_tokens``."""
        return self.folder.spark.read.parquet((self.folder / "index").path)

    def read(
        self, *, shuffle_seed: int | None = None, packed: bool = False
    ) -> DataFrame:
        """Read each document's ID, global token offset (``start``), ``n_tokens`` and token ``ids``.

        Records are returned in file order, or in a deterministic random order if `shuffle_seed` is
        set. Only the index is shuffled; each record is then fetched by offset. If `packed` is true,
        token IDs are returned as bytes (32-bit little-endian), which is much cheaper than an array.
        A checksum mismatch fails the job.
        """
        sort_keys = [F.col("shard"), F.col("offset")]
        if shuffle_seed is not None:
            sort_keys.insert(0, F.xxhash64(F.lit(shuffle_seed), *sort_keys))
        parallelism = self.folder.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, int(self.shard_starts[-1]) // _TOKENS_PER_READER
        )
        index = (
            self.index()
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = _Shards(self.folder.uri, self.id_bytes)
        read_partition = partial(shards.read, starts=self.shard_starts, packed=packed)
        columns_ddl = (
            f"start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )
        records = map_batches(
            index, read_partition, _build_schema_with_id(index, columns_ddl)
        )
        return records.withColumnRenamed("id", self.id_column)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    shards: int | None = None,
) -> TokenRecords:
    """Tokenize each text in full, append `end_id`, and write the records to a new folder at `path`.

    Writes at most `shards` files, by default one per shuffle partition. Each task writes a hidden
    temporary file and renames it, so task retries are idempotent. The folder must be on a file
    system accessible to both Spark and ``pyarrow.fs``.

    Null or empty text is encoded as just `end_id`. Null document IDs sort first. Rows with duplicate
    IDs are all written, ordered by text hash. Other columns are ignored, and empty input produces a
    dataset with no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} cannot be a token id")
    definition = Folder(spark, tokenizer_file).read_bytes().decode()
    id_bytes = 2 if max(load_encoder(definition).highest_id, end_id) < 2**16 else 4
    folder.create()

    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    # Salt with the input partition ID so large groups of identical rows can span multiple shards.
    keyed_texts = texts.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["id", "tie", "origin"]
    partitioned = keyed_texts.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).select("id", "text")
    write_partition = partial(
        _Shards(folder.uri, id_bytes).write, definition=definition, end_id=end_id
    )
    schema = _build_schema_with_id(
        texts, "shard int, offset long, shard_position long, n_tokens long"
    )
    index = save(map_batches(sorted_texts, write_partition, schema), folder / "index")

    token_counts = dict(index.groupBy("shard").sum("n_tokens").collect())
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=-1) + 1)
    ]
    manifest = {"id_column": id_column, "id_bytes": id_bytes, "end_id": end_id}
    (folder / "manifest.json").write_json(manifest | {"shard_tokens": shard_tokens})
    return TokenRecords.open(spark, path)


def _build_schema_with_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [StructField("id", df.schema["id"].dataType), *StructType.fromDDL(columns_ddl)]
    )


@dataclass(frozen=True)
class _Shards:
    """Executor-side reader and writer for a dataset's shard files."""

    uri: str
    id_bytes: int

    def _locate(self, shard: int) -> tuple[FileSystem, str]:
        fs, folder = FileSystem.from_uri(
            quote(self.uri.replace("s3a:", "s3:", 1), safe=":/@")
        )
        return fs, f"{folder}/shard-{shard:05d}.records"

    def write(self, batches: Batches, definition: str, end_id: int) -> Batches:
        """Write the partition's documents as one shard and yield their index entries."""
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        slices = (
            b[chunk]
            for b in batches
            for chunk in iter_text_slices(b["text"], _ENCODING_BYTES)
        )
        if (first_slice := next(slices, None)) is None:
            return
        encoder = load_encoder(definition)
        shard = TaskContext.get().partitionId()
        fs, path = self._locate(shard)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        token_offset = 0
        with fs.open_output_stream(temp_path) as stream:
            for docs in chain([first_slice], slices):
                ids, offsets = encoder.encode(docs["text"])
                ids = np.insert(ids.astype(f"<u{self.id_bytes}"), offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                records = frame_records(
                    [ids[start:end].tobytes() for start, end in pairwise(offsets)]
                )
                entries = {
                    "id": docs["id"],
                    "shard": np.full(len(docs), shard, np.int32),
                    "offset": stream.tell()
                    + lengths_to_offsets(list(map(len, records)))[:-1],
                    "shard_position": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                stream.write(b"".join(records))
                token_offset += len(ids)
                yield pa.record_batch(entries)
        fs.move(temp_path, path)

    def read(self, batches: Batches, starts: np.ndarray, packed: bool) -> Batches:
        """Read the documents referenced by the index entries in `batches`, preserving order."""
        for batch in batches:
            for chunk in iter_bounded_slices(batch["n_tokens"].to_numpy(), SLICE_BYTES):
                entries = batch[chunk]
                payloads = self._verified_payloads(entries)
                token_counts = np.array(
                    [len(payload) // self.id_bytes for payload in payloads]
                )
                flat_ids = np.frombuffer(
                    b"".join(payloads), f"<u{self.id_bytes}"
                ).astype("<i4")
                if packed:
                    ids = to_binary_array(
                        flat_ids, 4 * lengths_to_offsets(token_counts)
                    ).cast(pa.binary())
                else:
                    ids = to_list_array(flat_ids, token_counts)
                start = (
                    starts[entries["shard"].to_numpy()]
                    + entries["shard_position"].to_numpy()
                )
                columns = {
                    "id": entries["id"],
                    "start": start,
                    "n_tokens": token_counts,
                    "ids": ids,
                }
                yield pa.record_batch(columns)

    def _verified_payloads(self, entries: pa.RecordBatch) -> list[bytes]:
        sizes = entries["n_tokens"].to_numpy() * self.id_bytes + _FRAME_OVERHEAD_BYTES
        shards = entries["shard"].to_numpy()
        offsets = entries["offset"].to_numpy()
        records = list(self._fetch(shards, offsets, sizes))
        payloads = [record[_HEADER.size : -_FOOTER.size] for record in records]
        for i, (record, expected) in enumerate(zip(records, frame_records(payloads))):
            if record != expected or len(record) != sizes[i]:
                raise CorruptRecordError(
                    f"shard {shards[i]} is damaged at byte {offsets[i]}"
                )
        return payloads

    def _fetch(
        self, shards: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator[bytes]:
        """Read the given byte ranges from the shards, coalescing contiguous records into one read."""
        for shard_slice in iter_run_slices(shards):
            fs, path = self._locate(shards[shard_slice.start])
            file_offsets = offsets[shard_slice]
            cumulative_sizes = lengths_to_offsets(sizes[shard_slice])
            with fs.open_input_file(path) as shard_file:
                for run in iter_run_slices(file_offsets - cumulative_sizes[:-1]):
                    boundaries = (
                        cumulative_sizes[run.start : run.stop + 1]
                        - cumulative_sizes[run.start]
                    ).tolist()
                    data = shard_file.read_at(boundaries[-1], file_offsets[run.start])
                    yield from (data[start:end] for start, end in pairwise(boundaries))
