"""Folder operations and atomic writes on any Hadoop file system."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Per-core micro-batch limit when no batch size is given. It lets a large backlog be committed
# incrementally and keeps each batch's cached and shuffled data small enough for the executors.
_BATCH_BYTES_PER_CORE = 64 << 20

# Approximate size of a message, registration or test attempt in a Parquet file.
_ROW_BYTES = 64


@dataclass(frozen=True)
class BatchId:
    """Identifies one write of a job, so that a sink can detect retries.

    A write without a `number` is idempotent and is never skipped.
    """

    writer: str
    number: int | None

    @classmethod
    def fresh(cls, job: str) -> BatchId:
        """Generate a batch id that is unique across runs."""
        return cls(f"{job}-{uuid4().hex[:12]}", 0)

    def __str__(self) -> str:
        return f"{self.writer}.{self.number}"


@dataclass(frozen=True)
class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path."""
        return self._files.makeQualified(self._location).toString()

    @property
    def _parent(self) -> Folder:
        return Folder(self.spark, self.uri.rpartition("/")[0])

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder if the path does not exist."""
        if not self.exists() and not self._files.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """List non-hidden entry names in sorted order. For a file, list its own name."""
        entries = self._files.listStatus(self._location) if self.exists() else ()
        if not entries:
            return []
        # Fetch all paths as one "{a,b}" string. A JVM call each would slow a long-running stream.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        parent = paths[0].getParent().toString().rstrip("/")
        entry_names = f",{listing}".split(f",{parent}/")[1:]
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def temporary_child(self) -> TemporaryFolder:
        """Create a randomly named subfolder that is deleted when the application exits."""
        child = TemporaryFolder(self.spark, (self / uuid4().hex).path)
        child.create()
        child._files.deleteOnExit(child._location)
        return child

    def publish(self, name: str, rows: DataFrame, **options: str | int) -> int:
        """Write `rows` to the Parquet folder `name` with `options`, and return the row count.

        Rows are written to a hidden staging folder that is then renamed, so readers never see a
        partial write. If `name` already exists, it is left unchanged and nothing is written.
        """
        target = self / name
        if target.exists():
            return 0
        staging_dir = self / f"_draft-{uuid4().hex}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**options).parquet(staging_dir.path)
        # Renaming onto an existing folder moves the staging folder inside it and reports success.
        renamed = self._files.rename(staging_dir._location, target._location)
        if not renamed or (target / staging_dir.name).exists():
            raise OSError(
                f"cannot publish {target.path}; is a second job writing there?"
            )
        return observation.get["rows"]

    def part(self, batch_id: BatchId) -> Folder:
        """Return the subfolder that `append` writes to for `batch_id`."""
        return self / f"batch={batch_id}"

    def append(self, rows: DataFrame, batch_id: BatchId, **options: str | int) -> int:
        """Append a batch to the table in this folder. Appending the same batch again is a no-op."""
        return self.publish(self.part(batch_id).name, rows, **options)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        staging_file = self._parent / f"_draft-{uuid4().hex}"
        with closing(self._files.create(staging_file._location, False)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(
            staging_file._location, self._location
        ):
            raise OSError(f"cannot create {self.path}")

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, value: object) -> None:
        """Write a small value to a new JSON file at this path."""
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> object:
        """Read and parse the JSON file at this path."""
        return json.loads(self.read_bytes())

    def read(self, schema: StructType) -> DataFrame:
        """Recursively read all Parquet data under the path, which may also be a single file."""
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_batches(self, schema: StructType, writer: str) -> DataFrame:
        """Read all batches appended by `writer`."""
        batch_dirs = (
            self / name for name in self.names() if name.startswith(f"batch={writer}.")
        )
        return self.spark.read.schema(schema).parquet(
            *(batch_dir.path for batch_dir in batch_dirs)
        )

    def stream(
        self,
        schema: StructType,
        batch_size: int | None = None,
        *,
        undivided: bool = False,
    ) -> DataFrame:
        """Read existing and newly arriving Parquet files under the path as a stream.

        Each micro-batch contains one or more whole files, totalling about `batch_size` rows as
        estimated from file size. If `undivided` is set, it contains all new files.
        """
        # Files keep their staging modification time, so one may appear long after newer ones.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if not undivided:
            default_bytes = (
                self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
            )
            options["maxBytesPerTrigger"] = (
                batch_size * _ROW_BYTES if batch_size else default_bytes
            )
        reader = self.spark.readStream.schema(schema).options(**options)
        if self._files.isFile(self._location):
            # The file source only accepts a single file if its path is a glob pattern.
            return reader.parquet((self._parent / f"{{{self.name}}}").path)
        return reader.parquet(self.path)


class TemporaryFolder(Folder):
    """A folder created by `temporary_child`. No other kind of folder is ever deleted."""

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
