"""Direct task-side I/O for custom file formats on a file system shared by all executors."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem
from playmart.concurrency import get_target_parallelism

# Reading through a gap of up to MAX_GAP_BYTES is cheaper than another request; MAX_READ_BYTES caps a coalesced read.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 4 * 2**20

# Batches of index rows, paired with the serialized record for each row.
Records = Iterator[tuple[pa.RecordBatch, list[bytes]]]


@dataclass(frozen=True)
class SharedFolder:
    """A folder at a fully qualified Hadoop URI. Tasks access it through pyarrow, which must support the scheme."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        return cls(filesystem.qualify_path(spark, path))

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "SharedFolder":
        filesystem.make_folder(spark, path)
        return cls.at(spark, path)

    @property
    def mounted_path(self) -> str | None:
        """The folder's local path, or None if it is not on a mounted file system."""
        return self.uri.removeprefix("file:") if self.uri.startswith("file:") else None

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        fs, root = filesystem.for_tasks(self.uri)
        return fs, f"{root}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self._locate(name)
        return fs.open_input_file(path)

    def write(self, name: str, content: bytes) -> None:
        fs, path = self._locate(name)
        with fs.open_output_stream(path, compression=None) as out:
            out.write(content)

    def write_part(self, suffix: str, records: Records) -> Iterator[pa.RecordBatch]:
        """Write a task's records contiguously to one file and yield their index rows with (file, offset, length) added.

        The file is written to a temporary path, then renamed using the partition id and a content hash. A retried task
        either overwrites it with identical bytes or leaves it untouched, so an index never points into different data
        from another attempt.
        """
        fs, temp_path = self._locate(f".{uuid.uuid4().hex}")
        digest = xxhash.xxh3_64()
        bytes_written = 0
        index_batches = []
        first_batch = next(records, None)
        if first_batch is None:
            return
        with fs.open_output_stream(temp_path, compression=None) as out:
            for batch, payloads in chain([first_batch], records):
                lengths = np.fromiter(map(len, payloads), np.int64, len(payloads))
                content = b"".join(payloads)
                out.write(content)
                digest.update(content)
                index_batches.append(
                    (batch, bytes_written + np.cumsum(lengths) - lengths, lengths)
                )
                bytes_written += len(content)
        name = (
            f"part-{TaskContext.get().partitionId():07d}-{digest.hexdigest()}{suffix}"
        )
        fs.move(temp_path, self._locate(name)[1])
        for batch, offsets, lengths in index_batches:
            columns = [*batch.columns, pa.repeat(name, len(batch)), offsets, lengths]
            yield pa.record_batch(
                columns, [*batch.schema.names, "file", "offset", "length"]
            )


def coalesce_ranges(
    files: list[str],
    offsets: list[int],
    lengths: list[int],
    max_gap: int,
    max_read: int,
) -> Iterator[tuple[int, int]]:
    """Coalesce byte ranges sorted by file and offset, yielding a half-open (start, end) index range for each read."""
    start = 0
    for i in range(1, len(files)):
        gap = offsets[i] - offsets[i - 1] - lengths[i - 1]
        if (
            files[i] != files[start]
            or gap > max_gap
            or offsets[i] + lengths[i] - offsets[start] > max_read
        ):
            yield start, i
            start = i
    if files:
        yield start, len(files)


def read_ranges(
    folder: SharedFolder,
    entries: DataFrame,
    decode: Callable[[pa.RecordBatch, list[memoryview]], pa.RecordBatch],
    schema: str,
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> DataFrame:
    """Fetch the (file, offset, length) range of each index entry, calling ``decode`` on each read's entries and bytes.

    Only the index entries are shuffled. They are range-partitioned and sorted so that nearby ranges share one read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, lengths = (
                batch[name].to_pylist() for name in ("file", "offset", "length")
            )
            reads = coalesce_ranges(files, offsets, lengths, max_gap, max_read)
            for name, file_reads in groupby(reads, lambda read: files[read[0]]):
                with folder.open(name) as source:
                    for start, end in file_reads:
                        base = offsets[start]
                        content = memoryview(
                            source.read_at(
                                offsets[end - 1] + lengths[end - 1] - base, base
                            )
                        )
                        payloads = [
                            content[offsets[i] - base :][: lengths[i]]
                            for i in range(start, end)
                        ]
                        yield decode(batch.slice(start, end - start), payloads)

    partitioned = entries.repartitionByRange(
        get_target_parallelism(entries.sparkSession), "file", "offset"
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )
