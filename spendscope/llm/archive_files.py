"""Streaming archive I/O: Spark lists the files and distributes them to tasks, which process them record by record."""

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendscope.llm.frames import SLICE_BYTES, Columns, map_partitions
from spendscope.plans.storage import materialize
from spendscope.schemas import LONG, TEXT, make_schema
from spendscope.sources import files

MANIFEST_SCHEMA = make_schema(file=TEXT, n_records=LONG, n_bytes=LONG)

_COMPRESSION_LEVEL = 4
_RECORDS_PER_BATCH = 1024


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO, str], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Read records from each plain or gzipped file at ``path`` by calling ``parse(stream, file_path)``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with _open_archive(file_path) as stream:
                for records in _bounded_batches(parse(stream, file_path)):
                    yield {
                        name: [record.get(name) for record in records]
                        for name in schema.names
                    }

    files.require_path(spark, path, "archives")
    return map_partitions(
        spark.read.format("binaryFile").load(path).select("path"),
        read_partition,
        schema,
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    suffix: str,
    make_header: Callable[[str], bytes],
    encode: Callable[[dict], bytes],
) -> DataFrame:
    """Write one file per non-empty partition to a new directory, and return a ``MANIFEST_SCHEMA`` row per file.

    Each file contains the header from ``make_header`` followed by the encoded rows, each as a separate gzip member so
    that readers can seek to any record. A file is moved to its final name only when complete, and a retried task
    overwrites it.
    """
    spark = records.sparkSession
    if files.exists(spark, files.join(output_dir, "*")):
        raise FileExistsError(f"{output_dir} is not empty, and is left as it is")
    output_uri = files.make_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORDS_PER_BATCH)
        )
        encoded_records = (encode(row) for chunk in chunks for row in chunk.to_pylist())
        if (first_record := next(encoded_records, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
        file_system, root = _resolve_filesystem(output_uri)
        temp_path = f"{root}/_{file_name}.{uuid.uuid4().hex}"
        sizes = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for member in chain(
                [make_header(file_name), first_record], encoded_records
            ):
                sizes.append(
                    stream.write(gzip.compress(member, _COMPRESSION_LEVEL, mtime=0))
                )
        file_system.move(temp_path, f"{root}/{file_name}")
        yield {
            "file": [f"{output_uri}/{file_name}"],
            "n_records": [len(sizes) - 1],
            "n_bytes": [sum(sizes)],
        }

    return materialize(map_partitions(records, write_partition, MANIFEST_SCHEMA))


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Up to ``length`` bytes. Memory is taken as they arrive, since a declared length may be absurd."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    file_system, resolved_path = _resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_file(resolved_path), 2**20) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _bounded_batches(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES or len(batch) == _RECORDS_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
