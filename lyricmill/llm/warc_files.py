"""Streaming WARC file reader and writer for `WebArchive` imports and exports.

The files must be on a file system that PyArrow can access from the executors.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lyricmill.llm.blocks import rebatch_by_size
from lyricmill.llm.warc import RECORD_END
from lyricmill.locations import Location, to_arrow_uri
from lyricmill.sources.outputs import Output

_BATCH_BYTES = 8 * 2**20
_RECORD_SCHEMA = pa.schema({"header": pa.binary(), "payload": pa.binary()})


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a directory for `WebArchive.add`.

    A truncated or malformed file fails the job, since its records could not round-trip exactly.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file_path"].to_pylist())
        records = (record for uri in uris for record in _read_file(uri))
        yield from rebatch_by_size(records, "payload", _BATCH_BYTES)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(path, pathGlobFilter="*.{warc,warc.gz}").select(
        "_metadata.file_path"
    )
    return files_df.mapInArrow(read_partition, "header binary, payload binary")


def write_warc_files(records_df: DataFrame, output: Output) -> str:
    """Publish the `record` column as `.warc.gz` files and return the output directory.

    Each record is compressed as a separate gzip member.
    """

    def write(path: str) -> None:
        uri = Location(output.spark, path).uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                gzip.compress(rec, 6)
                for batch in batches
                for rec in batch[0].to_pylist()
            )
            if first_member := next(members, None):
                fs, root = FileSystem.from_uri(uri)
                fs.create_dir(root)
                # Rename the file only once it is complete. A retried task overwrites it.
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(first_member)
                    stream.writelines(members)
                fs.move(
                    temp_path,
                    f"{root}/part-{TaskContext.get().partitionId():09d}.warc.gz",
                )
            return iter(())

        records_df.select("record").mapInArrow(write_partition, "record binary").count()

    return output.publish(write)


def _read_file(uri: str) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(to_arrow_uri(uri))
    with io.BufferedReader(fs.open_input_stream(path)) as stream:
        while header := _read_header_block(stream):
            length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
            content = stream.read(int(length_match[1])) if length_match else b""
            if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(f"{uri} is cut off or malformed at {header[:200]!r}")
            yield pa.RecordBatch.from_pylist(
                [_split_record(header, content)], _RECORD_SCHEMA
            )


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read up to and including the next blank line. Return empty bytes at EOF."""
    lines = [stream.readline()]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    return b"".join(lines)


def _split_record(header: bytes, content: bytes) -> dict:
    if re.search(rb"(?i)\r\nWARC-Type:[ \t]*(?-i:revisit)\r\n", header):
        return {"header": header + content, "payload": None}
    if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
        http_header, separator, content = content.partition(RECORD_END)
        header += http_header + separator
    return {"header": header, "payload": content}
