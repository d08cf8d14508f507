"""Store token ids as Arrow stream files of fixed-length sequences that support zero-copy reads.

    <output>/v000001/part-000000-….arrows   one file per `doc_id` range
    <output>/v000001/manifest.json          the ordered file list, with the offset of each batch

Documents are packed contiguously within a file, and only its last sequence is padded.
Each row is one sequence:

    input_ids   fixed_size_list<uint16 or uint32>
    mask        fixed_size_list<bool>, false for padding
    doc_ids     the documents that end in this sequence
    doc_ends    the exclusive end offset of each of those documents within this sequence

Each task attempt writes to a unique file name, and the manifest lists only the attempts that
Spark accepted, so a lost executor cannot corrupt the output.
"""

from __future__ import annotations

import bisect
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lyricmill.llm.blocks import binary_array
from lyricmill.llm.documents import select_document_texts
from lyricmill.llm.tokenizing import EncodedBlock, TextEncoder, count_encoding_tasks
from lyricmill.locations import Location
from lyricmill.sources.outputs import Output

MANIFEST = "manifest.json"

_FILE_SCHEMA = (
    "name string, tokens bigint, sequences bigint, batch_offsets array<bigint>"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class _TokenFileLayout(NamedTuple):
    id_type: str
    sequence_length: int
    batch_sequences: int

    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.type_for_alias(self.id_type), self.sequence_length
                ),
                "mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )


def write_token_files(
    documents: DataFrame,
    encoder: TextEncoder,
    output: Output,
    sequence_length: int = 2048,
    batch_sequences: int = 2048,
) -> str:
    """Tokenize documents, publish the token ids in ascending `doc_id` order and return the folder.

    A null or empty text produces only the end-of-document token, and a long text spans multiple
    sequences. Duplicate texts are all written. Rows with a null `doc_id` are ignored, rows with
    the same `doc_id` count as one document, and other columns are not read. Empty input produces
    a manifest with no files. The folder must be on a file system that PyArrow can access from
    the executors.
    """
    layout = _TokenFileLayout(encoder.id_type().name, sequence_length, batch_sequences)
    texts = select_document_texts(documents)
    partitioned_df = texts.repartitionByRange(count_encoding_tasks(texts), "doc_id")

    def write_version(path: str) -> None:
        folder = Location(output.spark, path).uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sequence_batches = _batch_sequences(encoder.encode(batches), layout)
            if (first_batch := next(sequence_batches, None)) is not None:
                entry = _write_file(
                    folder, itertools.chain([first_batch], sequence_batches), layout
                )
                yield pa.RecordBatch.from_pylist([entry])

        files = (
            partitioned_df.sortWithinPartitions("doc_id")
            .mapInArrow(write_partition, _FILE_SCHEMA)
            .toArrow()
        )
        manifest = {
            "format": layout._asdict(),
            "files": files.sort_by("name").to_pylist(),
        }
        Location(output.spark, f"{path}/{MANIFEST}").write_text(json.dumps(manifest))

    return output.publish(write_version)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents from a folder of token files, using one task per file.

    Returns:
        One row per document with `doc_id`, `start` (the total token count of all preceding
        documents, excluding padding), `n_tokens` and `ids` (little-endian 32-bit).
    """
    folder = Location(spark, path).uri()
    files = json.loads(Location(spark, f"{path}/{MANIFEST}").read_text())["files"]
    file_names = [file["name"] for file in files]
    token_offsets = [0, *itertools.accumulate(file["tokens"] for file in files)]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index in batch["id"].to_pylist():
                with _open(folder, file_names[file_index]) as source:
                    yield from _reassemble_documents(
                        pa.ipc.open_stream(source), token_offsets[file_index]
                    )

    return spark.range(0, len(files), 1, max(len(files), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenSequences(Sequence):
    """Random access to the sequences in a folder of token files, for a training data loader.

    Each item is an `(input_ids, mask)` pair of Arrow arrays. Local files are memory-mapped, in
    which case both arrays are zero-copy views of the file.

    Args:
        folder: an absolute path or a URI.
    """

    def __init__(self, folder: str):
        self._folder = folder
        with _open(folder, MANIFEST) as source:
            manifest = json.loads(source.read())
        self._format = _TokenFileLayout(**manifest["format"])
        self._files = manifest["files"]
        self._starts = [
            0,
            *itertools.accumulate(file["sequences"] for file in self._files),
        ]

    def __len__(self) -> int:
        return self._starts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        file_index = bisect.bisect_right(self._starts, index) - 1
        batch_index, row_index = divmod(
            index - self._starts[file_index], self._format.batch_sequences
        )
        with _open(self._folder, self._files[file_index]["name"]) as source:
            source.seek(self._files[file_index]["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(
                pa.ipc.read_message(source), self._format.schema()
            )
        return batch["input_ids"][row_index].values, batch["mask"][row_index].values


def _open(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = fs.FileSystem.from_uri(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{root}/{name}")
    return filesystem.open_input_file(f"{root}/{name}")


def _write_file(
    folder: str, batches: Iterable[pa.RecordBatch], layout: _TokenFileLayout
) -> dict:
    """Write one Arrow stream file and return its manifest entry."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    name = f"part-{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex[:12]}.arrows"
    entry = {"name": name, "tokens": 0, "sequences": 0, "batch_offsets": []}
    with filesystem.open_output_stream(f"{root}/{name}") as sink:
        with pa.ipc.new_stream(sink, layout.schema()) as writer:
            for batch in batches:
                writer.write_batch(batch)
                entry["batch_offsets"].append(
                    sink.tell() - pa.ipc.get_record_batch_size(batch)
                )
                entry["tokens"] += batch["mask"].values.true_count
                entry["sequences"] += batch.num_rows
    return entry


def _batch_sequences(
    blocks: Iterable[EncodedBlock], layout: _TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of documents into batches of sequences. Only the last batch may be partial."""
    batch_tokens = layout.sequence_length * layout.batch_sequences
    ids = np.empty(0, layout.id_type)
    doc_ids = np.empty(0, np.int64)
    doc_ends = np.empty(0, np.int64)
    for block in blocks:
        doc_ends = np.concatenate([doc_ends, len(ids) + block.offsets[1:]])
        doc_ids = np.concatenate([doc_ids, block.doc_ids])
        ids = np.concatenate([ids, block.ids.astype(layout.id_type)])
        while len(ids) >= batch_tokens:
            num_complete = np.searchsorted(doc_ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens],
                doc_ids[:num_complete],
                doc_ends[:num_complete],
                layout,
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[num_complete:]
            doc_ends = doc_ends[num_complete:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray, layout: _TokenFileLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padding = (0, -len(ids) % seq_len)
    padded_ids = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, seq_len), "right"
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded_ids), seq_len),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
        pa.ListArray.from_arrays(list_offsets, doc_ids),
        pa.ListArray.from_arrays(
            list_offsets, ((doc_ends - 1) % seq_len + 1).astype(np.int32)
        ),
    ]
    return pa.record_batch(columns, layout.schema())


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents of one file. `token_offset` is the token count of earlier files."""
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["mask"].flatten()).to_numpy()
        )
        ids = np.concatenate([pending_ids, unpadded_ids], dtype="<u4")
        row_doc_ends = batch["doc_ends"]
        seq_len = batch["input_ids"].type.list_size
        doc_ends = (
            row_doc_ends.value_parent_indices().to_numpy() * seq_len
            + row_doc_ends.flatten().to_numpy()
        )
        offsets = np.concatenate([[0], len(pending_ids) + doc_ends])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
        )
        pending_ids = ids[offsets[-1] :]
        token_offset = token_offset + int(offsets[-1])
