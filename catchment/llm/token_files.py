"""Compressed binary files of token ids, with random access for training data loaders.

A folder contains `.pfor` files and a Parquet `manifest` that lists them in order. Only listed files are read,
so orphan files from failed or retried tasks are ignored. The file layout is little-endian:

- data: `catchment.llm.pfor` blocks holding the concatenated token ids of the documents;
- index: block byte offsets and document token offsets, each with a final end offset, then the document ids;
- footer: the counts of blocks, documents and leading documents with a null id, then the 8-byte magic `PFORTOK1`.

All integers in the index and footer are 8 bytes wide. Tasks access the folder through `pyarrow.fs`.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring

from catchment.errors import SettingError
from catchment.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from catchment.llm.tables import get_shuffle_partitions, staged, with_prefix_sum
from catchment.llm.texts import SLICE_BYTES, lengths_to_bounds, iter_row_slices
from catchment.llm.tokens import Encoder, prepare_encoder_input, serialize_token_ids
from catchment.storage.folders import Folder

FILE_TOKENS = 64 * 1024 * 1024

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<3q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CODEC_BATCH_SIZE = 2048 * BLOCK_SIZE
_OPENING_BYTES = 64
_MANIFEST_SCHEMA = "task int, number int, name string, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize `docs` and write them in `doc_id` order to files of roughly `file_tokens` tokens.

    Each document is terminated by `end_id`, so a null or empty text produces only that token. Null ids sort
    first, and duplicate ids are ordered by text. Other columns are ignored. Empty input produces an empty manifest.
    """
    if (folder / "manifest").exists():
        raise SettingError(f"{folder.path} already holds token files")
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)
    folder_uri = folder.create().address

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, path), partition_id = (
            fs.FileSystem.from_uri(folder_uri),
            TaskContext.get().partitionId(),
        )
        slices = encoder.encode_batches(batches, min(SLICE_BYTES, file_tokens))
        for file_no, first_slice in enumerate(slices):
            file_name = f"tokens-{partition_id:06}-{file_no:04}-{uuid4().hex}.pfor"
            with file_system.open_output_stream(f"{path}/{file_name}") as output:
                n_docs, n_tokens = _write_file(
                    output, chain([first_slice], slices), file_tokens
                )
            file_key = {"task": np.int32([partition_id]), "number": np.int32([file_no])}
            yield pa.record_batch(
                file_key
                | {"name": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    # A text prefix spreads skewed ids, such as null, across partitions while keeping the sampled range bounds small.
    partitioned = prepare_encoder_input(docs).repartitionByRange(
        "doc_id", substring("text", 1, _OPENING_BYTES)
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    files = staged(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest = with_prefix_sum(
        files, "start", col("n_tokens"), lit(0), col("task"), ["number"]
    )
    folder.write_once("manifest", manifest.write.parquet)


def read_token_files(folder: Folder) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
    folder_uri = folder.address

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['name']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    manifest = folder.spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        (folder / "manifest").path
    )
    partitioned = manifest.select("name", "start").repartitionByRange(
        get_shuffle_partitions(manifest), "start"
    )
    return partitioned.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Reader for an open token file. Document `i` has id `doc_ids[i]` and the tokens in `[bounds[i], bounds[i + 1])`."""

    def __init__(self, source: pa.NativeFile):
        footer_start = max(0, source.size() - _FOOTER_BYTES)
        footer = source.read_at(_FOOTER_BYTES, footer_start)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a whole token file")
        n_blocks, n_docs, n_null_ids, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_start - index_bytes), "<i8"
        )
        self.source = source
        self.block_starts, self.bounds, doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the non-empty range `[start, end)`, reading only the blocks that overlap it."""
        offsets = self.block_starts[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self.source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        for row_slice, bounds in iter_row_slices(self.bounds, _CODEC_BATCH_SIZE):
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[row_slice],
                    "start": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": serialize_token_ids(
                        self.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )


def _write_file(
    output: pa.NativeFile, slices: Iterator[tuple], file_tokens: int
) -> tuple[int, int]:
    """Stream document slices into one file until it reaches `file_tokens`. Return the document and token counts."""
    block_sizes = []
    doc_id_arrays = []
    lengths = []
    pending = np.empty(0, np.uint32)
    n_tokens = 0

    def write_blocks(values: np.ndarray) -> None:
        for offset in range(0, len(values), _CODEC_BATCH_SIZE):
            data, sizes = encode_blocks(values[offset : offset + _CODEC_BATCH_SIZE])
            output.write(data)
            block_sizes.append(sizes)

    for doc_ids, ids, bounds in slices:
        doc_id_arrays.append(doc_ids)
        lengths.append(np.diff(bounds))
        n_tokens += len(ids)
        full_blocks, pending = np.split(
            np.concatenate([pending, ids]),
            [len(pending) + len(ids) - n_tokens % BLOCK_SIZE],
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(pending)
    doc_ids = pa.concat_arrays(doc_id_arrays)
    block_starts = lengths_to_bounds(np.concatenate(block_sizes))
    index = np.concatenate(
        [
            block_starts,
            lengths_to_bounds(np.concatenate(lengths)),
            doc_ids.fill_null(0).to_numpy(),
        ]
    )
    output.write(index.astype("<i8"))
    output.write(
        struct.pack(
            _FOOTER_FORMAT,
            len(block_starts) - 1,
            len(doc_ids),
            doc_ids.null_count,
            _MAGIC,
        )
    )
    return len(doc_ids), n_tokens
