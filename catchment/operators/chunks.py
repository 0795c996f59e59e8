"""Operators for splitting binary files into numbered base64 chunks for transfer, and reassembling them."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    decode,
    encode,
    expr,
    sort_array,
    struct,
    unbase64,
)

from catchment.errors import SettingError
from catchment.functions.text import BYTE_CHARSET, encode_base64
from catchment.operators.joins import lookup_join

CHUNK_BYTES = 4096
CHUNK_SCHEMA = (
    "file_path string, chunk_no int, chunk_count int, file_size bigint, start_offset bigint, "
    "end_offset bigint, chunk_base64 string"
)

# Reassembled files are stored in segments of this many chunks, so that no row has to hold a whole file.
CHUNKS_PER_SEGMENT = 256


def split_into_chunks(blocks: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split file blocks (`file_path`, `file_size`, `block_start`, `block_bytes`) into `CHUNK_SCHEMA` rows."""
    if chunk_bytes < 1:
        raise SettingError("the chunk size must be at least 1")
    # Split the block in a single pass; calling `substring` per chunk would copy the whole block each time.
    slices = blocks.selectExpr(
        "file_path",
        "file_size",
        "block_start",
        f"posexplode(regexp_extract_all(decode(block_bytes, '{BYTE_CHARSET}'), '(?s).{{1,{chunk_bytes}}}', 0))",
    )
    start_sql = f"block_start + bigint(pos) * {chunk_bytes}"
    return slices.withColumn(
        "chunk_base64", encode_base64(encode("col", BYTE_CHARSET))
    ).selectExpr(
        "file_path",
        f"int(({start_sql}) DIV {chunk_bytes}) AS chunk_no",
        f"int((file_size + {chunk_bytes - 1}) DIV {chunk_bytes}) AS chunk_count",
        "file_size",
        f"{start_sql} AS start_offset",
        f"{start_sql} + length(col) AS end_offset",
        "chunk_base64",
    )


def files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert (`file_path`, `file_bytes`) rows to one block per file, as input for `split_into_chunks`."""
    return files.selectExpr(
        "file_path",
        "bigint(length(file_bytes)) AS file_size",
        "0L AS block_start",
        "file_bytes AS block_bytes",
    )


def get_transfer_status(chunks: DataFrame) -> DataFrame:
    """Return the expected `chunk_count`, distinct `chunks_received` and a `complete` flag for each `file_path`."""
    return (
        chunks.groupBy("file_path")
        .agg(
            F.max("chunk_count").alias("chunk_count"),
            expr("int(count(DISTINCT chunk_no)) AS chunks_received"),
        )
        .withColumn("complete", expr("chunks_received = chunk_count"))
    )


def reassemble_segments(
    chunks: DataFrame, status: DataFrame, segment_chunks: int = CHUNKS_PER_SEGMENT
) -> DataFrame:
    """Reassemble complete files into (`file_path`, `segment_no`, `segment_bytes`) rows.

    Chunks may be duplicated or out of order.
    """
    complete_file_chunks = lookup_join(
        chunks,
        status.filter("complete").select("file_path"),
        ["file_path"],
        "left_semi",
    )
    segments = complete_file_chunks.groupBy(
        "file_path", expr(f"chunk_no DIV {segment_chunks}").alias("segment_no")
    )
    unique_chunks = collect_set(
        struct("chunk_no", decode(unbase64("chunk_base64"), BYTE_CHARSET).alias("text"))
    )
    segment_text = array_join(sort_array(unique_chunks)["text"], "")
    return segments.agg(encode(segment_text, BYTE_CHARSET).alias("segment_bytes"))


def compute_file_digests(segments: DataFrame) -> DataFrame:
    """Compute `file_size` and `sha256` for each `file_path` from its segments.

    SHA-256 is sequential, so each file's segments are streamed through a single task in constant memory.
    """

    def hash_file(path: str, rows: Iterator[tuple]) -> dict:
        hasher, size = hashlib.sha256(), 0
        for _, content in rows:
            hasher.update(content)
            size += len(content)
        return {"file_path": path, "file_size": size, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            hash_file(*file_group) for file_group in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(digest_batch)

    sorted_segments = segments.repartition("file_path").sortWithinPartitions(
        "file_path", "segment_no"
    )
    return sorted_segments.select("file_path", "segment_bytes").mapInArrow(
        hash_partition, "file_path string, file_size bigint, sha256 string"
    )
