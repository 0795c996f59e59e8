"""Split file contents into lines at the byte level, so offsets are correct regardless of encoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import decode, isnull
from pyspark.sql.types import StructType

from catchment.functions.cipher import decode_base64, decrypt_bytes
from catchment.functions.text import BYTE_CHARSET
from catchment.operators.encodings import decode_text
from catchment.operators.envelope import MAX_RECORD_BYTES, reject, reject_oversize

BAD_BASE64 = "bad_base64"
UNDECRYPTABLE = "undecryptable"

_OUTPUT_BATCH_ROWS = 65_536


def split_lines(blocks: DataFrame, keep_unterminated: bool = True) -> DataFrame:
    """Split `block_bytes`, which begins at file offset `block_start`, into one row per line.

    `line_bytes` excludes the line feed, and `start_offset` is the line's byte offset in the file. Offsets
    are cumulative sums of line lengths; computing them within the Arrow batch avoids a shuffle.
    """
    passthrough_fields = [
        field
        for field in blocks.schema
        if field.name not in ("block_start", "block_bytes")
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines_by_block = pc.split_pattern(
                pc.fill_null(batch["block_bytes"], b""), b"\n"
            )
            lines = lines_by_block.flatten()
            bounds = lines_by_block.offsets.to_numpy()
            block_indices = pc.list_parent_indices(lines_by_block).to_numpy()
            lengths = pc.binary_length(lines).to_numpy().astype(np.int64)
            batch_offsets = np.cumsum(lengths + 1) - lengths - 1
            offsets = (
                batch_offsets
                + (batch["block_start"].to_numpy() - batch_offsets[bounds[:-1]])[
                    block_indices
                ]
            )
            is_line = np.ones(len(lines), bool)
            trailing_indices = bounds[1:] - 1
            is_line[trailing_indices] = keep_unterminated & (
                lengths[trailing_indices] > 0
            )
            line_indices = np.flatnonzero(is_line)
            for start in range(0, len(line_indices), _OUTPUT_BATCH_ROWS):
                indices = line_indices[start : start + _OUTPUT_BATCH_ROWS]
                passthrough = {
                    name: batch[name].take(block_indices[indices])
                    for name in passthrough_names
                }
                yield pa.record_batch(
                    {
                        **passthrough,
                        "start_offset": offsets[indices],
                        "line_bytes": lines.take(indices),
                    }
                )

    line_schema = StructType.fromDDL("start_offset bigint, line_bytes binary")
    return blocks.mapInArrow(
        split_batches, StructType(passthrough_fields + line_schema.fields)
    )


def lines_to_records(
    lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES, encoding: str = "UTF-8"
) -> DataFrame:
    """Decode `line_bytes` into raw records, rejecting lines that are too long or cannot be decoded."""
    return decode_text(
        reject_oversize(lines, max_bytes, "line_bytes"), "line_bytes", encoding
    )


def build_line_size_report(
    files: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Report per-file line and byte counts (including line feeds) for lines within and over `max_bytes`."""
    lengths_sql = rf"transform(split(decode(file_bytes, '{BYTE_CHARSET}'), '\n'), line -> bigint(length(line)))"
    with_lengths = files.selectExpr(
        "file_path", "length(file_bytes) AS file_size", f"{lengths_sql} AS lengths"
    )
    line_stats = with_lengths.selectExpr(
        "*",
        f"filter(lengths, n -> n > {max_bytes}) AS dropped",
        "element_at(lengths, -1) AS unterminated",
    )
    skipped_bytes_sql = f"aggregate(dropped, 0L, (total, n) -> total + n + 1) - int(unterminated > {max_bytes})"
    return line_stats.selectExpr(
        "file_path",
        "bigint(size(lengths) - int(unterminated = 0) - size(dropped)) AS kept_lines",
        "bigint(size(dropped)) AS dropped_lines",
        f"file_size - ({skipped_bytes_sql}) AS kept_bytes",
        f"{skipped_bytes_sql} AS skipped_bytes",
        "array_max(lengths) AS longest_line",
    )


def decrypt_lines(files: DataFrame, key: Column) -> DataFrame:
    """Decrypt `file_bytes` into rows of `line_no` and `line_bytes`. A file that fails yields one rejected row."""
    encrypted = files.withColumn(
        "_sealed", decode_base64(decode("file_bytes", BYTE_CHARSET))
    )
    decrypted = encrypted.withColumn("_plain", decrypt_bytes("_sealed", key))
    validated = reject(
        reject(decrypted, isnull("_sealed"), BAD_BASE64),
        isnull("_plain"),
        UNDECRYPTABLE,
    )
    split_sql = (
        rf"split(regexp_replace(decode(_plain, '{BYTE_CHARSET}'), r'\n\z', ''), '\n')"
    )
    lines = validated.selectExpr(
        "* EXCEPT (file_bytes, _sealed, _plain)", f"posexplode_outer({split_sql})"
    )
    return lines.selectExpr(
        "* EXCEPT (pos, col)",
        "pos + 1 AS line_no",
        f"encode(col, '{BYTE_CHARSET}') AS line_bytes",
    )
