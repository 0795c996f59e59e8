"""Edit-tolerant text fingerprints based on content-defined chunking.

A chunk ends where a rolling gear hash falls below a threshold, so an insertion only shifts nearby
boundaries. The threshold is stricter before the target chunk size and looser after it, which reduces
variance in chunk size (Xia et al., "FastCDC", 2016).
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from catchment.errors import SettingError
from catchment.llm.texts import Texts, lengths_to_bounds, map_texts

TARGET_CHUNK_BYTES = 48

# The hash window is no larger than the minimum chunk size, so each boundary depends only on its own chunk.
_MIN_CHUNK_BYTES = 16
_MAX_CHUNK_FACTOR = 4
_NORMALIZATION_LEVEL = 2
_LENGTH_MASK = 0xFFFF
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) & 0xFFFF for value in range(256)], np.uint16
)


def chunk_fingerprint(
    text: Column | str, normal_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Return a sorted array of a text's distinct chunks, each packed as a 48-bit digest followed by a 16-bit length.

    Identical texts produce identical arrays, and null or empty text produces an empty array. The result
    is a column expression that does not depend on other rows or columns.
    """
    if not _MIN_CHUNK_BYTES < normal_bytes <= _LENGTH_MASK // _MAX_CHUNK_FACTOR:
        raise SettingError(
            f"normal_bytes must be above {_MIN_CHUNK_BYTES} and at most {_LENGTH_MASK // _MAX_CHUNK_FACTOR}"
        )
    return map_texts(
        lambda texts: _compute_chunk_sets(texts, normal_bytes), "array<bigint>", text
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the length-weighted fraction of distinct chunks in `fingerprint` that also appear in `other`.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    overlap_ratio = try_divide(
        _sum_chunk_bytes(array_intersect(fingerprint, other)),
        _sum_chunk_bytes(fingerprint),
    )
    return coalesce(overlap_ratio, (size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return lower(
        array_join(
            transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def _sum_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("bigint"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _compute_chunk_sets(texts: Texts, normal_bytes: int) -> pa.Array:
    hashes = _GEAR_TABLE.take(texts.data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    threshold = 2**16 / (normal_bytes - _MIN_CHUNK_BYTES)
    find_strict_boundary = (
        (hashes < round(threshold / _NORMALIZATION_LEVEL)).tobytes().find
    )
    find_loose_boundary = (
        (hashes < round(threshold * _NORMALIZATION_LEVEL)).tobytes().find
    )
    data = texts.data.tobytes()
    max_bytes = normal_bytes * _MAX_CHUNK_FACTOR
    hash_chunk = xxhash.xxh3_64_intdigest
    chunk_sets = []
    for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        boundaries = [start]
        while start < end:
            match_pos = find_strict_boundary(
                1, start + _MIN_CHUNK_BYTES - 1, start + normal_bytes
            )
            if match_pos < 0:
                match_pos = find_loose_boundary(
                    1, start + normal_bytes, start + max_bytes
                )
            start = match_pos + 1 if match_pos >= 0 else start + max_bytes
            boundaries.append(start)
        boundaries[-1] = end
        digests = np.array(
            [
                hash_chunk(data[low:high])
                for low, high in zip(boundaries, boundaries[1:])
            ],
            np.uint64,
        )
        chunk_sets.append(
            np.unique(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries))
        )
    return pa.ListArray.from_arrays(
        lengths_to_bounds([len(chunks) for chunks in chunk_sets]).astype(np.int32),
        np.concatenate(chunk_sets),
    )
