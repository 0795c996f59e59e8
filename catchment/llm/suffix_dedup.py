"""Byte-level substring deduplication using suffix arrays.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), but builds one
small suffix array per shard from `catchment.llm.shards` and always keeps the first occurrence.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, length, when
from pyspark.sql.types import BinaryType

from catchment.llm.shards import RepeatSearch, find_repeated_spans
from catchment.llm.suffix_array import build_plcp_array, build_suffix_array
from catchment.llm.tables import document_key, join_document_results
from catchment.llm.texts import Texts, ranges, to_utf8_bytes
from catchment.operators.expand import parse_values

# Sentinel owner ID for a window that extends past the end of its passage.
_NO_OWNER = np.iinfo(np.int64).max


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2 * 1024 * 1024
) -> DataFrame:
    """Remove every sequence of `window` bytes that also occurs in a document with a lower `doc_id`.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (start and end byte offsets)
    and the `kept` bytes per row. `kept` is binary because a span may split a multi-byte character.

    Duplicates are detected against the original input and never cross document boundaries. Null text is
    treated as empty. Rows with the same ID are not deduplicated against each other, and rows with a null
    ID are excluded from matching. Other columns are ignored, and empty input produces empty output.
    """
    search = RepeatSearch(
        split=lambda texts: texts,
        find=_find_repeated_windows,
        window=window,
        anchor=window * 3 // 5,
        stretch=16 * window,
        shard_bytes=shard_bytes,
    )
    joined_df = join_document_results(
        docs.select("doc_id", "text"),
        document_key(),
        find_repeated_spans(docs, search),
        "left",
    )
    content = to_utf8_bytes("document.text")
    deduplicated = parse_values(
        _remove_spans, BinaryType(), when(isnotnull("spans"), content), col("spans")
    )
    return joined_df.select(
        "document.doc_id",
        length(content).cast("bigint").alias("n_bytes"),
        expr(
            "ifnull(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_removed"
        ),
        expr("ifnull(spans, array()) AS spans"),
        coalesce(deduplicated, content).alias("kept"),
    )


def _find_repeated_windows(
    passages: Texts, owners: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a passage with a lower owner ID.

    Identical passages are indexed once under their minimum owner ID, and the result is reused for every copy.
    """
    encoded = passages.to_arrow().dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    min_owners = np.full(len(distinct), _NO_OWNER)
    np.minimum.at(min_owners, codes, owners)
    first_owners = _find_min_owners(distinct, min_owners, window)[
        ranges(distinct.bounds[codes], passages.lengths)
    ]
    return (first_owners < np.repeat(owners, passages.lengths)) & (
        passages.room() >= window
    )


def _find_min_owners(passages: Texts, owners: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum owner ID of the window at each position.

    Suffixes that start with the same window are adjacent in the suffix array.
    """
    suffix_array = build_suffix_array(passages.data)
    group_starts = np.flatnonzero(
        build_plcp_array(passages.data, suffix_array)[suffix_array] < window
    )
    suffix_owners = np.where(
        passages.room() >= window, np.repeat(owners, passages.lengths), _NO_OWNER
    )[suffix_array]
    min_owners = np.empty_like(suffix_owners)
    min_owners[suffix_array] = np.repeat(
        np.minimum.reduceat(suffix_owners, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    return min_owners


def _remove_spans(content: bytes, spans: list[dict]) -> bytes:
    offsets = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(content),
    ]
    return b"".join(
        content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
