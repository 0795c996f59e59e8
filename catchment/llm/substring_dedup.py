"""Word-level substring deduplication, using one FM-index per shard from `catchment.llm.shards`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when
from pyspark.sql.types import BinaryType

from catchment.llm.fm_index import FMIndex
from catchment.llm.shards import RepeatSearch, find_repeated_spans
from catchment.llm.tables import document_key, join_document_results
from catchment.llm.texts import Texts, Words, map_texts, to_utf8_bytes
from catchment.operators.expand import parse_values

WINDOW_WORDS = 50
SHARD_BYTES = 4 * 1024 * 1024


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` (start and end word offsets)
    and the `kept` text per row. Each span is removed with its trailing whitespace; all other whitespace
    is preserved.

    Words are delimited by ASCII whitespace and compared without normalization. Duplicates are detected
    against the original input. Null text has no words and stays null. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID are excluded from matching. Other columns
    are ignored, and empty input produces empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), window, shard_bytes).select(
        "document.doc_id",
        map_texts(
            lambda texts: pa.array(Words(texts).lengths), "bigint", "document.text"
        ).alias("n_words"),
        expr(
            "ifnull(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_removed"
        ),
        expr("ifnull(spans, array()) AS spans"),
        _deduplicated_text().alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `docs` with text deduplicated as in `remove_repeated_words`, dropping documents that lose all their words."""
    deduplicated_df = _with_spans(docs, window, shard_bytes).withColumn(
        "kept", _deduplicated_text()
    )
    retained_df = deduplicated_df.filter(isnull("spans") | col("kept").rlike(r"\S"))
    return retained_df.select(
        col("document").withField("text", col("kept")).alias("document")
    ).select("document.*")


def _with_spans(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    search = RepeatSearch(
        split=Words,
        find=_find_repeated_windows,
        window=window,
        anchor=window // 2,
        stretch=3 * window,
        shard_bytes=shard_bytes,
    )
    return join_document_results(
        docs, document_key(), find_repeated_spans(docs, search), "left"
    )


def _find_repeated_windows(
    passages: Words, owners: np.ndarray, window: int
) -> np.ndarray:
    codes, _ = passages.encode()
    index = FMIndex(codes, passages.bounds, owners)
    return index.matching_statistics(codes, passages.bounds, owners) >= window


def _deduplicated_text() -> Column:
    matched_content = when(isnotnull("spans"), to_utf8_bytes("document.text"))
    return coalesce(
        parse_values(_remove_spans, BinaryType(), matched_content, col("spans")).cast(
            "string"
        ),
        "document.text",
    )


def _remove_spans(content: bytes, spans: list[dict]) -> bytes:
    words = Words(Texts(np.frombuffer(content, np.uint8), np.array([0, len(content)])))
    starts = np.append(words.starts, len(content))
    offsets = [
        0,
        *(
            starts[word_idx]
            for span in spans
            for word_idx in (span["start"], span["end"])
        ),
        len(content),
    ]
    return b"".join(
        content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
