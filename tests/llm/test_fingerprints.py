"""Tests of content-defined chunking against a byte-by-byte Gear hash reference implementation."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from catchment.llm.fingerprints import (
    _GEAR_TABLE,
    chunk_fingerprint,
    containment,
    fingerprint_to_hex,
)
from catchment.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, rows_of


def split_into_chunks(content):
    start, gear_hash = 0, 0
    for end, byte in enumerate(content, 1):
        gear_hash = (2 * gear_hash + int(_GEAR_TABLE[byte])) % 2**16
        length = end - start
        if (
            end == len(content)
            or length == 192
            or (length >= 16 and gear_hash < (1024 if length <= 48 else 4096))
        ):
            yield content[start:end]
            start, gear_hash = end, 0


def expected_fingerprint_hex(text):
    hashes = {
        xxhash.xxh3_64_intdigest(chunk) >> 16 << 16 | len(chunk)
        for chunk in split_into_chunks((text or "").encode())
    }
    return (
        np.sort(np.array(list(hashes), np.uint64).view(np.int64))
        .astype(">i8")
        .tobytes()
        .hex()
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(n, generate_text(n, n)) for n in range(40)], []],
    ids=len,
)
def test_chunks_match_brute_force(spark, rows):
    fingerprints_df = documents(spark, rows).select(
        "doc_id", chunk_fingerprint("text").alias("chunks")
    )
    result_df = fingerprints_df.select("doc_id", fingerprint_to_hex(col("chunks")))
    assert_same_rows(
        result_df, [(row[0], expected_fingerprint_hex(row[1])) for row in rows]
    )


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 1500)
    other_text = generate_text(2, 1500)
    cases = [
        (text, text, 1.0),
        (text, f"shifted {text[:4000]}!{text[4000:]}", 1.0),
        (text[:3000], text, 1.0),
        (text, text[: len(text) // 4] + other_text, 0.25),
        (text, other_text, 0.0),
        (text, None, 0.0),
        ("", text, 0.0),
        (None, "", 1.0),
    ]
    pairs_df = create_local_df(spark, cases, "a string, b string, expected double")
    fingerprints_df = pairs_df.withColumns(
        {name: chunk_fingerprint(name) for name in "ab"}
    )
    for actual, expected in rows_of(
        fingerprints_df.select(containment(col("a"), col("b")), "expected")
    ):
        assert actual == pytest.approx(expected, abs=0.04)
