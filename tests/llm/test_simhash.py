"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from catchment.llm import jobs
from catchment.llm.simhash import (
    _assign_bounded_buckets,
    find_near_duplicate_edges,
    keep_one_per_group,
    find_near_duplicate_groups,
)
from catchment.operators.graphs import connected_components
from catchment.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_sorted_column, rows_of


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def groups(fingerprints, max_distance=4):
    """Yield connected components, linking fingerprints whose Hamming distance is at most `max_distance`."""
    unvisited = set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                candidate
                for candidate in unvisited
                if ((member ^ candidate) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        yield set(group)


def expected_groups(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    for group in groups(simhash for _, simhash in doc_fingerprints):
        members = [
            (doc_id, simhash)
            for doc_id, simhash in doc_fingerprints
            if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, simhash, min_doc_id) for doc_id, simhash in members)


def test_samples_match_brute_force(spark, samples):
    expected = list(
        expected_groups([(doc.doc_id, doc.text) for doc in samples.rows("documents")])
    )
    assert len({row[1:] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        jobs.simhash_groups(spark, samples.path),
        [
            (doc_id, f"{simhash:016x}", min_doc_id)
            for doc_id, simhash, min_doc_id in expected
        ],
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (20, "ÉA b"), (21, "Éa  B"), (22, "éa b")], []], ids=len
)
def test_edge_cases_match_brute_force(spark, rows):
    actual = rows_of(find_near_duplicate_groups(documents(spark, rows)))
    assert_same_rows(
        [
            (doc_id, simhash % 2**64, min_doc_id)
            for doc_id, simhash, min_doc_id, *_ in actual
        ],
        expected_groups(rows),
    )


def test_oversized_buckets_are_split_without_losing_connectivity(spark, as_if_large):
    rng, chain = random.Random(1), [-1]
    flippable_bits = [bit for bit in range(63) if bit % 5]
    for _ in range(1200):
        chain.append(
            chain[-1]
            ^ sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.choice([3, 4, 4, 5]))
            )
        )
    fingerprints = {*chain, *range(100)}
    fingerprints_df = create_local_df(
        spark, [(simhash,) for simhash in fingerprints], "fingerprint bigint"
    )
    expected = [
        (simhash, min(group))
        for group in groups(fingerprints)
        if len(group) > 1
        for simhash in group
    ]
    assert_same_rows(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, bucket_size=60)
        ),
        expected,
    )
    assert (
        max(
            collect_sorted_column(
                _assign_bounded_buckets(fingerprints_df, 5, 60)
                .groupBy("bucket")
                .count(),
                "count",
            )
        )
        <= 60
    )


def test_dedup_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_column(deduplicated_df, "doc_id") == [
        None,
        -5,
        0,
        3,
        4,
        5,
        5,
        7,
        9,
        2**40,
    ]
