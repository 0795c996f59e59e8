"""Tests for byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256
from itertools import compress, groupby

import pytest

from catchment.errors import SettingError
from catchment.llm import jobs, shards
from catchment.llm.jobs_sql import WORDS_LEFT_AFTER_SUBSTRING_DEDUP
from catchment.llm.substring_dedup import remove_repeated_words, deduplicate_substrings
from catchment.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def compute_keep_masks(rows, window):
    """Yield (doc_id, symbols, mask) per row. The mask is False within windows that also occur under a lower doc_id."""
    min_id_by_window = {}
    for doc_id, symbols in sorted(row for row in rows if row[0] is not None):
        for start in range(len(symbols) - window + 1):
            min_id_by_window.setdefault(symbols[start : start + window], doc_id)
    for doc_id, symbols in rows:
        mask = [True] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[symbols[start : start + window]] < doc_id
            ):
                mask[start : start + window] = [False] * window
        yield doc_id, symbols, mask


def expected_bytes(rows, window=50):
    for doc_id, content, mask in compute_keep_masks(
        [(row[0], (row[1] or "").encode()) for row in rows], window
    ):
        n_removed_spans = sum(not keep for keep, _ in groupby(mask))
        yield doc_id, len(content), mask.count(False), n_removed_spans, bytes(
            compress(content, mask)
        )


def check_bytes(spark, rows, window=50, **settings):
    result_df = remove_repeated_bytes(documents(spark, rows), window, **settings)
    actual_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert_same_rows(actual_df, expected_bytes(rows, window))


def check_words(spark, rows, window=50, **settings):
    actual = rows_of(
        remove_repeated_words(documents(spark, rows), window, **settings).drop("spans")
    )
    masked_docs = compute_keep_masks(
        [(row[0], tuple(split_words(row[1]))) for row in rows], window
    )
    assert_same_rows(
        [(*row[:-1], split_words(row[-1])) for row in actual],
        [
            (doc_id, len(words), mask.count(False), [*compress(words, mask)])
            for doc_id, words, mask in masked_docs
        ],
    )


def test_sample_byte_dedup_matches_brute_force(spark, few_samples):
    expected = list(
        expected_bytes(
            [(doc.doc_id, doc.text) for doc in few_samples.rows("documents")]
        )
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    hashed_rows = [(*row[:-1], sha256(row[-1]).hexdigest()) for row in expected]
    assert_same_rows(jobs.suffix_array_dedup(spark, few_samples.path), hashed_rows)


def test_sample_word_dedup_matches_sql(spark, samples):
    assert_same_rows(
        jobs.substring_dedup(spark, samples.path),
        samples.sql(WORDS_LEFT_AFTER_SUBSTRING_DEDUP),
    )


@pytest.mark.parametrize("check", [check_bytes, check_words])
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None), (2, "short")], []], ids=len
)
def test_edge_cases_match_brute_force(spark, check, rows):
    check(spark, rows)


@pytest.mark.parametrize("check, window", [(check_bytes, 16), (check_words, 7)])
def test_random_duplicates_are_detected_across_blocks_and_shards(
    spark, check, window, monkeypatch
):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 1000)
    check(
        spark,
        [(n, generate_text(n, n % 90, vocabulary=4)) for n in range(150)],
        window,
        shard_bytes=6000,
    )


@pytest.mark.parametrize("check", [check_bytes, check_words])
def test_salting_skewed_near_duplicates_preserves_exact_results(
    spark, check, as_if_large, monkeypatch
):
    original_search, calls = shards._search_shards, []
    monkeypatch.setattr(
        shards,
        "_search_shards",
        lambda *args: calls.append(1) or original_search(*args),
    )
    rng, rows = random.Random(1), []
    for doc_id in rng.sample(range(10_000), 400):
        words = SHARED_TEXT.split()
        words[rng.randrange(len(words))] = rng.choice(["edit", "change"])
        rows.append((doc_id, " ".join(words)))
    check(spark, rows, shard_bytes=30_000)
    assert len(calls) > 1


def test_duplicate_rows_are_searched_once(spark, monkeypatch):
    original_shared_passages = shards._shared_passages
    row_counts = []
    monkeypatch.setattr(
        shards,
        "_shared_passages",
        lambda rows, config: row_counts.append(rows.count())
        or original_shared_passages(rows, config),
    )
    check_words(
        spark,
        [
            (1, SHARED_TEXT),
            (2, generate_text(1)),
            *[(2, f"{generate_text(2)} {SHARED_TEXT}")] * 500,
        ],
    )
    assert row_counts == [3]


def test_large_periodic_text_is_deduplicated_in_one_pass(spark, monkeypatch):
    original_search, calls = shards._search_shards, []
    monkeypatch.setattr(
        shards,
        "_search_shards",
        lambda *args: calls.append(1) or original_search(*args),
    )
    docs_df = documents(spark, [(1, "= " * 60), (2, "= " * 5_000_000 + "end")])
    assert_same_rows(
        remove_repeated_bytes(docs_df).filter("doc_id = 2").select("kept"), [(b"end",)]
    )
    assert_same_rows(
        remove_repeated_words(docs_df).filter("doc_id = 2").select("kept"), [("end",)]
    )
    assert len(calls) == 2


def test_dedup_preserves_whitespace_and_columns_and_drops_emptied_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, SHARED_TEXT),
            (2, f" one\ttwo\n{SHARED_TEXT}\n\nthree\n"),
            (3, f"\n{SHARED_TEXT}"),
            (4, None),
        ],
    )
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, SHARED_TEXT), (2, " one\ttwo\nthree\n"), (4, None)],
    )


def test_window_size_of_one_is_rejected(spark):
    with pytest.raises(SettingError):
        remove_repeated_bytes(documents(spark, []), window=1)
