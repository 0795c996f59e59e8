"""End-to-end and per-stage tests for the corpus pipeline."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import compress

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.llm.test_quality import counted
from tests.llm.test_repeats import compute_keep_masks
from tests.llm.test_simhash import expected_groups
from tests.llm.test_tokens import check_packing
from tests.support import assert_same_rows, collect_sorted_column, rows_of


def test_each_stage_consumes_previous_stage_output(spark, samples, folder):
    packed_df = corpus_pipeline.run(spark, samples.path, folder.path)
    stage_dfs = [
        spark.read.parquet((folder / name).path)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    source_df = spark.read.parquet(f"{samples.path}/documents.parquet")
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs)
    filtered, deduplicated, trimmed, mixed = map(rows_of, stage_dfs)

    assert set(filtered) < set(rows_of(source_df)) and not any(
        counted(*row)[-1] for row in filtered
    )
    assert {row[0] for row in deduplicated} == {
        min_doc_id for *_, min_doc_id in expected_groups(filtered)
    }
    assert set(deduplicated) < set(filtered)
    masked_docs = compute_keep_masks(
        [(row[0], tuple(split_words(row[1]))) for row in deduplicated], 50
    )
    remaining_words = {
        doc_id: [word for word, keep in zip(words, mask) if keep]
        for doc_id, words, mask in masked_docs
    }
    assert {row[0]: split_words(row[1]) for row in trimmed} == {
        doc_id: words for doc_id, words in remaining_words.items() if words
    }
    assert set(trimmed) != set(deduplicated) and all(
        row[-1] == len(row[1]) for row in trimmed
    )
    assert set(mixed) <= set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    check_packing(packed_df, mixed, 2048)
    assert_same_rows(corpus_pipeline.run(spark, samples.path, folder.path), packed_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=len)
def test_pipeline_handles_edge_case_rows(spark, area, rows):
    documents(spark, rows).write.parquet(f"{area.path}/documents.parquet")
    assert corpus_pipeline.run(spark, area.path).isEmpty() == (not rows)


@pytest.fixture
def odd_docs(spark, folder):
    """Return the edge-case rows as Parquet-backed stage input. In a full run, the first stage would drop most edge cases."""
    documents(spark, EDGE_CASE_ROWS).write.parquet(folder.path)
    return spark.read.parquet(folder.path)


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_by_quality, [-5, 3, 5, 5, 5, 6, None, 2**40]),
        (corpus_pipeline.drop_near_duplicates, [-5, 0, 3, 4, 5, 5, None, 7, 9, 2**40]),
    ],
)
def test_filter_stage_retains_expected_edge_case_rows_unchanged(
    spark, odd_docs, stage, kept_ids
):
    filtered_df = stage(spark, odd_docs, "")
    rows = rows_of(filtered_df)
    assert filtered_df.dtypes == odd_docs.dtypes and Counter(rows) <= Counter(
        rows_of(odd_docs)
    )
    assert Counter(row[0] for row in rows) == Counter(kept_ids)


def test_passage_dedup_trims_edge_case_rows_and_recomputes_lengths(spark, odd_docs):
    null_lengths_df = odd_docs.withColumn("n_chars", lit(None).cast("bigint"))
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, null_lengths_df, "")
    masked_docs = compute_keep_masks(
        [(row[0], tuple(split_words(row[1]))) for row in EDGE_CASE_ROWS], 50
    )
    rows = rows_of(trimmed_df)
    expected = [
        (doc_id, *compress(words, mask))
        for doc_id, words, mask in masked_docs
        if any(mask) or not words
    ]
    assert trimmed_df.dtypes == odd_docs.dtypes
    assert Counter((row[0], *split_words(row[1])) for row in rows) == Counter(expected)
    assert all(row[4] == (None if row[1] is None else len(row[1])) for row in rows)
    assert set(EDGE_CASE_ROWS[1:4]) <= {row[:2] for row in rows}


def test_mixing_emits_edge_case_rows_unchanged_and_at_most_twice(spark, odd_docs):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, "")
    assert mixed_df.dtypes == odd_docs.dtypes and Counter(rows_of(mixed_df)) <= Counter(
        2 * rows_of(odd_docs)
    )
    # The long "books" document raises the total budget enough for the other two sources to hit their epoch cap.
    non_books_filter = "source IS DISTINCT FROM 'books'"
    assert Counter(
        collect_sorted_column(mixed_df.filter(non_books_filter), "doc_id")
    ) == Counter(2 * collect_sorted_column(odd_docs.filter(non_books_filter), "doc_id"))


def test_packing_includes_all_edge_case_rows(spark, odd_docs):
    check_packing(
        corpus_pipeline.pack_sequences(spark, odd_docs, ""), EDGE_CASE_ROWS, 2048
    )


def test_repeated_shuffle_output_loss_does_not_change_results(spark, few_samples):
    expected = rows_of(corpus_pipeline.run(spark, few_samples.path))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: rows_of(corpus_pipeline.run(spark, few_samples.path))
        )
        while wait([future], timeout=3).not_done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), expected)
