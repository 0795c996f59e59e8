"""Tests for quality metrics, quantile sketches and adaptive thresholds."""

import math
import random
from collections import Counter

import pytest

from catchment.llm import jobs, sketches
from catchment.llm.quality import COUNT_COLUMNS, evaluate_quality, keep_good_documents
from catchment.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, collect_sorted_column, rows_of


def counted(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_sample_metrics_are_exact_and_predictions_agree_with_labels(
    spark, many_samples
):
    results = rows_of(jobs.quality_rules(spark, many_samples.path))
    assert_same_rows(
        [row[:7] for row in results],
        [counted(doc.doc_id, doc.text) for doc in many_samples.rows("documents")],
    )
    labels = {label.doc_id: label.quality for label in many_samples.rows("labels")}
    confusion_matrix = Counter(
        (labels.get(row[0]), row[7]) for row in results if not row[6]
    )
    assert not any(row[7] for row in results if row[6])
    assert (
        confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, "a #\n \n \na #\na #\r\na #"), (21, "a a a a")], []],
    ids=len,
)
def test_edge_case_rows_are_evaluated_and_filtered(spark, rows):
    docs_df = documents(spark, rows)
    quality_df = evaluate_quality(docs_df)
    filtered_df = keep_good_documents(docs_df)
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [counted(*row) for row in rows],
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_column(filtered_df, "doc_id") == collect_sorted_column(
        quality_df.filter("kept"), "doc_id"
    )


def test_thresholds_adapt_to_document_source(spark, as_if_large):
    def generate_code_text(seed):
        return generate_text(seed).replace(" w1", " #")

    rows = [(n, generate_text(n), "en", None) for n in range(400)] + [
        (n, generate_code_text(n), "en", "code") for n in range(400, 510)
    ]
    rows += [
        (1000, generate_code_text(0), "en", None),
        (1001, generate_code_text(0), "en", "code"),
        (1002, generate_code_text(0), "en", "rare"),
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert_same_rows(rejected_df, [(1000, ["symbols"]), (1002, ["symbols"])])


def test_sketches_merge_exactly_and_estimate_quantiles_within_tolerance(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1800)])
    df = create_local_df(
        spark,
        [("all", n % 7, v) for n, v in enumerate([*values, None])],
        "k string, p int, v double",
    )
    merged_df = sketches.merge(sketches.sketch(df, ["k", "p"], "v"), ["k"])
    assert_same_rows(merged_df, sketches.sketch(df, ["k"], "v"))
    quantiles = {"low": 0.05, "median": 0.5, "high": 0.99}
    expected = [
        values[math.ceil(quantile * len(values)) - 1] for quantile in quantiles.values()
    ]
    assert rows_of(sketches.estimate_quantiles(merged_df, ["k"], quantiles))[0][
        2:
    ] == pytest.approx(expected, sketches.RELATIVE_ERROR)
