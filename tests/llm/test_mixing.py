"""Tests for source mixing against a reference that iteratively redistributes the budget of capped sources."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from catchment.llm import jobs
from catchment.llm.mixing import apply_mix_plan, plan_mix, weights_by_source
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, rows_of


def allocate_by_weight(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in targets if targets[source] > 2 * sizes[source]
            ]
        ):
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def assert_valid_plan(plan_df, rows):
    """Assert that the mix plan meets each source's target, given (doc_id, text, source) input rows."""
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    plan_rows = plan_df.collect()
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan_rows], doc_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in allocate_by_weight(sizes).items():
        source_rows, epochs = rows_by_source[source], target // (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(epochs <= row.copies <= min(epochs + 1, 2) for row in source_rows)
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, samples):
    plan_df = jobs.source_mix(spark, samples.path)
    assert_valid_plan(
        plan_df,
        [(doc.doc_id, doc.text, doc.source) for doc in samples.rows("documents")],
    )
    repartitioned_plan_df = jobs.plan_default_mix(
        jobs.read_documents(spark, samples.path).repartition(5)
    )
    assert_same_rows(
        plan_df.select("doc_id", "taken"),
        repartitioned_plan_df.selectExpr("doc_id", "copies * size"),
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, "", "en", "hollow"), (21, "a b", "en", "É")], []],
    ids=len,
)
def test_edge_case_rows_are_replicated_according_to_plan(spark, rows, as_if_large):
    docs_df = documents(spark, rows)
    plan_df = jobs.plan_default_mix(docs_df)
    assert_valid_plan(plan_df, rows_of(docs_df.select("doc_id", "text", "source")))
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_df.collect() for _ in range(row.copies)],
    )


def test_document_sampling_is_weighted_by_quality(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 5)) for n in range(6000)]
        + [(-1, "unwanted", "en", "other")],
    )
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4D WHEN 1 THEN 1D END")
    plan_df = plan_mix(
        docs_df,
        weights_by_source({"web": 1}),
        total_share=0.1,
        max_epochs=1,
        quality=quality,
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.filter("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 600
        and sample_counts[2] == 0
        and 2.8 < sample_counts[0] / sample_counts[1] < 4.8
    )
