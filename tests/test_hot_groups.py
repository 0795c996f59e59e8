"""Tests that operators give the same results when large, skewed groups are split into chunks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from catchment.analytics.offsets import audit_offsets
from catchment.operators.batching import compute_batch_boundaries
from catchment.operators.graphs import find_chain_roots, connected_components
from catchment.operators.joins import lookup_join
from catchment.operators.ordered import SPAN_COLUMN, SPAN_ROWS_CONF_KEY, OrderedGroups
from catchment.operators.slices import slice_by_row_number
from catchment.plans.job import Job
from catchment.session import create_local_df
from catchment.sinks.folders import FolderSink
from catchment.sources.base import DeduplicatedFeed
from catchment.sources.landing import Landing
from catchment.sources.topics import get_seen_offset_store
from tests.brute_force.flows import components
from tests.brute_force.messages import greedy_batches
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_landed_df,
    rows_of,
)


@pytest.fixture(scope="module")
def skewed():
    """Return ordered (key, position, value) rows, skewed to a hot key and the null key, with mostly null values."""
    rng = random.Random(1)
    keys = ["hot"] * 900 + [None] * 300 + [f"k{n // 4}" for n in range(200)]
    return [(key, n, rng.choice([n, *[None] * 25])) for n, key in enumerate(keys)]


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def with_previous_non_null(groups):
    for group in groups:
        last_non_null = None
        for row in group:
            yield *row, last_non_null
            last_non_null = last_non_null if row[2] is None else row[2]


def test_row_numbers_and_lag_lead_are_correct_across_spans(spark, skewed, as_if_large):
    df = create_local_df(
        spark,
        random.Random(2).sample(skewed, len(skewed)),
        "key string, n int, value int",
    )
    ordered = OrderedGroups(df, ["key"], ["n"])
    groups = group_by_key(skewed)
    assert ordered.is_split
    assert_same_rows(
        ordered.numbered("x"),
        [(*row, n) for group in groups for n, row in enumerate(group, 1)],
    )
    assert_same_rows(ordered.numbered("x", needed_from=lit(1)), ordered.numbered("x"))
    assert_same_rows(
        ordered.between(lit(2), lit(700)),
        [row for group in groups for row in group[2:700]],
    )
    resumed_rows = rows_of(
        ordered.numbered("x", needed_from=lit(800)).filter("key = 'hot'").select("x")
    )
    assert set(range(800, 901)) <= {x for (x,) in resumed_rows} < set(range(750, 901))
    assert_same_rows(
        ordered.with_previous("x", col("value")), with_previous_non_null(groups)
    )
    assert_same_rows(
        ordered.with_next("x", col("value")),
        with_previous_non_null(map(reversed, groups)),
    )


def test_hot_key_is_split_evenly_with_tied_timestamps(spark, as_if_large):
    spark.conf.set(SPAN_ROWS_CONF_KEY, "200")
    df = spark.range(300_000).selectExpr(
        "if(id < 200000, -1, id) AS key", "0 AS time", "id"
    )
    ordered = OrderedGroups(df, ["key"], ["time", "id"])
    assert (
        ordered.rows.groupBy("key", SPAN_COLUMN).count().agg(F.max("count")).first()[0]
        < 600
    )
    assert ordered.numbered("n").filter("n <> if(key = -1, id + 1, 1)").isEmpty()
    assert ordered.between(lit(1), lit(150_001)).count() == 150_000


def test_ordered_groups_handles_empty_input(spark, as_if_large):
    assert (
        OrderedGroups(create_local_df(spark, [], "key string, n int"), ["key"], ["n"])
        .numbered("x")
        .isEmpty()
    )


def test_paginates_by_row_number(spark, as_if_large):
    df = spark.range(0, 1000, 5)
    assert collect_sorted_column(slice_by_row_number(df, ["id"], 150, 3), "id") == [
        750,
        755,
        760,
    ]
    assert collect_sorted_column(slice_by_row_number(df, ["id"], 198), "id") == [
        990,
        995,
    ]


@pytest.mark.parametrize(
    "max_records, max_bytes", [(3, 40), (25, 200), (1, 1), (5000, 10**9)]
)
def test_batch_boundaries_match_sequential_greedy_batching(
    spark, skewed, as_if_large, max_records, max_bytes
):
    rng = random.Random(max_records)
    sized_rows = [
        (key, n, rng.choice([0, 0, 0, 1, 5, 10, 20, 40, 300])) for key, n, _ in skewed
    ]
    df = create_local_df(spark, sized_rows, "key string, n int, size bigint")
    expected = [
        (group[0][0], *batch)
        for group in group_by_key(sized_rows)
        for batch in greedy_batches([row[1:] for row in group], max_records, max_bytes)
    ]
    assert_same_rows(
        compute_batch_boundaries(df, ["key"], ["n"], "size", max_records, max_bytes),
        expected,
    )


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 800)),
        (999, 500),
        (500, 999),
    ]
    edges += [rng.sample(range(1000, 1300), 2) for _ in range(170)]
    result_df = connected_components(
        create_local_df(spark, [*edges, (7000, 7000)], "a bigint, b bigint"),
        block_rows=40,
    )
    assert_same_rows(
        result_df, [(node, min(group)) for node, group in components(edges)[1].items()]
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_local_df(spark, [], "a bigint, b bigint")
    ).isEmpty()


def test_finds_roots_of_long_and_branching_chains(spark):
    rng, links, expected = random.Random(6), [], {}
    for n in range(600):
        parent = None if n in (0, 450) else n - 1 if n < 500 else rng.randrange(n)
        links.append((n, str(n), None if parent is None else str(parent), f"key{n}"))
        expected[n] = (
            (f"key{n}", 1)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
    result_df = find_chain_roots(
        create_local_df(
            spark, links, "n int, node string, parent string, origin string"
        ),
        ["n"],
        32,
    )
    assert_same_rows(
        result_df.select("n", "origin", "hops"),
        [(n, *root) for n, root in expected.items()],
    )


def test_offset_audit_handles_ranges_across_bitmap_words(spark):
    rng = random.Random(8)
    offsets = [
        2**40 + n
        for n in [
            *range(60, 200),
            255,
            256,
            319,
            321,
            *rng.choices(range(400, 900), k=600),
        ]
    ]
    messages_df = make_landed_df(
        spark,
        "topic_messages",
        [{"topic": "t", "partition_no": 0, "msg_offset": n} for n in offsets],
    )
    committed_df = create_local_df(
        spark, [("t:0", 2**40 + 130)], "resource_name string, read_offset bigint"
    )
    offset_counts = Counter(offsets)
    min_offset = min(offsets)
    max_offset = max(offsets)
    gaps = sum(n + 1 not in offset_counts for n in offset_counts) - 1
    backlog = sum(n >= 2**40 + 130 for n in offset_counts)
    expected = (
        "t",
        0,
        min_offset,
        max_offset,
        len(offset_counts),
        len(offsets) - len(offset_counts),
        max_offset - min_offset + 1 - len(offset_counts),
        gaps,
        2**40 + 130,
        backlog,
    )
    assert rows_of(audit_offsets(messages_df, committed_df)) == [expected]


def test_repeated_offsets_are_deduplicated_with_one_state_row(spark, area, folder):
    offsets = [*[7] * 30_000, *range(100)]
    area.add(
        "topic_messages",
        [{"topic": "t", "partition_no": 0, "msg_offset": n} for n in offsets],
    )
    sink = FolderSink(folder / "out")
    feed = DeduplicatedFeed(
        Landing(spark, area.path).stream("topic_messages"),
        get_seen_offset_store(folder),
    )
    Job("j", folder, feed, [sink], stages=()).run()
    assert collect_sorted_column(sink.read("msg_offset bigint"), "msg_offset") == list(
        range(100)
    )
    assert feed.seen.ranges.read().count() == 1


def test_lookup_join_broadcasts_only_small_tables(spark):
    def has_broadcast_hint(lookup_df):
        return (
            "broadcast"
            in lookup_join(spark.range(3), lookup_df, ["id"])
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    large_df = spark.range(1_500_000).withColumn("noise", xxhash64("id"))
    assert not has_broadcast_hint(large_df)
    assert has_broadcast_hint(
        large_df.groupBy(expr("id DIV 500000").alias("id")).count()
    )
