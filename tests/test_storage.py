"""Tests for storage folders, state tables, the offset ledger and the run log."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, lit

from catchment.analytics.runs import RunTotals, summarize_run_status
from catchment.errors import SettingError
from catchment.operators.counters import InputCounters, create_sum_table
from catchment.session import create_local_df
from catchment.storage import folders, state_table
from catchment.storage.folders import (
    Folder,
    held_with_totals,
    job_folder,
    materialize,
    own_scratch,
    get_shared_folder,
)
from catchment.storage.ledger import OffsetLedger
from catchment.storage.run_log import RunLog
from catchment.storage.seen import SeenRangeStore
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_column,
    make_landed_df,
    rows_of,
)


def counters(folder):
    return create_sum_table(folder, "key string, n bigint", ["key"])


def increment(spark, n=1):
    return create_local_df(spark, [("a", n)], "key string, n bigint")


@pytest.mark.parametrize(
    "commit", ["0000000000-increment-first", "0000000017-snapshot-rewrite"]
)
def test_legacy_state_layout_raises_instead_of_reading_as_empty(spark, folder, commit):
    increment(spark).write.parquet((folder / commit).path)
    with pytest.raises(SettingError, match="older layout"):
        counters(folder).read()
    with pytest.raises(SettingError, match="older layout"):
        counters(folder).merge(increment(spark), "second")
    assert folder.names() == [commit]


def test_job_folder_is_under_checkpoint_dir(spark):
    assert job_folder(spark, "job").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_cleanup_removes_only_files_created_in_context(spark):
    def get_first_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_file(materialize(spark.range(1)))
    with own_scratch():
        inner_file = get_first_file(materialize(spark.range(1)))
    assert outer_file.exists() and not inner_file.exists()


@pytest.mark.parametrize("size", [0, 1000])
@pytest.mark.parametrize("is_observed", [True, False])
def test_batch_totals_use_observed_metrics_or_fall_back_to_aggregation(
    spark, monkeypatch, size, is_observed
):
    df = spark.range(size).selectExpr("nullif(id % 10, 0) AS digit")
    monkeypatch.setattr(folders, "CACHE_BYTES_PER_CORE", -1)
    if is_observed:
        monkeypatch.setattr(
            type(df), "agg", lambda *_: pytest.fail("counted in a pass of its own")
        )
    else:
        monkeypatch.setattr(folders, "OBSERVATION_SECONDS", 0)
    with held_with_totals(df, count("*"), count("digit")) as (materialized_df, totals):
        assert totals == [size, size * 9 // 10] and materialized_df.count() == size


def test_batch_merge_is_idempotent_across_restarts(spark, folder):
    for batch_id in ("first", "second", "first"):
        counters(folder).merge(increment(spark), batch_id)
    assert rows_of(counters(folder).read()) == [("a", 2)]
    assert rows_of(counters(folder).read(before="second")) == [("a", 1)]
    assert rows_of(counters(folder).read(before="first")) == []


def test_failed_commit_preserves_previous_state(spark, folder):
    table = counters(folder)
    table.merge(increment(spark), "first")
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, "second")
    assert rows_of(counters(folder).read()) == [("a", 1)]
    table.merge(increment(spark, 5), "second")
    assert rows_of(counters(folder).read()) == [("a", 6)]


def test_increments_are_compacted_into_snapshots(spark, folder, monkeypatch):
    monkeypatch.setattr(state_table, "INCREMENTS_PER_SNAPSHOT", 3)
    table = counters(folder)
    for batch_id in [*range(8), 0]:
        table.merge(increment(spark), str(batch_id))
    assert rows_of(table.read()) == [("a", 8)]
    active_dirs = {
        str(Path(uri.removeprefix("file://")).parent)
        for uri in table.read().inputFiles()
    }
    assert (
        len(active_dirs) <= 3
        and table.superseded()
        and active_dirs.isdisjoint(table.superseded())
    )


@pytest.fixture
def long_history(spark, folder, monkeypatch):
    """Commit twelve batches that, together with their snapshots, fill six shelf directories."""
    monkeypatch.setattr(state_table, "INCREMENTS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(state_table, "COMMITS_PER_SHELF", 3)
    for batch_id in range(12):
        counters(folder).merge(increment(spark), str(batch_id))
    counters(folder).rewrite(lambda df: df)


def test_opening_table_with_long_history_lists_only_latest_commits(
    spark, folder, long_history, monkeypatch
):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_paths.append(args[0].path) or original_names(*args),
    )
    table = counters(folder)
    for batch_id in ("0", "11", "new"):
        table.merge(increment(spark), batch_id)
    assert rows_of(table.read()) == [("a", 13)]
    assert set(listed_paths) == {f"{folder.path}/shelf-00000005"}


def test_history_is_readable_after_interrupted_commit_leaves_empty_directory(
    spark, folder, long_history
):
    (folder / "shelf-00000006").create()
    counters(folder).merge(increment(spark), "12")
    table = counters(folder)
    assert [
        collect_sorted_column(table.read(before=str(n)), "n") for n in (0, 1, 6, 12, 13)
    ] == [[], [1], [6], [12], [13]]
    assert table.is_empty(before="0") and not table.is_empty(before="1")


@pytest.fixture
def ledger(spark, folder):
    commits = [(1, "a", 90), (2, "a", 10), (2, "a", 10), (3, "b", 7)]
    rows = [
        {
            "commit_id": commit,
            "job_name": job,
            "resource_name": "r",
            "read_offset": offset,
            "saved_at": at(-commit),
        }
        for commit, job, offset in commits
    ]
    return OffsetLedger(folder, make_landed_df(spark, "offset_ledger", rows))


def test_offsets_advance_only_after_commit(ledger):
    pending = ledger.begin(
        "a",
        lambda offsets_df: offsets_df.withColumn("read_offset", col("read_offset") + 5),
    )
    assert collect_sorted_column(ledger.latest("a"), "read_offset") == [10]
    resumed = ledger.begin("a", lambda offsets_df: pytest.fail("planned again"))
    assert resumed.name == pending.name
    ledger.commit(resumed)
    assert collect_sorted_column(ledger.latest("a"), "read_offset") == [15]


def test_ledger_is_up_to_date_only_without_offset_changes_or_pending_batch(ledger):
    assert ledger.is_up_to_date("a", lambda offsets_df: offsets_df)
    assert not ledger.is_up_to_date(
        "a", lambda offsets_df: offsets_df.withColumn("last_key", lit(1))
    )
    ledger.begin("a", lambda offsets_df: offsets_df)
    assert not ledger.is_up_to_date("a", lambda offsets_df: offsets_df)


def test_ledger_compaction_and_clear_preserve_other_jobs(spark, ledger, monkeypatch):
    monkeypatch.setattr(state_table, "INCREMENTS_PER_SNAPSHOT", 1)
    for offset in (20, 15):
        ledger.save(
            "a",
            create_local_df(
                spark, [("r", offset)], "resource_name string, read_offset bigint"
            ),
            str(offset),
        )
    assert collect_sorted_column(ledger.saves(), "read_offset") == [7, 15]
    ledger.clear(create_local_df(spark, [("a",)], "job_name string"))
    assert collect_sorted_column(OffsetLedger(ledger.folder).saves(), "job_name") == [
        "b"
    ]


def test_run_totals_deduplicate_reports_across_batches(spark, folder):
    def make_reports_df(*ids):
        fields = {
            "job_name": "j",
            "report_kind": "counts",
            "reader_cnt": 100,
            "sender_cnts": [("kafka", 1), None],
        }
        return make_landed_df(
            spark,
            "run_reports",
            [{"report_id": n, "reported_at": at(n), **fields} for n in ids],
        )

    totals = RunTotals(folder)
    totals.merge(make_reports_df(3, 1, 1), "first")
    totals.merge(make_reports_df(1, 2), "second")
    assert rows_of(totals.read()) == [("j", 300, 0, ("kafka=3",), (), at(3))]


def test_seen_range_store_is_compact_and_exact(spark, folder):
    def make_range_df(start, end, key="a"):
        return spark.range(start, end).selectExpr(f"'{key}' AS key", "id AS n")

    store = SeenRangeStore(folder, "key string, n bigint")
    store.add(make_range_df(-5, 100_000).filter("n <> 70000"), "first")
    store.add(make_range_df(100_000, 200_000), "second")
    assert store.ranges.read().count() < 20
    late_df = (
        make_range_df(-6, 200_001)
        .union(make_range_df(70_000, 70_001))
        .union(make_range_df(3, 4, "b"))
    )
    for _ in range(2):
        assert_same_rows(
            store.unseen(late_df, "third"),
            [("a", -6), ("a", 70_000), ("a", 200_000), ("b", 3)],
        )
        store.add(late_df, "third")
    assert (
        store.unseen(late_df, "fourth").isEmpty()
        and store.unseen(late_df.limit(0), "fourth").isEmpty()
    )


def test_counter_expires_exactly_at_retention_boundary(spark, folder):
    hourly_counters = InputCounters(folder)
    for batch_id, seconds in enumerate([(1800, 3601), (1, 7201)]):
        hourly_counters.add(
            make_landed_df(
                spark,
                "socket_messages",
                [{"job_name": "j", "received_at": at(n)} for n in seconds],
            ),
            str(batch_id),
        )
    hourly_counters.expire(7201)
    assert collect_sorted_column(hourly_counters.read(), "records_in") == [1, 1, 2]
    hourly_counters.expire(7200)
    assert collect_sorted_column(hourly_counters.read(), "hour_key") == [
        "2024030113",
        "2024030114",
    ]


def test_run_status_is_summarized_from_run_log(spark, folder):
    log = RunLog(folder, "job")
    log.warn_each(spark.range(3).selectExpr("concat('too long: ', id)"))
    log.warn("gave up")
    log.close("failure")
    log.close("success")
    status_df = summarize_run_status(log.read()).select(
        "warnings", "last_warning", "status"
    )
    assert_same_rows(status_df, [(4, "gave up", 5), (0, None, 4)])
