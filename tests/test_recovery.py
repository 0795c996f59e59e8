"""Tests that interrupted or rerun jobs neither lose nor duplicate records."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from catchment.analytics.runs import summarize_run_status
from catchment.jobs import binlog, monitoring, snmp, syslog, topics
from catchment.operators.envelope import DISCARDED, wrap_records
from catchment.operators.framing import frame_datagrams
from catchment.operators.transforms import discard_matches
from catchment.plans.job import Job
from catchment.sinks import base
from catchment.sinks.base import Counts
from catchment.sinks.folders import FolderSink
from catchment.sources.base import Feed
from catchment.sources.file_sets import FolderTree
from catchment.sources.files import LogLines
from catchment.sources.landing import Landing
from catchment.sources.quarantined import build_quarantine_feed
from catchment.storage.folders import Folder
from catchment.storage.ledger import OffsetLedger
from catchment.storage.run_log import RunLog
from catchment.storage.state_table import StateTable
from catchment.streaming import triggers
from tests.support import (
    JOBS,
    RESUMABLE_JOBS,
    SampleData,
    assert_same_rows,
    at,
    collect_sorted_column,
)


class UnreachableSink(FolderSink):
    def write(self, records, delivery_id):
        raise ConnectionError("sink is down")


def datagrams(*ids):
    return [
        {
            "msg_id": n,
            "job_name": "j",
            "peer": "192.0.2.1:514",
            "received_at": at(n),
            "body": f"line {n}",
        }
        for n in ids
    ]


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_rerun_is_idempotent(name, sample_runs):
    first_result = sample_runs.first(name)
    # Exclude files_before, the only column that describes the run rather than its result.
    compared_columns = [
        column for column in first_result.column_names if column != "files_before"
    ]
    assert_same_rows(
        sample_runs.run(name).select(compared_columns),
        first_result.select(compared_columns),
    )


@pytest.mark.parametrize(
    "name", ["binlog_to_topic", "flow_ipfix_collect", "search_index_time_range_collect"]
)
def test_result_is_unchanged_by_cache_and_shuffle_loss_before_write(
    name, spark, sample_runs, monkeypatch
):
    expected = sample_runs.first(name)
    sc = spark.sparkContext
    original_in_parallel = base.in_parallel
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in sc._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_in_parallel(*args)

    monkeypatch.setattr(base, "in_parallel", write_after_executor_loss)
    assert_same_rows(JOBS[name](spark, sample_runs.data.path), expected)


def test_resumes_after_failure_between_sinks_when_source_has_grown(
    spark, folder, tmp_path
):
    log_path = tmp_path / "app.log"
    log_path.write_text("one\ntwo\n")
    source = LogLines(FolderTree(spark, log_path))
    first_sink = FolderSink(folder / "a")
    second_sink = FolderSink(folder / "b")
    with pytest.raises(ConnectionError):
        Job("j", folder, source, [first_sink, UnreachableSink(folder)]).run()
    log_path.write_text("one\ntwo\nzero\n")
    job = Job("j", folder, source, [first_sink, second_sink])
    assert job.ledger.latest("j").isEmpty()
    assert [job.run().delivered for _ in range(3)] == [3, 0, 0]
    for sink in (first_sink, second_sink):
        assert collect_sorted_column(sink.read("message string"), "message") == [
            "one",
            "two",
            "zero",
        ]
    assert collect_sorted_column(summarize_run_status(job.log.read()), "status") == [
        4,
        4,
        4,
        5,
    ]


def test_retry_completes_write_interrupted_between_renames(spark, folder, monkeypatch):
    sink = FolderSink(folder, partition_by=["part"])
    moves = []
    original_move_to = Folder.move_to
    df = spark.range(0, 40, 1, 5).selectExpr("id", "id % 4 AS part")

    def fail_after_three_moves(self, target):
        if len(moves) == 3:
            raise OSError("connection lost")
        moves.append(original_move_to(self, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_three_moves)
        sink.write(df, "delivery")
    assert sink.read("id bigint").count() == 20
    sink.write(df, "delivery")
    assert collect_sorted_column(sink.read("id bigint"), "id") == list(range(40))


def test_quarantined_records_are_replayed_once_as_quarantine_grows(spark, area, folder):
    def make_discard_stage(regex):
        return partial(discard_matches, regex=regex)

    area.add("socket_messages", [*datagrams(1, 2, 3), {"msg_id": 4, "body": " "}])
    feed = Feed(frame_datagrams(Landing(spark, area.path).stream("socket_messages")))
    sink = FolderSink(folder / "out")
    faulty_job = Job(
        "j",
        folder / "faulty",
        feed,
        [sink],
        [wrap_records, make_discard_stage("[235]")],
    )
    quarantine_feed = build_quarantine_feed(
        faulty_job.quarantine.folder, "msg_id bigint, message string", [DISCARDED]
    )
    corrected_job = Job(
        "j", folder / "corrected", quarantine_feed, [sink], [make_discard_stage("3")]
    )
    assert [
        job.run().delivered
        for job in (corrected_job, faulty_job, corrected_job, corrected_job)
    ] == [0, 1, 1, 0]
    area.add("socket_messages", datagrams(5))
    assert [job.run().delivered for job in (faulty_job, corrected_job)] == [0, 1]
    assert collect_sorted_column(sink.read("msg_id bigint"), "msg_id") == [1, 2, 5]
    assert_same_rows(
        corrected_job.quarantine.read("msg_id bigint, error string"), [(3, DISCARDED)]
    )


def test_failed_batch_retry_skips_sinks_already_written(spark, area, folder):
    area.add("socket_messages", datagrams(1, 2))
    feed = Feed(frame_datagrams(Landing(spark, area.path).stream("socket_messages")))
    first_sink = FolderSink(folder / "a")
    second_sink = FolderSink(folder / "b")
    failing_job = Job("j", folder, feed, [first_sink, UnreachableSink(folder)])
    with pytest.raises(StreamingQueryException):
        failing_job.run()
    assert collect_sorted_column(
        summarize_run_status(failing_job.log.read()), "last_warning"
    ) == ["ConnectionError: sink is down"]
    area.add("socket_messages", datagrams(3))
    assert Job("j", folder, feed, [first_sink, second_sink]).run() == Counts(3, 3, 3)
    for sink in (first_sink, second_sink):
        assert collect_sorted_column(sink.read("msg_id bigint"), "msg_id") == [1, 2, 3]


@pytest.mark.parametrize(
    "store", [{}, triggers._STATE_ON_DISK], ids=["heap", "rocksdb"]
)
def test_state_recovers_from_failure_between_batch_write_and_commit(
    spark, area, folder, monkeypatch, store
):
    original_merge = StateTable.merge
    original_defaults = triggers._stream_defaults
    monkeypatch.setattr(
        triggers,
        "_stream_defaults",
        lambda checkpoint: original_defaults(checkpoint) | store,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StateTable, "merge", lambda *args: original_merge(*args) or 1 / 0)
        monitoring.stream_input_counters(
            spark, area.add("socket_messages", datagrams(1, 2)).path, folder.path
        )
    counters_df = monitoring.stream_input_counters(
        spark, area.add("socket_messages", datagrams(3)).path, folder.path
    )
    assert collect_sorted_column(counters_df, "records_in") == [3]


def test_interrupted_load_is_retried_before_newer_files(spark, tmp_path, folder):
    area = SampleData(tmp_path / "odd name 100%").add("socket_messages", datagrams(1))
    _, interrupted_id = next(Landing(spark, area.path).loads("socket_messages", folder))
    area.add("socket_messages", datagrams(2))
    loads = list(Landing(spark, area.path).loads("socket_messages", folder))
    assert [
        (collect_sorted_column(df, "msg_id"), load_id == interrupted_id)
        for df, load_id in loads
    ] == [([1], True), ([2], False)]
    assert not list(Landing(spark, area.path).loads("socket_messages", folder))


def test_batch_jobs_process_only_new_files(spark, area, folder):
    for ids in ([1, 2], [3]):
        area.add("socket_messages", datagrams(*ids))
        counters_df = monitoring.hourly_input_counters(
            spark, area.path, (folder / "counters").path
        )
        table_df = syslog.json_collection_table(
            spark, area.path, (folder / "table").path
        )
    assert collect_sorted_column(counters_df, "records_in") == [3] == [table_df.count()]


def test_late_datagrams_are_written_to_correct_date_partition_after_restart(
    spark, area, folder
):
    for ids in ([0, 90_000], [5]):
        table_df = syslog.socket_to_warehouse_table(
            spark, area.add("socket_messages", datagrams(*ids)).path, folder.path
        )
    assert [day.day for day in collect_sorted_column(table_df, "collect_day")] == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "start, expected", [("oldest", [(1, 1), (1, 3), (1, 4)]), ("newest", [(1, 4)])]
)
def test_relay_accepts_late_messages_and_skips_duplicates_after_restart(
    spark, area, folder, start, expected
):
    area.add(
        "offset_ledger",
        [
            {
                "commit_id": 1,
                "job_name": "relay",
                "resource_name": "app_logs:0",
                "read_offset": 5,
            }
        ],
    )
    for partition_offsets in (
        [(0, 4), (0, 5), (0, 9), (1, 3)],
        [(0, 9), (0, 7), (1, 1), (1, 4)],
    ):
        area.add(
            "topic_messages",
            [
                {
                    "topic": "app_logs",
                    "partition_no": p,
                    "msg_offset": n,
                    "payload": b"x",
                }
                for p, n in partition_offsets
            ],
        )
        relayed_df = topics.topic_to_topic_relay(
            spark, area.path, folder.path, start=start
        )
    assert_same_rows(
        relayed_df.select("partition_no", "msg_offset"),
        [(0, 5), (0, 7), (0, 9), *expected],
    )
    committed_df = (
        OffsetLedger(folder / "ledger")
        .latest("relay")
        .select("resource_name", "read_offset")
    )
    assert_same_rows(committed_df, [("app_logs:0", 10), ("app_logs:1", 5)])


def change(offset, event_code, before=None, after=None):
    row_images = [key and [("id", key, True, False)] for key in (before, after)]
    metadata = {
        "db_host": "h",
        "log_file": "f",
        "log_offset": offset,
        "executed_at": at(-offset),
        "entry_type": "ROWDATA",
    }
    return {
        **metadata,
        "db_name": "assets",
        "tbl_name": "t",
        "event_code": event_code,
        "row_changes": [tuple(row_images)],
    }


def test_out_of_order_change_does_not_restore_deleted_row(spark, area, folder):
    batches = [
        [change(5, 3, before="a"), change(6, 2, "b", "c")],
        [change(1, 1, after="a"), change(2, 1, after="b"), change(5, 3, "a")],
    ]
    for entries in batches:
        area.add("binlog_entries", entries)
        state_df = binlog.stream_binlog_latest_state(
            spark, area.path, (folder / "states").path
        )
        published_df = binlog.binlog_to_topic(spark, area.path, (folder / "topic").path)
    assert_same_rows(
        state_df.select("row_key", "deleted"), [("a", True), ("b", True), ("c", False)]
    )
    assert collect_sorted_column(published_df, "log_offset") == [1, 2, 5, 6]


def test_truncate_applies_across_merge_batches(spark, area):
    area.add(
        "binlog_entries",
        [change(1, 1, after="a"), change(50, 8), change(99, 1, after="b")],
    )
    assert collect_sorted_column(
        binlog.binlog_replica_merge(spark, area.path), "row_key"
    ) == ["b"]


def test_window_aggregates_accumulate_across_size_limited_batches(spark, area, folder):
    for ids in ([0, 1], [4, 5], [2]):
        area.add("socket_messages", datagrams(*ids))
    windows_df = monitoring.stream_timer_batches(
        spark, area.path, folder.path, batch_len=3, bytes_per_pass=1
    )
    assert_same_rows(windows_df, [("j", at(0), 4, 24, 2), ("j", at(5), 1, 6, 1)])
    assert len((folder / "windows").names("shelf-*/0*")) == 3


def test_pull_source_is_polled_at_interval(spark, folder, tmp_path):
    log_path = tmp_path / "app.log"
    sink = FolderSink(folder / "lines")
    log_path.write_text("one\n")
    query = Job("j", folder, LogLines(FolderTree(spark, log_path)), [sink]).start(
        interval=0.2
    )
    try:
        deadline = time.monotonic() + 120
        while (
            delivered_count := sink.read("message string").count()
        ) < 2 and time.monotonic() < deadline:
            if delivered_count and log_path.stat().st_size == 4:
                with log_path.open("a") as file:
                    file.write("two\n")
    finally:
        query.stop()
    assert collect_sorted_column(sink.read("message string"), "message") == [
        "one",
        "two",
    ]


def traps(*ids):
    return [
        {"pdu_id": n, "pdu_kind": "trap", "agent": "192.0.2.1", "received_at": at(n)}
        for n in ids
    ]


def warnings(folder):
    return collect_sorted_column(
        RunLog(folder / "runs", "").read().filter("is_warning"), "log_text"
    )


def test_stream_join_matches_out_of_order_rows_at_window_boundary_across_restarts(
    spark, area, folder
):
    seconds = range(0, 61, 5)
    for log_ids, trap_ids in [
        (seconds[8:], seconds[:4]),
        (seconds[:3], seconds[4:9]),
        (seconds[3:8], seconds[9:]),
    ]:
        area.add("socket_messages", datagrams(*log_ids)).add(
            "snmp_pdus", traps(*trap_ids)
        )
        joined_df = snmp.stream_trap_log_context(spark, area.path, folder.path).select(
            "pdu_id", "msg_id"
        )
    assert_same_rows(
        joined_df,
        [(trap, log) for trap in seconds for log in seconds if abs(trap - log) <= 10],
    )
    assert not warnings(folder)


def test_stream_join_evicts_old_state_and_warns_on_late_rows(spark, area, folder):
    seconds = range(0, 30_000, 100)
    for log_ids, trap_ids in [(seconds, seconds), ([5, 29_805], [])]:
        area.add("socket_messages", datagrams(*log_ids)).add(
            "snmp_pdus", traps(*trap_ids)
        )
        joined_df = snmp.stream_trap_log_context(
            spark, area.path, folder.path, lateness_seconds=100
        )
    assert collect_sorted_column(joined_df, "msg_id") == sorted([*seconds, 29_805])
    assert spark.read.parquet(f"{folder.path}/recent/shelf-*/0*").count() < 10
    assert warnings(folder) == [
        "1 rows came more than 100 seconds late and may have lost partners"
    ]


def test_windowed_counters_expire_and_warn_on_late_rows(spark, area, folder):
    for ids in ([0], [31 * 86_400], [1]):
        area.add("socket_messages", datagrams(*ids))
        counters_df = monitoring.stream_input_counters(spark, area.path, folder.path)
    assert_same_rows(counters_df, [("j", at(31 * 86_400), 1)])
    assert_same_rows(counters_df, monitoring.stream_input_counters(spark, area.path))
    assert len(warnings(folder)) == 1


@pytest.mark.parametrize(
    "job", [syslog.fan_out_with_restart, monitoring.stream_hourly_counters]
)
def test_stream_resumed_with_new_input_matches_fresh_run(spark, area, folder, job):
    for ids in ([1], [2]):
        area.add("socket_messages", datagrams(*ids))
    job(spark, area.path, folder.path, batch_bytes=1)
    resumed_df = job(spark, area.add("socket_messages", datagrams(0)).path, folder.path)
    assert_same_rows(resumed_df, job(spark, area.path))
    assert (folder / "checkpoint/progress/commits").names("[0-9]") == ["0", "1", "2"]
