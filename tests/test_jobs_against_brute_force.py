"""Tests for jobs with no SQL equivalent, using Python reference implementations, round trips or held-out data."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import rlike

from catchment.jobs.flows_sql import EXACT_DISTINCT_DESTINATIONS
from catchment.operators.binlog import EVENT_NAMES
from tests.brute_force import files, flows, messages, pulled, rows
from tests.support import (
    JOBS,
    SPACES,
    assert_same_rows,
    is_non_blank,
    rows_of,
    decode_or_none,
)

EXPECTED = {
    name: getattr(module, name)
    for module in (files, flows, messages, rows)
    for name in JOBS
    if hasattr(module, name)
}

# Jobs whose query plan depends on the input size.
SIZE_DEPENDENT = [
    "archive_members_collect",
    "batch_close_by_size",
    "document_store_collect",
    "flow_host_groups",
    "flow_ipfix_collect",
    "flow_packet_rejects",
    "topic_to_topic_relay",
]


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(name, samples, sample_runs):
    expected = list(EXPECTED[name](samples))
    assert expected
    assert_same_rows(sample_runs.first(name), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_job_matches_brute_force_with_large_input_plan(
    name, spark, samples, as_if_large
):
    assert_same_rows(JOBS[name](spark, samples.path), EXPECTED[name](samples))


def test_encrypted_files_are_decrypted_into_lines(spark, samples, decrypt):
    offsets = samples.offsets("sealed_files")
    expected = [
        (file.file_path, line_number, line.decode())
        for file in samples.rows("landed_files")
        if file.file_path.endswith(".enc")
        and len(file.file_bytes) > offsets[file.file_path]
        for line_number, line in enumerate(
            (decrypt(file.file_bytes.translate(None, b"\r\n")) or b"").split(b"\n"), 1
        )
        if is_non_blank(decode_or_none(line))
    ]
    assert expected
    assert_same_rows(JOBS["encrypted_files_collect"](spark, samples.path), expected)


def test_masked_fields_decrypt_to_original_values(spark, samples, decrypt):
    def decrypt_field(value):
        return value and decrypt(value).decode()

    masked_rows = rows_of(JOBS["mask_fields"](spark, samples.path))
    assert_same_rows(
        [
            (table, key, decrypt_field(account), decrypt_field(phone), *rest)
            for table, key, account, phone, *rest in masked_rows
        ],
        [
            (
                r.tbl_name,
                r.row_id,
                r.account,
                r.phone,
                2 - [r.account, r.phone].count(None),
                r.amount,
                r.remark,
            )
            for r in samples.rows("source_rows")
        ],
    )


def test_configured_pull_job_output_matches_source_data(samples, sample_runs, decrypt):
    expected = list(pulled.journal(samples, decrypt))
    masking_keys = pulled.get_masking_keys(samples)

    def decrypt_fields(job, masked_fields):
        pairs = (entry.split("=", 1) for entry in masked_fields)
        return sorted(
            f"{name}={decrypt(value, masking_keys[job]).decode()}"
            for name, value in pairs
        )

    output_rows = rows_of(sample_runs.first("configured_pull_jobs_run"))
    assert len({row[0] for row in expected}) >= 20
    assert_same_rows(
        [(*row[:5], decrypt_fields(row[0], row[5]), *row[6:]) for row in output_rows],
        expected,
    )


@pytest.mark.parametrize("separator", ["|", "\t", "=<"])
def test_delimited_text_round_trips(spark, samples, folder, separator):
    loaded_rows = rows_of(
        JOBS["topic_to_text_warehouse"](
            spark, samples.path, folder.path, separator=separator
        )
    )
    expected = [
        (
            f"{m.produced_at:%F %T}" if m.produced_at else "",
            "192.0.2.11",
            "",
            f"{is_alert:d}",
            text,
        )
        for m in messages.deduplicate_messages(samples, "app_logs", "gateway_logs")
        if is_non_blank(text := decode_or_none(m.payload))
        for is_alert in ["denied" in text or "failed" in text]
    ]
    assert_same_rows([row[:5] for row in loaded_rows], expected)
    stored_lines = b"".join(
        path.read_bytes() for path in Path(folder.path).glob("warehouse/*/part-*")
    ).splitlines()
    assert sorted(stored_lines) == sorted(row[5].encode() for row in loaded_rows)
    split_lines = [row[5].split(separator) for row in loaded_rows]
    assert_same_rows(
        [(*fields[:-1], json.loads(fields[-1])) for fields in split_lines], expected
    )


def test_cdc_records_include_row_changes_as_json(spark, samples):
    expected = {
        (e.db_host, e.log_file, e.log_offset): (
            *(
                e.db_name,
                e.tbl_name,
                dict(enumerate(EVENT_NAMES)).get(e.event_code, "unknown"),
            ),
            *(len(e.row_changes or []), json.dumps(e.row_changes or [])),
        )
        for e in samples.rows("binlog_entries")
        if not e.entry_type.startswith("TRANSACTION")
        and None not in (e.db_name, e.tbl_name, e.event_code)
        if re.fullmatch(r"assets\..*|helpdesk\.tickets", f"{e.db_name}.{e.tbl_name}")
    }
    output_rows = rows_of(JOBS["binlog_to_topic"](spark, samples.path))
    assert_same_rows(
        [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in output_rows],
        [k + v for k, v in expected.items()],
    )


def test_json_batches_round_trip(spark, samples):
    groups = defaultdict(list)
    for m in sorted(
        samples.rows("socket_messages"), key=lambda m: (m.received_at, m.msg_id)
    ):
        if is_non_blank(m.body):
            record = {
                "collect_time": messages.millis(m.received_at),
                "message": m.body,
                "msg_id": m.msg_id,
            }
            groups[f"{m.received_at:%Y/%m/%d}", m.job_name].append(record)
    expected = [
        (
            *key,
            start // 100,
            len(batch),
            batch[0]["msg_id"],
            batch[-1]["msg_id"],
            json.dumps(batch),
        )
        for key, records in groups.items()
        for start in range(0, len(records), 100)
        if (batch := records[start : start + 100])
    ]
    batch_rows = rows_of(
        JOBS["json_batches_to_timed_files"](spark, samples.path, batch_len=100)
    )
    assert_same_rows(
        [(*row[:-1], json.dumps(json.loads(row[-1]))) for row in batch_rows], expected
    )
    assert any('"message":"<' in row[-1] for row in batch_rows)


def test_approx_distinct_destinations_are_within_tolerance(spark, samples):
    exact = {
        row[:2]: row[2:] for row in rows_of(samples.sql(EXACT_DISTINCT_DESTINATIONS))
    }
    estimated = {
        row[:2]: row[2:]
        for row in rows_of(JOBS["approx_distinct_destinations"](spark, samples.path))
    }
    assert estimated.keys() == exact.keys()
    for key, (flow_count, destination_count) in exact.items():
        assert estimated[key][0] == flow_count
        assert abs(estimated[key][1] - destination_count) <= max(
            2, 0.05 * destination_count
        )


def test_approx_size_quantiles_are_within_rank_tolerance(spark, samples):
    sizes_by_job = defaultdict(list)
    for message in samples.rows("socket_messages"):
        if message.body is not None:
            sizes_by_job[message.job_name].append(len(message.body.encode()))
    result = rows_of(JOBS["approx_message_size_quantiles"](spark, samples.path))
    assert {row[:3] for row in result} == {
        (job, len(sizes), max(sizes)) for job, sizes in sizes_by_job.items()
    }
    for job, count, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in sizes_by_job[job]
            assert (
                sum(size < estimate for size in sizes_by_job[job]) / count
                <= quantile + 0.002
            )
            assert (
                sum(size <= estimate for size in sizes_by_job[job]) / count
                >= quantile - 0.002
            )


def test_device_type_accuracy_on_held_out_senders(spark, many_samples):
    predictions = JOBS["learned_device_type"](spark, many_samples.path).collect()
    message_counts = Counter(
        (m.peer or "").split(":")[0]
        for m in many_samples.rows("socket_messages")
        if is_non_blank(m.body)
    )
    del message_counts[""]
    listed_types = {
        d.eqpt_ip: d.dev_type
        for d in sorted(many_samples.rows("devices"), key=lambda d: d.entry_no)
    }
    assert_same_rows(
        [row[:3] for row in predictions],
        [(ip, count, listed_types.get(ip)) for ip, count in message_counts.items()],
    )
    assert {row.predicted_type for row in predictions} <= {
        row.listed_type for row in predictions if row.role == "train"
    }
    held_out = [row for row in predictions if row.role == "test" and row.messages >= 10]
    assert len(held_out) >= 30
    assert sum(row.predicted_type == row.listed_type for row in held_out) >= 0.9 * len(
        held_out
    )


def test_forecast_outperforms_mean_baseline(spark, many_samples):
    socket_messages = many_samples.rows("socket_messages")
    hourly_counts = Counter(
        (m.job_name, m.received_at.replace(minute=0, second=0, microsecond=0))
        for m in socket_messages
    )
    first_day = min(hour for _, hour in hourly_counts).date()
    test_day = max(hour for _, hour in hourly_counts).date()
    train_counts = Counter(
        m.job_name for m in socket_messages if m.received_at.date() < test_day
    )
    train_hours = (test_day - first_day) / timedelta(hours=1)
    result = rows_of(JOBS["learned_volume_forecast"](spark, many_samples.path))
    assert len(result) == 24 * len(train_counts)
    assert all(
        actual == hourly_counts[job, hour] and predicted >= 0
        for job, hour, actual, predicted in result
    )
    high_volume_rows = [
        row for row in result if train_counts[row[0]] / train_hours >= 20
    ]
    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in high_volume_rows
    )
    assert total_abs_error <= 0.5 * sum(
        abs(actual - train_counts[job] / train_hours)
        for job, _, actual, _ in high_volume_rows
    )


def test_log_patterns_cover_all_lines_and_top_patterns_cover_most(spark, samples):
    patterns_df = JOBS["learned_log_patterns"](spark, samples.path)
    pattern_rows = patterns_df.withColumn(
        "finds_example", rlike("example", "regex")
    ).collect()
    bodies = (message.body or "" for message in samples.rows("socket_messages"))
    assert sum(row.lines for row in pattern_rows) == sum(
        bool(line.strip(SPACES)) for body in bodies for line in body.split("\n")
    )
    assert all(row.finds_example for row in pattern_rows)
    assert sum(sorted((row.share for row in pattern_rows), reverse=True)[:60]) > 0.95
