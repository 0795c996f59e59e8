"""Tests that each job with a SQL equivalent returns the same result as its reference query."""

from importlib import import_module

import pytest

from tests.support import JOBS, assert_same_rows

EXPECTED_SQL = {
    name: query
    for name, job in JOBS.items()
    if (query := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

# Jobs whose query plan depends on the input size.
SIZE_DEPENDENT = [
    "approx_noisy_senders",
    "batch_assignment",
    "binlog_key_lineage",
    "binlog_replica_merge",
    "binlog_row_history",
    "binlog_transactions",
    "delivery_reconciliation",
    "file_discovery",
    "flow_interface_traffic",
    "flow_sequence_loss",
    "keyless_table_collect",
    "row_number_pages",
    "search_index_time_range_collect",
    "snmp_interface_rates",
    "socket_to_topic",
    "table_sync_incremental",
    "trap_link_outages",
]


def check(result, expected):
    assert result.column_names == expected.column_names
    assert expected.num_rows
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql(name, samples, sample_runs):
    check(sample_runs.first(name), samples.sql(EXPECTED_SQL[name]))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_job_matches_sql_with_large_input_plan(name, spark, samples, as_if_large):
    check(JOBS[name](spark, samples.path).toArrow(), samples.sql(EXPECTED_SQL[name]))
