"""Tests for compacting a table's completed day partitions."""

from collections import defaultdict
from datetime import date

import pytest

from catchment.cli import main
from catchment.errors import SettingError
from catchment.jobs.site import AS_OF
from catchment.sinks.compaction import PartitionCompactor
from catchment.sinks.warehouse import Warehouse
from catchment.storage.folders import Folder
from tests.support import assert_same_rows, collect_sorted_column, is_non_blank, rows_of

DAYS = [date(2024, 3, 1), date(2024, 3, 2)]


@pytest.fixture
def table(folder):
    return Warehouse.inside(folder).table(
        "numbers", "id bigint, day date", partition_by=["day"]
    )


def write_id_range(table, start, end, day=DAYS[0]):
    table.write(
        table.spark.range(start, end, 1, 3).selectExpr("id", f"DATE '{day}' AS day"),
        f"from-{start}",
    )


def test_completed_sample_partitions_compact_to_one_file_without_data_loss(
    samples, sample_runs
):
    messages_by_day = defaultdict(list)
    for message in samples.rows("socket_messages"):
        if is_non_blank(message.body):
            messages_by_day[message.received_at.date()].append(message)
    report = rows_of(sample_runs.first("collection_table_compaction"))
    sizes_by_day = {
        day: [len(message.body.encode()) for message in messages]
        for day, messages in messages_by_day.items()
    }
    expected_totals = [
        (day, day < AS_OF, len(sizes), len(sizes), sum(sizes))
        for day, sizes in sizes_by_day.items()
    ]
    assert_same_rows([row[:5] for row in report], expected_totals)
    for day, is_complete, *_, n_files_before, n_files_after, size_bytes in report:
        assert (
            n_files_before
            >= len({message.job_name for message in messages_by_day[day]})
            and size_bytes > 0
        )
        assert n_files_after == (1 if is_complete else n_files_before)


def test_only_partitions_with_new_files_are_rewritten(spark, table):
    write_id_range(table, 0, 9)
    write_id_range(table, 9, 18, DAYS[1])
    compactor = PartitionCompactor(spark, table.table)
    assert [compactor.run(as_of) for as_of in (DAYS[1], AS_OF, AS_OF)] == [
        DAYS[:1],
        DAYS[1:],
        [],
    ]
    write_id_range(table, 18, 27)
    assert main(["compact", table.table]) == 0
    assert collect_sorted_column(compactor.files(), "files") == [
        1,
        1,
    ] and collect_sorted_column(table.read(), "id") == list(range(27))


def test_compacted_files_are_near_target_size(spark, table):
    for start in range(0, 60_000, 20_000):
        write_id_range(table, start, start + 20_000)
    compactor = PartitionCompactor(spark, table.table, file_bytes=80_000)
    assert compactor.run(AS_OF) and not compactor.run(AS_OF)
    ((_, n_files, size_bytes),) = rows_of(compactor.files())
    assert 40_000 < size_bytes / n_files < 120_000


@pytest.mark.parametrize("renames", range(1, 5))
def test_interrupted_compaction_with_late_records_recovers_without_data_loss(
    spark, table, monkeypatch, renames
):
    write_id_range(table, 0, 9)
    compactor = PartitionCompactor(spark, table.table)
    completed_moves = []
    original_move_to = Folder.move_to

    def move_or_fail(*args):
        if len(completed_moves) == renames:
            raise OSError("connection lost")
        completed_moves.append(original_move_to(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        compactor.run(AS_OF)
    write_id_range(table, 9, 18)
    compactor.run(AS_OF)
    assert collect_sorted_column(compactor.files(), "files") == [
        1
    ] and collect_sorted_column(table.read(), "id") == list(range(18))


def test_table_without_day_partitions_is_rejected(spark, folder):
    with pytest.raises(SettingError):
        PartitionCompactor(
            spark, Warehouse.inside(folder).table("flat", "id bigint").table
        )
