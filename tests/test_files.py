"""Tests for file sources, covering real directories, growing files and edge-case content."""

import hashlib
import io
import os
import random
import zipfile
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, rand

from catchment.formats.workbook import workbook_rows
from catchment.formats.xml_nodes import children_of, record_rows
from catchment.functions.cipher import encrypt_text, secret_key
from catchment.jobs import files as jobs
from catchment.operators.chunks import (
    split_into_chunks,
    compute_file_digests,
    reassemble_segments,
    get_transfer_status,
    files_to_blocks,
)
from catchment.operators.lines import build_line_size_report
from catchment.plans.job import Job
from catchment.session import create_local_df
from catchment.sinks.folders import FolderSink, Quarantine
from catchment.sources import file_sets
from catchment.sources.file_sets import FileTable, FolderTree
from catchment.sources.files import BinaryChunks, LogLines, discover_files
from catchment.storage.ledger import OffsetLedger
from catchment.streaming.tail import TailJob
from tests.brute_force import files as expected
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_landed_df,
    rows_of,
    make_landed_file_rows,
    make_tar_gz,
)

SAVED_OFFSETS_SCHEMA = "resource_name string, read_offset bigint, saved_at timestamp"
PLAN_SCHEMA = "resource_name string, from_offset bigint, read_offset bigint"


def read_quarantine_reasons(folder):
    return collect_sorted_column(
        Quarantine(folder / "quarantine").read("error string"), "error"
    )


@pytest.fixture(scope="module")
def tree(few_samples, tmp_path_factory):
    """Write the sample files to a directory tree and return its root and the equivalent table rows."""
    root, rows = tmp_path_factory.mktemp("tree"), []
    for file in few_samples.rows("landed_files"):
        path = root / file.file_path.lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.file_bytes)
        os.utime(path, (0, file.modified_at.timestamp()))
        rows.append({**vars(file), "file_path": str(path)})
    return str(root), rows


@pytest.mark.parametrize(
    "name",
    [
        "log_folder_to_rolled_files",
        "remote_logs_to_topic",
        "xml_files_to_table",
        "workbook_files_to_table",
        "archive_members_collect",
    ],
)
def test_directory_source_matches_table_source(name, spark, tree, area):
    root, rows = tree
    area.add("landed_files", rows).add("offset_ledger", [])
    assert_same_rows(
        getattr(jobs, name)(spark, area.path, root=root), getattr(expected, name)(area)
    )


def test_discovery_defers_files_beyond_max_files(spark, tmp_path):
    sizes = {
        "a/b [1]/x.log": 3,
        "a/done.log": 4,
        "big.txt": 11,
        "d.log/skip.LOG": 1,
        "y.txt": 5,
        "z.log": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    offsets_df = create_local_df(
        spark, [(f"{tmp_path}/a/done.log", 9, None)], SAVED_OFFSETS_SCHEMA
    )
    discovered_df = discover_files(
        FolderTree(spark, tmp_path).listing(),
        offsets_df,
        max_file_bytes=10,
        max_files=2,
    )
    statuses = [row.status for row in discovered_df.orderBy("file_path").collect()]
    assert statuses == [
        "selected",
        "done",
        "too_large",
        "ignored",
        "selected",
        "deferred",
    ]


def test_lists_large_tree_in_batches_including_hidden_and_empty_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sets, "WALK_ENTRIES", 3)
    paths = [
        tmp_path / a / b / c
        for a in ("x", "_y")
        for b in ("1", "2/3/4/5")
        for c in (".a.log", "b:c.log")
    ]
    for path in paths:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    assert collect_sorted_column(
        FolderTree(spark, f"file:{tmp_path}").listing(), "file_path"
    ) == sorted(map(str, paths))
    with pytest.raises(Exception, match="FileNotFoundError"):
        FolderTree(spark, tmp_path / "typo").listing()


def make_file_set(spark, root, block_bytes):
    if block_bytes:
        return FolderTree(spark, root, block_bytes)
    files = [
        (path, datetime.fromtimestamp(path.stat().st_mtime, UTC))
        for path in root.iterdir()
    ]
    rows = [
        {"file_path": str(path), "modified_at": mtime, "file_bytes": path.read_bytes()}
        for path, mtime in files
    ]
    return FileTable(make_landed_df(spark, "landed_files", rows))


@pytest.mark.parametrize("block_bytes", [7, 64, None])
def test_reads_each_line_exactly_once_across_blocks(spark, tmp_path, block_bytes):
    rng = random.Random(2)
    content = (
        b"\n".join(b"x" * rng.choice([0, 1, 6, 7, 20, 21, 150]) for _ in range(120))
        + b"end"
    )
    path = tmp_path / "odd {name} 100%.log"
    path.write_bytes(content)
    plan_df = create_local_df(spark, [(str(path), 3, len(content))], PLAN_SCHEMA)
    records_df = LogLines(
        make_file_set(spark, tmp_path, block_bytes), max_record_bytes=20
    ).read(plan_df)
    lines = [
        (start_offset, line.decode())
        for start_offset, line, _ in expected.split_lines_from(content, 3)
    ]
    assert_same_rows(
        records_df.filter("error IS NULL").select("start_offset", "message"),
        [x for x in lines if len(x[1]) <= 20],
    )
    assert records_df.filter("error = 'oversize'").count() == sum(
        len(line) > 20 for _, line in lines
    )


@pytest.mark.parametrize("block_bytes", [4, None])
def test_tail_handles_file_rotation_truncation_and_deletion(
    spark, folder, tmp_path, block_bytes
):
    full_content = b"one\r\n\nt\xe4\xb8\xad\nrest"
    log_dir = tmp_path / "logs"
    snapshots = [
        {
            "a.log": full_content[:8],
            "_b.log": b"1\n2\ncut",
            "c.log": b"long line\nx",
            "d.log.tmp": b"no\n",
        },
        {
            "a.log": b"new\n",
            "a.log.1": full_content,
            "_b.log": b"3\n4\n5\n6\n",
            "c.log": b"s\n",
        },
        {"a.log.1": b"new\nmore\n", "_b.log": b"3\n4\n5\n6\n", "c.log": b"t\n"},
    ]
    snapshots = [
        {str(log_dir / name): content for name, content in snapshot.items()}
        for snapshot in [*snapshots, snapshots[-1]]
    ]
    log_dir.mkdir()
    for snapshot in snapshots:
        for path in log_dir.iterdir():
            path.unlink()
        for path, content in snapshot.items():
            (log_dir / path).write_bytes(content)
        tail_job = TailJob(folder, make_file_set(spark, log_dir, block_bytes))
        tail_job.run()
    assert_same_rows(
        tail_job.lines().drop("to_offset"),
        [(line[0], *line[2:]) for line in expected.expected_followed_lines(snapshots)],
    )
    warnings = [
        text.removeprefix(f"{log_dir}/")
        for text in collect_sorted_column(
            tail_job.log.read().filter("is_warning"), "log_text"
        )
    ]
    expected_warnings = [
        "_b.log: replaced",
        "a.log.1: truncated",
        "c.log: replaced",
        "c.log: truncated",
    ]
    assert [text.partition(" after")[0] for text in warnings] == expected_warnings


def test_tail_tolerates_files_rotated_or_deleted_after_planning(
    spark, folder, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.log").write_text(f"old {name}\n")
    tail_job = TailJob(folder, FolderTree(spark, tmp_path))
    tail_job.ledger.begin(tail_job.name, tail_job.source.plan)
    (tmp_path / "a.log").rename(tmp_path / "a.log.1")
    (tmp_path / "a.log").write_text("new line\n")
    (tmp_path / "b.log").unlink()
    tail_job.run()
    assert collect_sorted_column(tail_job.lines(), "line_bytes") == [
        b"new line",
        b"old a",
    ]


def test_reads_only_new_bytes_of_large_file(spark, tmp_path):
    path, offset = tmp_path / "sparse.log", 3 * 2**30
    with path.open("wb") as file:
        file.seek(offset)
        file.write(b"last line\n")
    plan_df = create_local_df(spark, [(str(path), offset, offset + 10)], PLAN_SCHEMA)
    file_set = FolderTree(spark, tmp_path, block_bytes=9)
    assert rows_of(
        LogLines(file_set).read(plan_df).select("start_offset", "message")
    ) == [(offset, "last line")]
    chunks_df = (
        BinaryChunks(file_set, chunk_bytes=4)
        .read(plan_df)
        .select("message.start_offset", "message.chunk_base64")
    )
    assert_same_rows(
        chunks_df,
        [(offset, "bGFzdA=="), (offset + 4, "IGxpbg=="), (offset + 8, "ZQo=")],
    )


def test_invalid_lines_are_quarantined_with_reason(spark, folder):
    # Synthetic invalid input, including an oversized line and a line that is not valid UTF-8.
    file_set = FileTable(
        make_landed_df(
            spark,
            "landed_files",
            make_landed_file_rows(
                {"/a.log": b"fine\n\xe3\x80\x80\nmuch too long\n\xff\nlast"}
            ),
        )
    )
    job = Job(
        "j",
        folder,
        LogLines(file_set, max_record_bytes=4),
        [FolderSink(folder / "out")],
    )
    assert job.run().delivered == 2
    rejected_df = job.quarantine.read(
        "start_offset bigint, error string, rejected_bytes binary"
    )
    assert_same_rows(
        rejected_df,
        [
            (5, "Data is Space", None),
            (9, "oversize", None),
            (23, "invalid_utf8", b"\xff"),
        ],
    )


def test_line_size_report_accounts_for_every_byte(spark):
    files_df = make_landed_df(
        spark,
        "landed_files",
        make_landed_file_rows(
            {"empty": b"", "a": b"\nabc\nabcd\nz", "b": b"ab\nabcdef"}
        ),
    )
    assert_same_rows(
        build_line_size_report(files_df, 3),
        [("empty", 0, 0, 0, 0, 0), ("a", 3, 1, 6, 5, 4), ("b", 1, 1, 3, 6, 6)],
    )


def test_archives_are_read_atomically_and_resume_by_member(spark, area, folder):
    members = [
        ("old.log", b"sent"),
        ("a.log", b""),
        ("a.log", b"first"),
        ("a.log", b"again"),
        ("bad.xml", b"<a>"),
        ("x.bin", b"1"),
    ]
    archive = make_tar_gz(
        [*members, ("d/r.xml", b"<all><report><k>1</k><k/></report></all>")]
    )
    area.add(
        "landed_files",
        make_landed_file_rows({"/whole.tar.gz": archive, "/cut.tar.gz": archive[:-3]}),
    )
    area.add(
        "offset_ledger",
        [
            {
                "commit_id": 1,
                "job_name": "archives",
                "resource_name": "/whole.tar.gz/old.log",
                "read_offset": 0,
            }
        ],
    )
    members_df = jobs.archive_members_collect(spark, area.path, folder.path).drop(
        "file_path", "member_size"
    )
    assert_same_rows(
        members_df,
        [("a.log", "first", None, None), ("d/r.xml", None, ["k", "k"], ["1", ""])],
    )
    assert read_quarantine_reasons(folder) == ["broken_archive", "malformed_xml"]
    assert "/whole.tar.gz/d/r.xml" in collect_sorted_column(
        OffsetLedger(folder / "ledger").latest("archives"), "resource_name"
    )


def test_undecryptable_files_are_quarantined_without_leaking_key(
    spark, area, folder, tmp_path
):
    key = "made-up test key"
    ciphertext = (
        spark.range(1)
        .select(encrypt_text(lit("a\r\n\nb\n"), secret_key(spark, key)))
        .first()[0]
        .encode()
    )
    files = {
        "/ok.enc": ciphertext[:8] + b"\r\n" + ciphertext[8:],
        "/text.enc": b"not base64!",
        "/short.enc": ciphertext[:24],
    }
    area.add("landed_files", make_landed_file_rows(files)).add("offset_ledger", [])
    assert_same_rows(
        jobs.encrypted_files_collect(spark, area.path, folder.path, key=key),
        [("/ok.enc", 1, "a\r"), ("/ok.enc", 3, "b")],
    )
    assert read_quarantine_reasons(folder) == [
        "Data is Space",
        "bad_base64",
        "undecryptable",
    ]
    assert not any(
        key.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_reassembles_chunks_across_segments(spark):
    contents = {"whole": random.Random(1).randbytes(1000), "holed": bytes(100)}
    chunks_df = split_into_chunks(
        files_to_blocks(
            make_landed_df(spark, "landed_files", make_landed_file_rows(contents))
        ),
        7,
    )
    delivered_df = (
        chunks_df.union(chunks_df)
        .filter("file_path = 'whole' OR chunk_no <> 3")
        .orderBy(rand(1))
    )
    status_df = get_transfer_status(delivered_df)
    assert_same_rows(status_df, [("whole", 143, 143, True), ("holed", 15, 14, False)])
    digests_df = compute_file_digests(
        reassemble_segments(delivered_df, status_df, segment_chunks=10)
    )
    assert rows_of(digests_df) == [
        ("whole", 1000, hashlib.sha256(contents["whole"]).hexdigest())
    ]


def test_xml_text_extraction_and_field_order():
    row = b"<row><b>1</b><a>x<!--c--><![CDATA[<]]>&amp;<i>no</i>tail</a><b/></row>"
    document = b"<r xmlns='urn:x'>" + row + b"<o><row/></o></r>"
    assert list(record_rows(document, "r", "row")) == [
        (1, [("a", "x<&"), ("b", "")], None)
    ]
    assert list(record_rows(document, "other", "row")) == [(None, None, "wrong_root")]
    nested_document = b"<n><a>1<n><b>2</b></n></a><c>3</c></n>"
    assert children_of(nested_document, "n") == [("a", "1"), ("b", "2"), ("c", "3")]


def test_parses_workbook_with_title_row_and_no_cell_references():
    def row_xml(*values):
        return (
            "<row>"
            + "".join(
                f'<c t="inlineStr"><is><t>{value}</t><rPh><t>?</t></rPh></is></c>'
                for value in values
            )
            + "</row>"
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            '<workbook xmlns:r="urn:r"><sheet name="S" r:id="x"/></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<all><Relationship Id="x" Target="/xl/s.xml"/></all>',
        )
        archive.writestr(
            "xl/s.xml",
            f"<sheetData>{row_xml('title')}{row_xml('k', 'a', 'k')}{row_xml(1, '', 3)}{row_xml('')}{row_xml(4)}</sheetData>",
        )
    rows = workbook_rows(buffer.getvalue(), header_row=2, first_data_row=3)
    assert rows == [
        ("S", 3, [("a", ""), ("k", "3")], None),
        ("S", 5, [("1", "4")], "wrong_width"),
    ]
    assert workbook_rows(buffer.getvalue()[:50], 1, 2) == [
        (None, None, None, "unreadable_workbook")
    ]
