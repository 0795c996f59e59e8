"""Jobs that ingest files from the `landed_files` table or, if `root` is given, from a directory tree.

Each job resumes from the offsets in `offset_ledger` and commits new offsets to a copy in its work folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, posexplode

from catchment.functions.json_text import JSON_OPTIONS
from catchment.jobs.site import read_saved_offsets, resolve_secret_key, wrap_collected
from catchment.operators.chunks import (
    CHUNK_BYTES,
    CHUNK_SCHEMA,
    compute_file_digests,
    reassemble_segments,
    get_transfer_status,
)
from catchment.operators.envelope import MAX_RECORD_BYTES
from catchment.operators.lines import build_line_size_report
from catchment.plans.job import Job
from catchment.sinks.base import Sink
from catchment.sinks.folders import ROLL_BYTES, JsonLinesSink, RollingFileSink
from catchment.sinks.remote import Topic
from catchment.sinks.warehouse import TableSink, Warehouse
from catchment.sources.connections import FileRoot
from catchment.sources.file_sets import FileSet, FileTable, FolderTree, name_matches
from catchment.sources.files import (
    LOG_NAME_PATTERN,
    ArchiveMembers,
    BinaryChunks,
    EncryptedLines,
    FileSource,
    LogLines,
    WorkbookRows,
    XmlRecords,
    XmlResponses,
    discover_files,
)
from catchment.sources.landing import Landing
from catchment.storage.folders import Folder, job_folder, materialize_if_large

Root = FileRoot | str | None

_NODE_OBJECTS = "array<map<string,string>>"


def file_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    root: Root = None,
    pattern: str = LOG_NAME_PATTERN,
    max_file_bytes: int = 1024 * 1024,
    files_per_pass: int = 1000,
) -> DataFrame:
    """Compare all files with the offset ledger and report which ones the next `log_files` pass will ingest."""
    landing = Landing(spark, data_dir)
    listing = _files(landing, root).listing()
    saved_offsets = read_saved_offsets(landing, "log_files")
    files = discover_files(
        listing,
        saved_offsets,
        pattern,
        max_file_bytes=max_file_bytes,
        max_files=files_per_pass,
    )
    return files.selectExpr(
        "*",
        "if(status IN ('selected', 'deferred'), file_size - saved_offset, 0) AS pending_bytes",
    )


def oversize_guard(
    spark: SparkSession, data_dir: str, *, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Report the lines and bytes that the record size limit would drop from each log file."""
    return build_line_size_report(
        Landing(spark, data_dir)
        .read("landed_files")
        .filter(name_matches(LOG_NAME_PATTERN)),
        max_bytes,
    )


def log_folder_to_rolled_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Write the unread lines of all log files to size-limited rolling files, partitioned by day and job."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "log_folder_to_rolled_files", work_dir)
    sink = RollingFileSink(folder / "logs", "log_files", roll_bytes)
    _run_collection_job(
        "log_files", landing, folder, LogLines(_files(landing, root)), sink
    )
    return sink.read(
        "file_path string, start_offset bigint, collect_day date, message string"
    )


def remote_logs_to_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    topic: Topic = Topic("remote_logs"),
) -> DataFrame:
    """Publish new lines to a topic from log files that were modified and have grown since their last offset commit.

    `root` may be an HDFS, FTP or SFTP address. Returns each offset range read, with counts of lines read and sent.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "remote_logs_to_topic", work_dir)
    sink = topic.sink(folder)
    job = _run_collection_job(
        "log_files",
        landing,
        folder,
        LogLines(_files(landing, root), modified_only=True),
        sink,
    )
    schema = "file_path string, from_offset bigint, to_offset bigint, error string"
    return (
        sink.read(schema)
        .union(job.quarantine.read(schema))
        .groupBy("file_path", "from_offset", "to_offset")
        .agg(
            expr("count(*) AS lines_read"),
            expr("count_if(error IS NULL) AS lines_sent"),
        )
    )


def xml_files_to_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    root_name: str = "inventory",
    record_name: str = "asset",
) -> DataFrame:
    """Load the record elements of new XML files into a table without requiring a fixed set of fields."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "xml_files_to_table", work_dir)
    table = _create_field_table_sink(folder, "xml_rows", "file_path string, row_no int")
    source = XmlRecords(
        _files(landing, root), root_name=root_name, record_name=record_name
    )
    _run_collection_job("xml_files", landing, folder, source, table)
    return table.read()


def workbook_files_to_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    header_row: int = 1,
    first_data_row: int = 2,
) -> DataFrame:
    """Load the rows of every sheet in new workbooks into a table, using each sheet's header as field names."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "workbook_files_to_table", work_dir)
    table = _create_field_table_sink(
        folder, "workbook_rows", "file_path string, sheet_name string, row_no int"
    )
    source = WorkbookRows(
        _files(landing, root), header_row=header_row, first_data_row=first_data_row
    )
    _run_collection_job("workbooks", landing, folder, source, table)
    return table.read()


def archive_members_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    xml_parent: str = "report",
) -> DataFrame:
    """Ingest each text and XML member of tar.gz archives once, resuming partially read archives."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "archive_members_collect", work_dir)
    sink = JsonLinesSink(folder / "members")
    _run_collection_job(
        "archives",
        landing,
        folder,
        ArchiveMembers(_files(landing, root), xml_parent=xml_parent),
        sink,
    )
    members = sink.read(
        "file_path string, member_name string, member_size bigint, message string, is_xml boolean"
    )
    nodes = from_json(expr("if(is_xml, message, NULL)"), _NODE_OBJECTS, JSON_OPTIONS)
    return members.withColumn("nodes", nodes).selectExpr(
        "* EXCEPT (message, is_xml, nodes)",
        "if(is_xml, NULL, message) AS message",
        "transform(nodes, node -> map_keys(node)[0]) AS tags",
        "transform(nodes, node -> map_values(node)[0]) AS texts",
    )


def soap_responses_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    node: str = "Result",
) -> DataFrame:
    """Extract the children of a named node from saved web service responses, preserving order and duplicates."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "soap_responses_collect", work_dir)
    sink = JsonLinesSink(folder / "responses")
    Job(
        "responses",
        folder,
        XmlResponses(_files(landing, root), parent_name=node),
        [sink],
        [wrap_collected],
    ).run()
    responses = sink.read("file_path string, message string")
    nodes = responses.select(
        "file_path", posexplode(from_json("message", _NODE_OBJECTS, JSON_OPTIONS))
    )
    return nodes.selectExpr(
        "file_path",
        "pos + 1 AS node_no",
        "map_keys(col)[0] AS tag",
        "map_values(col)[0] AS node_text",
    )


def encrypted_files_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    key: str | bytes | None = None,
) -> DataFrame:
    """Decrypt new encrypted log files and deliver their lines. Files that fail are quarantined."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "encrypted_files_collect", work_dir)
    sink = JsonLinesSink(folder / "lines")
    _run_collection_job(
        "sealed_files",
        landing,
        folder,
        EncryptedLines(_files(landing, root), key=resolve_secret_key(spark, key)),
        sink,
    )
    return sink.read("file_path string, line_no int, message string")


def binary_files_chunk_transfer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    root: Root = None,
    topic: Topic = Topic("file_chunks"),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Publish binary files to a topic as numbered base64 chunks, resuming interrupted transfers."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "binary_files_chunk_transfer", work_dir)
    sink = topic.sink(folder)
    _run_collection_job(
        "blobs",
        landing,
        folder,
        BinaryChunks(_files(landing, root), chunk_bytes=chunk_bytes),
        sink,
    )
    return sink.read("message string").select(
        inline(array(from_json("message", CHUNK_SCHEMA, JSON_OPTIONS)))
    )


def reassemble_files(chunks: DataFrame, output: Folder) -> DataFrame:
    """Reassemble files from chunks that may be duplicated, out of order or missing.

    Complete files are written to the new folder `output` as ordered segments. Returns every file's transfer status,
    plus the size and SHA-256 of the written data for complete files.
    """
    status = materialize_if_large(get_transfer_status(chunks))
    segments = reassemble_segments(chunks, status)
    segments.write.parquet(output.path)
    digests = compute_file_digests(
        output.spark.read.schema(segments.schema).parquet(output.path)
    )
    return status.join(digests, "file_path", "left")


def _files(landing: Landing, root: Root) -> FileSet:
    return (
        FolderTree(landing.spark, root)
        if root
        else FileTable(landing.read("landed_files"))
    )


def _run_collection_job(
    name: str, landing: Landing, folder: Folder, source: FileSource, sink: Sink
) -> Job:
    job = Job(
        name, folder, source, [sink], [wrap_collected], landing.read("offset_ledger")
    )
    job.run()
    return job


def _create_field_table_sink(folder: Folder, name: str, key_schema: str) -> TableSink:
    """Create a table sink for map messages: the `key_schema` columns, then parallel field name and value arrays."""

    def add_field_arrays(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "*",
            "map_keys(message) AS field_names",
            "map_values(message) AS field_texts",
        )

    return Warehouse.inside(folder).table(
        name,
        f"{key_schema}, field_names array<string>, field_texts array<string>",
        add_field_arrays,
    )
