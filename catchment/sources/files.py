"""Incremental file sources: log lines, XML, workbooks, archives, binary and encrypted files."""

import re
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    ifnull,
    lit,
    rtrim,
    struct,
    when,
)

from catchment.formats.archive import (
    BROKEN_ARCHIVE,
    CorruptArchiveError,
    unpack_validated,
)
from catchment.formats.workbook import workbook_rows
from catchment.formats.xml_nodes import MALFORMED_XML, children_of, record_rows
from catchment.functions.cipher import secret_key
from catchment.functions.json_text import to_compact_json
from catchment.functions.text import is_blank
from catchment.operators.chunks import CHUNK_BYTES, split_into_chunks
from catchment.operators.encodings import decode_text
from catchment.operators.envelope import BLANK, FIELDS_TYPE, MAX_RECORD_BYTES, reject
from catchment.operators.expand import flat_map_rows
from catchment.operators.joins import lookup_join
from catchment.operators.lines import decrypt_lines, lines_to_records, split_lines
from catchment.operators.payloads import extract_xml_nodes, nodes_to_objects
from catchment.sources.base import PullSource
from catchment.sources.file_sets import FileSet, name_matches
from catchment.storage.folders import materialize_if_large

LOG_NAME_PATTERN = r"\.(log|txt)\z"


def discover_files(
    listing_df: DataFrame,
    ledger_df: DataFrame,
    pattern: str = LOG_NAME_PATTERN,
    *,
    max_file_bytes: int | None = None,
    max_files: int | None = None,
    modified_only: bool = False,
) -> DataFrame:
    """Classify each listed file for the next batch.

    Adds saved_offset and a status: 'ignored' (name does not match), 'too_large', 'done', 'unchanged'
    (with `modified_only`: not modified since its offset was saved), 'selected', or 'deferred'
    (beyond the first `max_files` eligible files in path order).
    """
    offsets_df = ledger_df.selectExpr(
        "resource_name AS file_path", "read_offset", "saved_at"
    )
    offset_sql = "ifnull(read_offset, 0)"
    status = when(~name_matches(pattern), "ignored")
    if max_file_bytes:
        status = status.when(expr(f"file_size > {max_file_bytes}"), "too_large")
    status = status.when(expr(f"{offset_sql} >= file_size"), "done")
    if modified_only:
        status = status.when(expr("modified_at <= saved_at"), "unchanged")
    files_df = lookup_join(listing_df, offsets_df, ["file_path"]).select(
        "file_path",
        "file_size",
        expr(f"{offset_sql} AS saved_offset"),
        status.otherwise("selected").alias("status"),
    )
    if not max_files:
        return files_df
    files_df = materialize_if_large(files_df)
    is_selected = col("status") == "selected"
    last_path_df = (
        files_df.filter(is_selected)
        .select("file_path")
        .orderBy("file_path")
        .limit(max_files)
        .agg(F.max("file_path"))
    )
    is_deferred = is_selected & (col("file_path") > last_path_df.scalar())
    return files_df.withColumn(
        "status", when(is_deferred, "deferred").otherwise(col("status"))
    )


@dataclass(frozen=True)
class FileSource(PullSource):
    """Base source for files selected by `discover_files`. The ledger stores each file's size at read time.

    With `max_files`, later batches resume after the last path, so frequently updated files can't starve the others.
    """

    files: FileSet
    _: KW_ONLY
    pattern: str = LOG_NAME_PATTERN
    max_file_bytes: int | None = None
    max_files: int | None = None
    modified_only: bool = False
    after_path: str = ""

    def plan(self, ledger_df: DataFrame) -> DataFrame:
        files_df = discover_files(
            self.files.listing().filter(
                name_matches(self.pattern) & (col("file_path") > self.after_path)
            ),
            ledger_df,
            self.pattern,
            max_file_bytes=self.max_file_bytes,
            max_files=self.max_files,
            modified_only=self.modified_only,
        )
        return files_df.filter("status = 'selected'").selectExpr(
            "file_path AS resource_name",
            "saved_offset AS from_offset",
            "file_size AS read_offset",
        )

    def warnings(self, plan_df: DataFrame) -> list[str]:
        return (
            ["the folder is missing or holds no file"]
            if plan_df.isEmpty() and self.files.listing().isEmpty()
            else []
        )

    def remainder(self, plan_df: DataFrame) -> "FileSource | None":
        if not self.max_files:
            return None
        file_count, last_path = (
            self._wanted(plan_df).agg(count("*"), F.max("file_path")).first()
        )
        return (
            replace(self, after_path=last_path)
            if file_count >= self.max_files
            else None
        )

    def _wanted(self, plan_df: DataFrame) -> DataFrame:
        return plan_df.selectExpr(
            "resource_name AS file_path", "from_offset", "read_offset AS to_offset"
        )


@dataclass(frozen=True, kw_only=True)
class LogLines(FileSource):
    """Reads the lines after each file's saved offset, with file_path, start_offset and the byte range read.

    An unterminated last line is treated as complete. Use `FollowedLogs` for files that are still being written.
    """

    encoding: str = "UTF-8"
    max_record_bytes: int = MAX_RECORD_BYTES

    def read(self, plan_df: DataFrame) -> DataFrame:
        blocks_df = self.files.line_blocks(
            self._wanted(plan_df), self.pattern, self.max_record_bytes, rewind=False
        )
        lines_df = split_lines(
            blocks_df.withColumnRenamed("modified_at", "received_at")
        )
        return lines_to_records(lines_df, self.max_record_bytes, self.encoding)


class WholeFiles(FileSource):
    """Base source for formats that cannot be read from an offset. A file that grows is reread in full."""

    def read(self, plan_df: DataFrame) -> DataFrame:
        contents_df = self.files.contents(self._wanted(plan_df), self.pattern)
        return self.decode(
            contents_df.selectExpr(
                "file_path", "modified_at AS received_at", "file_bytes"
            )
        )

    @abstractmethod
    def decode(self, contents_df: DataFrame) -> DataFrame:
        """Replace `file_bytes` with the raw records decoded from it."""


@dataclass(frozen=True, kw_only=True)
class XmlRecords(WholeFiles):
    """Reads each `record_name` element directly under `root_name` as a map of child element names to text."""

    root_name: str | None = None
    record_name: str | None = None
    pattern: str = r"\.xml\z"

    def decode(self, contents_df: DataFrame) -> DataFrame:
        parse_fn = partial(
            record_rows, root_name=self.root_name, record_name=self.record_name
        )
        return flat_map_rows(
            contents_df,
            parse_fn,
            ["file_bytes"],
            "row_no int, message map<string,string>, error string",
        )


@dataclass(frozen=True, kw_only=True)
class XmlResponses(WholeFiles):
    """Reads each saved web service response as a list of the children of its `parent_name` elements."""

    parent_name: str
    pattern: str = r"\.soap\z"

    def decode(self, contents_df: DataFrame) -> DataFrame:
        return extract_xml_nodes(contents_df, "file_bytes", self.parent_name)


@dataclass(frozen=True, kw_only=True)
class WorkbookRows(WholeFiles):
    """Reads the rows of every sheet as maps keyed by the sheet's header. Row numbers are 1-based."""

    header_row: int = 1
    first_data_row: int = 2
    pattern: str = r"\.xlsx\z"

    def decode(self, contents_df: DataFrame) -> DataFrame:
        parse_fn = partial(
            workbook_rows,
            header_row=self.header_row,
            first_data_row=self.first_data_row,
        )
        output_schema = (
            "sheet_name string, row_no int, message map<string,string>, error string"
        )
        return flat_map_rows(contents_df, parse_fn, ["file_bytes"], output_schema)


@dataclass(frozen=True, kw_only=True)
class EncryptedLines(WholeFiles):
    """Reads lines from files containing a base64-encoded IV and AES-CBC ciphertext."""

    key: str | bytes = field(repr=False)
    encoding: str = "UTF-8"
    pattern: str = r"\.enc\z"

    def decode(self, contents_df: DataFrame) -> DataFrame:
        lines_df = decrypt_lines(
            contents_df, secret_key(contents_df.sparkSession, self.key)
        )
        return decode_text(lines_df, "line_bytes", self.encoding)


@dataclass(frozen=True, kw_only=True)
class BinaryChunks(FileSource):
    """Reads the bytes after each file's saved offset, emitting one message per chunk."""

    chunk_bytes: int = CHUNK_BYTES
    pattern: str = r"\.bin\z"

    def read(self, plan_df: DataFrame) -> DataFrame:
        blocks_df = self.files.byte_blocks(
            self._wanted(plan_df), self.pattern, max(1, self.chunk_bytes)
        )
        chunks_df = split_into_chunks(
            blocks_df.withColumnRenamed("to_offset", "file_size"), self.chunk_bytes
        )
        return chunks_df.select(struct("*").alias("message"))


@dataclass(frozen=True, kw_only=True)
class ArchiveMembers(FileSource):
    """Reads each tar.gz archive member once: text as a single message, XML as the children of `xml_parent`.

    The ledger tracks each member as 'archive/member', so a partially read archive can be resumed. It also
    stores the archive's size under 'archive/', so a completed archive is not extracted again unless it grows.
    """

    xml_parent: str | None = None
    member_pattern: str = r"\.(log|txt|xml)\Z"
    xml_pattern: str = r"\.xml\Z"
    encoding: str = "UTF-8"
    pattern: str = r"\.tar\.gz\z"

    def plan(self, ledger_df: DataFrame) -> DataFrame:
        completed_df = ledger_df.filter("endswith(resource_name, '/')")
        archives_df = super().plan(
            completed_df.withColumn("resource_name", rtrim("resource_name", lit("/")))
        )
        return archives_df.withColumn(
            "resource_name", concat("resource_name", lit("/"))
        )

    def read(self, plan_df: DataFrame) -> DataFrame:
        contents_df = self.files.contents(self._wanted(plan_df), self.pattern)
        members_df = flat_map_rows(
            contents_df.selectExpr(
                "file_path", "modified_at AS received_at", "file_bytes"
            ),
            partial(
                _extract_archive_members,
                self.member_pattern,
                self.xml_pattern,
                self.xml_parent,
            ),
            ["file_bytes"],
            f"member_name string, member_size bigint, is_xml boolean, content binary, fields {FIELDS_TYPE}, error string",
            batch_rows=256,
        )
        records_df = reject(
            decode_text(members_df, "content", self.encoding),
            is_blank("message"),
            BLANK,
        )
        records_df = reject(
            records_df, expr("is_xml AND fields IS NULL"), MALFORMED_XML
        )
        resource_name_sql = "concat(file_path, '/', ifnull(member_name, concat('/broken at ', member_size)))"
        ledger_entry = expr(
            f"struct({resource_name_sql} AS resource_name, member_size AS read_offset)"
        )
        return records_df.withColumns(
            {
                "message": expr("if(fields IS NULL, message, NULL)"),
                "ledger_mark": ledger_entry,
            }
        )

    def finish(self, records_df: DataFrame) -> DataFrame:
        message = ifnull(to_compact_json(nodes_to_objects("fields")), "message")
        return records_df.withColumn("message", message).withColumnRenamed(
            "fields", "_fields"
        )

    def _wanted(self, plan_df: DataFrame) -> DataFrame:
        return super()._wanted(
            plan_df.withColumn("resource_name", rtrim("resource_name", lit("/")))
        )


def _extract_archive_members(
    member_pattern: str, xml_pattern: str, xml_parent: str | None, archive: bytes
) -> Iterator[tuple]:
    """Yield one row per matching member. A corrupt archive yields a single error row with no member name."""
    try:
        for name, content in unpack_validated(archive, member_pattern):
            is_xml = bool(re.search(xml_pattern, name))
            yield name, len(content), is_xml, content, (
                children_of(content, xml_parent) if is_xml else None
            ), None
    except CorruptArchiveError:
        yield None, len(archive), False, None, None, BROKEN_ARCHIVE
