"""Journals: audit tables that log the records sent by multiple jobs in a common schema."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    ifnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import MapType, StringType, StructType

from catchment.operators.envelope import FIELDS_TYPE, has_string_column
from catchment.operators.transforms import format_labels
from catchment.plans.job import Job
from catchment.sinks.folders import FolderSink
from catchment.sources import files, stores, tables
from catchment.sources.followed_logs import FollowedLogs
from catchment.storage.folders import Folder

DATAGRAM_ENTRY_SCHEMA = "msg_id bigint, line_no int, job_name string, message string"
PULLED_ENTRY_SCHEMA = (
    "job_name string, resource_name string, record_id string, message string, "
    "fields array<string>, masked array<string>"
)


class Journal(FolderSink):
    """A sink shared by multiple jobs. Each row has the `entry` schema, followed by `expmatch` and `labels`."""

    kind = "journal"

    def __init__(self, folder: Folder, entry: str):
        super().__init__(
            folder,
            lambda records: records.select(
                "_entry.*", "expmatch", format_labels(records)
            ),
        )
        self._schema = f"{entry}, expmatch boolean, labels array<string>"

    def entries(self) -> DataFrame:
        return self.read(self._schema)

    def follow_datagrams(self, job: Job) -> None:
        """Log a `DATAGRAM_ENTRY_SCHEMA` row for each message a socket job sends, with the text as received."""
        self._follow(job, lambda _: struct("msg_id", "line_no", "job_name", "message"))

    def follow_pulled(self, job: Job, masked_names: list[str]) -> None:
        """Log a `PULLED_ENTRY_SCHEMA` row for each record a file, table or store job sends.

        Fields are formatted as 'name=value' using the values as sent. Those in `masked_names` are listed separately.
        """
        origin = next(
            origin
            for source_cls, origin in _ORIGINS.items()
            if isinstance(job.source, source_cls)
        )

        def build_entry(records: DataFrame) -> Column:
            message_sql = "message" if has_string_column(records) else "NULL"
            column_exprs = {
                "resource_name": origin.resource,
                "record_id": origin.record_id,
                "message": message_sql,
            }
            columns = [
                expr(sql).cast("string").alias(name)
                for name, sql in column_exprs.items()
            ]
            return struct(lit(job.name).alias("job_name"), *columns)

        def add_fields(records: DataFrame) -> DataFrame:
            def format_fields(is_masked: bool) -> Column:
                def should_include(field: Column) -> Column:
                    is_content = field["value"].isNotNull() & origin.is_content(field)
                    return is_content & (field["name"].isin(masked_names) == is_masked)

                selected_fields = F.filter(_get_text_fields(records), should_include)
                pairs = transform(
                    selected_fields,
                    lambda field: concat(field["name"], lit("="), field["value"]),
                )
                return ifnull(sort_array(pairs), array())

            full_entry = (
                col("_entry")
                .withField("fields", format_fields(False))
                .withField("masked", format_fields(True))
            )
            return records.withColumn("_entry", full_entry)

        self._follow(job, build_entry)
        job.stages.append(add_fields)

    def _follow(self, job: Job, build_entry: Callable[[DataFrame], Column]) -> None:
        job.stages.insert(
            0, lambda records: records.withColumn("_entry", build_entry(records))
        )
        job.sinks.append(self)


class _Origin(NamedTuple):
    """SQL expressions that identify a record's origin, and a predicate that selects its content fields."""

    resource: str
    record_id: str
    is_content: Callable[[Column], Column] = lambda field: lit(True)


_ORIGINS = {
    (files.LogLines, FollowedLogs): _Origin("file_path", "start_offset"),
    files.EncryptedLines: _Origin("file_path", "line_no"),
    files.ArchiveMembers: _Origin("file_path", "member_name"),
    files.XmlRecords: _Origin("file_path", "row_no"),
    files.WorkbookRows: _Origin("file_path", "concat(sheet_name, '/', row_no)"),
    files.BinaryChunks: _Origin(
        "message.file_path",
        "message.chunk_no",
        lambda field: field["name"] == "chunk_base64",
    ),
    files.FileSource: _Origin("file_path", "NULL"),
    tables.RowsAfterKey: _Origin(
        "tbl_name", "_key", lambda field: field["name"] != "row_id"
    ),
    tables.TableSource: _Origin("tbl_name", "NULL"),
    stores.NewDocuments: _Origin(
        "container", "entry_key", lambda field: field["is_string"]
    ),
    stores.StoreSource: _Origin("container", "entry_key"),
    object: _Origin("NULL", "NULL"),
}


def _get_text_fields(records: DataFrame) -> Column:
    """Return a record's text fields as an array of (name, value) structs."""
    message_type = (
        records.schema["message"].dataType if "message" in records.columns else None
    )
    if "fields" in records.columns:
        return col("fields")
    if isinstance(message_type, MapType):
        return map_entries("message").cast(FIELDS_TYPE)
    names = (
        [field.name for field in message_type if field.dataType == StringType()]
        if isinstance(message_type, StructType)
        else []
    )
    values = {name: col("message")[name] for name in names}
    if "tbl_name" in records.columns:
        values["tbl_name"] = col("tbl_name")
    return array(
        *(struct(lit(name), value.alias("value")) for name, value in values.items())
    ).cast(FIELDS_TYPE)
