"""Factories that create the built-in readers from their settings.

Files, databases, search indexes and brokers are read directly when the settings specify their location.
Otherwise the reader takes its input from the landing area, as it does for any source that requires a
listener, a poller or a vendor client.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from catchment.analytics.interfaces import INTERFACE_TABLE
from catchment.errors import SettingError
from catchment.operators.chunks import CHUNK_BYTES
from catchment.operators.coercion import parse_hints
from catchment.operators.encodings import normalise_encoding
from catchment.operators.envelope import nest_message, reject_oversize
from catchment.operators.framing import frame_datagrams, responses_to_records
from catchment.operators.snmp import (
    SnmpField,
    SnmpTable,
    extract_scalar_rows,
    table_rows,
    traps_to_records,
)
from catchment.plans.config import Settings, StageContext
from catchment.plans.connections import (
    resolve_brokers,
    resolve_database,
    resolve_file_root,
)
from catchment.session import create_local_df
from catchment.sinks.rendering import with_text_message
from catchment.sources import files, stores, tables, topics
from catchment.sources.base import DeduplicatedFeed, Feed, PullSource
from catchment.sources.connections import DocumentStore
from catchment.sources.dated import CompletedPeriodTables, DatedTableFamily
from catchment.sources.file_sets import FileSet, FileTable, FolderTree
from catchment.sources.followed_logs import FollowedLogs
from catchment.sources.landing import SCHEMAS
from catchment.sources.table_sets import FULL_TABLE_QUERY, DatabaseTables, StackedTables
from catchment.streaming.changes import change_feed
from catchment.streaming.flows import AnyFlowFeed

# The `collection_type` value for which `tables` lists the prefixes of date-suffixed tables.
_DATED = 1
# Maps `timestamp_type` codes to timestamp representations.
_TIME_KINDS = {1: "date", 2: "epoch_seconds"}
# Config keys that can specify a server address for a store reader.
_SERVER_SETTINGS = (
    "datasource",
    "addr",
    "host",
    "server",
    "url",
    "zookeeper",
    "single_addr",
    "cluster_addr",
)


def _files(settings: Settings, context: StageContext) -> FileSet:
    directory = settings.get("directory", "path")
    if directory and not context.site.files_are_landed:
        return FolderTree(context.spark, resolve_file_root(settings))
    landed_files = FileTable(context.landing.read("landed_files"))
    return landed_files.under(directory) if directory else landed_files


def _get_name_pattern(settings: Settings, default: str) -> str:
    return settings.get("pattern", "regularrules", "regular_filter", default=default)


def _build_file_source(
    kind: type[files.FileSource],
    settings: Settings,
    context: StageContext,
    pattern: str | None = None,
    **options,
) -> PullSource:
    return kind(
        _files(settings, context),
        pattern=_get_name_pattern(
            settings, kind.pattern if pattern is None else pattern
        ),
        max_files=settings.get("max_collection_num"),
        max_file_bytes=settings.get("max_collection_size"),
        **options,
    )


def _build_log_source(
    settings: Settings,
    context: StageContext,
    pattern: str = files.LOG_NAME_PATTERN,
    **options,
) -> PullSource:
    line_options = {
        "encoding": _get_encoding(settings),
        "max_record_bytes": context.config.limits["max_colldata_size"],
    }
    if settings.get("follow"):
        return FollowedLogs(
            _files(settings, context),
            _get_name_pattern(settings, pattern),
            **line_options,
        )
    return _build_file_source(
        files.LogLines, settings, context, pattern, **line_options, **options
    )


def _build_xml_source(settings: Settings, context: StageContext) -> PullSource:
    element_names = {
        "root_name": settings.get("node_root"),
        "record_name": settings.get("node_data"),
    }
    return _build_file_source(files.XmlRecords, settings, context, **element_names)


def _build_workbook_source(settings: Settings, context: StageContext) -> PullSource:
    """Build an Excel source. The `key_line` and `data_line` settings are zero-based."""
    return _build_file_source(
        files.WorkbookRows,
        settings,
        context,
        pattern=rf"\.{settings.type}\z",
        header_row=settings.get("key_line", default=0) + 1,
        first_data_row=settings.get("data_line", default=1) + 1,
    )


def _build_archive_source(settings: Settings, context: StageContext) -> PullSource:
    return _build_file_source(
        files.ArchiveMembers,
        settings,
        context,
        xml_parent=settings.get("xml_root_node"),
        member_pattern=settings.get(
            "inter_regularrules", default=files.ArchiveMembers.member_pattern
        ),
        xml_pattern=settings.get(
            "xml_regularrules", default=files.ArchiveMembers.xml_pattern
        ),
        encoding=_get_encoding(settings),
    )


def _build_binary_source(settings: Settings, context: StageContext) -> PullSource:
    chunk_bytes = settings.get("readerbuf_size", default=CHUNK_BYTES)
    return _build_file_source(
        files.BinaryChunks,
        settings,
        context,
        files.LOG_NAME_PATTERN,
        chunk_bytes=chunk_bytes,
    )


def _build_encrypted_source(settings: Settings, context: StageContext) -> PullSource:
    options = {
        "key": settings.require("key", "prikey"),
        "encoding": _get_encoding(settings),
    }
    return _build_file_source(
        files.EncryptedLines, settings, context, files.LOG_NAME_PATTERN, **options
    )


def _build_web_service_source(settings: Settings, context: StageContext) -> PullSource:
    return _build_file_source(
        files.XmlResponses,
        settings,
        context,
        parent_name=settings.require("xml_body_node"),
    )


def _build_relational_source(settings: Settings, context: StageContext) -> PullSource:
    """Build a source that resumes from the last `offset_key` value, or else the saved row count in `order_key` order."""
    options = {
        "hints": parse_hints(settings.list("schema")),
        "encoding": _get_encoding(settings),
    }
    order_key = settings.get("order_key")
    if database := resolve_database(settings, context.config.limits["maxprocs"]):
        source = DatabaseTables(
            context.spark, database, settings.get("sql", default=FULL_TABLE_QUERY)
        )
    else:
        source = StackedTables(context.landing.read("source_rows"))
        order_key = order_key or "row_id"
    table_names = (
        _resolve_table_names(settings, context) if settings.list("tables") else source
    )
    if offset_key := settings.get("offset_key"):
        return tables.RowsAfterKey(source, table_names, offset_key, **options)
    if order_key:
        return tables.RowsAfterCount(source, table_names, order_key, **options)
    return tables.KeylessRows(
        source, table_names, settings.list("timestamp_key"), **options
    )


def _resolve_table_names(settings: Settings, context: StageContext) -> Iterable[str]:
    names = settings.list("tables")
    if settings.get("collection_type") != _DATED:
        return names
    date_format = settings.require("datetimeformat")
    start_date = settings.require("startdate")
    step = settings.get("dategap") or 1
    unit = settings.get("dateunit")
    families = [
        DatedTableFamily(prefix, date_format, start_date, step, unit)
        for prefix in names
    ]
    return CompletedPeriodTables(context.spark, families, context.site.today)


def _resolve_store(
    settings: Settings, context: StageContext, default_filter: str
) -> tuple:
    """Return the landed entries and the containers to read. Without `tables`, apply the SQL `default_filter`."""
    if settings.get(*_SERVER_SETTINGS):
        raise SettingError(
            f"a {settings.type} reader can't reach a server; export the store to the landing area"
        )
    entries_df = context.landing.read("store_entries")
    return (
        (entries_df, _resolve_table_names(settings, context))
        if settings.list("tables")
        else (entries_df.filter(default_filter), None)
    )


def _resolve_document_store(settings: Settings, context: StageContext) -> tuple:
    """Like `_resolve_store`, but use the store's Spark connector if a server is configured."""
    if not (address := settings.get("datasource", "addr")):
        return _resolve_store(settings, context, "entry_type = 'document'")
    store = DocumentStore(settings.type, address, settings.get("database"))
    settings.require("tables")

    def read_entries(names: list[str]) -> DataFrame:
        dfs = [
            stores.documents_to_entries(
                context.spark.read.load(**store.options(n)), n, store.key
            )
            for n in names
        ]
        empty_df = create_local_df(context.spark, [], SCHEMAS["store_entries"])
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs, empty_df
        )

    return read_entries, _resolve_table_names(settings, context)


def _documents(settings: Settings, context: StageContext) -> PullSource:
    return stores.NewDocuments(*_resolve_document_store(settings, context))


def _build_search_index_source(settings: Settings, context: StageContext) -> PullSource:
    timestamp_type = settings.get("timestamp_type", default=1)
    return stores.build_index_source(
        *_resolve_document_store(settings, context),
        time_field=settings.get("timestamp_key"),
        time_kind=_TIME_KINDS.get(timestamp_type, timestamp_type),
        start=_parse_timestamp(settings.get("query_starttime")),
        end=_parse_timestamp(settings.get("query_endtime")),
        offset_key=settings.get("offset_key"),
    )


def _build_wide_column_source(settings: Settings, context: StageContext) -> PullSource:
    return stores.UnseenRows(*_resolve_store(settings, context, "entry_type = 'row'"))


def _build_key_value_source(settings: Settings, context: StageContext) -> PullSource:
    return stores.KeyValues(
        *_resolve_store(settings, context, "container = 'cache'"),
        settings.get("pattern", default="*"),
    )


def _build_topic_feed(settings: Settings, context: StageContext) -> Feed:
    topic_names = settings.list("topic", "topics")
    start_position = settings.get("read_from", default="oldest").lower()
    needs_raw_bytes = any(
        transform.type == "avro" for transform in context.config.transforms
    )
    to_records = partial(
        topics.message_records,
        encoding=None if needs_raw_bytes else _get_encoding(settings),
    )
    if brokers := resolve_brokers(settings):
        options = topics.build_kafka_options(
            brokers, topic_names, start_position, settings.get("groupid")
        )
        return Feed(topics.read_kafka_stream(context.spark, options), to_records)
    if url := settings.get("url"):
        return Feed(
            topics.read_pulsar_stream(context.spark, url, topic_names, start_position),
            to_records,
        )
    messages = topics.filter_by_topics(
        _read_stream(context, "topic_messages"), topic_names
    )
    return DeduplicatedFeed(
        messages, topics.get_seen_offset_store(context.folder), to_records
    )


def _build_binlog_feed(settings: Settings, context: StageContext) -> Feed:
    return change_feed(
        _read_stream(context, "binlog_entries"),
        context.folder,
        settings.get("filter", default=".*"),
    )


def _build_socket_feed(settings: Settings, context: StageContext) -> Feed:
    if inboxes := context.site.inboxes:
        datagrams = inboxes.stream(context.config.name, _get_batch_bytes(context))
    else:
        datagrams = _read_stream(context, "socket_messages").filter(
            col("job_name") == context.config.name
        )
    records = frame_datagrams(
        datagrams, split_lines=settings.get("split_by_line") is True
    )
    return Feed(normalise_encoding(records, _get_encoding(settings)))


def _build_response_feed(settings: Settings, context: StageContext) -> Feed:
    records = reject_oversize(
        responses_to_records(_read_stream(context, "pages")),
        context.config.limits["max_colldata_size"],
    )
    return Feed(normalise_encoding(records, _get_encoding(settings)))


def _build_flow_feed(settings: Settings, context: StageContext) -> Feed:
    return AnyFlowFeed(
        context.landing, context.folder, batch_bytes=_get_batch_bytes(context)
    )


def _build_snmp_trap_feed(settings: Settings, context: StageContext) -> Feed:
    return Feed(traps_to_records(_read_stream(context, "snmp_pdus")))


def _build_snmp_poll_feed(settings: Settings, context: StageContext) -> Feed:
    """Build a feed of SNMP `tables` and scalar `fields`. If neither is set, use the standard interface table."""
    scalars = [_parse_snmp_field(entry) for entry in settings.list("fields")]
    snmp_tables = [
        _parse_snmp_table(entry, scalars) for entry in settings.list("tables")
    ]
    if not (scalars or snmp_tables):
        snmp_tables = [INTERFACE_TABLE]

    def to_records(df: DataFrame, table_name: str) -> DataFrame:
        tagged_df = df.withColumn("snmp_table", lit(table_name))
        return with_text_message(
            nest_message(tagged_df, origin="agent_host", received_at="polled_at")
        )

    def extract_records(pdus: DataFrame) -> DataFrame:
        dfs = [to_records(table_rows(pdus, table), table.name) for table in snmp_tables]
        if scalars:
            dfs.append(
                to_records(
                    extract_scalar_rows(pdus, scalars),
                    settings.get("reader_name", default="scalars"),
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    return Feed(_read_stream(context, "snmp_pdus"), extract_records)


def _parse_snmp_field(entry: dict) -> SnmpField:
    return SnmpField(
        entry.get("field_name", ""),
        entry.get("field_oid", ""),
        entry.get("field_conversion", ""),
        entry.get("field_oid_index_suffix", ""),
        entry.get("field_is_tag", False),
    )


def _parse_snmp_table(entry: dict, scalars: list[SnmpField]) -> SnmpTable:
    inherited = [
        field for field in scalars if field.name in entry.get("table_inherit_tags", ())
    ]
    return SnmpTable(
        entry.get("table_name", ""),
        [*map(_parse_snmp_field, entry.get("table_fields", ()))],
        inherited,
    )


def _read_stream(context: StageContext, table: str) -> DataFrame:
    return context.landing.stream(table, _get_batch_bytes(context))


def _get_batch_bytes(context: StageContext) -> int:
    """Return the target micro-batch size: about `batch_size` bytes per cluster core."""
    return (
        context.config.limits["batch_size"]
        * context.spark.sparkContext.defaultParallelism
    )


def _get_encoding(settings: Settings) -> str:
    return settings.get("encoding", default="UTF-8")


def _parse_timestamp(value: str | int | None) -> datetime | None:
    """Parse epoch seconds or an ISO 8601 string, assuming UTC if no offset is given."""
    if value is None:
        return None
    timestamp = (
        datetime.fromtimestamp(int(value), UTC)
        if str(value).isdigit()
        else datetime.fromisoformat(value)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


READERS = {
    "file": partial(_build_log_source, pattern=""),
    "folder": _build_log_source,
    **dict.fromkeys(
        ("ftp", "sftp", "hdfs"), partial(_build_log_source, modified_only=True)
    ),
    "xml": _build_xml_source,
    **dict.fromkeys(("xls", "xlsx"), _build_workbook_source),
    "compress": _build_archive_source,
    "binary": _build_binary_source,
    "gmsm2": _build_encrypted_source,
    **dict.fromkeys(
        ("mysql", "oracle", "mssql", "postgre", "dm", "doris"), _build_relational_source
    ),
    "mongodb": _documents,
    "elastic": _build_search_index_source,
    "hbase": _build_wide_column_source,
    "redis": _build_key_value_source,
    **dict.fromkeys(("kafka", "pulsar"), _build_topic_feed),
    "canal": _build_binlog_feed,
    **dict.fromkeys(("socket", "netcat"), _build_socket_feed),
    "netflow": _build_flow_feed,
    "snmp": _build_snmp_poll_feed,
    "snmptrap": _build_snmp_trap_feed,
    "httpfetch": _build_response_feed,
    "webservice": _build_web_service_source,
}
