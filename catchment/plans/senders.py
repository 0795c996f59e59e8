"""Factories for the built-in senders. A sender with no configured destination writes to a folder."""

import re
from functools import partial

from catchment.operators.transforms import Stage
from catchment.plans.config import Settings, StageContext
from catchment.plans.connections import (
    resolve_brokers,
    resolve_database,
    resolve_file_root,
)
from catchment.sinks.base import Sink
from catchment.sinks.folders import (
    ROLL_BYTES,
    FolderSink,
    RollingFileSink,
    TimePartitionedBatchSink,
)
from catchment.sinks.remote import SearchIndex, Topic, build_database_sink
from catchment.sinks.rendering import collection_rows, map_to_target
from catchment.sinks.warehouse import Warehouse
from catchment.storage.folders import Folder


def _build_timed_file_sink(settings: Settings, context: StageContext) -> Sink:
    """Build a time-partitioned file sink. `send_path` may end in a time pattern; the default is daily partitions."""
    base_path, *time_pattern = re.split(
        r"/(?=[^/]*%)",
        settings.get("send_path", "path", default=context.folder.path),
        maxsplit=1,
    )
    return TimePartitionedBatchSink(
        Folder(context.spark, base_path),
        *time_pattern,
        batch_len=context.config.limits["batch_len"],
    )


def _build_rolling_file_sink(settings: Settings, context: StageContext) -> Sink:
    root = resolve_file_root(settings)
    folder = Folder(context.spark, root.address) if root else context.folder
    return RollingFileSink(
        folder, context.config.name, settings.get("size", default=ROLL_BYTES)
    )


def _build_warehouse_sink(settings: Settings, context: StageContext) -> Sink:
    database = settings.get("dbname")
    warehouse = (
        Warehouse(context.spark, database)
        if database
        else Warehouse.inside(context.folder)
    )
    table = settings.get("tablename", default="collected")
    separator = settings.get("column_separator")
    if mapping := settings.get("mapping"):
        return warehouse.mapped_table(table, mapping, separator)
    if settings.get("json"):
        return warehouse.json_table(table)
    return (
        warehouse.delimited_table(table, separator)
        if separator
        else warehouse.collection_table(table)
    )


def _build_database_sink(
    settings: Settings, context: StageContext, prefer: str
) -> Sink:
    """Build a sink that writes the columns in `mapping`, or the five collection columns if it is not set."""
    mapping = settings.get("mapping")
    projection: Stage = (
        partial(map_to_target, mapping=mapping, prefer=prefer)
        if mapping
        else collection_rows
    )
    limits = context.config.limits
    if database := resolve_database(settings, limits["maxprocs"]):
        return build_database_sink(
            context.folder,
            database,
            settings.require("table", "tablename"),
            projection,
            limits["batch_len"],
        )
    if separator := settings.get("column_separator"):
        fallback_warehouse = Warehouse.inside(context.folder)
        if mapping:
            return fallback_warehouse.mapped_table("rows", mapping, separator)
        return fallback_warehouse.delimited_table("rows", separator)
    return FolderSink(context.folder, projection)


def _build_topic_sink(settings: Settings, context: StageContext) -> Sink:
    topic = Topic(
        next(iter(settings.list("topic", "topics")), context.config.name),
        resolve_brokers(settings),
        settings.get("url"),
        compression=settings.get("compression", default=Topic.compression).lower(),
        retries=settings.get("retry_max", default=Topic.retries),
        max_message_bytes=settings.get(
            "max_message_bytes", default=Topic.max_message_bytes
        ),
    )
    return topic.sink(context.folder)


def _build_search_index_sink(settings: Settings, context: StageContext) -> Sink:
    index_name = settings.get("es_index", "index", default=context.config.name)
    return SearchIndex(index_name, settings.list("es_host", "host")).sink(
        context.folder
    )


SENDERS = {
    "file": _build_timed_file_sink,
    "hdfs": _build_rolling_file_sink,
    "hive": _build_warehouse_sink,
    "doris": partial(_build_database_sink, prefer="envelope"),
    "mysql": partial(_build_database_sink, prefer="payload"),
    "kafka": _build_topic_sink,
    "pulsar": _build_topic_sink,
    "elasticsearch": _build_search_index_sink,
}
