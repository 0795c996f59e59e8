"""Jobs that process the broker messages in `topic_messages`."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType, StructType

from catchment.analytics.offsets import audit_offsets
from catchment.formats.avro import compile_schema
from catchment.functions.json_text import parse_json_string
from catchment.functions.text import (
    count_unicode_escapes,
    unescape_unicode,
    try_decode_utf8,
)
from catchment.jobs.site import ALERT_REGEX, read_saved_offsets, wrap_collected
from catchment.operators.encodings import decode_gbk
from catchment.operators.payloads import decode_avro_record
from catchment.operators.transforms import discard_matches, label, tag_matches
from catchment.plans.job import Job
from catchment.sinks.remote import SearchIndex, Topic
from catchment.sinks.rendering import COLLECTION_FIELDS, delimited_line
from catchment.sinks.warehouse import Warehouse
from catchment.sources.base import DeduplicatedFeed
from catchment.sources.landing import Landing
from catchment.sources.topics import (
    TopicConsumer,
    deduplicate_messages,
    message_records,
    filter_by_topics,
    get_seen_offset_store,
    resolve_starting_offsets,
)
from catchment.storage.folders import job_folder
from catchment.storage.ledger import OffsetLedger

LOGIN_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Login",
        "fields": [
            {"name": "event_id", "type": "long"},
            {"name": "account", "type": "string"},
            {"name": "phone", "type": ["null", "string"]},
            {"name": "success", "type": "boolean"},
            {"name": "risk", "type": "double"},
            {"name": "roles", "type": {"type": "array", "items": "string"}},
            {"name": "attrs", "type": {"type": "map", "values": "string"}},
        ],
    }
)


def topic_to_topic_relay(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    topics: Sequence[str] = ("app_logs", "gateway_logs"),
    start: str = "oldest",
    exclude_regex: str = "heartbeat|DEBUG",
    target: Topic = Topic("relayed_logs"),
    interval: float | None = None,
) -> DataFrame:
    """Relay messages to a target topic from the saved offsets, dropping `exclude_regex` matches and labelling the zone.

    A partition with no saved offset starts at its 'oldest' or 'newest' message. Returns the target topic's messages.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "topic_to_topic_relay", work_dir)
    ledger = OffsetLedger(folder / "ledger", landing.read("offset_ledger"))
    sink = target.sink(folder)
    starting_offsets = resolve_starting_offsets(
        folder,
        ledger.latest("relay"),
        filter_by_topics(landing.read("topic_messages"), topics),
        start,
    )
    stream_df = filter_by_topics(landing.stream("topic_messages"), topics)
    consumer = TopicConsumer(
        stream_df, starting_offsets, get_seen_offset_store(folder), ledger, "relay"
    )
    stages = [
        wrap_collected,
        partial(discard_matches, regex=exclude_regex),
        partial(label, key="zone", value="core"),
    ]
    Job("relay", folder, consumer, [sink], stages).run(interval)
    return sink.read(
        "topic string, partition_no int, msg_offset bigint, collect_time bigint, message string, zone string"
    )


def topic_avro_to_search_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    topic: str = "logins_avro",
    schema: str = LOGIN_SCHEMA,
    index: SearchIndex = SearchIndex(
        "logins", id_columns=("topic", "partition_no", "msg_offset")
    ),
    interval: float | None = None,
) -> DataFrame:
    """Decode a topic's Avro messages and write each one to a search index as a document.

    Messages that fail to decode are also written, with their `raw` bytes. Returns the documents, with
    record fields flattened into columns and maps converted to sorted 'key=value' arrays.
    """
    record_type = compile_schema(schema).data_type
    folder = job_folder(spark, "topic_avro_to_search_index", work_dir)

    def build_documents(messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "record", decode_avro_record("payload", schema)
        ).selectExpr(
            "* EXCEPT (payload, produced_at)",
            "produced_at AS received_at",
            "record IS NOT NULL AS decoded",
            "if(record IS NULL, payload, NULL) AS raw",
        )

    stream_df = (
        Landing(spark, data_dir).stream("topic_messages").filter("payload IS NOT NULL")
    )
    sink = index.sink(folder)
    feed = DeduplicatedFeed(
        filter_by_topics(stream_df, [topic]),
        get_seen_offset_store(folder),
        build_documents,
    )
    Job("avro_index", folder, feed, [sink], [wrap_collected]).run(interval)
    sink_schema = StructType.fromDDL(
        "partition_no int, msg_offset bigint, decoded boolean, raw binary"
    )
    sink_schema.add("record", record_type)
    map_expr = "sort_array(transform(map_entries(record.`{0}`), e -> concat(e.key, '=', string(e.value)))) AS `{0}`"
    fields = [
        (map_expr if isinstance(f.dataType, MapType) else "record.`{0}`").format(f.name)
        for f in record_type
    ]
    return sink.read(sink_schema).selectExpr(
        "partition_no", "msg_offset", "decoded", *fields, "raw"
    )


def topic_to_text_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    topics: Sequence[str] = ("app_logs", "gateway_logs"),
    separator: str = "|",
    warehouse: Warehouse | None = None,
    target_table: str = "topic_lines",
    interval: float | None = None,
) -> DataFrame:
    """Load topics into a delimited text warehouse table, encoding messages so that they round-trip losslessly.

    Undecodable and blank payloads are quarantined. Returns the table, including each row's stored line.
    """
    folder = job_folder(spark, "topic_to_text_warehouse", work_dir)
    sink = (warehouse or Warehouse.inside(folder)).delimited_table(
        target_table, separator
    )
    stream_df = filter_by_topics(
        Landing(spark, data_dir).stream("topic_messages"), topics
    )
    feed = DeduplicatedFeed(stream_df, get_seen_offset_store(folder), message_records)
    Job(
        "text_load",
        folder,
        feed,
        [sink],
        [wrap_collected, partial(tag_matches, regex=ALERT_REGEX)],
    ).run(interval)
    stored_df = (
        sink.read()
        .fillna("")
        .withColumn("stored_line", delimited_line(COLLECTION_FIELDS, separator))
    )
    return stored_df.withColumn("message", parse_json_string("message"))


def gbk_to_utf8(
    spark: SparkSession, data_dir: str, *, topic: str = "legacy_gbk"
) -> DataFrame:
    """Decode a topic's GBK messages to Unicode text, keeping the raw bytes of any that fail to decode."""
    return decode_gbk(
        _read_payloads(spark, data_dir, topic), "payload", "message"
    ).selectExpr(
        "partition_no",
        "msg_offset",
        "message IS NOT NULL AS decoded",
        "message",
        "if(message IS NULL, payload, NULL) AS raw",
    )


def unicode_unescape(
    spark: SparkSession, data_dir: str, *, topic: str = "audit_escaped"
) -> DataFrame:
    """Decode Unicode escape sequences and angle bracket entities in audit messages."""
    decoded_df = (
        _read_payloads(spark, data_dir, topic)
        .withColumn("text", try_decode_utf8("payload"))
        .filter("text IS NOT NULL")
    )
    return decoded_df.select(
        "partition_no",
        "msg_offset",
        unescape_unicode("text").alias("message"),
        count_unicode_escapes("text").alias("escapes"),
    )


def topic_offset_audit(
    spark: SparkSession, data_dir: str, *, consumer: str = "relay"
) -> DataFrame:
    """Report redeliveries, missing offsets and a consumer's backlog for every topic partition."""
    landing = Landing(spark, data_dir)
    return audit_offsets(
        landing.read("topic_messages"), read_saved_offsets(landing, consumer)
    )


def _read_payloads(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return deduplicate_messages(
        Landing(spark, data_dir).read("topic_messages").filter("payload IS NOT NULL"),
        [topic],
    )
