"""Tests for the record envelope, transforms, and sink output formats and file layouts."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, repeat

from catchment.errors import SettingError
from catchment.functions.cipher import decode_base64, decrypt_bytes, secret_key
from catchment.jobs.site import KEY_VARIABLE, resolve_secret_key
from catchment.operators.envelope import wrap_records
from catchment.operators.masking import mask_fields
from catchment.operators.transforms import (
    discard_matches,
    label,
    format_labels,
    parse_labels,
    tag_matches,
)
from catchment.session import create_local_df
from catchment.sinks.folders import (
    FolderSink,
    RollingFileSink,
    TimePartitionedBatchSink,
)
from catchment.sinks.remote import ConnectorSink, SearchIndex, Topic
from catchment.sinks.rendering import collection_lines, json_records, map_to_target
from catchment.sinks.warehouse import Warehouse
from catchment.sources.connections import KafkaCluster, KerberosCredentials
from catchment.sources.topics import build_kafka_options
from catchment.storage.folders import Folder
from tests.support import assert_same_rows, at, collect_sorted_column, rows_of

# Dummy key for tests only.
KEY = "sixteen byte key"


@pytest.fixture
def texts(spark):
    def build(*messages, step=1):
        rows = [
            (message, "192.0.2.1", at(n * step)) for n, message in enumerate(messages)
        ]
        return wrap_records(
            create_local_df(
                spark, rows, "message string, origin string, received_at timestamp"
            )
        )

    return build


@pytest.fixture
def row_record(spark):
    df = spark.sql(
        "SELECT struct(7 AS id, string(NULL) AS eqpt_ip, TIMESTAMP '2024-03-01 12:00:00.9Z' AS seen) AS message"
    )
    return wrap_records(df, fields=["eqpt_ip"], origin="192.0.2.50")


def test_first_record_error_is_preserved(texts):
    records_df = discard_matches(texts(" ", "noise", "keep"), "keep", negate=True)
    assert_same_rows(
        records_df.select("message", "error"),
        [(" ", "Data is Space"), ("noise", "discarded"), ("keep", None)],
    )


def test_regex_rules_skip_structured_messages(row_record):
    assert rows_of(discard_matches(tag_matches(row_record, "absent"), "id")) == rows_of(
        row_record
    )


def test_later_labels_overwrite_earlier_ones(texts):
    labelled_df = label(label(texts("x"), "zone.tier", "a"), " zone　team.", "b")
    assert rows_of(labelled_df.select(format_labels(labelled_df))) == [
        (("team=b", "tier=a", "zone=b"),)
    ]


@pytest.mark.parametrize("pairs", [["env"], ["env prod", "env test"]])
def test_invalid_static_labels_are_rejected(pairs):
    with pytest.raises(SettingError):
        parse_labels(pairs)


@pytest.mark.parametrize(
    "fields, key", [([], KEY), (["id"], "short"), (["id"], "é" * 15)]
)
def test_invalid_mask_settings_are_rejected(row_record, fields, key):
    with pytest.raises(SettingError) as exc_info:
        mask_fields(row_record, fields, key)
    assert key not in str(exc_info.value)


def test_masks_nested_fields_without_leaking_key_in_query_plan(spark, row_record):
    masked_df = mask_fields(row_record, ["id", "eqpt_ip"], KEY)
    decrypted_columns = [
        decrypt_bytes(decode_base64(name), secret_key(spark, KEY))
        for name in ("message.id", "message.eqpt_ip", "eqpt_ip")
    ]
    assert rows_of(
        masked_df.select(
            *(column.alias(f"c{n}") for n, column in enumerate(decrypted_columns))
        )
    ) == [(b"7", None, b"192.0.2.50")]
    plan = masked_df._jdf.queryExecution().toString()
    assert KEY not in plan and KEY.encode().hex().upper() not in plan


def test_masking_has_no_default_key(spark, monkeypatch):
    monkeypatch.delenv(KEY_VARIABLE, raising=False)
    with pytest.raises(SettingError, match="AES key"):
        resolve_secret_key(SimpleNamespace(conf={}), None)


@pytest.mark.parametrize("separator", ["", "u", "\\", " ", "-", "|\n"])
def test_ambiguous_separator_is_rejected(folder, separator):
    with pytest.raises(SettingError):
        Warehouse.inside(folder).delimited_table("lines", separator)


def test_publish_rename_count_is_independent_of_file_count(spark, folder, monkeypatch):
    moves, original_move_to = [], Folder.move_to
    monkeypatch.setattr(
        Folder, "move_to", lambda *args: moves.append(original_move_to(*args))
    )
    table = Warehouse.inside(folder).table("numbers", "id bigint")
    for sink in (table, FolderSink(folder / "plain")):
        sink.write(spark.range(0, 150, 1, 150), "first")
    assert len(moves) == 2 and table.read().count() == 150


def test_structured_messages_serialize_to_json_with_sorted_keys(spark):
    records_df = spark.sql(
        "SELECT map('b', '<', 'a', NULL) AS message, true AS expmatch"
    )
    assert collect_sorted_column(json_records(records_df), "value") == [
        r'{"expmatch":true,"message":"{\"a\":null,\"b\":\"<\"}"}'
    ]


def test_supports_multi_character_separator(texts):
    assert rows_of(collection_lines(texts("a|b", "a|~b"), "|~")) == [
        ("2024-03-01 12:00:00|~|~192.0.2.1|~1|~a|b", False),
        ("2024-03-01 12:00:01|~|~192.0.2.1|~1|~a|~b", True),
    ]


def test_column_mapping_respects_row_or_envelope_precedence(spark, row_record):
    mapping = {"eqpt_ip": "ip", "seen": "at", "unknown": "gone", "id": "id"}
    assert rows_of(map_to_target(row_record, mapping)) == [
        (None, "2024-03-01 12:00:00", None, 7)
    ]
    assert rows_of(
        map_to_target(row_record, mapping, ["id", "spare", "ip"], "envelope")
    ) == [(7, None, "192.0.2.50")]
    map_message_df = spark.sql("SELECT map('id', '7') AS message, 'outer' AS eqpt_ip")
    assert rows_of(map_to_target(map_message_df, mapping)) == [
        ("outer", None, None, "7")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_column_order_follows_existing_table_schema(folder, row_record, file_format):
    warehouse = Warehouse.inside(folder)
    warehouse.create_table(
        "target", "ip string, spare int, id string", file_format=file_format
    )
    sink = warehouse.mapped_table("target", {"id": "id", "eqpt_ip": "ip"})
    for delivery_id in ("first", "first"):
        sink.write(row_record, delivery_id)
    assert rows_of(sink.read()) == [("192.0.2.50", None, "7")]


def test_recreated_table_recovers_existing_partitions(spark, folder, texts):
    warehouse = Warehouse.inside(folder / "odd name's")
    warehouse.collection_table("logs").write(texts("a", "b", step=86_400), "first")
    spark.sql(f"DROP TABLE {warehouse.qualified('logs')}")
    assert collect_sorted_column(
        warehouse.collection_table("logs").read(), "message"
    ) == ["a", "b"]


def test_files_roll_over_near_size_limit(spark, folder):
    records_df = spark.range(0, 2000, 1, 2).select(
        repeat(lit("x"), 80).alias("message"), lit(0).alias("collect_time")
    )
    RollingFileSink(folder, "logs", roll_bytes=10_000).write(records_df, "first")
    sizes = [
        path.stat().st_size
        for path in Path(folder.path).glob("collect_day=1970-01-01/job=logs/*/part-*")
    ]
    assert 9000 < max(sizes) <= 10_000


def test_batches_are_appended_to_time_partitions(folder, texts):
    sink = TimePartitionedBatchSink(folder, "%Y/%m-%d/%Hh", batch_len=2)
    sink.write(texts("a", "b", "c", "d", step=1500), "first")
    sink.write(texts("e"), "second")
    lines = [
        (path.parents[1].name, line)
        for path in Path(folder.path).glob("2024/03-01/*/*/part-*")
        for line in path.read_text().splitlines()
    ]
    batches = sorted(
        (hour, "".join(record["message"] for record in json.loads(line)))
        for hour, line in lines
    )
    assert batches == [("12h", "ab"), ("12h", "c"), ("12h", "e"), ("13h", "d")]


def test_connector_sink_skips_completed_deliveries(spark, folder):
    sink = ConnectorSink(
        folder / "receipts", "json", {"path": (folder / "out").path}, lambda df: df
    )
    for delivery_id in ("first", "second", "first"):
        sink.write(spark.range(1), delivery_id)
    assert sink.read("id bigint").count() == 2


def test_broker_and_index_settings_map_to_connector_options(folder):
    cluster = KafkaCluster(
        ["a.example:9092", "b.example:9092"],
        KerberosCredentials("ann", "EXAMPLE", "/ann.keytab", "kafka"),
    )
    producer_options = (
        Topic("logs", cluster, compression="lz4", retries=5).sink(folder).options
    )
    assert (
        producer_options.items()
        >= {
            "topic": "logs",
            "kafka.compression.type": "lz4",
            "kafka.retries": "5",
        }.items()
    )
    assert 'principal="ann@EXAMPLE"' in producer_options["kafka.sasl.jaas.config"]
    consumer_options = build_kafka_options(cluster, ["a", "b"], "newest")
    assert (consumer_options["subscribe"], consumer_options["startingOffsets"]) == (
        "a,b",
        "latest",
    )
    assert (
        Topic("logs", pulsar_url="pulsar://a.example:6650").sink(folder).connector
        == "pulsar"
    )
    assert (
        SearchIndex("logs", ["a.example"], ["id"]).sink(folder).options["es.mapping.id"]
        == "document_id"
    )
    with pytest.raises(SettingError):
        Topic("logs", compression="rar")
