"""Sinks that use Spark connectors: topics, search indexes and relational databases.

These systems cannot commit a delivery atomically. A commit marker prevents a completed delivery from being
resent, but a partially failed one is retried in full, so these sinks provide at-least-once semantics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, from_json
from pyspark.sql.types import StructType

from catchment.errors import SettingError
from catchment.functions.json_text import JSON_OPTIONS
from catchment.operators.envelope import select_output_fields
from catchment.operators.transforms import Stage
from catchment.sinks.base import Sink
from catchment.sinks.folders import JsonLinesSink
from catchment.sinks.rendering import json_records, with_text_message
from catchment.sources.connections import (
    ELASTICSEARCH_CONNECTOR,
    KafkaCluster,
    Database,
)
from catchment.storage.folders import Folder

COMPRESSIONS = ("none", "gzip", "snappy", "lz4")


class ConnectorSink(Sink):
    """Appends through a Spark data source and writes a commit marker to `marker_dir` for each delivery."""

    def __init__(
        self,
        marker_dir: Folder,
        connector: str,
        options: Mapping[str, str],
        transform: Stage,
    ):
        self.receipts = marker_dir
        self.kind = self.connector = connector
        self.options = dict(options)
        self.shape = transform

    def write(self, records: DataFrame, delivery: str) -> None:
        writer = (
            self.shape(records)
            .write.format(self.connector)
            .options(**self.options)
            .mode("append")
        )
        self.receipts.do_once(f"_deliveries/{delivery}", writer.save)

    def read(self, schema: StructType | str) -> DataFrame:
        df = (
            self.receipts.spark.read.format(self.connector)
            .options(**self.options)
            .load()
        )
        return df.to(
            (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            ).toNullable()
        )


class BrokerSink(ConnectorSink):
    """Publishes each record to a topic as a JSON message."""

    def __init__(self, marker_dir: Folder, connector: str, options: Mapping[str, str]):
        super().__init__(marker_dir, connector, options, json_records)

    def read(self, schema: StructType | str) -> DataFrame:
        reader = self.receipts.spark.read.format(self.connector).options(**self.options)
        messages_df = reader.option("subscribe", self.options["topic"]).load()
        return messages_df.select(
            from_json(expr("string(value)"), schema, JSON_OPTIONS).alias("r")
        ).select("r.*")


@dataclass(frozen=True)
class Topic:
    """A Kafka topic (`brokers`) or a Pulsar topic (`pulsar_url`). Falls back to JSON Lines files if neither is set."""

    name: str
    brokers: KafkaCluster | None = None
    pulsar_url: str | None = None
    compression: str = "gzip"
    retries: int = 3
    max_message_bytes: int = 4 * 1024 * 1024

    def __post_init__(self):
        if self.compression not in COMPRESSIONS:
            raise SettingError(
                f"unknown compression {self.compression!r}; choose from {COMPRESSIONS}"
            )
        if self.retries < 0:
            raise SettingError("retries cannot be negative")

    def sink(self, job_folder: Folder) -> BrokerSink | JsonLinesSink:
        folder = job_folder / f"topics/{quote(self.name, safe='')}"
        if self.brokers:
            producer_options = {
                "topic": self.name,
                "kafka.compression.type": self.compression,
                "kafka.retries": str(self.retries),
                "kafka.max.request.size": str(self.max_message_bytes),
            }
            return BrokerSink(
                folder, "kafka", self.brokers.options() | producer_options
            )
        if self.pulsar_url:
            return BrokerSink(
                folder, "pulsar", {"service.url": self.pulsar_url, "topic": self.name}
            )
        return JsonLinesSink(folder)


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index on `nodes`. Falls back to JSON Lines files if no nodes are set.

    If `id_columns` is set, document IDs are derived from those columns, so writes are upserts.
    """

    name: str
    nodes: Sequence[str] = ()
    id_columns: Sequence[str] = ()

    def sink(self, job_folder: Folder) -> ConnectorSink | JsonLinesSink:
        folder = job_folder / f"indexes/{quote(self.name, safe='')}"
        if not self.nodes:
            return JsonLinesSink(folder, self._documents)
        options = {"es.nodes": ",".join(self.nodes), "es.resource": self.name}
        if self.id_columns:
            options["es.mapping.id"] = "document_id"
        return ConnectorSink(
            folder,
            ELASTICSEARCH_CONNECTOR,
            options,
            lambda df: select_output_fields(self._documents(df)),
        )

    def _documents(self, records: DataFrame) -> DataFrame:
        documents_df = with_text_message(records)
        if not self.id_columns:
            return documents_df
        return documents_df.withColumn("document_id", concat_ws(":", *self.id_columns))


def build_database_sink(
    marker_dir: Folder,
    database: Database,
    table: str,
    transform: Stage,
    batch_size: int = 1000,
) -> ConnectorSink:
    """Build a JDBC sink that inserts into `table` in batches, within the database's connection limit."""
    options = {
        "dbtable": table,
        "batchsize": str(batch_size),
        "numPartitions": str(database.connections),
    }
    return ConnectorSink(marker_dir, "jdbc", database.options() | options, transform)
