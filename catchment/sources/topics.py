"""Topic sources that deduplicate broker messages and resume from the consumer's saved offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from catchment.errors import SettingError
from catchment.operators.encodings import decode_text
from catchment.operators.joins import lookup_join
from catchment.sources.base import DeduplicatedFeed
from catchment.sources.connections import KafkaCluster
from catchment.storage.folders import Folder
from catchment.storage.ledger import OffsetLedger, with_saved_offset
from catchment.storage.seen import SeenRangeStore

MESSAGE_KEY = ["topic", "partition_no", "msg_offset"]

# Start positions for a consumer with no saved offsets, mapped to their `startingOffsets` values.
START_POSITIONS = {"oldest": "earliest", "newest": "latest"}


def partition_name() -> Column:
    """Return the partition's resource name in the ledger, as `topic:partition_no`."""
    return concat_ws(":", "topic", "partition_no")


def build_kafka_options(
    cluster: KafkaCluster,
    topics: Sequence[str],
    start: str = "oldest",
    group: str | None = None,
) -> dict:
    _validate_start_position(start)
    options = {"subscribe": ",".join(topics), "startingOffsets": START_POSITIONS[start]}
    return cluster.options() | options | ({"groupIdPrefix": group} if group else {})


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Read a Kafka subscription as a stream with the `topic_messages` schema."""
    messages = spark.readStream.format("kafka").options(**options).load()
    return messages.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "timestamp AS produced_at",
        "value AS payload",
    )


def read_pulsar_stream(
    spark: SparkSession, url: str, topics: Sequence[str], start: str = "oldest"
) -> DataFrame:
    """Read a Pulsar subscription as a stream with `topic`, `produced_at` and `payload` columns."""
    _validate_start_position(start)
    options = {
        "service.url": url,
        "topics": ",".join(topics),
        "startingOffsets": START_POSITIONS[start],
    }
    messages = spark.readStream.format("pulsar").options(**options).load()
    return messages.selectExpr(
        "__topic AS topic", "__publishTime AS produced_at", "binary(value) AS payload"
    )


def filter_by_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the messages in `topics`, or all messages if `topics` is empty."""
    return messages.filter(col("topic").isin(list(topics))) if topics else messages


def deduplicate_messages(messages: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
    """Filter stored messages by topic and drop duplicates caused by redelivery."""
    return filter_by_topics(messages, topics).dropDuplicates(MESSAGE_KEY)


def get_seen_offset_store(job_folder: Folder) -> SeenRangeStore:
    """Return the store in which a `DeduplicatedFeed` tracks the consumed offsets of each partition."""
    return SeenRangeStore(
        job_folder / "seen", "topic string, partition_no int, msg_offset bigint"
    )


def message_records(messages: DataFrame, encoding: str | None = "UTF-8") -> DataFrame:
    """Convert messages to raw records. The payload is decoded as text, or kept as bytes if `encoding` is None."""
    records = messages.withColumnRenamed("produced_at", "received_at")
    return (
        decode_text(records, "payload", encoding)
        if encoding
        else records.withColumnRenamed("payload", "message")
    )


def resolve_starting_offsets(
    folder: Folder,
    saved_offsets: DataFrame,
    existing_messages: DataFrame,
    start: str = "oldest",
) -> DataFrame:
    """Resolve each partition's starting offset: the saved offset if any, otherwise the oldest or newest position.

    The result is persisted on the first run. After that the stream's checkpoint tracks progress,
    and the consumer's own later commits must not cause an out-of-order message to be skipped.
    """
    _validate_start_position(start)
    offsets = saved_offsets.select("resource_name", "read_offset")
    if start == "newest":
        end_offsets = _get_next_offsets(existing_messages)
        offsets = offsets.union(
            lookup_join(
                end_offsets,
                offsets.select("resource_name"),
                ["resource_name"],
                "left_anti",
            )
        )
    return folder.spark.read.schema(offsets.schema).parquet(
        folder.write_once("starts", offsets.write.parquet).path
    )


class TopicConsumer(DeduplicatedFeed):
    """Consumes text records from `starting_offsets` and commits the next offsets to `ledger` after each delivery."""

    def __init__(
        self,
        messages: DataFrame,
        starting_offsets: DataFrame,
        seen: SeenRangeStore,
        ledger: OffsetLedger,
        job: str,
    ):
        with_offsets_df = with_saved_offset(
            messages.withColumn("_partition", partition_name()),
            starting_offsets,
            "_partition",
        )
        unread_df = with_offsets_df.filter("msg_offset >= saved_offset").drop(
            "_partition", "saved_offset"
        )
        super().__init__(unread_df, seen, message_records)
        self.ledger = ledger
        self.job = job

    def _after_delivery(self, batch_df: DataFrame, delivery_id: str) -> None:
        end_offsets = with_saved_offset(
            _get_next_offsets(batch_df), self.ledger.latest(self.job), "resource_name"
        )
        self.ledger.save(
            self.job, end_offsets.filter("read_offset > saved_offset"), delivery_id
        )


def _get_next_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy(partition_name().alias("resource_name")).agg(
        expr("max(msg_offset) + 1 AS read_offset")
    )


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise SettingError(
            f"unknown start {start!r}; choose from {list(START_POSITIONS)}"
        )
