"""File sinks that write one subdirectory per delivery and partition."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    current_timestamp,
    expr,
    lit,
    spark_partition_id,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from catchment.functions.json_text import JSON_OPTIONS
from catchment.functions.times import strftime, to_utc_date
from catchment.operators.batching import build_json_batches
from catchment.operators.envelope import without_private_columns
from catchment.operators.transforms import Stage
from catchment.session import in_parallel
from catchment.sinks.base import Sink
from catchment.sinks.publishing import publish
from catchment.sinks.rendering import json_records
from catchment.storage.folders import Folder, held

ROLL_BYTES = 128 * 1024 * 1024


class FolderSink(Sink):
    """Writes Parquet files partitioned by `partition_by`, applying the optional `transform` first."""

    kind = "folder"
    file_format = "parquet"

    def __init__(
        self,
        folder: Folder,
        transform: Stage | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.shape = transform or (lambda records: records)
        self.partition_by = list(partition_by)

    def write(self, records: DataFrame, delivery: str) -> None:
        publish(
            self.folder, delivery, partial(self._save, records), len(self.partition_by)
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all delivered records, selecting the columns in `schema`."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        read_schema = StructType([*struct, StructField("delivery", StringType())])
        reader = (
            self.folder.spark.read.format(self.file_format)
            .schema(read_schema)
            .options(**JSON_OPTIONS)
        )
        return reader.load(self.folder.create().path).to(struct.toNullable())

    def _save(self, records: DataFrame, path: str) -> None:
        self.shape(records).write.parquet(path, partitionBy=self.partition_by)


class Quarantine(FolderSink):
    """Stores rejected records in full, partitioned by error reason."""

    kind = "quarantine"

    def __init__(self, folder: Folder):
        super().__init__(folder, without_private_columns, ["error"])


class JsonLinesSink(FolderSink):
    """Writes one JSON record per line. Also the fallback for topics and indexes, which use the same payload."""

    kind = "json"
    file_format = "json"

    def _save(self, records: DataFrame, path: str) -> None:
        lines_df = json_records(self.shape(records), self.partition_by)
        lines_df.write.option(
            "maxRecordsPerFile", self._lines_per_file(lines_df)
        ).partitionBy(self.partition_by).text(path)

    def _lines_per_file(self, lines_df: DataFrame) -> int:
        """Return the value for `maxRecordsPerFile`, where 0 means no limit."""
        return 0


class TextFileSink(FolderSink):
    """Writes text files. `transform` must return exactly one string column in addition to the partition columns."""

    kind = "lines"
    file_format = "text"

    def _save(self, records: DataFrame, path: str) -> None:
        self.shape(records).write.partitionBy(self.partition_by).text(path)


class RollingFileSink(JsonLinesSink):
    """Writes JSON records partitioned by collection date and job, rolling files at about `roll_bytes`."""

    kind = "rolled"

    def __init__(self, folder: Folder, job: str, roll_bytes: int = ROLL_BYTES):
        def with_partition_columns(records: DataFrame) -> DataFrame:
            return records.withColumns(
                {
                    "collect_day": to_utc_date(_collection_timestamp(records)),
                    "job": lit(job),
                }
            )

        super().__init__(folder, with_partition_columns, ["collect_day", "job"])
        self.roll_bytes = roll_bytes

    def _lines_per_file(self, lines_df: DataFrame) -> int:
        """Convert `roll_bytes` to a line limit, since Spark rolls files by record count.

        The limit is based on the oversized file with the highest average line size.
        """
        by_file = lines_df.withColumn("task", spark_partition_id()).groupBy(
            "task", *self.partition_by
        )
        sizes_df = by_file.agg(
            expr("sum(octet_length(value) + 1) AS size"), count("*").alias("lines")
        )
        limit_df = sizes_df.filter(f"size > {self.roll_bytes}").selectExpr(
            f"min(lines / size) * {self.roll_bytes}"
        )
        limit = limit_df.first()[0]
        return 0 if limit is None else max(1, int(limit))


class TimePartitionedBatchSink(Sink):
    """Writes each batch of records as a single-line JSON array, under a path built from a strftime pattern.

    Records are batched per time partition and per value of the `group_by` columns, which become
    subdirectories. They are sorted by `order_by`, or by time by default. An `_index` table lists every line.
    """

    kind = "timed"

    def __init__(
        self,
        folder: Folder,
        pattern: str = "%Y/%m/%d",
        batch_len: int = 1000,
        group_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        leave_out: Sequence[str] = (),
    ):
        self.folder = folder
        self.pattern = pattern.strip("/")
        self.batch_len = batch_len
        self.partition_by = ["folder", *group_by]
        self.order_by = list(order_by)
        self.leave_out = list(leave_out)
        self.index = FolderSink(
            folder / "_index/batches", lambda batches_df: batches_df.drop("json_line")
        )

    def write(self, records: DataFrame, delivery: str) -> None:
        timestamp = _collection_timestamp(records)
        keyed_df = records.withColumns(
            {
                "folder": strftime(timestamp, self.pattern),
                "position": F.struct(*self.order_by or [timestamp]),
            }
        )
        json_df = json_records(
            keyed_df.drop(*self.leave_out), [*self.partition_by, "position"]
        )
        if not self.order_by:
            json_df = json_df.withColumn(
                "position", F.struct("position.*", xxhash64("value"))
            )
        with held(
            build_json_batches(json_df, self.partition_by, "position", self.batch_len)
        ) as batches_df:
            save = (
                batches_df.select(*self.partition_by, "json_line")
                .write.partitionBy(self.partition_by)
                .text
            )
            publish_lines = partial(
                publish,
                self.folder,
                delivery,
                save,
                len(self.partition_by),
                _partition_to_time_path,
            )
            in_parallel(
                records.sparkSession,
                [publish_lines, partial(self.index.write, batches_df, delivery)],
            )

    def read_lines(self) -> DataFrame:
        """Read all delivered lines into a `json_line` column."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return reader.text(self.folder.create().path).toDF("json_line")


def _partition_to_time_path(partition: str) -> str:
    """Convert a partition path such as 'folder=2024%2F03%2F01/job=a' to '2024/03/01/job=a'."""
    time_path, *group_dirs = partition.removeprefix("folder=").split("/")
    return "/".join([unquote(time_path), *group_dirs])


def _collection_timestamp(records: DataFrame) -> Column:
    return (
        timestamp_millis("collect_time")
        if "collect_time" in records.columns
        else current_timestamp()
    )
