"""Throughput counters whose totals do not depend on how the input is split into batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    timestamp_millis,
    unix_micros,
    window,
)
from pyspark.sql.types import StructType

from catchment.functions.text import byte_size
from catchment.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_time, hour_key
from catchment.operators.envelope import BLANK, DISCARDED
from catchment.storage.folders import Folder
from catchment.storage.state_table import StateTable

RETENTION_SECONDS = 7 * DAY_SECONDS


def create_sum_table(folder: Folder, schema: str, keys: Sequence[str]) -> StateTable:
    """Create a state table in which every column except `keys` is a running sum. Null increments count as 0."""
    sum_exprs = [
        f"cast(ifnull(sum({field.name}), 0) AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
        if field.name not in keys
    ]
    return StateTable(
        folder, schema, lambda df: df.groupBy(*keys).agg(*map(expr, sum_exprs))
    )


class InputCounters:
    """Input record counts per job and UTC hour. Retention is measured from a counter's first record."""

    def __init__(self, folder: Folder):
        schema = "job_name string, hour_start timestamp, records_in bigint, first_at timestamp, last_at timestamp"
        self._table = StateTable(folder, schema, self._combine)

    def add(self, records: DataFrame, batch_id: str) -> None:
        """Add a batch of records to the counters, grouped by `job_name` and the hour of `received_at`."""
        increments = records.selectExpr(
            "job_name",
            "1L AS records_in",
            "received_at AS first_at",
            "received_at AS last_at",
        )
        self._table.merge(
            increments.withColumn("hour_start", floor_time("first_at", HOUR_SECONDS)),
            batch_id,
        )

    def expire(self, retention_seconds: int = RETENTION_SECONDS) -> None:
        """Remove the counters that have expired as of the latest record counted."""

        def drop_expired(counters: DataFrame) -> DataFrame:
            cutoff = counters.selectExpr(
                f"unix_micros(max(last_at)) - {retention_seconds * 1_000_000}L"
            )
            return counters.filter(unix_micros("first_at") > cutoff.scalar())

        self._table.rewrite(drop_expired)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "job_name", hour_key("hour_start").alias("hour_key"), "records_in"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("job_name", "hour_start").agg(
            expr("sum(records_in) AS records_in"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )


def outcome_increments(records: DataFrame) -> DataFrame:
    """Map each enveloped record to input, blank, discarded and output count increments for its job and hour."""
    with_hour = records.withColumn(
        "hour_start", floor_time(timestamp_millis("collect_time"), HOUR_SECONDS)
    )
    return with_hour.selectExpr(
        "job_name",
        "hour_start",
        "1 AS records_in",
        f"int(error = '{BLANK}') AS blank",
        f"int(error = '{DISCARDED}') AS discarded",
        "int(error IS NULL) AS records_out",
    )


def window_increments(records: DataFrame, window_seconds: int) -> DataFrame:
    """Map each raw record to record and byte count increments for its job and tumbling window."""
    return records.select(
        "job_name",
        floor_time("received_at", window_seconds).alias("window_start"),
        lit(1).alias("records"),
        byte_size("message").alias("body_bytes"),
    )


class WindowedCounters:
    """Record counts per job and UTC hour, aggregated in Spark's state store and mirrored to a state table.

    Both evict an hourly window once its end is at least `retention_seconds` older than the latest record.
    """

    def __init__(self, folder: Folder, retention_seconds: int = RETENTION_SECONDS):
        schema = "job_name string, hour_start timestamp, records_in bigint, last_at timestamp"
        self.retention_seconds = retention_seconds
        self.table = StateTable(folder, schema, self._newest, tidy=self._retained)

    def running_counts(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregation whose updates are merged into `table`."""
        watermarked = stream.withWatermark(
            "received_at", f"{self.retention_seconds} seconds"
        )
        grouped = watermarked.groupBy("job_name", window("received_at", "1 hour"))
        counts = grouped.agg(
            count("*").alias("records_in"), F.max("received_at").alias("last_at")
        )
        return counts.selectExpr(
            "job_name", "window.start AS hour_start", "records_in", "last_at"
        )

    def read(self) -> DataFrame:
        return self._retained(self.table.read()).drop("last_at")

    def _retained(self, counters: DataFrame) -> DataFrame:
        max_age_micros = (self.retention_seconds + HOUR_SECONDS) * 1_000_000
        cutoff = counters.select(unix_micros(F.max("last_at")) - max_age_micros)
        return counters.filter(unix_micros("hour_start") > cutoff.scalar())

    @staticmethod
    def _newest(counts: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("records_in", "last_at")]
        return counts.groupBy("job_name", "hour_start").agg(*max_exprs)
