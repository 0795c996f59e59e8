"""Stream-stream interval join on a key and event time."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros

from catchment.session import alongside
from catchment.sources.base import Feed
from catchment.storage.folders import Folder, held
from catchment.storage.run_log import RunLog
from catchment.storage.state_table import StateTable

_MICROS_PER_SECOND = 1_000_000


class IntervalJoin(Feed):
    """Joins each row of `events` to the `context` rows with the same key up to `within_seconds` before or after it.

    Both streams must have the `key` and `time_col` columns. `lag_micros` is the context time minus the event time.
    Each batch is joined with itself and with the recent rows in state. State retains only the rows needed for
    data up to `lateness_seconds` behind the latest row, so a backlog of any size or order is fully joined and
    leaves little state. Rows that arrive later are joined with the remaining state and counted in the run log.
    """

    def __init__(
        self,
        folder: Folder,
        events: DataFrame,
        context: DataFrame,
        key: str,
        time_col: str,
        within_seconds: int,
        lateness_seconds: int,
    ):
        def nest_payload(df: DataFrame, alias: str) -> DataFrame:
            payload = struct(*df.drop(key, time_col).columns)
            return df.select(
                key, unix_micros(time_col).alias("at"), payload.alias(alias)
            )

        super().__init__(
            nest_payload(events, "event").unionByName(
                nest_payload(context, "context"), allowMissingColumns=True
            )
        )
        self._key = key
        self._reach = within_seconds * _MICROS_PER_SECOND
        self._lateness = lateness_seconds * _MICROS_PER_SECOND
        self.recent = StateTable(
            folder,
            self.stream.schema.toNullable(),
            lambda df: df,
            tidy=self._recent_part,
        )

    @contextmanager
    def records(
        self, batch_df: DataFrame, batch_id: str, run_log: RunLog
    ) -> Iterator[DataFrame]:
        with held(batch_df) as incoming_df:
            df = incoming_df.withColumn("is_new", lit(True))
            if not self.recent.is_empty(before=batch_id):
                df = df.unionByName(
                    self._partners(incoming_df, batch_id, run_log).withColumn(
                        "is_new", lit(False)
                    )
                )
            with alongside(
                batch_df.sparkSession,
                partial(self.recent.merge, self._recent_part(incoming_df), batch_id),
            ):
                yield self._pairs(df)

    def _partners(
        self, incoming_df: DataFrame, batch_id: str, run_log: RunLog
    ) -> DataFrame:
        """Return the state rows within the join interval of the batch's time range, and warn about late rows."""
        state_df = self.recent.read(before=batch_id)
        event_time = col("at")
        watermark = state_df.agg(F.max("at") - self._lateness).first()[0]
        min_time, max_time, late_count = incoming_df.agg(
            F.min(event_time), F.max(event_time), count_if(event_time < watermark)
        ).first()
        if late_count:
            run_log.warn(
                f"{late_count} rows came more than {self._lateness // _MICROS_PER_SECOND} seconds late and may have lost partners"
            )
        return state_df.filter(
            event_time.between(lit(min_time) - self._reach, lit(max_time) + self._reach)
        )

    def _recent_part(self, df: DataFrame) -> DataFrame:
        return df.filter(
            col("at") >= df.agg(F.max("at") - self._lateness - self._reach).scalar()
        )

    def _pairs(self, df: DataFrame) -> DataFrame:
        """Join events to context rows. The join key includes a time bucket to spread hot keys across tasks."""
        bucket_width = max(1, 2 * self._reach)
        # An event's join window is one bucket wide, so it overlaps at most two buckets.
        first_bucket_expr = f"floor((at - {self._reach}) / {bucket_width})"
        buckets_expr = (
            f"explode(array({first_bucket_expr}, {first_bucket_expr} + 1)) AS slot"
        )
        events = df.filter("event IS NOT NULL").selectExpr(
            self._key, "event", "at AS event_at", "is_new AS is_new_event", buckets_expr
        )
        context = df.filter("context IS NOT NULL").selectExpr(
            "* EXCEPT (event)", f"floor(at / {bucket_width}) AS slot"
        )
        joined_df = events.join(context, [self._key, "slot"]).filter(
            f"abs(at - event_at) <= {self._reach}"
        )
        return joined_df.filter("is_new OR is_new_event").selectExpr(
            self._key, "event.*", "context.*", "at - event_at AS lag_micros"
        )
