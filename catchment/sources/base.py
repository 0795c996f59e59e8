"""Base classes for incremental batch sources, which track offsets in the ledger, and streaming sources."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from catchment.operators.transforms import Stage
from catchment.session import alongside
from catchment.storage.folders import held
from catchment.storage.run_log import RunLog
from catchment.storage.seen import SeenRangeStore


class Source:
    """Common interface for batch and streaming sources."""

    def finish(self, records: DataFrame) -> DataFrame:
        """Apply the job's final stage. Sources that emit their content as `fields` build the message here."""
        return records


class PullSource(Source, ABC):
    """A batch source that reads new data incrementally from files, tables or other stores."""

    @abstractmethod
    def plan(self, checkpoints_df: DataFrame) -> DataFrame:
        """Plan the next read from the job's latest checkpoints.

        Returns one row per resource with `resource_name` and the `read_offset` to commit after delivery,
        plus any of the ledger's other `PLAN_COLUMNS` that `read` needs.
        """

    @abstractmethod
    def read(self, plan_df: DataFrame) -> DataFrame:
        """Read only the raw records covered by `plan_df`, even if the source has grown since planning.

        Records that cannot be identified until they are read may include a `ledger_mark`, a struct of
        `resource_name` and `read_offset`. They are skipped if that mark is already in the ledger;
        otherwise it is committed when they are delivered.
        """

    def warnings(self, plan_df: DataFrame) -> list[str] | DataFrame:
        """Return run log warnings for this batch, as a short list or a single-column DataFrame of any size."""
        return []

    def remainder(self, plan_df: DataFrame) -> "PullSource | None":
        """Return a source for the backlog that did not fit in this batch, if any."""
        return None


class Feed(Source):
    """A streaming source of raw records. `batch_transform` runs decoding steps that streaming does not support."""

    def __init__(self, stream_df: DataFrame, batch_transform: Stage | None = None):
        self.stream = stream_df
        self.per_batch = batch_transform or (lambda batch_df: batch_df)

    def prepare(self) -> None:
        """Hook called before the stream starts, unless an interrupted batch must be completed first."""

    @contextmanager
    def records(
        self, batch_df: DataFrame, delivery: str, log: RunLog
    ) -> Iterator[DataFrame]:
        """Yield a micro-batch's raw records. The block exits normally only after they are delivered.

        State may be written concurrently with a delivery if it is only ever read as of before that delivery.
        """
        yield self.per_batch(batch_df)


class DeduplicatedFeed(Feed):
    """A streaming source that deduplicates redelivered messages by sequence number."""

    def __init__(
        self,
        stream_df: DataFrame,
        seen: SeenRangeStore,
        batch_transform: Stage | None = None,
    ):
        super().__init__(stream_df, batch_transform)
        self.seen = seen

    @contextmanager
    def records(
        self, batch_df: DataFrame, delivery: str, log: RunLog
    ) -> Iterator[DataFrame]:
        with held(batch_df) as received_df:
            deduplicated_df = self.seen.unseen(received_df, delivery)
            with alongside(
                batch_df.sparkSession, partial(self.seen.add, received_df, delivery)
            ):
                yield self.per_batch(deduplicated_df)
                self._after_delivery(received_df, delivery)

    def _after_delivery(self, received_df: DataFrame, delivery: str) -> None:
        """Hook for subclasses to checkpoint additional progress after a successful delivery."""
