"""The sink interface and fan-out of a batch to multiple sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from catchment.operators.envelope import (
    DISCARDED,
    filter_rejected_records,
    filter_valid_records,
    with_error_column,
)
from catchment.session import in_parallel, estimate_input_bytes
from catchment.storage.folders import held_with_totals

# Use at most one write task per this many bytes to avoid producing many small files.
MIN_TASK_BYTES = 1024 * 1024


class Sink(ABC):
    """A destination for records. `kind` identifies it in the run log."""

    kind = "sink"

    @abstractmethod
    def write(self, records: DataFrame, delivery: str) -> None:
        """Write `records` idempotently, skipping the write if this `delivery` ID is already committed."""


@dataclass(frozen=True)
class Counts:
    """Counts of records read, successfully parsed and delivered."""

    read: int = 0
    parsed: int = 0
    delivered: int = 0

    def __add__(self, other: "Counts") -> "Counts":
        return Counts(
            self.read + other.read,
            self.parsed + other.parsed,
            self.delivered + other.delivered,
        )


def deliver(
    records: DataFrame,
    sinks: Sequence[Sink],
    quarantine: Sink,
    delivery: str,
    on_success: Callable[[DataFrame], None] | None = None,
) -> Counts:
    """Materialize `records` once, then write valid records to every sink and rejected records to `quarantine`.

    `on_success` is called with the full batch after every write has succeeded.
    After a failure, retry with the same `delivery` ID: completed writes are skipped.
    """
    count_exprs = count("*"), count("error"), count_if(col("error") == DISCARDED)
    with held_with_totals(with_error_column(records), *count_exprs) as (
        batch_df,
        (total, rejected, discarded),
    ):
        coalesced_df = batch_df.coalesce(
            min(estimate_input_bytes(batch_df) // MIN_TASK_BYTES + 1, 2**31 - 1)
        )
        writes = []
        if total > rejected:
            writes += [
                partial(sink.write, filter_valid_records(coalesced_df), delivery)
                for sink in sinks
            ]
        if rejected:
            writes.append(
                partial(
                    quarantine.write, filter_rejected_records(coalesced_df), delivery
                )
            )
        in_parallel(records.sparkSession, writes)
        if on_success:
            on_success(coalesced_df)
    return Counts(total, total - rejected + discarded, total - rejected)
