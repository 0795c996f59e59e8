"""An ingestion job: one source, a chain of stages and any number of sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catchment.operators.envelope import wrap_records
from catchment.operators.joins import lookup_join
from catchment.operators.transforms import Stage, apply_stages
from catchment.session import ensure_parallelism
from catchment.sinks.base import Counts, Sink, deliver
from catchment.sinks.folders import Quarantine
from catchment.sources.base import Feed, PullSource
from catchment.storage.folders import Folder, own_scratch
from catchment.storage.ledger import OffsetLedger
from catchment.storage.run_log import RunLog
from catchment.streaming.triggers import (
    for_each_batch,
    has_open_batch,
    create_tick_stream,
)

_LEDGER_MARKER = "ledger_mark"


class Job:
    """Reads from a source, applies `stages` and writes to `sinks`, committing offsets only after delivery.

    The quarantine, offset ledger, run log and stream checkpoint are stored in `folder`, so a job restarted
    with the same folder resumes where it stopped. `saves` is an existing ledger to resume from.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        source: PullSource | Feed,
        sinks: Sequence[Sink],
        stages: Sequence[Stage] = (wrap_records,),
        saves: DataFrame | None = None,
    ):
        self.name = name
        self.folder = folder
        self.source = source
        self.sinks = list(sinks)
        self.stages = list(stages)
        self.quarantine = Quarantine(folder / "quarantine")
        self.ledger = OffsetLedger(folder / "ledger", saves)
        self.log = RunLog(folder / "runs", name)
        self._counts = Counts()

    def run(self, interval: float | None = None) -> Counts:
        """Process the available data once or, if `interval` is set, every `interval` seconds until stopped.

        Logs the run's final status and returns its record counts.
        """
        self._counts = Counts()
        with self.log.closing("success" if interval is None else "stopped"):
            if isinstance(self.source, PullSource) and interval is None:
                self._collect_all_due()
            else:
                query = self.start(interval)
                try:
                    query.awaitTermination()
                finally:
                    query.stop()
        return self._counts

    def start(self, interval: float | None = None) -> StreamingQuery:
        """Start the job as a streaming query without blocking."""
        checkpoint = self.folder / "checkpoint"
        if isinstance(self.source, Feed):
            if not has_open_batch(checkpoint):
                self.source.prepare()
            return for_each_batch(
                self.source.stream, checkpoint, self._collect_batch, interval
            )

        def on_tick(*_) -> None:
            # Most timer ticks find no new data. Skip them to avoid writing empty passes to the ledger.
            if interval is None or not self._is_idle():
                self._collect_all_due()

        return for_each_batch(
            create_tick_stream(self.folder.spark), checkpoint, on_tick, interval
        )

    @own_scratch()
    def _is_idle(self) -> bool:
        return self.ledger.is_up_to_date(self.name, self.source.plan)

    def _collect_all_due(self) -> None:
        """Finish any interrupted pass, then run new passes until no pending data remains."""
        if self.ledger.has_open_pass(self.name):
            self._collect_pass(self.source)
        pending_source = self.source
        while pending_source is not None:
            pending_source = self._collect_pass(pending_source)

    @own_scratch()
    def _collect_pass(self, source: PullSource) -> PullSource | None:
        current_pass = self.ledger.begin(self.name, source.plan)
        plan = current_pass.plan
        self._warn(source.warnings(plan))
        records = source.read(plan)
        if _LEDGER_MARKER in records.columns:
            self._deliver_marked(records, current_pass.name)
        else:
            self._deliver(records, current_pass.name)
        remaining_source = source.remainder(plan)
        self.ledger.commit(current_pass)
        return remaining_source

    @own_scratch()
    def _collect_batch(self, batch_df: DataFrame, delivery_id: str) -> None:
        # Input files are clustered by time. An unnecessary shuffle would make every task write a file for every day.
        with self.source.records(
            ensure_parallelism(batch_df, batch_df.rdd.getNumPartitions()),
            delivery_id,
            self.log,
        ) as records:
            self._deliver(records, delivery_id)

    def _deliver_marked(self, records: DataFrame, delivery_id: str) -> None:
        """Deliver only records whose marker is not yet in the ledger, then save the delivered records' markers."""
        processed_df = self.ledger.latest(self.name).selectExpr(
            "resource_name AS _marked"
        )
        keyed_df = records.selectExpr(
            f"* EXCEPT ({_LEDGER_MARKER})",
            f"{_LEDGER_MARKER} AS _mark",
            f"{_LEDGER_MARKER}.resource_name AS _marked",
        )
        new_df = lookup_join(keyed_df, processed_df, ["_marked"], "left_anti").drop(
            "_marked"
        )

        def save_markers(delivered_df: DataFrame) -> None:
            self.ledger.save(
                self.name, delivered_df.select("_mark.*"), f"{delivery_id}.marks"
            )

        self._deliver(new_df, delivery_id, save_markers)

    def _deliver(
        self,
        records: DataFrame,
        delivery_id: str,
        on_delivered: Callable[[DataFrame], None] | None = None,
    ) -> None:
        transformed_df = apply_stages(records, [*self.stages, self.source.finish])
        counts = deliver(
            transformed_df, self.sinks, self.quarantine, delivery_id, on_delivered
        )
        self._counts += counts
        self.log.counts(
            counts.read,
            counts.parsed,
            [(sink.kind, counts.delivered) for sink in self.sinks],
        )

    def _warn(self, warnings: list[str] | DataFrame) -> None:
        if not isinstance(warnings, DataFrame):
            for message in warnings:
                self.log.warn(message)
        elif not warnings.isEmpty():
            self.log.warn_each(warnings)
