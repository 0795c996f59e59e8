"""Streaming decoders for flow packets."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catchment.operators.counters import create_sum_table
from catchment.operators.envelope import nest_message
from catchment.operators.fixed_flows import (
    ADDRESS_TEXT_COLUMNS,
    TEMPLATE_VERSIONS,
    get_invalid_packets,
    decode_fixed_flow_records,
)
from catchment.operators.joins import lookup_join
from catchment.operators.template_flows import (
    TEMPLATE_KEY,
    TEMPLATE_SCHEMA,
    announcements,
    attach_templates,
    layout_changes,
    get_rejected_parts,
    split_packets,
    template_activity_increments,
    decode_template_flow_records,
)
from catchment.session import alongside, estimate_input_bytes
from catchment.sources.base import Feed
from catchment.sources.landing import DEFAULT_BATCH_BYTES, Landing
from catchment.storage.folders import Folder, held
from catchment.storage.run_log import RunLog
from catchment.storage.state_table import StateTable
from catchment.streaming.triggers import for_each_batch

REPETITION_DAYS = 7

_ACTIVITY_SCHEMA = (
    "exporter string, version int, template_id int, definitions bigint, "
    "undecoded_sets bigint, decoded_sets bigint, records bigint, octets decimal(38,0)"
)


def fixed_flows_and_faults(packets: DataFrame) -> DataFrame:
    """Decode fixed-layout packets, and include every packet with an invalid header as a bad record."""
    records = decode_fixed_flow_records(packets).drop(*ADDRESS_TEXT_COLUMNS)
    return records.unionByName(get_invalid_packets(packets), allowMissingColumns=True)


def get_template_table(job_folder: Folder) -> StateTable:
    """Return the state table holding every template change per exporter, plus refreshes for `REPETITION_DAYS`.

    An identical refresh can still become a change if a different template arrives late and sorts just before it.
    """

    def prune_history(history: DataFrame) -> DataFrame:
        cutoff = history.selectExpr(
            f"max(received_at) - INTERVAL {REPETITION_DAYS} DAYS"
        ).scalar()
        return layout_changes(history, keep=col("received_at") >= cutoff)

    return StateTable(
        job_folder / "templates", TEMPLATE_SCHEMA, announcements, tidy=prune_history
    )


class TemplateFlowFeed(Feed):
    """Decodes landed NetFlow v9 or IPFIX packets, emitting undecodable packets and data sets as bad records.

    Templates are stored with their timestamps in a state table under `folder` and persist across batches and
    restarts, so a late packet is decoded with the template in effect at its timestamp. Files may be out of
    order: when a backlog spans several batches, all of its templates are loaded first. If `count_activity`
    is set, `activity` reports totals per template.
    """

    all_fields = False

    def __init__(
        self,
        landing: Landing,
        folder: Folder,
        versions: Sequence[int] = TEMPLATE_VERSIONS,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
        count_activity: bool = False,
    ):
        super().__init__(landing.stream("flow_packets", batch_bytes))
        self.landing = landing
        self.folder = folder
        self.versions = versions
        self.batch_bytes = batch_bytes
        self.templates = get_template_table(folder)
        self._totals = (
            create_sum_table(folder / "activity", _ACTIVITY_SCHEMA, TEMPLATE_KEY)
            if count_activity
            else None
        )

    def prepare(self) -> None:
        def load_templates(batch_df: DataFrame, batch_id: str) -> None:
            self.templates.merge(split_packets(batch_df, self.versions), batch_id)

        if estimate_input_bytes(self.landing.read("flow_packets")) > self.batch_bytes:
            for_each_batch(
                self.stream, self.folder / "learning", load_templates
            ).awaitTermination()

    @contextmanager
    def records(
        self, batch_df: DataFrame, batch_id: str, run_log: RunLog
    ) -> Iterator[DataFrame]:
        with held(split_packets(batch_df, self.versions)) as parts:
            parts_with_templates = attach_templates(
                parts, self.templates.read(before=batch_id)
            )
            flows = decode_template_flow_records(parts_with_templates, self.all_fields)
            merge_tasks = [partial(self.templates.merge, parts, batch_id)]
            if self._totals:
                merge_tasks.append(
                    partial(
                        self._totals.merge,
                        template_activity_increments(parts, parts_with_templates),
                        batch_id,
                    )
                )
            with alongside(batch_df.sparkSession, *merge_tasks):
                yield flows.unionByName(
                    get_rejected_parts(parts_with_templates), allowMissingColumns=True
                )

    def activity(self) -> DataFrame:
        change_counts = (
            layout_changes(self.templates.read()).groupBy(*TEMPLATE_KEY).count()
        )
        return lookup_join(self._totals.read(), change_counts, TEMPLATE_KEY).selectExpr(
            *TEMPLATE_KEY,
            "definitions",
            "ifnull(count - 1, 0) AS layout_changes",
            *("undecoded_sets", "decoded_sets", "records", "octets"),
        )


class AnyFlowFeed(TemplateFlowFeed):
    """Decodes packets of any version into raw records, each with one flow and all its fields as the message."""

    all_fields = True

    @contextmanager
    def records(
        self, batch_df: DataFrame, batch_id: str, run_log: RunLog
    ) -> Iterator[DataFrame]:
        with super().records(batch_df, batch_id, run_log) as template_flows:
            flows = template_flows.unionByName(
                fixed_flows_and_faults(batch_df).drop("eqpt_ip"),
                allowMissingColumns=True,
            )
            yield nest_message(
                flows,
                origin="substring_index(exporter, ':', 1)",
                received_at="received_at",
            )
