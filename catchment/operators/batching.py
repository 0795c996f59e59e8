"""Operators for splitting ordered records into delivery batches."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from catchment.errors import SettingError
from catchment.operators.joins import lookup_join
from catchment.operators.ordered import SPAN_COLUMN, OrderedGroups, join_span_summary


def assign_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch_size: int = 1000
) -> DataFrame:
    """Add zero-based `batch_no` and `batch_index`, splitting each group into batches of up to `batch_size` rows."""
    _require_positive(batch_size)
    numbered = OrderedGroups(df, keys, order_by).numbered("_row")
    return numbered.selectExpr(
        "* EXCEPT (_row)",
        f"(_row - 1) DIV {batch_size} AS batch_no",
        f"int(pmod(_row - 1, {batch_size})) AS batch_index",
    )


def assign_batches_with_size(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch_size: int = 1000
) -> DataFrame:
    """Apply `assign_batches` and add each batch's row count as `batch_rows`. The keys must not be null."""
    totals = df.groupBy(*keys).agg(count("*").alias("_total"))
    assigned = lookup_join(assign_batches(df, keys, order_by, batch_size), totals, keys)
    return assigned.selectExpr(
        "* EXCEPT (_total)",
        f"int(least({batch_size}, _total - batch_no * {batch_size})) AS batch_rows",
    )


def build_json_batches(
    df: DataFrame, keys: Sequence[str], position_col: str, batch_size: int = 1000
) -> DataFrame:
    """Aggregate the JSON objects in `value` into one array per batch, with its record count and first/last position."""
    batches = assign_batches(df, keys, [position_col], batch_size).groupBy(
        *keys, "batch_no"
    )
    collected = batches.agg(
        sort_array(collect_list(struct("batch_index", position_col, "value"))).alias(
            "members"
        )
    )
    return collected.selectExpr(
        "* EXCEPT (members)",
        "bigint(size(members)) AS records",
        f"members[0].{position_col} AS first",
        f"element_at(members, -1).{position_col} AS last",
        "concat('[', array_join(members.value, ','), ']') AS json_line",
    )


def compute_batch_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    max_records: int,
    max_bytes: int,
) -> DataFrame:
    """Batch records in order, closing each batch after the record that reaches `max_records` or `max_bytes`.

    Returns the keys with `batch_no`, `records`, `bytes`, `closed_by`, `first` and `last`. The latter two
    are the values of the final `order_by` column for the batch's first and last record.

    A batch boundary depends on all preceding records, but a span's first new batch must start within
    its first `max_records` records. Each span of a large group therefore precomputes its end state for
    every candidate start. These small summaries are scanned in order, then all spans are split in parallel.
    """
    _require_positive(max_records, max_bytes)
    limits = _Limits(max_records, max_bytes)
    groups = OrderedGroups(df.select(*keys, *order_by, size_col), keys, order_by)
    spans = groups.rows
    if groups.is_split:
        spans = join_span_summary(
            spans, _compute_open_batches(groups, order_by, size_col, limits)
        )
    order_type = spans.schema[order_by[-1]].dataType.simpleString()
    batch_schema = _span_schema(
        groups,
        f"batch_no bigint, records bigint, bytes bigint, first {order_type}, last {order_type}",
    )

    def split_span(span: pa.Table) -> pa.Table:
        state_cols = [name for name in _OpenBatch._fields if name in span.column_names]
        open_batch = _OpenBatch(*(span[name][0].as_py() or 0 for name in state_cols))
        sorted_span = _sorted(span, order_by, size_col)
        sizes = sorted_span[size_col].to_numpy()
        order_values = sorted_span[order_by[-1]]
        starts = limits.starts(open_batch, sizes)
        ends = np.append(starts[1:], len(sizes))
        partial_batches = {
            "batch_no": open_batch.open_no + np.arange(len(starts)),
            "records": ends - starts,
            "bytes": np.add.reduceat(sizes, starts),
            "first": order_values.take(starts),
            "last": order_values.take(ends - 1),
        }
        return _with_span_keys(span, keys, partial_batches)

    batches = spans.groupBy(*keys, SPAN_COLUMN).applyInArrow(split_span, batch_schema)
    if groups.is_split:
        batches = batches.groupBy(*keys, "batch_no").agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
            min_by("first", zeroifnull(SPAN_COLUMN)).alias("first"),
            max_by("last", zeroifnull(SPAN_COLUMN)).alias("last"),
        )
    reason = f"CASE WHEN records >= {max_records} THEN 'records' WHEN bytes >= {max_bytes} THEN 'bytes' ELSE 'end' END"
    return batches.drop(SPAN_COLUMN).withColumn("closed_by", expr(reason))


def _compute_open_batches(
    groups: OrderedGroups, order_by: Sequence[str], size_col: str, limits: "_Limits"
) -> DataFrame:
    """Compute the state of the open batch at the start of each span."""
    keys = groups.keys

    def summarize_span(span: pa.Table) -> pa.Table:
        sizes = _sorted(span, order_by, size_col)[size_col].to_numpy()
        return _with_span_keys(
            span,
            keys,
            {
                "head": [sizes[: limits.records]],
                "outcomes": [limits.outcomes(sizes).ravel()],
            },
        )

    def propagate_state(group: pa.Table) -> pa.Table:
        group = group.sort_by(SPAN_COLUMN)
        open_batch = _OpenBatch()
        open_batches = []
        for head_sizes, outcomes in zip(group["head"], group["outcomes"]):
            open_batches.append(open_batch._asdict())
            open_batch = limits.after(
                open_batch,
                head_sizes.values.to_numpy(),
                outcomes.values.to_numpy().reshape(-1, 3),
            )
        return pa.Table.from_pylist(open_batches).append_column(
            SPAN_COLUMN, group[SPAN_COLUMN]
        )

    summary_schema = _span_schema(groups, "head array<bigint>, outcomes array<bigint>")
    summaries = groups.split_rows.groupBy(*keys, SPAN_COLUMN).applyInArrow(
        summarize_span, summary_schema
    )
    return summaries.groupBy(*keys).applyInArrow(
        propagate_state,
        ", ".join(f"{n} bigint" for n in (*_OpenBatch._fields, SPAN_COLUMN)),
    )


def _span_schema(groups: OrderedGroups, ddl: str) -> StructType:
    return StructType(
        [groups.rows.schema[name] for name in (*groups.keys, SPAN_COLUMN)]
        + StructType.fromDDL(ddl).fields
    )


def _sorted(span: pa.Table, order_by: Sequence[str], size_col: str) -> pa.Table:
    return (
        span.select([*order_by, size_col])
        .combine_chunks()
        .sort_by([(name, "ascending") for name in order_by])
    )


def _with_span_keys(span: pa.Table, keys: Sequence[str], columns: dict) -> pa.Table:
    """Build a table from `columns`, adding the group keys and span number to every row."""
    first_row = np.zeros(len(next(iter(columns.values()))), np.int64)
    return pa.table(
        {name: span[name].slice(0, 1).take(first_row) for name in (*keys, SPAN_COLUMN)}
        | columns
    )


class _OpenBatch(NamedTuple):
    """State of the open batch at the start of a span."""

    open_no: int = 0
    open_records: int = 0
    open_bytes: int = 0


class _Limits(NamedTuple):
    records: int
    bytes: int

    def first_close(self, open_batch: _OpenBatch, sizes: np.ndarray) -> int:
        """Return the number of records needed to close the open batch, or more than `len(sizes)` if it stays open."""
        count_by_bytes = (
            np.searchsorted(
                np.cumsum(sizes[: self.records]), self.bytes - open_batch.open_bytes
            )
            + 1
        )
        return int(min(self.records - open_batch.open_records, count_by_bytes))

    def next_starts(self, sizes: np.ndarray) -> np.ndarray:
        """Map each candidate batch start, including the end position, to the start of the next batch."""
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return np.minimum(
            np.arange(len(offsets)) + self.records,
            np.searchsorted(offsets, offsets + self.bytes),
        )

    def starts(self, open_batch: _OpenBatch, sizes: np.ndarray) -> np.ndarray:
        """Return the start position of each full or partial batch in the span."""
        next_starts = self.next_starts(sizes)
        position = self.first_close(open_batch, sizes)
        starts = [0]
        while position < len(sizes):
            starts.append(position)
            position = next_starts[position]
        return np.array(starts, np.int64)

    def outcomes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the span's end state (closed batches, open records, open bytes) for each candidate first start."""
        next_starts = self.next_starts(sizes)
        n_records = len(sizes)
        positions = np.arange(min(self.records, n_records) + 1)
        n_closed = np.zeros_like(positions)
        while (can_close := next_starts[positions] <= n_records).any():
            positions = np.where(can_close, next_starts[positions], positions)
            n_closed += can_close
        remaining_bytes = np.concatenate([np.cumsum(sizes[::-1])[::-1], [0]])
        return np.column_stack(
            [n_closed, n_records - positions, remaining_bytes[positions]]
        )

    def after(
        self, open_batch: _OpenBatch, head_sizes: np.ndarray, outcomes: np.ndarray
    ) -> _OpenBatch:
        """Return the open batch at the end of a span, given its leading record sizes and precomputed `outcomes`."""
        n_needed = self.first_close(open_batch, head_sizes)
        if n_needed > len(head_sizes):
            return _OpenBatch(
                open_batch.open_no,
                open_batch.open_records + len(head_sizes),
                open_batch.open_bytes + int(head_sizes.sum()),
            )
        n_closed, open_records, open_bytes = map(int, outcomes[n_needed])
        return _OpenBatch(open_batch.open_no + 1 + n_closed, open_records, open_bytes)


def _require_positive(*limits: int) -> None:
    if min(limits) < 1:
        raise SettingError("batch limits must be at least 1")
