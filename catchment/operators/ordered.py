"""Row numbers and previous/next non-null values within ordered groups of any size.

A plain window processes a whole group in one task. To handle skew, a large group is split into *spans*
of consecutive rows at sampled split points. The window runs per span, and a summary with one row per
span carries state across span boundaries. Sampling only affects load balancing, never the result,
and span assignment is a pure function of the row, so a retried task sees the same rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from catchment.functions.columns import prevent_inlining, quoted
from catchment.session import cached, is_small

SPAN_COLUMN = "_span"
SPAN_ROWS_CONF_KEY = "spark.catchment.rowsPerSpan"
DEFAULT_SPAN_ROWS = 50_000

# Approximate cap on split points, beyond which spans get larger. This bounds every broadcast in this module.
MAX_SPLIT_POINTS = 50_000
_SAMPLES_PER_SPAN = 16
_SPAN_END_COLUMNS = (SPAN_COLUMN, "_earlier", "_end", "_is_last")


class OrderedGroups:
    """A DataFrame grouped by `keys` and sorted by `order_by`, which must be unique within each group.

    The `rows` attribute adds `SPAN_COLUMN`, which is null for groups that were not split. Span IDs increase
    within a group and are unique across groups. `split_rows` contains only the rows that have a span ID.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = [quoted(name) for name in order_by]
        split_points = None if is_small(df) else self._cut_points(df)
        self.is_split = split_points is not None
        if self.is_split:
            with_spans_df = self._with_spans(df, split_points)
            self.rows = with_spans_df.drop("_first_span")
            self.split_rows = with_spans_df.filter("_first_span IS NOT NULL").drop(
                "_first_span"
            )
        else:
            self.rows = df.withColumn(SPAN_COLUMN, expr("bigint(NULL)"))
            self.split_rows = None

    def numbered(self, output_col: str, needed_from: Column | None = None) -> DataFrame:
        """Add a 1-based row number within each group.

        With `needed_from`, spans that end below that row number are pruned before the shuffle, except
        for each group's last span. A read that resumes near the end of a table then sorts only the tail.
        """
        if not self.is_split:
            return self.rows.withColumn(output_col, self._number_in_span()).drop(
                SPAN_COLUMN
            )
        df = self._with_span_ends()
        if needed_from is not None:
            df = df.filter(
                isnull(SPAN_COLUMN) | col("_is_last") | (col("_end") >= needed_from)
            )
        return df.withColumn(
            output_col, self._number_in_span() + zeroifnull("_earlier")
        ).drop(*_SPAN_END_COLUMNS)

    def between(self, lower: Column, upper: Column) -> DataFrame:
        """Return the rows whose row number within their group is in the range (`lower`, `upper`].

        For a large group, only the two boundary spans are shuffled and sorted.
        """
        in_range = (col("_number") > lower) & (col("_number") <= upper)
        if not self.is_split:
            return self.numbered("_number").filter(in_range).drop("_number")
        df = self._with_span_ends()
        offset = col("_earlier")
        end = col("_end")
        inside = (offset >= lower) & (end <= upper)
        outside = (end <= lower) | (offset >= upper)
        candidates_df = df.filter(offset.isNull() | ~(inside | outside))
        numbered_df = candidates_df.withColumn(
            "_number", self._number_in_span() + zeroifnull(offset)
        )
        return (
            df.filter(inside)
            .union(numbered_df.filter(in_range).drop("_number"))
            .drop(*_SPAN_END_COLUMNS)
        )

    def with_previous(self, output_col: str, value: Column) -> DataFrame:
        """Add the previous non-null `value` within the group, like `lag` ignoring nulls."""
        return self._with_nearest(output_col, value, asc, max_by)

    def with_next(self, output_col: str, value: Column) -> DataFrame:
        """Add the next non-null `value` within the group, like `lead` ignoring nulls."""
        return self._with_nearest(output_col, value, desc, min_by)

    def _number_in_span(self) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*self.keys, SPAN_COLUMN).orderBy(*self.order))
            .cast("bigint")
        )

    def _with_span_ends(self) -> DataFrame:
        """Add each span's start and end row offsets within its group, and a flag for the group's last span."""
        window = Window.partitionBy(*self.keys).orderBy(SPAN_COLUMN)
        end = F.sum("count").over(window)
        counts_df = self.split_rows.groupBy(SPAN_COLUMN, *self.keys).count()
        bounds_df = counts_df.select(
            SPAN_COLUMN,
            end - col("count"),
            end,
            lead(SPAN_COLUMN).over(window).isNull(),
        )
        return join_span_summary(self.rows, bounds_df.toDF(*_SPAN_END_COLUMNS))

    def _with_nearest(
        self, output_col: str, value: Column, sort_fn, agg_fn
    ) -> DataFrame:
        span_window = _preceding_rows_window(
            [*self.keys, SPAN_COLUMN], [sort_fn(column) for column in self.order]
        )
        df = self.rows.withColumn(
            output_col, last(value, ignorenulls=True).over(span_window)
        )
        if not self.is_split:
            return df.drop(SPAN_COLUMN)
        boundary_value = agg_fn(value, when(value.isNotNull(), struct(*self.order)))
        boundaries_df = self.split_rows.groupBy(SPAN_COLUMN, *self.keys).agg(
            boundary_value.alias("_edge")
        )
        fill_value = last("_edge", ignorenulls=True).over(
            _preceding_rows_window(self.keys, [sort_fn(SPAN_COLUMN)])
        )
        df = join_span_summary(
            df, boundaries_df.select(SPAN_COLUMN, fill_value.alias("_carried"))
        )
        return df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
            SPAN_COLUMN, "_carried"
        )

    def _cut_points(self, df: DataFrame) -> pa.Table | None:
        """Return the groups to split with their sorted split points (`_cuts`), or None if there are none."""
        rows_per_span = int(
            df.sparkSession.conf.get(SPAN_ROWS_CONF_KEY, str(DEFAULT_SPAN_ROWS))
        )
        stride = min(_SAMPLES_PER_SPAN, rows_per_span)
        sort_keys_df = df.select(*self.keys, struct(*self.order).alias("_place"))
        with cached(sort_keys_df.sample(stride / rows_per_span, seed=1)) as sample_df:
            sample_count = sample_df.count()
            if sample_count <= stride:
                return None
            capped_df = sample_df.sample(
                min(1.0, MAX_SPLIT_POINTS * stride / sample_count), seed=2
            )
            splits_sql = f"filter(sort_array(collect_list(_place)), (place, i) -> i > 0 AND pmod(i, {stride}) = 0)"
            split_points = (
                capped_df.groupBy(*self.keys)
                .agg(expr(splits_sql).alias("_cuts"))
                .filter("size(_cuts) > 0")
                .toArrow()
            )
        return split_points if split_points.num_rows else None

    def _with_spans(self, df: DataFrame, split_points: pa.Table) -> DataFrame:
        """Assign span IDs by binary search over the split points, unrolled so that Spark can compile it."""
        span_counts = (
            pc.list_value_length(split_points["_cuts"]).to_numpy().astype(np.int64) + 1
        )
        span_lookup = split_points.append_column(
            "_first_span", pa.array(np.cumsum(span_counts) - span_counts)
        )
        key_aliases = {key: f"_key{index}" for index, key in enumerate(self.keys)}
        lookup_df = df.sparkSession.createDataFrame(span_lookup).withColumnsRenamed(
            key_aliases
        )
        join_condition = expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
        )
        df = df.join(broadcast(lookup_df), join_condition, "left")
        df = df.withColumns({"_place": struct(*self.order), SPAN_COLUMN: lit(0)})
        for bit in reversed(range(int(span_counts.max() - 1).bit_length())):
            probe = f"{SPAN_COLUMN} + {2**bit}"
            df = df.withColumn(
                SPAN_COLUMN,
                expr(f"if(get(_cuts, {probe} - 1) <= _place, {probe}, {SPAN_COLUMN})"),
            )
        # Each step references the previous one three times, so a pushed-down filter would triple in size per step.
        span_id = prevent_inlining(expr(f"_first_span + {SPAN_COLUMN}"))
        return df.withColumn(SPAN_COLUMN, span_id).drop(
            "_cuts", "_place", *key_aliases.values()
        )


def join_span_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Broadcast join a summary with one row per span. There are at most two spans per split point."""
    return df.join(broadcast(summary_df), SPAN_COLUMN, "left")


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[Column]):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
