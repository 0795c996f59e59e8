"""Slice tables by key, row number or time for resumable or parallel reads."""

import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from catchment.errors import SettingError
from catchment.functions.columns import prevent_inlining
from catchment.operators.ordered import OrderedGroups
from catchment.storage.ledger import with_saved_offset


def slice_by_key(
    df: DataFrame, key: str, start: int, width: int, include_end: bool = False
) -> DataFrame:
    """Return rows with a key from `start` to `start + width`. The end is exclusive by default to avoid duplicates."""
    column = col(key)
    return df.filter(
        (column >= start)
        & (column <= start + width if include_end else column < start + width)
    )


def slice_by_row_number(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int | None = None
) -> DataFrame:
    """Skip `offset` rows in `order_by` order and return the next `limit` rows, or all remaining rows.

    Unlike `offset().limit()`, this does not pass the skipped rows through a single task.
    """
    single_group = OrderedGroups(
        df.withColumn("_table", prevent_inlining(lit(0))), ["_table"], order_by
    )
    end = sys.maxsize if limit is None else offset + limit
    return single_group.between(lit(offset), lit(end)).drop("_table")


def slice_by_time(
    df: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows with a non-null `time_col` between `start` and `end`, inclusive. None means unbounded."""
    df = df.filter(isnotnull(time_col))
    df = df if start is None else df.filter(col(time_col) >= start)
    return df if end is None else df.filter(col(time_col) <= end)


def key_ranges(df: DataFrame, key: str, width: int) -> DataFrame:
    """Summarize the non-empty half-open ranges of an integer key, each starting at a multiple of `width`.

    `boundary_rows` counts the rows on a range's lower bound, which closed ranges would read twice.
    """
    if width < 1:
        raise SettingError("the range width must be at least 1")
    keys_df = df.select(col(key).cast("bigint").alias("key"))
    ranges = keys_df.selectExpr(
        "key", f"key - pmod(key, {width}) AS range_start"
    ).groupBy("range_start")
    return ranges.agg(
        expr(f"range_start + {width} AS range_end"),
        expr("count(*) AS row_count"),
        expr("min(key) AS min_key"),
        expr("max(key) AS max_key"),
        expr("count_if(key = range_start) AS boundary_rows"),
    )


def paginate_unread_rows(
    df: DataFrame, offsets_df: DataFrame, table: str, key: str, page_size: int = 100
) -> DataFrame:
    """Return the bounds of each page of `page_size` rows after each table's saved offset, in key order."""
    if page_size < 1:
        raise SettingError("the page length must be at least 1")
    groups = OrderedGroups(
        with_saved_offset(df.select(table, key), offsets_df, table), [table], [key]
    )
    unread_df = groups.numbered("row_no", col("saved_offset")).filter(
        "row_no > saved_offset"
    )
    return unread_df.groupBy(
        table, expr(f"(row_no - saved_offset - 1) DIV {page_size}").alias("page_no")
    ).agg(
        expr("min(row_no) - 1 AS start_offset"),
        expr("count(*) AS row_count"),
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
    )
