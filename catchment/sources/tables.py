"""Incremental table sources that read the rows added since the last pass, tracked by row count or key."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    map_from_arrays,
    md5,
    struct,
    to_json,
)

from catchment.functions.columns import quoted
from catchment.functions.json_text import JSON_OPTIONS
from catchment.functions.values import as_text
from catchment.operators.coercion import HintType, apply_hints
from catchment.operators.encodings import normalise_encoding
from catchment.operators.joins import lookup_join
from catchment.operators.ordered import OrderedGroups
from catchment.session import create_local_df
from catchment.sources.base import PullSource
from catchment.sources.marks import (
    build_watermark_plan,
    filter_by_watermark_plan,
    get_planned_resources,
    get_watermark_codec,
)
from catchment.sources.table_sets import TableSet
from catchment.storage.ledger import build_key_plan, with_saved_offset

# Optional row number column that a query template may add. It is excluded from the delivered data.
ROW_NUMBER_COLUMN = "INCREMENTAL"


def get_table_statuses(
    df: DataFrame, requested_tables: Sequence[str], saved_offsets: DataFrame
) -> DataFrame:
    """Compare the source tables (`df` grouped by `tbl_name`) with the requested tables and saved row counts.

    Each requested or existing table gets the status 'not_requested', 'missing', 'pending' or 'done'.
    """
    requested_df = create_local_df(
        df.sparkSession,
        [(name, 0) for name in requested_tables],
        "tbl_name string, row_count bigint",
    )
    counts_df = (
        df.selectExpr("tbl_name", "1L AS row_count")
        .union(requested_df)
        .groupBy("tbl_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("min(row_count) = 0 AS requested"),
        )
    )
    status_sql = """CASE WHEN NOT requested THEN 'not_requested' WHEN row_count = 0 THEN 'missing'
        WHEN saved_offset < row_count THEN 'pending' ELSE 'done' END"""
    return with_saved_offset(counts_df, saved_offsets, "tbl_name").selectExpr(
        "tbl_name",
        "row_count",
        "saved_offset",
        f"{status_sql} AS status",
        "if(status = 'pending', row_count - saved_offset, 0) AS pending_rows",
    )


@dataclass(frozen=True)
class TableSource(PullSource):
    """Base source that emits each table row as a message, cast according to `hints`. Warns about missing tables."""

    tables: TableSet
    names: Iterable[str]
    _: KW_ONLY
    hints: Mapping[str, HintType] = field(default_factory=dict)
    encoding: str = "UTF-8"

    def warnings(self, plan: DataFrame) -> list[str]:
        planned_tables = self._planned(plan)
        return [
            f"the table {name} is missing or empty"
            for name in self.names
            if name not in planned_tables
        ]

    def _planned(self, plan: DataFrame) -> dict:
        """Collect the plan into a dict keyed by table name. The plan has at most one row per table in `names`."""
        return {row.resource_name: row for row in plan.collect()}

    def _as_records(self, dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
        """Convert rows to records. Messages are structs, or string maps if the table schemas differ."""

        def to_records(df: DataFrame) -> DataFrame:
            data_columns = [
                name
                for name in df.columns
                if name != "tbl_name" and name.upper() != ROW_NUMBER_COLUMN
            ]
            df = normalise_encoding(df, self.encoding, data_columns)
            if self.hints:
                df = apply_hints(df, self.hints, keep_nulls=True)
            message = struct(*map(quoted, data_columns))
            if len(dfs) > 1:
                string_values = [
                    as_text(col(quoted(name)), df.schema[name].dataType)
                    for name in data_columns
                ]
                message = map_from_arrays(lit(data_columns), array(*string_values))
            key_columns = [
                col(quoted(key)).cast("bigint").alias(name)
                for key in keys
                for name in (key, "_key")
            ]
            return df.select("tbl_name", *key_columns, message.alias("message"))

        return reduce(DataFrame.union, map(to_records, dfs))


@dataclass(frozen=True)
class RowsAfterKey(TableSource):
    """Reads rows whose integer `key` exceeds the highest key delivered. Gaps in the keys do not cause data loss."""

    key: str

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        return build_key_plan(
            self.tables.extents(list(self.names), self.key), saved_offsets
        )

    def read(self, plan: DataFrame) -> DataFrame:
        ranges = {
            name: (row.from_key, row.last_key)
            for name, row in self._planned(plan).items()
        }
        return self._as_records(self.tables.key_ranges(ranges, self.key), self.key)

    def all_records(self) -> DataFrame:
        """Read the full tables as raw records, ignoring saved offsets."""
        return self._as_records(self.tables.rows(list(self.names), self.key), self.key)


@dataclass(frozen=True)
class RowsAfterCount(RowsAfterKey):
    """Reads rows after the saved row count, ordered by the unique integer `key`.

    If only a count is saved, the keys are ranked to find the key at that offset. The pass then also saves its
    last key, and later passes resume from it. Rows are read by key range, without a shuffle.
    """

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        names = list(self.names)
        key_offsets = saved_offsets.filter(
            col("resource_name").isin(names) & (col("memo") == self.key)
        )
        resumed_tables = [
            row.resource_name for row in key_offsets.select("resource_name").collect()
        ]
        plan = self._from_counts(
            [name for name in names if name not in resumed_tables], saved_offsets
        )
        if resumed_tables:
            plan = plan.unionByName(
                build_key_plan(
                    self.tables.extents(resumed_tables, self.key), key_offsets
                ),
                allowMissingColumns=True,
            )
        return plan.withColumn("memo", lit(self.key))

    def _from_counts(self, names: list[str], saved_offsets: DataFrame) -> DataFrame:
        keys_df = self.tables.keys(names, self.key).withColumnRenamed(
            "tbl_name", "resource_name"
        )
        return (
            OrderedGroups(
                with_saved_offset(keys_df, saved_offsets, "resource_name"),
                ["resource_name"],
                ["key"],
            )
            .numbered("row_no", col("saved_offset"))
            .groupBy("resource_name")
            .agg(
                expr("max(saved_offset) AS from_offset"),
                expr("greatest(max(row_no), max(saved_offset)) AS read_offset"),
                expr("max(key) FILTER (WHERE row_no <= saved_offset) AS from_key"),
                expr("max(key) AS last_key"),
            )
        )


@dataclass(frozen=True)
class KeylessRows(TableSource):
    """Reads new rows from tables without a unique key, preserving duplicates.

    If the first `order` column is an integer, date or timestamp, it is used as a watermark and must not
    decrease as rows are added. The ledger then counts only the rows where it is at its maximum or null.
    Otherwise the ledger keeps a count for every distinct row.
    """

    order: Sequence[str] = ()

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        table_offsets = saved_offsets.filter(
            col("resource_name").isin(list(self.names))
        )
        dfs = self._marked(
            dict(table_offsets.select("resource_name", "last_key").collect())
        )
        watermark_dfs = [df.select("_resource", "_mark", "_identity") for df in dfs]
        return build_watermark_plan(
            reduce(DataFrame.union, watermark_dfs), saved_offsets
        )

    def read(self, plan: DataFrame) -> DataFrame:
        dfs = self._marked(
            {name: row.from_key for name, row in self._planned(plan).items()}
        )
        return self._as_records([filter_by_watermark_plan(df, plan) for df in dfs])

    def _planned(self, plan: DataFrame) -> dict:
        return super()._planned(get_planned_resources(plan))

    def _marked(
        self, saved_watermarks: Mapping[str, int | None]
    ) -> Iterator[DataFrame]:
        """Yield DataFrames with watermark columns added, starting at the lowest saved watermark across the tables.

        The bound is a literal to allow predicate pushdown.
        """
        names = list(self.names)
        column = next(iter(self.order), None)
        lower_bounds = (
            [
                saved_watermarks.get(name)
                for name in self.tables.names()
                if name in names
            ]
            if saved_watermarks
            else []
        )
        for df in self.tables.rows(names, column):
            watermark = lit(None).cast("bigint")
            if codec := column and get_watermark_codec(df.schema[column].dataType):
                watermark = codec.mark(value := col(quoted(column)))
                if lower_bounds and None not in lower_bounds:
                    df = df.filter(
                        value.isNull() | (value >= codec.value(lit(min(lower_bounds))))
                    )
            row_hash = md5(to_json(struct(*map(quoted, df.columns)), JSON_OPTIONS))
            yield df.withColumns(
                {
                    "_resource": col("tbl_name"),
                    "_mark": watermark,
                    "_identity": row_hash,
                }
            )


def filter_by_count_plan(
    df: DataFrame, resource_column: str, order_by: Sequence[str], plan: DataFrame
) -> DataFrame:
    """Return the rows covered by a plan from `build_count_plan`."""
    ordered_groups = _group_with_offset_ranges(df, resource_column, order_by, plan)
    return ordered_groups.between(col("_skipped"), col("_total")).drop(
        "_skipped", "_total"
    )


def number_planned_rows(
    df: DataFrame, resource_column: str, order_by: Sequence[str], plan: DataFrame
) -> DataFrame:
    """Filter like `filter_by_count_plan` and add `row_no` and the per-resource `row_total`. Requires a sort."""
    numbered_df = _group_with_offset_ranges(
        df, resource_column, order_by, plan
    ).numbered("row_no", col("_skipped"))
    planned_df = numbered_df.filter("row_no > _skipped AND row_no <= _total")
    return planned_df.drop("_skipped").withColumnRenamed("_total", "row_total")


def _group_with_offset_ranges(
    df: DataFrame, resource_column: str, order_by: Sequence[str], plan: DataFrame
) -> OrderedGroups:
    ranges_df = plan.filter("from_offset < read_offset").select(
        "resource_name", "from_offset", "read_offset"
    )
    pending_df = lookup_join(
        df,
        ranges_df.toDF(resource_column, "_skipped", "_total"),
        [resource_column],
        "inner",
    )
    return OrderedGroups(pending_df, [resource_column], order_by)
