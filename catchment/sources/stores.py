"""Incremental sources for NoSQL stores.

Each source selects the new records from `entries`, which follows the `store_entries` schema and comes
from the store's Spark connector or an export.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    rlike,
    struct,
    timestamp_micros,
    to_json,
    try_multiply,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from catchment.errors import SettingError
from catchment.functions.columns import prevent_inlining, quoted
from catchment.functions.json_text import (
    JSON_OPTIONS,
    to_compact_json,
    parse_json_object,
)
from catchment.functions.text import glob_to_regex
from catchment.functions.times import parse_utc_timestamp
from catchment.operators.coercion import flatten_columns
from catchment.operators.documents import document_to_json, parse_json_documents
from catchment.operators.envelope import reject
from catchment.operators.joins import lookup_join
from catchment.operators.slices import slice_by_time
from catchment.sources.base import PullSource
from catchment.sources.marks import build_watermark_plan, filter_by_watermark_plan
from catchment.sources.tables import number_planned_rows, filter_by_count_plan
from catchment.storage.ledger import build_count_plan

KEY_TYPES = ("string", "list", "set", "hash", "zset")
UNKNOWN_TYPE = "unknown_type"
NO_OFFSET_KEY = "no_offset_key"

# Microseconds per unit for each epoch-based time format.
_MICROS_PER_EPOCH_UNIT = {"epoch_seconds": 1_000_000, "epoch_millis": 1_000}
TIME_KINDS = ("date", *_MICROS_PER_EPOCH_UNIT)


def documents_to_entries(documents: DataFrame, container: str, key: str) -> DataFrame:
    """Convert typed documents from a store's Spark connector to the `store_entries` format.

    The typed fields are also kept in `document` so that filters on them can be pushed down to the store.
    """
    return documents.select(
        col(key).cast("string").alias("entry_key"),
        lit(container).alias("container"),
        lit("document").alias("entry_type"),
        to_compact_json(struct(*flatten_columns(documents))).alias("text_value"),
        struct(*map(quoted, documents.columns)).alias("document"),
    )


@dataclass(frozen=True)
class StoreSource(PullSource):
    """Base source for the entries in `containers` (collections, indexes, tables or keyspaces); None selects all.

    `entries` may be a callable that takes the container names, in which case it is called again on every pass.
    """

    entries: DataFrame | Callable[[list[str]], DataFrame]
    containers: Iterable[str] | None

    def warnings(self, plan: DataFrame) -> list[str]:
        missing = [name for name in self.containers or () if self._of([name]).isEmpty()]
        return [f"the container {name} is missing or empty" for name in missing]

    def _of(self, names: list[str]) -> DataFrame:
        return (
            self.entries(names)
            if callable(self.entries)
            else self.entries.filter(col("container").isin(names))
        )

    def _entries(self, *columns: str) -> DataFrame:
        return (
            self.entries if self.containers is None else self._of(list(self.containers))
        ).selectExpr(*columns)

    def _documents(self) -> DataFrame:
        return self._entries("container", "entry_key", "text_value AS message")


@dataclass(frozen=True)
class NewDocuments(StoreSource):
    """Reads a collection's documents after the saved count, in key order, as flat JSON objects."""

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        return build_count_plan(self._documents(), "container", saved_offsets)

    def read(self, plan: DataFrame) -> DataFrame:
        new_documents = filter_by_count_plan(
            self._documents(), "container", ["entry_key"], plan
        )
        return parse_json_documents(new_documents, "message")

    def finish(self, records: DataFrame) -> DataFrame:
        return _with_message(records, document_to_json(col("fields"), flat=True))


@dataclass(frozen=True)
class IndexTimeRange(StoreSource):
    """Reads an index's documents with `time_field` between `start` and `end`, resuming from the saved hit count."""

    time_field: str
    time_kind: str = "date"
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.time_kind not in TIME_KINDS:
            raise SettingError(
                f"unknown kind of time field {self.time_kind!r}; choose from {TIME_KINDS}"
            )

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        return build_count_plan(self._hits(), "container", saved_offsets)

    def read(self, plan: DataFrame) -> DataFrame:
        hits = number_planned_rows(
            self._hits(), "container", ["doc_time", "entry_key"], plan
        )
        return hits.withColumnsRenamed({"row_no": "hit_no", "row_total": "range_total"})

    def _hits(self) -> DataFrame:
        entries = self._entries("*").withColumnRenamed("text_value", "message")
        if (
            "document" in entries.columns
            and self.time_field in entries.schema["document"].dataType.names
        ):
            value = col("document")[self.time_field]
            field = entries.schema["document"].dataType[self.time_field]
            entries, timestamp = self._asked_of_store(entries, value, field.dataType)
        else:
            timestamp = self._time_of(
                _document_field(
                    self.time_field, "string" if self.time_kind == "date" else "bigint"
                )
            )
        timestamped_df = entries.select(
            "container",
            "entry_key",
            "message",
            prevent_inlining(timestamp).alias("doc_time"),
        )
        return slice_by_time(timestamped_df, "doc_time", self.start, self.end)

    def _asked_of_store(
        self, entries: DataFrame, value: Column, data_type: DataType
    ) -> tuple[DataFrame, Column]:
        """Return the entries within the time range, and the time field as a timestamp.

        The bounds are compared in the field's native type so that connectors can push the filters down.
        """
        is_timestamp = isinstance(data_type, TimestampType)

        def to_bound_literal(dt: datetime) -> Column:
            if is_timestamp:
                return lit(dt)
            if isinstance(data_type, NumericType) and self.time_kind != "date":
                return lit(
                    int(dt.timestamp() * 1_000_000)
                    // _MICROS_PER_EPOCH_UNIT[self.time_kind]
                )
            return lit(f"{dt.astimezone(UTC):%Y-%m-%d %H:%M:%S}").try_cast(data_type)

        if self.start is not None:
            entries = entries.filter(value >= to_bound_literal(self.start))
        if self.end is not None:
            entries = entries.filter(value <= to_bound_literal(self.end))
        if isinstance(data_type, (DateType, TimestampNTZType)):
            return entries, concat(
                value.cast("timestamp_ntz").cast("string"), lit("Z")
            ).cast("timestamp")
        return entries, value if is_timestamp else self._time_of(value)

    def _time_of(self, value: Column) -> Column:
        if self.time_kind == "date":
            return parse_utc_timestamp(value)
        return timestamp_micros(
            try_multiply(
                value.try_cast("bigint"), lit(_MICROS_PER_EPOCH_UNIT[self.time_kind])
            )
        )


@dataclass(frozen=True)
class IndexAfterKey(StoreSource):
    """Reads an index incrementally by `offset_key`, a non-decreasing integer field that need not be unique.

    Each document missing the field is rejected once.
    """

    offset_key: str

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        return build_watermark_plan(self._marked(), saved_offsets)

    def read(self, plan: DataFrame) -> DataFrame:
        return reject(
            filter_by_watermark_plan(self._marked(), plan),
            isnull("doc_key"),
            NO_OFFSET_KEY,
        )

    def _marked(self) -> DataFrame:
        keyed_df = self._documents().withColumn(
            "doc_key", prevent_inlining(_document_field(self.offset_key, "bigint"))
        )
        return keyed_df.selectExpr(
            "*", "container AS _resource", "doc_key AS _mark", "entry_key AS _identity"
        )


@dataclass(frozen=True)
class IndexRescan(StoreSource):
    """Reads all documents, unparsed, from each index whose document count exceeds its saved count."""

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        return build_count_plan(self._documents(), "container", saved_offsets).filter(
            "from_offset < read_offset"
        )

    def read(self, plan: DataFrame) -> DataFrame:
        doc_counts_df = plan.selectExpr(
            "resource_name AS container", "read_offset AS doc_count"
        )
        return lookup_join(self._documents(), doc_counts_df, ["container"], "inner")


def build_index_source(
    entries: DataFrame,
    indexes: Iterable[str] | None,
    *,
    time_field: str | None = None,
    time_kind: str = "date",
    start: datetime | None = None,
    end: datetime | None = None,
    offset_key: str | None = None,
) -> StoreSource:
    """Build a search index source. In order of precedence, it uses a time range, an offset key or a full scan."""
    if time_field:
        return IndexTimeRange(entries, indexes, time_field, time_kind, start, end)
    return (
        IndexAfterKey(entries, indexes, offset_key)
        if offset_key
        else IndexRescan(entries, indexes)
    )


def _document_field(name: str, data_type: str) -> Column:
    return parse_json_object("message", f"{quoted(name)}: {data_type}")[name]


@dataclass(frozen=True)
class UnseenRows(StoreSource):
    """Reads wide-column table rows whose key is not yet in the ledger, as {key: ['column=value']}."""

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        keys_df = self._entries("entry_key AS resource_name", "1 AS read_offset")
        return lookup_join(
            keys_df,
            saved_offsets.select("resource_name"),
            ["resource_name"],
            "left_anti",
        )

    def read(self, plan: DataFrame) -> DataFrame:
        cell_sql = "(ifnull(m.field_name, '') AS name, ifnull(m.item, '') AS value)"
        df = _filter_planned_keys(
            self._entries("container", "entry_key", "members"), plan
        )
        return df.selectExpr(
            "container",
            "entry_key",
            f"transform(ifnull(members, array()), m -> {cell_sql}) AS fields",
        )

    def finish(self, records: DataFrame) -> DataFrame:
        cells_sql = (
            "sort_array(transform(fields, cell -> concat(cell.name, '=', cell.value)))"
        )
        return _with_message(records, expr(f"map(entry_key, {cells_sql})"))


@dataclass(frozen=True)
class KeyValues(StoreSource):
    """Reads each key matching a glob once, as {key: value} with the value structured according to its type.

    The value's items become the record's fields, each with an optional `score` and, except in hashes, named
    after the key. Keys whose type is not in `KEY_TYPES` are rejected and saved with offset 0, so they count as unread.
    """

    pattern: str = "*"

    def plan(self, saved_offsets: DataFrame) -> DataFrame:
        keys_df = self._matching().selectExpr(
            "entry_key AS resource_name",
            f"int(entry_type IN {KEY_TYPES}) AS read_offset",
        )
        return lookup_join(
            keys_df,
            saved_offsets.filter("read_offset > 0").select("resource_name"),
            ["resource_name"],
            "left_anti",
        )

    def read(self, plan: DataFrame) -> DataFrame:
        records = _filter_planned_keys(self._matching(), plan).select(
            "container", "entry_key", "entry_type", _key_items()
        )
        return reject(records, expr(f"entry_type NOT IN {KEY_TYPES}"), UNKNOWN_TYPE)

    def finish(self, records: DataFrame) -> DataFrame:
        return _with_message(records, _key_message())

    def warnings(self, plan: DataFrame) -> list[str]:
        unknown_count = plan.filter("read_offset = 0").count()
        type_warnings = (
            [
                f"{unknown_count} keys have an unknown type and are listed in the quarantine"
            ]
            if unknown_count
            else []
        )
        return super().warnings(plan) + type_warnings

    def _matching(self) -> DataFrame:
        entries = self._entries(
            "* EXCEPT (members)", "ifnull(members, array()) AS members"
        )
        return entries.filter(rlike("entry_key", lit(glob_to_regex(self.pattern))))


def _filter_planned_keys(entries: DataFrame, plan: DataFrame) -> DataFrame:
    return lookup_join(
        entries,
        plan.selectExpr("resource_name AS entry_key"),
        ["entry_key"],
        "left_semi",
    )


def _with_message(records: DataFrame, message: Column) -> DataFrame:
    return records.withColumn("message", message).withColumnRenamed("fields", "_fields")


def _key_items() -> Column:
    """Convert a key's value to a `fields` array, whose order depends on the key's type.

    `member` holds the original hash field name, which may be null.
    """

    def build_item_sql(
        value: str, score: str = "NULL", member: str = "NULL", name: str = "entry_key"
    ) -> str:
        return f"({name} AS name, {value} AS value, double({score}) AS score, string({member}) AS member)"

    hash_items_sql, zset_items_sql = (
        f"sort_array(transform(members, m -> (m.{sort_key}, m.item)))"
        for sort_key in ("field_name", "score")
    )
    hash_field_sql = build_item_sql(
        "m.item", member="m.field_name", name="ifnull(m.field_name, '')"
    )
    return expr(
        f"""CASE entry_type WHEN 'string' THEN array({build_item_sql("text_value")})
        WHEN 'hash' THEN transform({hash_items_sql}, m -> {hash_field_sql})
        WHEN 'set' THEN transform(sort_array(array_distinct(members.item)), text -> {build_item_sql("text")})
        WHEN 'zset' THEN transform({zset_items_sql}, m -> {build_item_sql("m.item", "m.score")})
        ELSE transform(members, m -> {build_item_sql("m.item")}) END AS fields"""
    )


def _key_message() -> Column:
    def to_keyed_json(value: str) -> Column:
        return to_json(expr(f"map(entry_key, {value})"), JSON_OPTIONS)

    # JSON object keys must be unique. The fields are sorted, so duplicate names are adjacent.
    unique_fields_sql = "filter(fields, (f, i) -> f.member IS NOT NULL AND NOT f.member <=> get(fields, i + 1).member)"
    entry_type = col("entry_type")
    return (
        when(entry_type == "string", to_keyed_json("get(fields, 0).value"))
        .when(
            entry_type == "hash",
            to_keyed_json(
                f"map_from_entries(transform({unique_fields_sql}, f -> (f.member, f.value)))"
            ),
        )
        .when(
            entry_type == "zset",
            to_keyed_json("transform(fields, f -> (f.score, f.value AS item))"),
        )
        .otherwise(to_keyed_json("fields.value"))
    )
