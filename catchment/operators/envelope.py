"""Add envelope metadata to records and separate valid records from rejected ones.

Sources produce *raw records*: a `message` of any type, identifier columns and, where available,
`origin` (the sender's address), `received_at` and `collect_ip`. A stage rejects a record by setting
its `error` instead of dropping it, so every record ends up delivered or quarantined.

Key-value content that is not a plain row, such as the members of a data store entry, is carried in a
`fields` array and becomes the message only after the transforms. Likewise, labels and the key prefix are
applied only when a sink calls `get_output_fields`, so user-defined names cannot collide with a stage's columns.
Columns whose name begins with an underscore are private and never delivered.
"""

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    ifnull,
    isnull,
    lit,
    octet_length,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StringType

from catchment.errors import SettingError
from catchment.functions.columns import quoted
from catchment.functions.text import is_blank

ENVELOPE_FIELDS = ("collect_time", "collect_ip", "eqpt_ip")
ERROR_COLUMNS = ("error", "rejected_bytes")
FIELDS_TYPE = "array<struct<name: string, value: string>>"
MAX_RECORD_BYTES = 2 * 1024 * 1024

BLANK = "Data is Space"
OVERSIZE = "oversize"
INVALID_UTF8 = "invalid_utf8"
DISCARDED = "discarded"

# Placeholder column whose metadata stores the labels and the key prefix, which are the same for all records.
_NAMING_COLUMN = "_naming"
_PREFIXED_COLUMNS = ("message", "collect_time")


def has_string_column(records: DataFrame, name: str = "message") -> bool:
    """Return whether the column exists and has string type."""
    return name in records.columns and isinstance(
        records.schema[name].dataType, StringType
    )


def with_error_column(records: DataFrame) -> DataFrame:
    return (
        records
        if "error" in records.columns
        else records.withColumn("error", expr("string(NULL)"))
    )


def reject(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `error` to `reason` on records that match `condition`, preserving any existing error."""
    new_error = when(condition, reason)
    return records.withColumn(
        "error", ifnull("error", new_error) if "error" in records.columns else new_error
    )


def reject_oversize(
    records: DataFrame, max_bytes: int = MAX_RECORD_BYTES, column: str = "message"
) -> DataFrame:
    """Reject records whose `column` exceeds `max_bytes`. Values are never truncated."""
    return reject(records, octet_length(column) > max_bytes, OVERSIZE)


def filter_valid_records(records: DataFrame) -> DataFrame:
    return with_error_column(records).filter("error IS NULL").drop(*ERROR_COLUMNS)


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records with an error. If a record has no usable text, `rejected_bytes` holds its payload."""
    return with_error_column(records).filter("error IS NOT NULL")


def nest_message(df: DataFrame, **extra_columns: str) -> DataFrame:
    """Build raw records by nesting all non-error columns in a `message` struct.

    `extra_columns` maps additional top-level column names to SQL expressions.
    """
    error_columns = [name for name in ERROR_COLUMNS if name in df.columns]
    message = struct(
        *(quoted(name) for name in df.columns if name not in error_columns)
    )
    return df.select(
        message.alias("message"),
        *error_columns,
        *(expr(sql).alias(name) for name, sql in extra_columns.items()),
    )


def wrap_records(
    records: DataFrame,
    *,
    prefix: str = "",
    fields: Collection[str] = ENVELOPE_FIELDS,
    collector: str | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Add the envelope columns to raw records and reject blank or missing messages.

    `fields` selects from collect_time (epoch milliseconds), collect_ip and eqpt_ip; `expmatch` is always
    initialized to true. `prefix` is prepended to the output names of message and collect_time. `collector`,
    `origin` and the current timestamp are the defaults when the source lacks the corresponding columns.
    """
    if unknown := set(fields) - set(ENVELOPE_FIELDS):
        raise SettingError(f"unknown envelope fields {sorted(unknown)}")
    columns = set(records.columns)

    def column_or_default(name: str, default: str | None) -> Column:
        return col(name) if name in columns else lit(default).cast("string")

    envelope = {
        "collect_time": unix_millis(
            "received_at" if "received_at" in columns else current_timestamp()
        ),
        "collect_ip": column_or_default("collect_ip", collector),
        "eqpt_ip": column_or_default("origin", origin),
    }
    if "message" in columns:
        is_empty = (
            is_blank("message") if has_string_column(records) else isnull("message")
        )
        records = reject(
            records,
            is_empty & isnull("fields") if "fields" in columns else is_empty,
            BLANK,
        )
    wrapped = records.withColumns({**envelope, "expmatch": lit(True)}).drop(
        "origin",
        "received_at",
        *(name for name in ENVELOPE_FIELDS if name not in fields),
    )
    return _with_naming_metadata(wrapped, prefix=prefix) if prefix else wrapped


def add_labels(records: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Attach constant labels to every record. On output, they overwrite fields with exactly the same name."""
    return (
        _with_naming_metadata(records, labels=get_labels(records) | dict(labels))
        if labels
        else records
    )


def get_labels(records: DataFrame) -> dict[str, str]:
    return _naming(records).get("labels", {})


def without_private_columns(records: DataFrame) -> DataFrame:
    return records.drop(*(name for name in records.columns if name.startswith("_")))


def get_output_fields(records: DataFrame) -> dict[str, Column]:
    """Return a mapping of output field names to columns, with the key prefix and labels applied."""
    prefix = _naming(records).get("prefix", "")
    names = without_private_columns(records).columns
    fields = {
        prefix + name if name in _PREFIXED_COLUMNS else name: col(quoted(name))
        for name in names
    }
    return fields | {name: lit(value) for name, value in get_labels(records).items()}


def select_output_fields(records: DataFrame) -> DataFrame:
    """Select the columns returned by `get_output_fields`, aliased to their output names."""
    return records.select(
        *(value.alias(name) for name, value in get_output_fields(records).items())
    )


def _naming(records: DataFrame) -> dict:
    return (
        json.loads(records.schema[_NAMING_COLUMN].metadata["json"])
        if _NAMING_COLUMN in records.columns
        else {}
    )


def _with_naming_metadata(records: DataFrame, **updates) -> DataFrame:
    metadata = {"json": json.dumps(_naming(records) | updates)}
    return records.drop(_NAMING_COLUMN).select(
        "*", lit("").alias(_NAMING_COLUMN, metadata=metadata)
    )
