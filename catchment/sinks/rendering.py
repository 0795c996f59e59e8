"""Output formats for sinks: JSON, the five-field collection row and mapped columns."""

import re
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    element_at,
    expr,
    ifnull,
    lit,
    map_contains_key,
    named_struct,
    regexp_replace,
    replace,
    size,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from catchment.errors import SettingError
from catchment.functions.columns import ColumnOrName, as_column, quoted
from catchment.functions.json_text import to_json_string, to_compact_json
from catchment.functions.times import floor_time, format_utc_timestamp
from catchment.functions.values import as_text
from catchment.operators.envelope import get_output_fields

COLLECTION_FIELDS = ("collect_time", "collect_ip", "eqpt_ip", "expmatch", "message")


def with_text_message(records: DataFrame) -> DataFrame:
    if "message" not in records.columns:
        return records
    return records.withColumn(
        "message", as_text(col("message"), records.schema["message"].dataType)
    )


def json_records(records: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """Serialize each record to a JSON object in `value`, with sorted keys and the message as a string.

    Columns in `beside` are passed through and excluded from the object.
    """
    fields = get_output_fields(records.drop(*beside))
    record_struct = named_struct(
        *(arg for name in sorted(fields) for arg in (lit(name), fields[name]))
    )
    return with_text_message(records).select(
        *beside, to_compact_json(record_struct).alias("value")
    )


def collection_rows(records: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """Select the typed collection columns: time truncated to seconds, both IP addresses, match flag and message."""
    input_cols = set(records.columns)
    millis = (
        col("collect_time")
        if "collect_time" in input_cols
        else lit(None).cast("bigint")
    )
    string_cols = {
        name: expr(f"ifnull({name if name in input_cols else 'NULL'}, '')")
        for name in ("collect_ip", "eqpt_ip", "message")
    }
    df = with_text_message(records).withColumns(
        {"collect_time": floor_time(timestamp_millis(millis), 1), **string_cols}
    )
    return df.select(*beside, *COLLECTION_FIELDS)


def to_collection_text(records: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """Return `collection_rows` with all five fields as strings and the match flag as '1' or '0'."""
    return collection_rows(records, beside).withColumns(
        {
            "collect_time": ifnull(format_utc_timestamp("collect_time"), lit("")),
            "expmatch": expr("if(expmatch, '1', '0')"),
        }
    )


def collection_json(records: DataFrame) -> DataFrame:
    """Serialize each `to_collection_text` row to a JSON object in the `line` column."""
    return to_collection_text(records).select(
        to_compact_json(struct(*COLLECTION_FIELDS)).alias("line")
    )


def delimited_line(fields: Sequence[ColumnOrName], separator: str = "|") -> Column:
    """Join fields into a line for bulk loading. Nulls become empty strings, and nothing is escaped or quoted."""
    return array_join(
        array(*(as_column(field).cast("string") for field in fields)), separator, ""
    )


def collection_lines(
    records: DataFrame, separator: str = "|", beside: Sequence[str] = ()
) -> DataFrame:
    """Format each `to_collection_text` row as a delimited `load_line`.

    A row is flagged `unsafe` if a field contains the separator or a line break, which a loader would misparse.
    """
    all_fields = concat_ws("\0", *COLLECTION_FIELDS)
    is_unsafe = (
        all_fields.contains(separator)
        | all_fields.contains("\n")
        | all_fields.contains("\r")
    )
    line = delimited_line(COLLECTION_FIELDS, separator)
    return to_collection_text(records, beside).select(
        *beside, line.alias("load_line"), is_unsafe.alias("unsafe")
    )


def validate_separator(separator: str) -> None:
    """Raise `SettingError` unless the separator can be escaped and distinguished from timestamps and escapes."""
    if not separator or re.search(r'[\w"\\ :\r\n\0-]|[^\0-\uffff]', separator):
        raise SettingError(
            "a separator has no letters, digits, quotes, backslashes, spaces, line breaks, ':' or '-'"
        )


def escaped_collection_text(records: DataFrame, separator: str) -> DataFrame:
    """Return `to_collection_text` rows that are safe to load as delimited text.

    The message is encoded as a JSON string and the IP addresses are escaped.
    """

    def escape_column(name: str) -> Column:
        text = to_json_string(name)
        for character in dict.fromkeys(separator):
            text = replace(text, lit(character), lit(f"\\u{ord(character):04x}"))
        return text

    ip_cols = {
        name: regexp_replace(escape_column(name), r'\A"|"\z', "")
        for name in ("collect_ip", "eqpt_ip")
    }
    return to_collection_text(records).withColumns(
        {**ip_cols, "message": escape_column("message")}
    )


def map_to_target(
    records: DataFrame,
    mapping: Mapping[str, str],
    target_columns: Sequence[str] | None = None,
    prefer: Literal["envelope", "payload"] = "payload",
    beside: Sequence[str] = (),
) -> DataFrame:
    """Project records onto the target columns using a mapping from source field to target column.

    Fields are resolved from the envelope and the message payload. If both have a field, `prefer` sets which takes
    precedence, even if its value is null. Unmapped columns and unknown fields are null, and timestamps become strings.
    """
    envelope_cols = {
        name: col(quoted(name)) for name in records.columns
    } | get_output_fields(records)
    envelope_types = {
        name: field.dataType
        for name, field in zip(
            envelope_cols, records.select(*envelope_cols.values()).schema
        )
    }
    payload_type = (
        records.schema["message"].dataType if "message" in records.columns else None
    )
    message = col("message")

    def to_output_value(value: Column, data_type: DataType) -> Column:
        needs_text = isinstance(
            data_type, (StructType, MapType, ArrayType, TimestampType, TimestampNTZType)
        )
        return as_text(value, data_type) if needs_text else value

    def resolve_field(name: str | None) -> Column:
        envelope_value = (
            to_output_value(envelope_cols[name], envelope_types[name])
            if name in envelope_types
            else expr("string(NULL)")
        )
        if name is None or (prefer == "envelope" and name in envelope_types):
            return envelope_value
        if isinstance(payload_type, StructType) and name in payload_type.names:
            return to_output_value(message[name], payload_type[name].dataType)
        if isinstance(payload_type, MapType):
            payload_value = as_text(message[name], payload_type.valueType)
            return when(map_contains_key(message, name), payload_value).otherwise(
                envelope_value.cast("string")
            )
        if "_fields" in envelope_types:
            matches = F.filter("_fields", lambda field: field["name"] == name)
            return when(size(matches) > 0, element_at(matches, -1)["value"]).otherwise(
                envelope_value.cast("string")
            )
        return envelope_value

    source_by_target = {target: source for source, target in mapping.items()}
    return records.select(
        *beside,
        *(
            resolve_field(source_by_target.get(name)).alias(name)
            for name in target_columns or source_by_target
        ),
    )
