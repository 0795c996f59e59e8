"""Values of any type as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from catchment.functions.json_text import to_compact_json
from catchment.functions.text import encode_base64
from catchment.functions.times import format_utc_timestamp, format_timestamp_ntz


def as_text(value: Column, shape: DataType) -> Column:
    """Any value as text: structures as JSON with sorted keys, bytes as base64, times to the second."""
    match shape:
        case StringType():
            return value
        case StructType():
            ordered = struct(*(value[name].alias(name) for name in sorted(shape.names)))
            return to_compact_json(when(value.isNotNull(), ordered))
        case MapType():
            entries = transform(
                sort_array(map_keys(value)), lambda key: struct(key, value[key])
            )
            return to_compact_json(map_from_entries(entries))
        case ArrayType():
            return to_compact_json(value)
        case BinaryType():
            return encode_base64(value)
        case TimestampType():
            return format_utc_timestamp(value)
        case TimestampNTZType():
            return format_timestamp_ntz(value)
    return value.cast("string")
