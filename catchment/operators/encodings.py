"""Convert payloads from their source encoding to Unicode text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    decode,
    ifnull,
    isnotnull,
    isnull,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import BinaryType, DataType, MapType, StringType, StructType

from catchment.errors import SettingError
from catchment.functions.columns import ColumnOrName, as_column, quoted
from catchment.functions.text import unescape_unicode, try_decode_utf8
from catchment.operators.envelope import INVALID_UTF8, reject
from catchment.session import session_settings

ENCODINGS = ("UTF-8", "GBK", "Unicode")
INVALID_GBK = "invalid_gbk"

# Spark reads these when resolving `decode`: allow the JVM's GBK charset and replace invalid bytes instead of failing.
_JVM_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def decode_gbk(df: DataFrame, payload: ColumnOrName, output_column: str) -> DataFrame:
    """Decode GBK bytes into `output_column`, which is null if the payload contains invalid bytes."""
    with session_settings(df.sparkSession, _JVM_CHARSET_CONF):
        return df.withColumn(output_column, _try_decode_gbk(as_column(payload)))


def decode_text(records: DataFrame, column: str, encoding: str = "UTF-8") -> DataFrame:
    """Replace the binary `column` with a string `message`, rejecting records that cannot be decoded."""
    _validate_encoding(encoding)
    if encoding == "GBK":
        records = decode_gbk(records, column, "message")
        reason = INVALID_GBK
    else:
        text = try_decode_utf8(column)
        records = records.withColumn(
            "message", unescape_unicode(text) if encoding == "Unicode" else text
        )
        reason = INVALID_UTF8
    records = records.withColumn(
        "rejected_bytes", when(isnull("message"), col(column))
    ).drop(column)
    return reject(records, isnotnull("rejected_bytes"), reason)


def normalise_encoding(
    df: DataFrame, encoding: str, columns: Sequence[str] = ("message",)
) -> DataFrame:
    """Convert string and binary values in `columns` to Unicode, recursing into structs and map values.

    Values that are not valid in `encoding` are passed through without decoding.
    """
    _validate_encoding(encoding)
    if encoding == "UTF-8":
        return df

    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = [
                convert(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
        if isinstance(data_type, MapType):
            return transform_values(
                value, lambda _, item: convert(item, data_type.valueType)
            )
        if not isinstance(data_type, (StringType, BinaryType)):
            return value
        text = value.cast("string")
        return (
            ifnull(_try_decode_gbk(value.cast("binary")), text)
            if encoding == "GBK"
            else unescape_unicode(text)
        )

    with session_settings(df.sparkSession, _JVM_CHARSET_CONF):
        return df.withColumns(
            {
                name: convert(col(quoted(name)), df.schema[name].dataType)
                for name in columns
            }
        )


def _try_decode_gbk(payload: Column) -> Column:
    # GBK cannot encode the replacement character U+FFFD, so its presence always indicates invalid bytes.
    text = decode(payload, "GBK")
    return when(~text.contains("\ufffd"), text)


def _validate_encoding(encoding: str) -> None:
    if encoding not in ENCODINGS:
        raise SettingError(f"unknown encoding {encoding!r}; choose from {ENCODINGS}")
