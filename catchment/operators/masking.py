"""Field-level encryption for top-level and nested record fields."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from catchment.errors import SettingError
from catchment.functions.cipher import encrypt_text, secret_key
from catchment.functions.columns import quoted
from catchment.operators.documents import parse_document_fields, document_to_json
from catchment.operators.envelope import ERROR_COLUMNS, has_string_column

_MASK_EXEMPT_COLUMNS = ("expmatch", "collect_time", *ERROR_COLUMNS)


def mask_fields(
    records: DataFrame, fields: Sequence[str], key: str | bytes
) -> DataFrame:
    """Encrypt the named fields in the envelope, in structured messages and in JSON object messages.

    Nulls are preserved, other values are cast to string before encryption, and unknown names are ignored.
    `expmatch` and `collect_time` are never masked. `rejected_bytes` is encrypted in full because an
    unparseable payload may contain any field.
    """
    if not fields:
        raise SettingError("masking needs at least one field")
    names = list(fields)
    column_types = {field.name: field.dataType for field in records.schema}
    records = records.withColumn("_secret", secret_key(records.sparkSession, key))
    masked = {
        name: _mask_value(col(quoted(name)))
        for name in column_types
        if name in names and name not in _MASK_EXEMPT_COLUMNS
    }
    if "message" not in masked and has_string_column(records):
        records = _mask_json_messages(records, names)
    elif "message" not in masked and "message" in column_types:
        masked["message"] = _mask_nested(col("message"), column_types["message"], names)
    if isinstance(fields_type := column_types.get("fields"), ArrayType):
        masked["fields"] = _mask_field_list(
            col("fields"), names, flag="is_masked" in fields_type.elementType.names
        )
    if "rejected_bytes" in column_types:
        masked["rejected_bytes"] = _mask_value(col("rejected_bytes")).cast("binary")
    return records.withColumns(masked).drop("_secret")


def _mask_value(value: Column) -> Column:
    return encrypt_text(value.cast("string"), col("_secret"))


def _mask_nested(value: Column, data_type: DataType, names: list[str]) -> Column:
    match data_type:
        case StructType():
            matched = [name for name in data_type.names if name in names]
            return reduce(
                lambda acc, name: acc.withField(quoted(name), _mask_value(value[name])),
                matched,
                value,
            )
        case MapType(valueType=StringType()):
            return transform_values(
                value,
                lambda name, item: when(name.isin(names), _mask_value(item)).otherwise(
                    item
                ),
            )
        case ArrayType():
            return transform(
                value,
                lambda element: _mask_nested(element, data_type.elementType, names),
            )
    return value


def _mask_field_list(fields: Column, names: list[str], flag: bool) -> Column:
    """Mask the named entries of `fields`. With `flag`, also set `is_masked` so masked numbers serialize as strings."""

    def mask_field(field: Column) -> Column:
        masked = field.withField("value", _mask_value(field["value"]))
        masked = masked.withField("is_masked", lit(True)) if flag else masked
        return when(
            field["name"].isin(names) & field["value"].isNotNull(), masked
        ).otherwise(field)

    return transform(fields, mask_field)


def _mask_json_messages(records: DataFrame, names: list[str]) -> DataFrame:
    """Mask the named fields in JSON object messages. Only messages with a matching field are reserialized."""
    message = col("message")
    parsed = records.withColumn(
        "_document", parse_document_fields(when(message.rlike(r"\A\s*\{"), message))
    )
    masked_json = document_to_json(_mask_field_list(col("_document"), names, flag=True))
    has_field = arrays_overlap("_document.name", lit(names))
    return parsed.withColumn(
        "message", when(has_field, masked_json).otherwise(message)
    ).drop("_document")
