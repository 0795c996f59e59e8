"""Parse JSON documents into arrays of top-level fields for masking, type inference and serialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    ifnull,
    isnull,
    lit,
    regexp_extract,
    transform,
    when,
)
from pyspark.sql.types import DataType

from catchment.formats.documents import top_level_fields
from catchment.functions.json_text import to_json_string
from catchment.operators.envelope import reject
from catchment.operators.expand import parse_values

DOCUMENT_FIELD_SCHEMA = (
    "field_name string, field_type string, bool_value boolean, long_value bigint, double_value double, "
    "time_value timestamp, string_value string"
)
NOT_A_DOCUMENT = "not_a_document"

# Epoch millisecond range covering the years 1 to 9999.
_VALID_MILLIS_RANGE_SQL = "BETWEEN -62135596800000 AND 253402300799999"
_FIELD_TYPE_SQL = f"""CASE WHEN is_string OR is_masked THEN 'string' WHEN value IN ('true', 'false') THEN 'boolean'
    WHEN value RLIKE '^-?[0-9]+$' AND try_cast(value AS bigint) IS NOT NULL THEN 'long'
    WHEN value RLIKE '^-?[0-9]' THEN 'double' WHEN millis {_VALID_MILLIS_RANGE_SQL} THEN 'date' ELSE 'other' END"""
_DATE_PATTERN = r'^\{"\$date":(-?[0-9]+)\}$'


def parse_document_fields(text: Column) -> Column:
    """Parse a JSON object into an array of (name, value, is_string, is_masked) structs.

    Returns null if the text is not a JSON object. A JSON null becomes a null `value`.
    """
    return_type = DataType.fromDDL(
        "array<struct<name: string, value: string, is_string: boolean>>"
    )

    def normalise_field(field: Column) -> Column:
        value = when(field["is_string"] | (field["value"] != "null"), field["value"])
        return field.withField("value", value).withField("is_masked", lit(False))

    return transform(parse_values(top_level_fields, return_type, text), normalise_field)


def parse_json_documents(documents: DataFrame, json_column: str) -> DataFrame:
    """Replace `json_column` with its parsed `fields`, rejecting text that is not a JSON object."""
    parsed = documents.withColumn("fields", parse_document_fields(col(json_column)))
    with_payload = parsed.withColumn(
        "rejected_bytes", when(isnull("fields"), col(json_column).cast("binary"))
    )
    return reject(with_payload, isnull("fields"), NOT_A_DOCUMENT).drop(json_column)


def document_to_json(fields: Column, flat: bool = False) -> Column:
    """Serialize the output of `parse_document_fields` as a JSON object.

    If `flat` is set, arrays, nulls and objects other than dates are written as strings containing their JSON.
    """

    def serialize_field(field: Column) -> Column:
        value = ifnull(field["value"], lit("null"))
        is_quoted = field["is_string"] | field["is_masked"]
        if flat:
            is_quoted |= value.rlike(r"^[\[{n]") & ~value.rlike(_DATE_PATTERN)
        return concat(
            to_json_string(field["name"]),
            lit(":"),
            when(is_quoted, to_json_string(value)).otherwise(value),
        )

    return concat(
        lit("{"), array_join(transform(fields, serialize_field), ","), lit("}")
    )


def explode_typed_fields(
    documents: DataFrame, fields: str, *passthrough_columns: str
) -> DataFrame:
    """Explode `fields` into one `DOCUMENT_FIELD_SCHEMA` row per field, keeping `passthrough_columns`.

    Booleans, 64-bit integers, other numbers, strings and {"$date": milliseconds} keep their type.
    All other values are returned as JSON text.
    """
    exploded = documents.selectExpr(*passthrough_columns, f"inline({fields})")
    with_millis = exploded.withColumn(
        "millis", regexp_extract("value", _DATE_PATTERN, 1).try_cast("bigint")
    )
    return with_millis.selectExpr("*", f"{_FIELD_TYPE_SQL} AS field_type").selectExpr(
        *passthrough_columns,
        "name AS field_name",
        "field_type",
        "if(field_type = 'boolean', value = 'true', NULL) AS bool_value",
        "if(field_type = 'long', try_cast(value AS bigint), NULL) AS long_value",
        "if(field_type = 'double', try_cast(value AS double), NULL) AS double_value",
        "timestamp_millis(if(field_type = 'date', millis, NULL)) AS time_value",
        "if(field_type IN ('string', 'other'), ifnull(value, 'null'), NULL) AS string_value",
    )
