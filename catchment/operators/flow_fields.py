"""Decode the fields of template-based flow records using the types in an information element dictionary."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from catchment.errors import SettingError
from catchment.functions import wire
from catchment.functions.text import decode_utf8_lossy
from catchment.operators.joins import lookup_join
from catchment.session import create_local_df

# IPFIX data types (RFC 7012) and their allowed sizes in bytes, including reduced-size encodings.
TYPE_SIZES = {
    "unsigned8": (1,),
    "unsigned16": (1, 2),
    "unsigned32": (1, 2, 3, 4),
    "unsigned64": (1, 2, 3, 4, 8),
    "signed8": (1,),
    "signed16": (1, 2),
    "signed32": (1, 2, 4),
    "signed64": (1, 2, 4, 8),
    "float32": (4,),
    "float64": (4, 8),
    "boolean": (1,),
    "macAddress": (6,),
    "octetArray": None,
    "string": None,
    "dateTimeSeconds": (4,),
    "dateTimeMilliseconds": (8,),
    "dateTimeMicroseconds": (8,),
    "dateTimeNanoseconds": (8,),
    "ipv4Address": (4,),
    "ipv6Address": (16,),
}

_UNSIGNED_SQL = wire.try_decode_unsigned("value")
_INTEGER_SQL = f"""CASE WHEN read_as LIKE 'unsigned%' THEN {_UNSIGNED_SQL}
    WHEN read_as LIKE 'signed%' THEN {wire.signed("value")} END"""
_FLOAT_SQL = f"if(read_as LIKE 'float%', {wire.decode_ieee_float('value')}, NULL)"
_TEXT_SQL = f"""CASE
    WHEN read_as = 'boolean' THEN string(value = X'01')
    WHEN read_as = 'macAddress' THEN {wire.format_mac("value")}
    WHEN read_as IN ('ipv4Address', 'ipv6Address') THEN {wire.format_ip("value", mapped_prefix="")} END"""
_NANOS_PER_UNIT_SQL = """CASE read_as WHEN 'dateTimeSeconds' THEN 1000000000 WHEN 'dateTimeMilliseconds' THEN 1000000
    WHEN 'dateTimeMicroseconds' THEN 1000 ELSE 1 END"""
_MICROS_SQL = (
    f"try_cast(floor({_UNSIGNED_SQL} * {_NANOS_PER_UNIT_SQL} / 1000) AS bigint)"
)
_TIMESTAMP_SQL = (
    f"if(read_as LIKE 'dateTime%', {wire.micros_to_timestamp(_MICROS_SQL)}, NULL)"
)


def build_element_dictionary(
    spark: SparkSession, elements: Iterable[tuple[int, int, str]]
) -> DataFrame:
    """Build a lookup table from (enterprise, element, type name) entries. Standard elements have enterprise 0."""
    types = {
        (enterprise, element): type_name for enterprise, element, type_name in elements
    }
    if unknown := set(types.values()) - set(TYPE_SIZES):
        raise SettingError(f"unknown element types {sorted(unknown)}")
    rows = [
        (*key, type_name, TYPE_SIZES[type_name]) for key, type_name in types.items()
    ]
    return create_local_df(
        spark,
        rows,
        "enterprise bigint, element int, type_name string, sizes array<int>",
    )


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode the output of `extract_record_values` into one row per field.

    Each row has a 1-based `field_no`, `enterprise`, `element` and the raw bytes in `value`.
    """
    exploded = records.selectExpr(
        "* EXCEPT (layout, values)", "posexplode(arrays_zip(layout, values))"
    )
    return exploded.selectExpr(
        "* EXCEPT (pos, col)",
        "pos + 1 AS field_no",
        "col.layout.enterprise",
        "col.layout.element",
        "col.values AS value",
    )


def decode_field_values(fields: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `type_name` and decode `value` into exactly one of the int, float, text, time and raw value columns.

    Octet arrays, unknown elements and values that are invalid for their type go to `raw_value`.
    """
    with_types = lookup_join(fields, dictionary, ["enterprise", "element"]).withColumn(
        "read_as",
        expr(
            "if(sizes IS NULL OR array_contains(sizes, length(value)), type_name, NULL)"
        ),
    )
    typed_columns: dict[str, Column] = {
        "int_value": expr(_INTEGER_SQL),
        "float_value": expr(_FLOAT_SQL),
        "text_value": when(
            expr("read_as = 'string'"), decode_utf8_lossy("value")
        ).otherwise(expr(_TEXT_SQL)),
        "time_value": expr(_TIMESTAMP_SQL),
    }
    all_null_sql = " AND ".join(f"{name} IS NULL" for name in typed_columns)
    return (
        with_types.withColumns(typed_columns)
        .withColumns(
            {
                "raw_value": expr(f"if({all_null_sql}, value, NULL)"),
                "type_name": expr("ifnull(type_name, 'unknown')"),
            }
        )
        .drop("value", "sizes", "read_as")
    )
