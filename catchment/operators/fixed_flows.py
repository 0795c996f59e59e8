"""Decode NetFlow versions 1, 5, 6 and 7, whose records have a fixed layout.

Decoding uses only Spark expressions, so column pruning skips the fields that a query does not use.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from catchment.functions import wire

FIXED_VERSIONS = (1, 5, 6, 7)
TEMPLATE_VERSIONS = (9, 10)
MAX_RECORDS = 32


class _Field(NamedTuple):
    name: str
    size: int
    offset_v1: int | None
    offset_v5: int
    versions: tuple[int, ...] = (5, 6, 7)


# Each field's size in bytes and its offset within a record, for version 1 and for the later versions.
_RECORD_LAYOUT = (
    _Field("src_addr", 4, 0, 0),
    _Field("dst_addr", 4, 4, 4),
    _Field("next_hop_addr", 4, 8, 8),
    _Field("in_if", 2, 12, 12),
    _Field("out_if", 2, 14, 14),
    _Field("packets", 4, 16, 16),
    _Field("octets", 4, 20, 20),
    _Field("first_ms", 4, 24, 24),
    _Field("last_ms", 4, 28, 28),
    _Field("src_port", 2, 32, 32),
    _Field("dst_port", 2, 34, 34),
    _Field("protocol", 1, 38, 38),
    _Field("tos", 1, 39, 39),
    _Field("tcp_flags", 1, 40, 37),
    _Field("src_as", 2, None, 40),
    _Field("dst_as", 2, None, 42),
    _Field("src_mask", 1, None, 44),
    _Field("dst_mask", 1, None, 45),
    _Field("router_addr", 4, None, 48, (7,)),
)

# Maps each numeric address column to the name of its dotted-decimal column.
ADDRESS_TEXT_COLUMNS = {
    "src_addr": "src_ip",
    "dst_addr": "dst_ip",
    "next_hop_addr": "next_hop",
    "router_addr": "router_ip",
}


def _number(column: str, offset: int, size: int) -> str:
    return wire.decode_unsigned(
        wire.field(column, offset, size), "bigint" if size == 4 else "int"
    )


_VERSION_SQL = _number("payload", 0, 2)
_RECORD_COUNT_SQL = _number("payload", 2, 2)
_HEADER_BYTES_SQL = "if(version = 1, 16, 24)"
_RECORD_BYTES_SQL = "if(version <= 5, 48, 52)"


def with_version(packets: DataFrame) -> DataFrame:
    """Add a `version` column, which is null if the packet is too short to have a header."""
    return packets.withColumn(
        "version", expr(f"if(length(payload) >= 4, {_VERSION_SQL}, NULL)")
    )


def header_error() -> Column:
    """Return the error code for an invalid packet header or length, otherwise null. Apply `with_version` first."""
    return expr(
        f"""CASE
        WHEN version IS NULL THEN 'too_short'
        WHEN version IN {TEMPLATE_VERSIONS} THEN NULL
        WHEN version NOT IN {FIXED_VERSIONS} THEN 'bad_version'
        WHEN {_RECORD_COUNT_SQL} NOT BETWEEN 1 AND {MAX_RECORDS} THEN 'bad_count'
        WHEN length(payload) < {_HEADER_BYTES_SQL} + {_RECORD_COUNT_SQL} * {_RECORD_BYTES_SQL} THEN 'truncated' END"""
    )


def get_invalid_packets(packets: DataFrame) -> DataFrame:
    """Return the packets with a `header_error` as rejected records, with the payload in `rejected_bytes`."""
    validated = with_version(packets).withColumn("error", header_error())
    return validated.filter("error IS NOT NULL").withColumnRenamed(
        "payload", "rejected_bytes"
    )


def parse_fixed_packets(packets: DataFrame) -> DataFrame:
    """Return the valid fixed-layout packets, adding eqpt_ip, version, record_count, export_time and flow_sequence."""
    valid_packets = with_version(packets).filter(
        expr(f"version IN {FIXED_VERSIONS}") & header_error().isNull()
    )
    micros_sql = (
        f"{_number('payload', 8, 4)} * 1000000 + {_number('payload', 12, 4)} DIV 1000"
    )
    return valid_packets.selectExpr(
        "*",
        "substring_index(exporter, ':', 1) AS eqpt_ip",
        f"{_RECORD_COUNT_SQL} AS record_count",
        f"timestamp_micros({micros_sql}) AS export_time",
        f"if(version = 1, NULL, {_number('payload', 16, 4)}) AS flow_sequence",
    )


def decode_fixed_flow_records(packets: DataFrame) -> DataFrame:
    """Decode valid fixed-layout packets into one row per flow record, numbered by `record_no`.

    Fields that a version lacks are null. Addresses are returned both as integers, for grouping and
    comparison, and as dotted-decimal strings under the names in `ADDRESS_TEXT_COLUMNS`.
    """
    record_sql = wire.field(
        "payload",
        f"{_HEADER_BYTES_SQL} + (record_no - 1) * {_RECORD_BYTES_SQL}",
        _RECORD_BYTES_SQL,
    )
    return (
        parse_fixed_packets(packets)
        .selectExpr("*", "explode(sequence(1, record_count)) AS record_no")
        .selectExpr("* EXCEPT (payload, record_count)", f"{record_sql} AS record")
        .selectExpr("* EXCEPT (record)", *map(_field_sql, _RECORD_LAYOUT))
        .selectExpr(
            "*",
            *(
                f"{wire.format_ipv4(column)} AS {alias}"
                for column, alias in ADDRESS_TEXT_COLUMNS.items()
            ),
        )
    )


def _field_sql(field: _Field) -> str:
    v5_sql = _number("record", field.offset_v5, field.size)
    if field.offset_v1 == field.offset_v5:
        return f"{v5_sql} AS {field.name}"
    v1_sql = (
        "NULL"
        if field.offset_v1 is None
        else _number("record", field.offset_v1, field.size)
    )
    return f"if(version IN ({', '.join(map(str, field.versions))}), {v5_sql}, {v1_sql}) AS {field.name}"
