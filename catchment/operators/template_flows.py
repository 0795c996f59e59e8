"""Decode NetFlow 9 and IPFIX records using the templates announced by each exporter.

Packets are split into templates and data sets. An as-of join matches each data set to the latest
preceding template with the same exporter, version and ID, which is used to split it into records.
Exporters resend templates often but rarely change them, so the changes are broadcast with their validity
ranges to avoid shuffling payloads. If there are too many changes, the lookup falls back to `OrderedGroups`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, ifnull, lead, lit, struct, when
from pyspark.sql.types import ArrayType, BinaryType

from catchment.formats.flow_sets import (
    SET_HEADER_BYTES,
    VARIABLE_LENGTH,
    parse_packet_sets,
    variable_records,
)
from catchment.functions import wire
from catchment.functions.text import decode_utf8_lossy
from catchment.operators.expand import flat_map_rows, parse_values
from catchment.operators.fixed_flows import TEMPLATE_VERSIONS, with_version
from catchment.operators.ordered import OrderedGroups
from catchment.session import is_small
from catchment.storage.folders import materialize_if_large

MALFORMED = "malformed"
NO_TEMPLATE = "no_template"

# Maximum changes per template for the broadcast join, which compares a data set with every change to its template.
MAX_BROADCAST_CHANGES = 500

TEMPLATE_KEY = ["exporter", "version", "template_id"]
_ORDER_COLUMNS = ["received_at", "packet_id", "position"]
_TEMPLATE_FIELDS_TYPE = "array<struct<enterprise: bigint, element: int, size: int>>"
TEMPLATE_SCHEMA = (
    "exporter string, version int, template_id int, received_at timestamp, packet_id bigint, position int, "
    f"fields {_TEMPLATE_FIELDS_TYPE}"
)

# Standard information element IDs for each output column. The first match in a template is used.
ELEMENTS = {
    "src_ip": (8, 27),
    "dst_ip": (12, 28),
    "src_port": (7,),
    "dst_port": (11,),
    "protocol": (4,),
    "octets": (1,),
    "packets": (2,),
    "start_millis": (152,),
    "start_seconds": (150,),
    "app_name": (96,),
}

_ALL_VALUES_SQL = f"ifnull(walked, transform(layout, (f, i) -> {wire.field('record', 'offsets[i]', 'f.size')}))"


def split_packets(
    packets_df: DataFrame, versions: Sequence[int] = TEMPLATE_VERSIONS
) -> DataFrame:
    """Split packets of the given versions into one row per template (`fields`) or data set (`content`).

    A malformed packet produces a single row with `set_no` 0, a null `template_id` and its payload as `content`.
    """

    def parse_packet(payload: bytes) -> list[tuple]:
        parsed_sets = parse_packet_sets(payload, int.from_bytes(payload[:2]))
        return [(0, 0, None, None, payload)] if parsed_sets is None else parsed_sets

    filtered_df = with_version(packets_df).filter(col("version").isin(list(versions)))
    output_schema = f"set_no int, position int, template_id int, fields {_TEMPLATE_FIELDS_TYPE}, content binary"
    return flat_map_rows(filtered_df, parse_packet, ["payload"], output_schema)


def attach_templates(
    parts: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Return the data sets and malformed packets from `split_packets` with their active `layout` and any `error`.

    `previous_df` holds the `announcements` from earlier runs. Time alone determines which template applies.
    """
    history_df = (
        announcements(parts)
        if previous_df is None
        else announcements(parts).unionByName(previous_df)
    )
    changes_df = materialize_if_large(layout_changes(history_df))
    sets_df = parts.filter("fields IS NULL").drop("fields")
    if is_small(history_df) or (
        is_small(changes_df) and _can_broadcast_changes(changes_df)
    ):
        with_layout_df = _join_by_validity_range(sets_df, changes_df)
    else:
        groups = OrderedGroups(
            sets_df.unionByName(changes_df, allowMissingColumns=True),
            TEMPLATE_KEY,
            _ORDER_COLUMNS,
        )
        with_layout_df = (
            groups.with_previous("layout", col("fields"))
            .filter("fields IS NULL")
            .drop("fields")
        )
    error_sql = f"CASE WHEN set_no = 0 THEN '{MALFORMED}' WHEN layout IS NULL THEN '{NO_TEMPLATE}' END"
    return with_layout_df.selectExpr("*", f"{error_sql} AS error")


def announcements(parts: DataFrame) -> DataFrame:
    """Select the template announcements from the output of `split_packets`, using `TEMPLATE_SCHEMA`."""
    return parts.filter("fields IS NOT NULL").select(
        *TEMPLATE_KEY, *_ORDER_COLUMNS, "fields"
    )


def layout_changes(history_df: DataFrame, keep: Column | None = None) -> DataFrame:
    """Drop consecutive duplicate announcements of each template, except those that satisfy `keep`."""
    lagged_df = OrderedGroups(history_df, TEMPLATE_KEY, _ORDER_COLUMNS).with_previous(
        "_earlier", col("fields")
    )
    is_change = expr("NOT fields <=> _earlier")
    return lagged_df.filter(is_change if keep is None else is_change | keep).drop(
        "_earlier"
    )


def _can_broadcast_changes(changes_df: DataFrame) -> bool:
    return (
        changes_df.groupBy(*TEMPLATE_KEY)
        .count()
        .filter(col("count") > MAX_BROADCAST_CHANGES)
        .isEmpty()
    )


def _join_by_validity_range(sets_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    key = struct(*TEMPLATE_KEY)
    sort_key = struct(*_ORDER_COLUMNS)
    valid_until = lead(sort_key).over(
        Window.partitionBy(*TEMPLATE_KEY).orderBy(*_ORDER_COLUMNS)
    )
    ranges_df = changes_df.select(key, sort_key, valid_until, "fields").toDF(
        "_template", "_since", "_until", "layout"
    )
    condition = (
        (key == col("_template"))
        & (sort_key > col("_since"))
        & ifnull(sort_key < col("_until"), lit(True))
    )
    return sets_df.join(broadcast(ranges_df), condition, "left").drop(
        "_template", "_since", "_until"
    )


def get_rejected_parts(with_layout_df: DataFrame) -> DataFrame:
    """Return malformed packets and data sets without a template, along with their original wire bytes."""
    header_sql = f"unhex(format_string('%04x%04x', template_id, length(content) + {SET_HEADER_BYTES}))"
    return with_layout_df.filter("error IS NOT NULL").selectExpr(
        "packet_id",
        "set_no",
        *TEMPLATE_KEY,
        "received_at",
        "error",
        f"if(set_no = 0, content, concat({header_sql}, content)) AS rejected_bytes",
    )


def extract_record_values(with_layout_df: DataFrame) -> DataFrame:
    """Return one row per complete record, with `record_no` and the bytes of each `layout` field in `values`."""
    records = _explode_records(_prepare_data_sets(with_layout_df))
    return records.selectExpr(
        "* EXCEPT (record, offsets, walked)", f"{_ALL_VALUES_SQL} AS values"
    )


def extract_element_values(
    with_layout_df: DataFrame,
    elements: Mapping[str, Sequence[int]],
    all_fields: bool = False,
) -> DataFrame:
    """Return one row per complete record, with `record_no` and the bytes of the requested standard elements.

    Element positions are computed once per data set rather than per record. With `all_fields`, `raw_fields`
    also lists the enterprise number, element ID and bytes of every field.
    """

    def index_sql(ids: Sequence[int]) -> str:
        return f"int(least(NULL, {', '.join(f'nullif(array_position(standard, {n}), 0)' for n in ids)})) - 1"

    def value_sql(index: str) -> str:
        fixed_length_sql = wire.field(
            "record", f"offsets[{index}]", f"layout[{index}].size"
        )
        return f"if(walked IS NULL, {fixed_length_sql}, walked[{index}])"

    standard_ids = expr("transform(layout, f -> if(f.enterprise = 0, f.element, -1))")
    sets_df = _prepare_data_sets(with_layout_df).withColumn("standard", standard_ids)
    indexed_df = sets_df.selectExpr(
        "* EXCEPT (standard)",
        *(f"{index_sql(ids)} AS {name}" for name, ids in elements.items()),
    )
    columns = {name: expr(value_sql(name)) for name in elements}
    if all_fields:
        columns["raw_fields"] = expr(
            f"zip_with(layout, {_ALL_VALUES_SQL}, (f, v) -> (f.enterprise, f.element, v AS value))"
        )
    return (
        _explode_records(indexed_df)
        .withColumns(columns)
        .drop("layout", "record", "offsets", "walked")
    )


def decode_template_flow_records(
    with_layout_df: DataFrame, all_fields: bool = False
) -> DataFrame:
    """Decode each complete record into a row with addresses, ports, counters, `flow_start` and `app_name`."""
    start_micros = (
        f"ifnull(try_multiply({wire.try_decode_unsigned('start_millis', 'bigint')}, 1000), "
        f"try_multiply({wire.try_decode_unsigned('start_seconds', 'bigint')}, 1000000))"
    )
    decode_exprs = {
        **{name: wire.format_ip(name) for name in ("src_ip", "dst_ip")},
        **{
            name: wire.try_decode_unsigned(name, "int")
            for name in ("src_port", "dst_port", "protocol")
        },
        **{name: wire.try_decode_unsigned(name) for name in ("octets", "packets")},
        "flow_start": wire.micros_to_timestamp(start_micros),
    }
    columns = {name: expr(sql) for name, sql in decode_exprs.items()} | {
        "app_name": decode_utf8_lossy("app_name")
    }
    return (
        extract_element_values(with_layout_df, ELEMENTS, all_fields)
        .withColumns(columns)
        .drop("start_millis", "start_seconds")
    )


def template_activity_increments(
    parts: DataFrame, with_layout_df: DataFrame
) -> DataFrame:
    """Return a row of counter increments for each template, data set and record, keyed by `TEMPLATE_KEY`."""
    definitions_df = announcements(parts).selectExpr(*TEMPLATE_KEY, "1L AS definitions")
    sets_df = with_layout_df.filter("set_no > 0").selectExpr(
        *TEMPLATE_KEY,
        "bigint(error IS NOT NULL) AS undecoded_sets",
        "bigint(error IS NULL) AS decoded_sets",
    )
    records = extract_element_values(
        with_layout_df, {"octets": ELEMENTS["octets"]}
    ).selectExpr(
        *TEMPLATE_KEY,
        "1L AS records",
        f"{wire.try_decode_unsigned('octets', 'decimal(38,0)')} AS octets",
    )
    return definitions_df.unionByName(sets_df, allowMissingColumns=True).unionByName(
        records, allowMissingColumns=True
    )


def _prepare_data_sets(with_layout_df: DataFrame) -> DataFrame:
    """Add field `offsets` to the decodable data sets. Only variable-length ones are parsed in Python, into `walked`."""
    is_variable_length = expr(f"array_contains(layout.size, {VARIABLE_LENGTH})")
    parsed_records = parse_values(
        variable_records,
        ArrayType(ArrayType(BinaryType())),
        when(is_variable_length, col("content")),
        when(is_variable_length, col("layout.size")),
    )
    offsets = expr(
        "aggregate(layout, array(0), (ends, f) -> concat(ends, array(element_at(ends, -1) + f.size)))"
    )
    sets_df = with_layout_df.filter("content IS NOT NULL AND error IS NULL").drop(
        "error", "position"
    )
    return sets_df.withColumns({"walked": parsed_records, "offsets": offsets})


def _explode_records(sets_df: DataFrame) -> DataFrame:
    record_size = "element_at(offsets, -1)"
    records_sql = f"ifnull(walked, array_repeat(cast(NULL AS array<binary>), int(length(content) DIV nullif({record_size}, 0))))"
    records = sets_df.selectExpr(
        "* EXCEPT (walked)", f"posexplode({records_sql}) AS (slot, walked)"
    )
    return records.selectExpr(
        "* EXCEPT (content, slot)",
        "slot + 1 AS record_no",
        f"{wire.field('content', f'slot * {record_size}', record_size)} AS record",
    )
