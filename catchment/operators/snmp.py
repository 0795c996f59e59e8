"""Convert SNMP polls to rows and traps to flat records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, ifnull, lit, transform, when, zeroifnull

from catchment.errors import SettingError
from catchment.functions import wire
from catchment.functions.columns import quoted
from catchment.functions.text import decode_utf8_lossy

POLL_COLUMNS = ["pdu_id", "agent_host", "polled_at"]

_CONVERSION_PATTERN = re.compile(
    r"|text|int|hwaddr|ipaddr|(?P<scaled>float|number)(?:\((?P<digits>\d+)\))?"
)
_OID_PATTERN = re.compile(r"\.?\d+(\.\d+)*")
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


@dataclass(frozen=True)
class SnmpField:
    """A polled scalar or table column and the conversion applied to its value.

    '' converts any value to a string, 'text' accepts only bytes, and 'number' only numbers. 'int' and 'float'
    also parse numeric strings and treat other strings as 0. 'float(n)' and 'number(n)' divide by 10^n.
    'hwaddr' and 'ipaddr' format MAC and IP addresses. In a table, only indexes ending in `index_suffix`
    match, and the suffix is stripped. Tags are cast to strings.
    """

    name: str
    oid: str
    conversion: str = ""
    index_suffix: str = ""
    is_tag: bool = False

    def __post_init__(self):
        if not _OID_PATTERN.fullmatch(self.oid or ""):
            raise SettingError(f"the field {self.name!r} needs a numeric OID")
        if not _CONVERSION_PATTERN.fullmatch(self.conversion):
            raise SettingError(
                f"the field {self.name!r} has the unknown conversion {self.conversion!r}"
            )
        if self.index_suffix and not _OID_PATTERN.fullmatch(self.index_suffix):
            raise SettingError(f"the field {self.name!r} needs a numeric index suffix")
        object.__setattr__(self, "oid", "." + self.oid.lstrip("."))

    def value(self, varbind_col: str) -> Column:
        """Return the converted value of `varbind_col`. Missing and empty values are null."""
        num_sql = f"{varbind_col}.num_value"
        bytes_sql = f"{varbind_col}.bytes_value"
        non_empty_sql = f"nullif({bytes_sql}, X'')"
        parsed = _CONVERSION_PATTERN.fullmatch(self.conversion)
        divisor = f" / 1e{parsed['digits']}" if parsed["digits"] else ""

        def lenient_cast_sql(pattern: str, data_type: str) -> str:
            cast_sql = f"try_cast(regexp_extract(string({bytes_sql}), r'{pattern}', 0) AS {data_type})"
            return f"ifnull({data_type}({num_sql}), nvl2({bytes_sql}, ifnull({cast_sql}, 0), NULL))"

        match parsed["scaled"] or self.conversion:
            case "":
                value = ifnull(
                    expr(f"string({num_sql})"), decode_utf8_lossy(expr(non_empty_sql))
                )
            case "text":
                value = decode_utf8_lossy(expr(non_empty_sql))
            case "number":
                value = expr(num_sql + divisor)
            case "int":
                value = expr(lenient_cast_sql(_INTEGER_PATTERN, "bigint"))
            case "float":
                value = expr(lenient_cast_sql(_DECIMAL_PATTERN, "double") + divisor)
            case "hwaddr":
                value = expr(wire.format_mac(non_empty_sql))
            case _:
                value = expr(
                    f"if({num_sql} IS NULL, {wire.format_ip(bytes_sql, mapped_prefix='')}, NULL)"
                )
        return value.cast("string") if self.is_tag else value

    def index_sql(self, oid: str) -> str:
        """Build SQL that extracts the table index from an OID, or null if the OID does not match this field."""
        start = len(self.oid) + 2
        index = f"substring({oid}, {start}, length({oid}) - {start - 1 + len(self.index_suffix)})"
        return f"if(startswith({oid}, '{self.oid}.') AND endswith({oid}, '{self.index_suffix}'), {index}, NULL)"


@dataclass(frozen=True)
class SnmpTable:
    """Fields that share an index, and the scalar fields that every row inherits."""

    name: str
    fields: Sequence[SnmpField]
    inherited: Sequence[SnmpField] = ()
    index_name: str = "index"

    def __post_init__(self):
        if not self.fields:
            raise SettingError(f"the table {self.name!r} needs at least one field")


def last_varbind_sql(condition: str) -> str:
    """Build SQL that selects the last varbind `v` in a PDU that satisfies `condition`."""
    return f"try_element_at(filter(varbinds, v -> {condition}), -1)"


def select_polls(pdus: DataFrame) -> DataFrame:
    """Select `POLL_COLUMNS` and `varbinds` from the poll PDUs."""
    return pdus.filter("pdu_kind = 'poll'").selectExpr(
        "pdu_id",
        "substring_index(agent, ':', 1) AS agent_host",
        "received_at AS polled_at",
        "varbinds",
    )


def extract_scalar_rows(pdus: DataFrame, fields: Sequence[SnmpField]) -> DataFrame:
    """Return one row per poll with a column per field. `failed` flags IP address conversion failures."""
    df = _with_scalars(select_polls(pdus), fields)
    failure_conditions = [
        f"{quoted(field.name)} IS NULL AND (_s{n}.num_value IS NOT NULL OR _s{n}.bytes_value IS NOT NULL)"
        for n, field in enumerate(fields)
        if field.conversion == "ipaddr"
    ]
    field_cols = [quoted(field.name) for field in fields]
    return df.selectExpr(
        *POLL_COLUMNS,
        *field_cols,
        f"{' OR '.join(failure_conditions) or 'false'} AS failed",
    )


def table_rows(pdus: DataFrame, table: SnmpTable) -> DataFrame:
    """Return one row per poll and index that has any of the table's fields. Duplicate OIDs keep the last value."""
    inherited_cols = [quoted(field.name) for field in table.inherited]
    candidates_sql = ", ".join(
        f"({field.index_sql('v.oid')} AS index, {n} AS field, at AS at)"
        for n, field in enumerate(table.fields)
    )
    cells_sql = f"sort_array(filter(flatten(transform(varbinds, (v, at) -> array({candidates_sql}))), c -> c.index <> ''))"
    # Sorting makes cells with the same index adjacent, so each poll can be split into rows without a shuffle.
    ends_sql = "filter(transform(_cells, (c, i) -> if(c.index <=> get(_cells, i + 1).index, 0, i + 1)), end -> end > 0)"
    latest_sql = ", ".join(
        f"get(varbinds, try_element_at(filter(run, c -> c.field = {n}), -1).at) AS _f{n}"
        for n in range(len(table.fields))
    )
    start_sql = "ifnull(get(_ends, i - 1), 0)"
    groups_sql = f"transform(_ends, (end, i) -> transform(sequence({start_sql}, end - 1), cell -> _cells[cell]))"
    cells_df = _with_scalars(select_polls(pdus), table.inherited).selectExpr(
        "*", f"{cells_sql} AS _cells"
    )
    exploded_df = cells_df.selectExpr("*", f"{ends_sql} AS _ends").selectExpr(
        *POLL_COLUMNS,
        *inherited_cols,
        f"inline(transform({groups_sql}, run -> (run[0].index AS _index, {latest_sql})))",
    )
    return exploded_df.select(
        "pdu_id",
        col("_index").alias(table.index_name),
        "agent_host",
        "polled_at",
        *inherited_cols,
        *(
            field.value(f"_f{n}").alias(field.name)
            for n, field in enumerate(table.fields)
        ),
    )


def _with_scalars(df: DataFrame, fields: Sequence[SnmpField]) -> DataFrame:
    varbind_exprs = [
        f"{last_varbind_sql(f'v.oid = {field.oid!r}')} AS _s{n}"
        for n, field in enumerate(fields)
    ]
    return df.selectExpr("*", *varbind_exprs).withColumns(
        {f.name: f.value(f"_s{n}") for n, f in enumerate(fields)}
    )


def traps_to_records(pdus: DataFrame) -> DataFrame:
    """Return one raw record per trap, with a message mapping header fields and 'oid:<oid>(<type>)' keys to strings."""
    type_sql = """CASE WHEN v.asn_type IN ('OctetString', 'ObjectIdentifier', 'Integer', 'TimeTicks') THEN v.asn_type
        WHEN v.asn_type = 'Null' THEN '' ELSE 'UnknownType' END"""

    def format_varbind(varbind: Column) -> Column:
        asn_type = varbind["asn_type"]
        return (
            when(
                asn_type.isin("OctetString", "ObjectIdentifier"),
                ifnull(decode_utf8_lossy(varbind["bytes_value"]), lit("")),
            )
            .when(asn_type == "Null", "")
            .otherwise(zeroifnull(varbind["num_value"]).cast("string"))
        )

    # Reverse the varbinds so that deduplicating by name keeps the last value sent.
    traps_df = pdus.filter("pdu_kind = 'trap'").withColumn(
        "varbinds",
        expr("reverse(filter(ifnull(varbinds, array()), v -> v.oid IS NOT NULL))"),
    )
    formatted_df = traps_df.withColumns(
        {
            "names": expr(
                f"transform(varbinds, v -> concat('oid:', v.oid, '(', {type_sql}, ')'))"
            ),
            "texts": transform("varbinds", format_varbind),
        }
    )
    entries_sql = "transform(array_distinct(names), name -> (name, texts[int(array_position(names, name)) - 1]))"
    header_sql = "map('Address', agent, 'Community', ifnull(community, ''), 'SnmpVersion', snmp_version)"
    return formatted_df.selectExpr(
        "pdu_id",
        "substring_index(agent, ':', 1) AS origin",
        "received_at",
        f"map_concat({header_sql}, map_from_entries({entries_sql})) AS message",
    )
