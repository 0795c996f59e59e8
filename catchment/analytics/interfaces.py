"""Interface names, traffic rates and outages from SNMP polls and traps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from catchment.functions.times import whole_seconds_between
from catchment.operators.ordered import OrderedGroups
from catchment.operators.snmp import SnmpField, SnmpTable, last_varbind_sql, table_rows
from catchment.storage.folders import materialize_if_large

# Standard OIDs from SNMPv2-MIB and IF-MIB.
SYS_UPTIME = ".1.3.6.1.2.1.1.3.0"
SYS_NAME = ".1.3.6.1.2.1.1.5.0"
IF_ENTRY = ".1.3.6.1.2.1.2.2.1"
TRAP_OID = ".1.3.6.1.6.3.1.1.4.1.0"
LINK_DOWN = ".1.3.6.1.6.3.1.1.5.3"
LINK_UP = ".1.3.6.1.6.3.1.1.5.4"

IF_NAME = SnmpField("if_name", f"{IF_ENTRY}.2", "text")
IN_OCTETS = SnmpField("in_octets", f"{IF_ENTRY}.10", "number")
INTERFACE_TABLE = SnmpTable(
    "interfaces",
    [
        IF_NAME,
        SnmpField("mac", f"{IF_ENTRY}.6", "hwaddr"),
        SnmpField("oper_status", f"{IF_ENTRY}.8", "number"),
        IN_OCTETS,
        SnmpField("out_octets", f"{IF_ENTRY}.16", "number"),
    ],
    inherited=[SnmpField("sys_name", SYS_NAME, "text", is_tag=True)],
    index_name="if_index",
)

_INTERFACE_KEY = ["agent_host", "if_index"]


def extract_interface_names(pdus: DataFrame) -> DataFrame:
    """Return the interface names reported by each poll."""
    return table_rows(pdus, SnmpTable("names", [IF_NAME], index_name="if_index"))


def compute_interface_rates(pdus: DataFrame) -> DataFrame:
    """Compute inbound traffic rates between consecutive readings of each interface's 32-bit counter.

    A decrease is treated as a counter wraparound. If the uptime decreased, the device rebooted and
    the delta and rate are null.
    """
    counter_table = SnmpTable(
        "counters", [IN_OCTETS], [SnmpField("uptime", SYS_UPTIME, "number")], "if_index"
    )
    readings = (
        table_rows(pdus, counter_table)
        .filter("in_octets IS NOT NULL")
        .groupBy(*_INTERFACE_KEY, "polled_at")
        .agg(
            expr("max_by(in_octets, pdu_id) AS in_octets"),
            expr("max_by(uptime, pdu_id) AS uptime"),
        )
    )
    ordered_readings = OrderedGroups(
        materialize_if_large(readings), _INTERFACE_KEY, ["polled_at"]
    )
    reading_pairs = ordered_readings.with_previous(
        "before", struct("polled_at", "in_octets", "uptime")
    ).filter("before IS NOT NULL")
    delta = "try_subtract(in_octets, before.in_octets)"
    return reading_pairs.selectExpr(
        *_INTERFACE_KEY,
        "polled_at",
        "ifnull(uptime < before.uptime, false) AS rebooted",
        f"if(rebooted, NULL, {delta} + if({delta} < 0, {2**32}, 0)) AS delta_octets",
        "8D * delta_octets / ((unix_micros(polled_at) - unix_micros(before.polled_at)) / 1e6) AS bits_per_second",
    )


def find_link_outages(pdus: DataFrame) -> DataFrame:
    """Return one row per outage, grouping each interface's link-down traps by the next link-up trap."""
    trap_oid_varbind = last_varbind_sql(f"v.oid = '{TRAP_OID}'")
    if_index_varbind = last_varbind_sql(f"startswith(v.oid, '{IF_ENTRY}.1.')")
    traps = pdus.filter("pdu_kind = 'trap'").selectExpr(
        "substring_index(agent, ':', 1) AS agent_host",
        f"{if_index_varbind}.num_value AS if_index",
        "received_at",
        "pdu_id",
        f"CASE string({trap_oid_varbind}.bytes_value) WHEN '{LINK_UP}' THEN true WHEN '{LINK_DOWN}' THEN false END AS is_up",
    )
    ordered_events = OrderedGroups(
        traps.filter("is_up IS NOT NULL AND if_index IS NOT NULL"),
        _INTERFACE_KEY,
        ["received_at", "pdu_id"],
    )
    down_events = ordered_events.with_next(
        "up", expr("if(is_up, struct(received_at, pdu_id), NULL)")
    ).filter("NOT is_up")
    outages = down_events.groupBy(*_INTERFACE_KEY, "up").agg(
        expr("min(struct(received_at, pdu_id)) AS down"), expr("count(*) AS down_traps")
    )
    return outages.select(
        "down.pdu_id",
        *_INTERFACE_KEY,
        expr("down.received_at AS down_at"),
        expr("up.received_at AS up_at"),
        whole_seconds_between("down.received_at", "up.received_at").alias(
            "down_seconds"
        ),
        "down_traps",
    )
