"""Expected results of the template-based flow jobs (one ordered pass over the packets) and the host grouping job."""

import io
import struct
from collections import Counter, defaultdict
from datetime import timedelta
from ipaddress import ip_address

from catchment.jobs.flows_sql import ADMINISTRATION_LINKS
from tests.support import EPOCH

TYPES = (
    "unsigned8 unsigned16 unsigned32 unsigned64 signed8 signed16 signed32 signed64 float32 float64 boolean "
    "macAddress octetArray string dateTimeSeconds dateTimeMilliseconds dateTimeMicroseconds dateTimeNanoseconds "
    "ipv4Address ipv6Address"
).split()


class ByteReader(io.BytesIO):
    def left(self):
        return len(self.getvalue()) - self.tell()

    def take(self, size):
        if not 0 <= size <= self.left():
            raise EOFError
        return self.read(size)

    def number(self, size):
        return int.from_bytes(self.take(size))


def address_text(content, mapped_prefix="::ffff:"):
    address = ip_address(content)
    mapped = getattr(address, "ipv4_mapped", None)
    return f"{mapped_prefix}{mapped}" if mapped else str(address)


def _decode_text(value):
    return value.decode(errors="each_byte")


def _decode_timestamp(value, nanos_per_unit):
    try:
        return EPOCH + timedelta(
            microseconds=int.from_bytes(value) * nanos_per_unit // 1000
        )
    except OverflowError:
        return None


def _parse_flow_sets(payload):
    """Parse a NetFlow v9 or IPFIX packet into [(set id, templates or content)]. Raise EOFError if malformed."""
    packet, flow_sets = ByteReader(payload), []
    version = packet.number(2)
    length = packet.number(2)
    packet.take(16 if version == 9 else 12)
    if version == 10 and length != len(payload):
        raise EOFError
    while packet.left():
        set_id = packet.number(2)
        content = packet.take(packet.number(2) - 4)
        if version == 10 and set_id < 2:
            raise EOFError
        if set_id == (0 if version == 9 else 2):
            body, content = ByteReader(content), []
            while body.left() > 4:
                template_id, fields = body.number(2), []
                for _ in range(body.number(2)):
                    element, size = body.number(2), body.number(2)
                    is_enterprise = version == 10 and element >= 32768
                    fields.append(
                        (body.number(4), element - 32768, size)
                        if is_enterprise
                        else (0, element, size)
                    )
                content.append((template_id, fields))
        flow_sets.append((set_id, content))
    return flow_sets


def _parse_records(content, fields, version):
    body = ByteReader(content)
    while body.left() and any(size for _, _, size in fields):
        try:
            record = []
            for enterprise, element, size in fields:
                if version == 10 and size == 65535 and (size := body.number(1)) == 255:
                    size = body.number(2)
                record.append((enterprise, element, body.take(size)))
        except EOFError:
            return
        yield record


def _iter_packet_events(data):
    """Yield (kind, packet, set number, template key, detail) events from NetFlow v9 and IPFIX packets."""
    templates = {}
    for packet in sorted(
        data.rows("flow_packets"), key=lambda p: (p.received_at, p.packet_id)
    ):
        version = int.from_bytes(packet.payload[:2])
        if len(packet.payload) < 4 or version not in (9, 10):
            continue
        try:
            flow_sets = _parse_flow_sets(packet.payload)
        except EOFError:
            yield "malformed", packet, 0, None, len(packet.payload)
            continue
        for set_no, (set_id, content) in enumerate(flow_sets, 1):
            key = (packet.exporter, version, set_id)
            if isinstance(content, list):
                for template_id, fields in content:
                    key = (packet.exporter, version, template_id)
                    yield "template", packet, set_no, key, templates.get(
                        key, fields
                    ) != fields
                    templates[key] = fields
            elif set_id >= 256 and key in templates:
                yield "data", packet, set_no, key, list(
                    _parse_records(content, templates[key], version)
                )
            elif set_id >= 256:
                yield "no_template", packet, set_no, key, len(content) + 4


def _numbered_records(data, version):
    for kind, packet, set_no, key, records in _iter_packet_events(data):
        if kind == "data" and key[1] == version:
            for record_no, record in enumerate(records, 1):
                yield (packet.packet_id, set_no, record_no), key, record


def _first_field_value(record, convert, *elements):
    matches = (
        value
        for enterprise, element, value in record
        if not enterprise and element in elements
    )
    return next(map(convert, matches), None)


def _common_columns(record_id, key, record):
    addresses = _first_field_value(record, address_text, 8, 27), _first_field_value(
        record, address_text, 12, 28
    )
    return (
        *record_id,
        key[0],
        key[2],
        *addresses,
        *(_first_field_value(record, int.from_bytes, n) for n in (7, 11, 4, 1, 2)),
    )


def flow_v9_collect(data):
    return [
        _common_columns(*numbered_record)
        for numbered_record in _numbered_records(data, 9)
    ]


def flow_ipfix_collect(data):
    for record_id, key, record in _numbered_records(data, 10):
        start_time = _first_field_value(
            record, lambda v: _decode_timestamp(v, 10**6), 152
        )
        start_time = start_time or _first_field_value(
            record, lambda v: _decode_timestamp(v, 10**9), 150
        )
        yield *_common_columns(record_id, key, record), start_time, _first_field_value(
            record, _decode_text, 96
        )


def decode_typed_value(name, value):
    """Decode `value` as the IPFIX type `name`, returning [int, float, text, timestamp, raw] with one entry set."""
    size, columns = len(value), [None] * 5
    nanos = {
        "Seconds": 10**9,
        "Milliseconds": 10**6,
        "Microseconds": 10**3,
        "Nanoseconds": 1,
    }.get(name[8:])
    if (
        "signed" in name
        and size * 8 <= int(name.split("signed")[1])
        and size
        in (
            1,
            2,
            4,
            8,
            3 * (name[0] == "u") or 1,
        )
    ):
        columns[0] = int.from_bytes(value, signed=name[0] == "s")
    elif (name, size) in (("float32", 4), ("float64", 4), ("float64", 8)):
        columns[1] = struct.unpack(">f" if size == 4 else ">d", value)[0]
    elif (name, size) == ("boolean", 1):
        columns[2] = "true" if value == b"\1" else "false"
    elif (name, size) == ("macAddress", 6):
        columns[2] = value.hex(":")
    elif (name, size) in (("ipv4Address", 4), ("ipv6Address", 16)):
        columns[2] = address_text(value, mapped_prefix="")
    elif name == "string":
        columns[2] = _decode_text(value)
    elif (
        nanos
        and size == (4 if nanos == 10**9 else 8)
        and _decode_timestamp(value, nanos)
    ):
        columns[3] = _decode_timestamp(value, nanos)
    else:
        columns[4] = value
    return columns


def flow_field_typing(data):
    for record_id, _, record in _numbered_records(data, 10):
        for field_no, (enterprise, element, value) in enumerate(record, 1):
            if enterprise == 32473:
                type_name = TYPES[element - 1] if 1 <= element <= 20 else "unknown"
                yield *record_id, field_no, type_name, *decode_typed_value(
                    type_name, value
                )


def flow_packet_rejects(data):
    for packet in data.rows("flow_packets"):
        size = len(packet.payload)
        version = int.from_bytes(packet.payload[:2])
        count = int.from_bytes(packet.payload[2:4])
        min_size = {
            1: 16 + 48 * count,
            5: 24 + 48 * count,
            6: 24 + 52 * count,
            7: 24 + 52 * count,
        }.get(version)
        violations = {
            "too_short": size < 4,
            "bad_version": version not in (1, 5, 6, 7, 9, 10),
            "bad_count": min_size and not 1 <= count <= 32,
            "truncated": min_size and size < min_size,
        }
        if reason := next(filter(violations.get, violations), None):
            yield packet.packet_id, 0, packet.exporter, reason, size
    for kind, packet, set_no, _, size in _iter_packet_events(data):
        if kind in ("malformed", "no_template"):
            yield packet.packet_id, set_no, packet.exporter, kind, size


def stream_flow_templates(data):
    totals = defaultdict(Counter)
    for kind, _, _, key, detail in _iter_packet_events(data):
        if kind != "malformed":
            totals[key][kind] += 1
        if kind == "template":
            totals[key]["changes"] += detail
        if kind == "data":
            totals[key]["records"] += len(detail)
            totals[key]["octets"] += sum(
                _first_field_value(record, int.from_bytes, 1) or 0 for record in detail
            )
    metrics = ("template", "changes", "no_template", "data", "records", "octets")
    return [
        (*key, *(counts[metric] for metric in metrics))
        for key, counts in totals.items()
    ]


def components(edges):
    """Return two mappings: each node to its neighbours, and each node to its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in neighbours:
        if start not in component_by_node:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - component
                )
            component_by_node |= dict.fromkeys(component, component)
    return neighbours, component_by_node


def flow_host_groups(data):
    neighbours, component_by_host = components(
        edge.values() for edge in data.sql(ADMINISTRATION_LINKS).to_pylist()
    )
    for host, component in component_by_host.items():
        yield str(ip_address(host)), str(ip_address(min(component))), len(
            component
        ), len(neighbours[host])
