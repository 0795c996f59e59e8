"""Parse the length-prefixed sets of NetFlow 9 (RFC 3954) and IPFIX (RFC 7011) packets."""

import struct
from collections.abc import Iterator

IPFIX = 10
HEADER_BYTES = {9: 20, IPFIX: 16}
TEMPLATE_SET_ID = {9: 0, IPFIX: 2}
FIRST_DATA_SET_ID = 256
SET_HEADER_BYTES = 4

# Sentinel size for a field whose values are length-prefixed. IPFIX encodes it as 65535 on the wire.
VARIABLE_LENGTH = -1


def parse_packet_sets(payload: bytes, version: int) -> list[tuple] | None:
    """Return (set number, offset, template id, fields, content) for each template and data set in a packet.

    Templates populate `fields` with (enterprise, element, size) tuples; data sets populate `content`.
    Return None if the set lengths do not match the packet length or a template is truncated.
    """
    offset, set_no, rows = HEADER_BYTES[version], 0, []
    if version == IPFIX and int.from_bytes(payload[2:4]) != len(payload):
        return None
    try:
        while offset < len(payload):
            set_id, length = struct.unpack_from(">HH", payload, offset)
            if length < SET_HEADER_BYTES or set_id < TEMPLATE_SET_ID[version]:
                return None
            set_no += 1
            content = payload[offset + SET_HEADER_BYTES : offset + length]
            if set_id == TEMPLATE_SET_ID[version]:
                rows += [
                    (set_no, offset + start, *template, None)
                    for start, *template in _parse_templates(content, version)
                ]
            elif set_id >= FIRST_DATA_SET_ID:
                rows.append((set_no, offset, set_id, None, content))
            offset += length
    except struct.error:
        return None
    return rows if offset == len(payload) else None


def _parse_templates(content: bytes, version: int) -> Iterator[tuple]:
    offset = 0
    while len(content) - offset > 4:
        start, fields = offset, []
        template_id, field_count = struct.unpack_from(">HH", content, offset)
        offset += 4
        for _ in range(field_count):
            element, size = struct.unpack_from(">HH", content, offset)
            enterprise, offset = 0, offset + 4
            if version == IPFIX and element & 0x8000:
                (enterprise,) = struct.unpack_from(">I", content, offset)
                element, offset = element & 0x7FFF, offset + 4
            fields.append(
                (
                    enterprise,
                    element,
                    VARIABLE_LENGTH if version == IPFIX and size == 0xFFFF else size,
                )
            )
        yield start, template_id, fields


def variable_records(content: bytes, sizes: list[int]) -> list[list[bytes]]:
    """Return the field values of each complete record in a data set with at least one `VARIABLE_LENGTH` field."""
    records, offset = [], 0
    while True:
        values = []
        for size in sizes:
            if size == VARIABLE_LENGTH:
                size = int.from_bytes(content[offset : offset + 1])
                offset = offset + 1
                if size == 255:
                    size = int.from_bytes(content[offset : offset + 2])
                    offset = offset + 2
            values.append(content[offset : offset + size])
            offset += size
        if offset > len(content):
            return records
        records.append(values)
