"""Expected results of the datagram, topic, SNMP and document jobs."""

import io
import json
import re
import struct
from collections import defaultdict
from datetime import timedelta
from ipaddress import ip_address

from tests.support import EPOCH, SPACES, is_non_blank, decode_or_none


def millis(timestamp):
    return timestamp and (timestamp - EPOCH) // timedelta(milliseconds=1)


def json_object_or_none(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def greedy_batches(records, max_records, max_bytes):
    """Batch ordered (id, size) pairs, yielding (batch number, record count, bytes, first id, last id, close reason)."""
    batch, batch_no = [], 0
    for position, record in enumerate(records, 1):
        batch.append(record)
        batch_bytes = sum(size for _, size in batch)
        reason = (
            "records"
            if len(batch) == max_records
            else "bytes" if batch_bytes >= max_bytes else "end"
        )
        if reason != "end" or position == len(records):
            yield batch_no, len(batch), batch_bytes, batch[0][0], batch[-1][0], reason
            batch, batch_no = [], batch_no + 1


def batch_close_by_size(data):
    groups = defaultdict(list)
    for message in sorted(
        data.rows("socket_messages"), key=lambda m: (m.received_at, m.msg_id)
    ):
        groups[message.job_name, message.received_at.date()].append(
            (message.msg_id, len((message.body or "").encode()))
        )
    return [
        (*key, *batch)
        for key, records in groups.items()
        for batch in greedy_batches(records, 200, 20_000)
    ]


def configured_jobs_run(data):
    configs = {
        row.job_name: json_object_or_none(row.config_json)
        for row in data.rows("job_configs")
    }
    for message in data.rows("socket_messages"):
        config = configs.get(message.job_name)
        if (
            not config
            or config["reader"]["type"] != "socket"
            or config.get("isstopped")
        ):
            continue
        records = [message.body]
        if config["reader"].get("socket_split_by_line"):
            records = [line.strip(SPACES) for line in (message.body or "").split("\n")]
        for record_no, record in enumerate(records, 1):
            should_emit = is_non_blank(record)
            tag = True
            labels = {}
            for step in config.get("transforms", []) if should_emit else []:
                if step["type"] == "label":
                    labels |= dict.fromkeys(
                        step["key"].replace(".", " ").split(), step["value"]
                    )
                elif step["type"] == "expmatch":
                    matched = bool(re.search(step["expmatch"], record)) != step.get(
                        "isnegate", False
                    )
                    should_emit, tag = (
                        (should_emit and not matched, tag)
                        if step.get("isdiscard")
                        else (should_emit, matched)
                    )
            if should_emit:
                yield message.msg_id, record_no, message.job_name, record, tag, sorted(
                    map("=".join, labels.items())
                )


def deduplicate_messages(data, *topics):
    deliveries = (
        m
        for m in data.rows("topic_messages")
        if m.topic in topics and m.payload is not None
    )
    return {(m.topic, m.partition_no, m.msg_offset): m for m in deliveries}.values()


def topic_to_topic_relay(data):
    offsets = data.offsets("relay")
    for m in deduplicate_messages(data, "app_logs", "gateway_logs"):
        text = decode_or_none(m.payload)
        if m.msg_offset >= offsets[f"{m.topic}:{m.partition_no}"] and is_non_blank(
            text
        ):
            if "heartbeat" not in text and "DEBUG" not in text:
                yield m.topic, m.partition_no, m.msg_offset, millis(
                    m.produced_at
                ), text, "core"


def gbk_to_utf8(data):
    for m in deduplicate_messages(data, "legacy_gbk"):
        text = decode_or_none(m.payload, "gbk")
        yield m.partition_no, m.msg_offset, text is not None, text, (
            m.payload if text is None else None
        )


def unescaped(text):
    code_units, escape_count, position = b"", 0, 0
    while position < len(text):
        if re.fullmatch(r"\\u[0-9a-fA-F]{4}", escape := text[position : position + 6]):
            code_units = code_units + bytes.fromhex(escape[2:])
            escape_count = escape_count + 1
            position = position + 6
        else:
            code_units = code_units + text[position].encode("utf-16-be")
            position = position + 1
    decoded = re.sub(
        "[\ud800-\udfff]", "\ufffd", code_units.decode("utf-16-be", "surrogatepass")
    )
    return decoded.replace("&lt;", "<").replace("&gt;", ">"), escape_count


def unicode_unescape(data):
    for m in deduplicate_messages(data, "audit_escaped"):
        if (text := decode_or_none(m.payload)) is not None:
            yield m.partition_no, m.msg_offset, *unescaped(text)


def _decode_login(payload):
    stream = io.BytesIO(payload)

    def read_bytes(size):
        (content,) = struct.unpack(f"{size}s", stream.read(size))
        return content

    def read_long():
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(
            (byte % 128) * 128**power for power, byte in enumerate(varint_bytes)
        )
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_str():
        return read_bytes(read_long()).decode()

    def read_blocks(read_item):
        while count := read_long():
            if count < 0:
                read_long()
            yield from (read_item() for _ in range(abs(count)))

    fields = (
        read_long(),
        read_str(),
        {0: lambda: None, 1: read_str}[read_long()](),
        {0: False, 1: True}[read_bytes(1)[0]],
    )
    risk = struct.unpack("<d", read_bytes(8))[0]
    roles = list(read_blocks(read_str))
    return (
        *fields,
        risk,
        roles,
        sorted(
            map("=".join, dict(read_blocks(lambda: (read_str(), read_str()))).items())
        ),
    )


def topic_avro_to_search_index(data):
    for m in deduplicate_messages(data, "logins_avro"):
        try:
            yield m.partition_no, m.msg_offset, True, *_decode_login(m.payload), None
        except (struct.error, KeyError, UnicodeDecodeError):
            yield m.partition_no, m.msg_offset, False, *[None] * 7, m.payload


def snmp_trap_collect(data):
    for trap in data.rows("snmp_pdus"):
        if trap.pdu_kind != "trap":
            continue
        entries = {
            "Address": trap.agent,
            "Community": trap.community or "",
            "SnmpVersion": trap.snmp_version,
        }
        for oid, kind, number, content in (
            v.values() for v in trap.varbinds or [] if v and v["oid"] is not None
        ):
            if kind in ("OctetString", "ObjectIdentifier"):
                entries[f"oid:{oid}({kind})"] = (content or b"").decode(
                    errors="each_byte"
                )
            elif kind == "Null":
                entries[f"oid:{oid}()"] = ""
            else:
                entries[
                    f"oid:{oid}({kind if kind in ('Integer', 'TimeTicks') else 'UnknownType'})"
                ] = str(number or 0)
        yield from ((trap.pdu_id, *entry) for entry in entries.items())


def snmp_value_conversion(data):
    def parse_number(value, pattern, convert):
        return (
            (convert(value) if re.fullmatch(pattern, value) else 0)
            if isinstance(value, bytes)
            else value
        )

    for poll in data.rows("snmp_pdus"):
        if poll.pdu_kind != "poll":
            continue
        values = {
            v["oid"]: v["bytes_value"] if v["num_value"] is None else v["num_value"]
            for v in poll.varbinds or []
            if v
        }
        name = values.get(".1.3.6.1.2.1.1.5.0")
        if name is not None:
            name = (
                name.decode(errors="each_byte")
                if isinstance(name, bytes)
                else str(name)
            ) or None
        temperature, sessions, raw_address = (
            values.get(f".1.3.6.1.4.1.32473.1.{n}.0") for n in (1, 2, 3)
        )
        temperature = parse_number(temperature, rb"[+-]?(\d+\.?\d*|\.\d+)", float)
        address = (
            ip_address(raw_address)
            if isinstance(raw_address, bytes) and len(raw_address) in (4, 16)
            else None
        )
        address = (
            None
            if address is None
            else str(getattr(address, "ipv4_mapped", None) or address)
        )
        failed = raw_address is not None and address is None
        yield poll.pdu_id, name, temperature and temperature / 10, parse_number(
            sessions, rb"[+-]?\d+", int
        ), address, failed


def document_store_collect(data):
    tickets = sorted(
        (e for e in data.rows("store_entries") if e.container == "tickets"),
        key=lambda e: e.entry_key,
    )
    for ticket in tickets[data.offsets("doc_sync")["tickets"] :]:
        for name, value in (json_object_or_none(ticket.text_value) or {}).items():
            kind = {bool: "boolean", int: "long", float: "double", str: "string"}.get(
                type(value), "other"
            )
            if kind == "long" and value not in range(-(2**63), 2**63):
                kind, value = "double", float(value)
            elif (
                isinstance(value, dict)
                and list(value) == ["$date"]
                and type(value["$date"]) is int
            ):
                kind, value = "date", EPOCH + timedelta(milliseconds=value["$date"])
            elif kind == "other":
                raw_value = json.loads(ticket.text_value, parse_float="<<{}>>".format)[
                    name
                ]
                value = re.sub(
                    '"<<(.*?)>>"',
                    r"\1",
                    json.dumps(raw_value, separators=(",", ":"), ensure_ascii=False),
                )
            column_index = {"boolean": 0, "long": 1, "double": 2, "date": 3}.get(
                kind, 4
            )
            yield ticket.entry_key, name, kind, *(
                value if n == column_index else None for n in range(5)
            )
