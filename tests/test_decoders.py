"""Tests for the flow, SNMP, Avro and text decoders using hand-built payloads."""

import json
import struct
from decimal import Decimal

import pytest

from catchment.analytics.interfaces import INTERFACE_TABLE
from catchment.errors import SettingError
from catchment.formats.avro import compile_schema
from catchment.jobs import flows, snmp
from catchment.operators.encodings import normalise_encoding
from catchment.operators.payloads import decode_avro_record, decode_avro
from catchment.operators.snmp import SnmpField, table_rows
from catchment.operators.template_flows import attach_templates, split_packets
from catchment.session import create_local_df
from catchment.sources.landing import Landing
from tests.brute_force import flows as expected
from tests.support import assert_same_rows, at, collect_sorted_column, rows_of


def make_flow_set(set_id, content):
    return struct.pack(">HH", set_id, len(content) + 4) + content


def template(template_id, *fields):
    specifiers = (
        (
            struct.pack(">HHI", f[0] | 0x8000, *f[1:])
            if len(f) == 3
            else struct.pack(">HH", *f)
        )
        for f in fields
    )
    return struct.pack(">HH", template_id, len(fields)) + b"".join(specifiers)


def make_v9_packet(*flow_sets):
    return struct.pack(">HH16x", 9, 0) + b"".join(flow_sets)


def make_ipfix_packet(*flow_sets):
    return struct.pack(">HH12x", 10, 16 + sum(map(len, flow_sets))) + b"".join(
        flow_sets
    )


def packets(*payloads, first=0, exporter="192.0.2.1:2055"):
    return [
        {"packet_id": n, "exporter": exporter, "received_at": at(n), "payload": p}
        for n, p in enumerate(payloads, first)
    ]


@pytest.fixture
def awkward_flows(area):
    """Add synthetic edge-case flow packets to the landing area.

    Covers data that precedes its template, redefined and empty templates, long values and malformed packets.
    """
    enterprise_fields = [
        (4, 3, 32473),
        (8, 3, 32473),
        (8, 2, 32473),
        (10, 4, 32473),
        (18, 8, 32473),
        (99, 1, 32473),
        (14, 65535, 32473),
    ]
    record = (
        b"\xff" * 8
        + b"\xbf\xc0\0\0"
        + (2**63 + 999).to_bytes(8)
        + b"\7"
        + b"\xff\1\4"
        + b"x" * 260
    )
    payloads = [
        make_v9_packet(make_flow_set(300, b"\1\2\3\4")),
        make_v9_packet(
            make_flow_set(0, template(300, (1, 2)) + template(300, (1, 1), (1, 2))),
            make_flow_set(300, b"\1\2\3\4\5\6\0\0"),
        ),
        make_v9_packet(
            make_flow_set(300, b"\7\0\0"),
            make_flow_set(0, template(300, (27, 16), (8, 4), (2, 8))),
            make_flow_set(300, b"\xff" * 28),
        ),
        make_v9_packet(
            make_flow_set(0, template(300, (1, 1)) + template(301, (1, 1), (2, 1))[:-1])
        ),
        make_v9_packet(
            make_flow_set(0, template(302) + template(303, (1, 0))),
            make_flow_set(1, b"skip"),
            make_flow_set(302, b"ab"),
            make_flow_set(303, b""),
        ),
        make_v9_packet(make_flow_set(300, bytes(28))) + b"\0",
        make_v9_packet(),
        make_v9_packet()[:19],
        make_ipfix_packet(make_flow_set(300, b"\1")),
        make_ipfix_packet(
            make_flow_set(2, template(300, *enterprise_fields, (96, 65535), (150, 4))),
            make_flow_set(300, (record + b"\0\0\0\0\x3c") * 2 + b"\0"),
        ),
        make_ipfix_packet(make_flow_set(1, b"")),
        make_ipfix_packet(make_flow_set(300, b""))[:-4],
        *(
            b"",
            b"\0\x09\0",
            b"\0\x08\0\1",
            b"\0\5\0\x21",
            b"\0\7\0\1" + bytes(71),
            b"\0\1\0\1" + bytes(99),
        ),
    ]
    return area.add(
        "flow_packets",
        packets(*payloads) + packets(payloads[0], first=99, exporter="192.0.2.1:9999"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "flow_v9_collect",
        "flow_ipfix_collect",
        "flow_field_typing",
        "flow_packet_rejects",
        "stream_flow_templates",
    ],
)
def test_flow_jobs_match_reference_on_edge_case_packets(spark, awkward_flows, name):
    expected_rows = list(getattr(expected, name)(awkward_flows))
    assert expected_rows
    assert_same_rows(getattr(flows, name)(spark, awkward_flows.path), expected_rows)


def test_templates_persist_across_runs(spark, area, folder):
    for packet_id, payload in enumerate(
        [
            make_v9_packet(make_flow_set(0, template(256, (1, 8)))),
            make_v9_packet(make_flow_set(256, b"\xff" * 8)),
        ]
    ):
        flows_df = flows.flow_v9_collect(
            spark,
            area.add("flow_packets", packets(payload, first=packet_id)).path,
            folder.path,
        )
    assert collect_sorted_column(flows_df, "octets") == [Decimal(2**64 - 1)]


def test_late_packet_uses_template_as_of_its_timestamp(spark, area, folder):
    for seconds, element_id in [(0, 1), (100, 2)]:
        area.add(
            "flow_packets",
            packets(
                make_v9_packet(make_flow_set(0, template(256, (element_id, 1)))),
                first=seconds,
            ),
        )
    flows.flow_v9_collect(spark, area.path, folder.path)
    area.add(
        "flow_packets",
        packets(make_v9_packet(make_flow_set(256, bytes([77]))), first=50),
    )
    assert rows_of(
        flows.flow_v9_collect(spark, area.path, folder.path).select("octets", "packets")
    ) == [(77, None)]


def test_out_of_order_backlog_in_micro_batches_matches_single_batch(
    spark, area, folder
):
    template_packets = [
        make_v9_packet(make_flow_set(0, template(256, (element_id, 1))))
        for element_id in (1, 2)
    ]
    for seconds, payload in [
        (30, make_v9_packet(make_flow_set(256, b"\5"))),
        (0, template_packets[0]),
        (20, template_packets[0]),
        (10, template_packets[1]),
    ]:
        area.add("flow_packets", packets(payload, first=seconds))
    totals_df = flows.stream_flow_templates(
        spark, area.path, folder.path, batch_bytes=1
    )
    assert_same_rows(totals_df, expected.stream_flow_templates(area))
    assert len((folder / "activity").names("shelf-*/0*")) == 4


def test_flow_payloads_and_snmp_polls_are_not_shuffled(spark, samples):
    landing = Landing(spark, samples.path)
    flow_sets_df = attach_templates(split_packets(landing.read("flow_packets")))
    plan = flow_sets_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
    assert (
        "Exchange"
        not in table_rows(landing.read("snmp_pdus"), INTERFACE_TABLE)
        ._jdf.queryExecution()
        .toString()
    )


def test_ipv4_mapped_address_is_formatted_as_dotted_decimal(spark, area):
    address = bytes(10) + b"\xff\xff\xc0\0\2\1"
    area.add(
        "flow_packets",
        packets(
            make_ipfix_packet(
                make_flow_set(2, template(256, (20, 16, 32473))),
                make_flow_set(256, address),
            )
        ),
    )
    assert collect_sorted_column(
        flows.flow_field_typing(spark, area.path), "text_value"
    ) == ["192.0.2.1"]


def test_rejects_unknown_information_element_type(spark, area):
    with pytest.raises(SettingError):
        flows.flow_field_typing(spark, area.path, elements=[(0, 1, "unsigned128")])


def test_sequence_number_wraparound_is_not_counted_as_gap(spark, area):
    payloads = [
        struct.pack(">HH12xI52x", 5, 1, sequence) for sequence in (2**32 - 1, 0, 4, 4)
    ]
    assert rows_of(
        flows.flow_sequence_loss(
            spark, area.add("flow_packets", packets(*payloads)).path
        )
    ) == [("192.0.2.1:2055", 4, 4, 1, 3, 1)]


def test_interface_rates_handle_counter_wraparound_reboots_and_duplicates(spark, area):
    def make_poll(pdu_id, seconds, uptime, *counter_values):
        varbinds = [
            (".1.3.6.1.2.1.1.3.0", "", uptime, None),
            *((".1.3.6.1.2.1.2.2.1.10.1", "", n, None) for n in counter_values),
        ]
        return {
            "pdu_id": pdu_id,
            "pdu_kind": "poll",
            "agent": "a:161",
            "received_at": at(seconds),
            "varbinds": varbinds,
        }

    area.add(
        "snmp_pdus",
        [
            make_poll(1, 0, 5, 2**32 - 1),
            make_poll(2, 2, 6, 7),
            make_poll(3, 2, 6, 0, 9),
            make_poll(4, 3, 7, 11, None),
            make_poll(5, 4, 1, 3),
        ],
    )
    rates_df = snmp.snmp_interface_rates(spark, area.path).drop(
        "agent_host", "if_index"
    )
    assert_same_rows(rates_df, [(at(2), False, 10, 40.0), (at(4), True, None, None)])


@pytest.mark.parametrize(
    "arguments",
    [
        ("name", ""),
        ("name", "sysName.0"),
        ("name", ".1.3", "hex"),
        ("name", ".1.3", "float()"),
    ],
)
def test_rejects_invalid_snmp_fields(arguments):
    with pytest.raises(SettingError):
        SnmpField(*arguments)


def make_avro_schema(**fields):
    return json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }
    )


def test_avro_named_types_unions_and_sized_blocks(spark):
    schema = make_avro_schema(
        level={"type": "enum", "name": "logs.Level", "symbols": ["LOW", "HIGH"]},
        again="Level",
        either=["null", "int", {"type": "fixed", "name": "Pair", "size": 2}],
        times={
            "type": "array",
            "items": {"type": "long", "logicalType": "timestamp-millis"},
        },
    )
    valid_record = b"\2\0\4ab\3\6\1\x80\1\0"
    # Synthetic corrupt payloads: every truncation of the record, an invalid enum index and an oversized item count.
    payloads = [
        valid_record + b"rest",
        *(valid_record[:n] for n in range(len(valid_record))),
        b"\4" + valid_record[1:],
        b"\0\0\0" + b"\xfe" * 8 + b"\1",
    ]
    decoded_df = create_local_df(spark, [(p,) for p in payloads], "p binary").select(
        decode_avro_record("p", schema)
    )
    assert_same_rows(
        decoded_df,
        [(("HIGH", "LOW", (None, b"ab"), (-1, 64)),), *[(None,)] * (len(payloads) - 1)],
    )


def test_preserves_undecodable_avro_messages(spark):
    records_df = create_local_df(
        spark, [(b"\2a",), (b"text",), (b"\xff",)], "message binary"
    )
    assert_same_rows(
        decode_avro(records_df, make_avro_schema(s="string")),
        [('{"s":"a"}', True), ("text", False), ("/w==", False)],
    )


@pytest.mark.parametrize(
    "schema",
    [
        "{",
        '"string"',
        make_avro_schema(),
        make_avro_schema(a="text"),
        make_avro_schema(a=["null", "R"]),
        make_avro_schema(a=[]),
    ],
)
def test_rejects_invalid_avro_schemas(schema):
    with pytest.raises(SettingError):
        compile_schema(schema)


def test_normalise_encoding_converts_every_text_field(spark):
    gbk_df = spark.sql(
        "SELECT struct(X'B5C7C2BC5C' AS bytes, string(X'815C') AS text, '€' AS kept, 7 AS number) AS message"
    )
    assert rows_of(normalise_encoding(gbk_df, "GBK")) == [(("登录\\", "乗", "€", 7),)]
    escaped_df = spark.sql(r"SELECT map('k', r'&lt;中') AS message")
    assert normalise_encoding(escaped_df, "Unicode").first().message == {"k": "<中"}
    with pytest.raises(SettingError):
        normalise_encoding(gbk_df, "Latin-1")
