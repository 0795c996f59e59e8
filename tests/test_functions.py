"""Tests for column expressions, using edge cases and Python's codecs as a reference."""

import itertools
import random
import struct
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, rlike

from catchment.errors import SettingError
from catchment.functions import text, times, wire
from catchment.functions.cipher import decode_base64
from catchment.functions.json_text import to_compact_json, parse_json_object
from catchment.session import create_local_df
from tests.brute_force.flows import address_text
from tests.brute_force.messages import unescaped
from tests.brute_force.rows import serialize_json
from tests.support import SPACES, plain, rows_of


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column `v` using Spark's codegen path."""

    def run(expression, values, data_type="string"):
        column = expr(expression) if isinstance(expression, str) else expression
        df = create_local_df(
            spark, enumerate(values), f"n int, v {data_type}"
        ).repartition(2)
        return [
            value
            for _, value in sorted(rows_of(df.select("n", column.alias("result"))))
        ]

    return run


def random_concatenations(fragments, count=400):
    rng = random.Random(7)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(count)
    ]


def test_whitespace_matches_unicode_property(evaluate):
    assert text.WHITE_SPACE == SPACES
    assert (
        evaluate(text.is_blank("v"), [None, "", SPACES, "\u200b", "\x1f", " a"])
        == [True] * 3 + [False] * 3
    )
    assert evaluate(text.trim_whitespace("v"), ["\u3000 a\xa0b\r\n", "à"]) == [
        "a\xa0b",
        "à",
    ]


@pytest.mark.parametrize(
    "regex, expected",
    [
        ("denied|failed", [True, False, False, None]),
        ("(?i)FAILED|É", [False, True, True, None]),
        ("^login", [False, False, False, None]),
        ("x.é", [False, False, True, None]),
        (r"x\.é|was d", [True, False, False, None]),
        ("none|", [True, True, True, None]),
    ],
)
def test_user_regexes(evaluate, regex, expected):
    assert (
        evaluate(
            text.matches("v", regex), ["was denied", "a\nlogin Failed", "x\ré", None]
        )
        == expected
    )


@pytest.mark.parametrize(
    "glob, matching",
    [
        ("s:*", ["s:", "s:a", "s:*", "s:a\nb"]),
        ("s?a", ["s:a", "s.a"]),
        ("s:[^a]", ["s:*"]),
        (r"s:\*", ["s:*"]),
    ],
)
def test_globs_match_whole_keys(evaluate, glob, matching):
    keys = ["s:", "s:a", "s.a", "s:*", "s:a\nb", "xs:a", "S:a"]
    match_flags = evaluate(rlike("v", lit(text.glob_to_regex(glob))), keys)
    assert list(itertools.compress(keys, match_flags)) == matching


def test_lossy_utf8_decoding_replaces_each_invalid_byte(evaluate):
    # Synthetic malformed UTF-8: truncated sequences, overlong encodings and encoded surrogates.
    fragments = [
        b"a",
        "é€😀".encode(),
        b"\xe2\x82",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xff",
        b"\n",
    ]
    values = [*random_concatenations(fragments), b"ok" * 50_000 + b"\xff"]
    assert evaluate(text.decode_utf8_lossy("v"), values, "binary") == [
        v.decode(errors="each_byte") for v in values
    ]


def test_unescape_unicode_is_single_pass_and_handles_surrogates(evaluate):
    fragments = [
        "\\",
        "u",
        "\\u005c",
        "u0041",
        "\\uD83D",
        "\\ude00",
        "\\u12",
        "\\U0041",
        "\\u0026",
        "lt;",
        "&gt;",
        "\\uFEFF",
    ]
    values = [*random_concatenations(fragments), "\\u4e2d" * 20_000]
    text_and_count = F.struct(
        text.unescape_unicode("v"), text.count_unicode_escapes("v")
    )
    assert evaluate(text_and_count, values) == list(map(unescaped, values))


def test_base64_encodes_without_line_breaks_and_decodes_strictly(evaluate):
    assert evaluate(text.encode_base64("v"), [bytes(300)], "binary") == ["A" * 400]
    decoded = evaluate(
        decode_base64("v"), ["YW\r\nJj\n", "YQ==", "YQ", "YQ==YQ==", "Y Q==", "Y-_="]
    )
    assert decoded == [b"abc", b"a", None, None, None, None]


def test_compact_json_escaping_matches_reference(evaluate):
    values = random_concatenations(
        [*map(chr, range(0x21)), *'\\"bfu/<&é😀\x7f\u2028\u2029', "\\u001B", "\\b"]
    )
    assert evaluate(to_compact_json(F.struct("v")), values) == [
        serialize_json({"v": value}) for value in values
    ]


def test_only_well_formed_json_objects_are_parsed(evaluate):
    invalid_inputs = [
        None,
        "",
        "[]",
        '[{"a":1}]',
        "null",
        "7",
        '{"a":1',
        '{"a":1}x',
        '{"a":1},{"a":2}',
        "{'a':1}",
    ]
    parsed = evaluate(
        parse_json_object("v", "a: int"),
        [' {"a":1}\n', "{}", '{"a":1,"a":2}', *invalid_inputs],
    )
    assert parsed == [(1,), (None,), (2,), *[None] * len(invalid_inputs)]


def test_ip_formatting_follows_rfc_5952(evaluate):
    zero_patterns = [
        struct.pack(">8H", *groups)
        for groups in itertools.product((0, 0x0A00, 0x0010), repeat=8)
    ]
    values = [
        *zero_patterns,
        bytes(10) + b"\xff\xff\xc0\0\2\1",
        b"\xff" * 16,
        b"\xff\0\x80\1",
    ]
    assert evaluate(wire.format_ip("v"), [*values, b"", b"12345", None], "binary") == [
        *map(address_text, values),
        *[None] * 3,
    ]


def test_decodes_big_endian_integers(evaluate):
    rng = random.Random(3)
    values = [rng.randbytes(size) for size in range(1, 9) for _ in range(30)] + [
        b"\xff" * 8,
        b"\x80" + bytes(7),
    ]
    assert evaluate(
        wire.try_decode_unsigned("v"), [*values, b"", bytes(9)], "binary"
    ) == [
        *map(int.from_bytes, values),
        None,
        None,
    ]
    assert evaluate(wire.signed("v"), values, "binary") == [
        int.from_bytes(value, signed=True) for value in values
    ]


@pytest.mark.parametrize("layout", [">f", ">d"])
def test_decodes_ieee_floats_exactly(evaluate, layout):
    rng = random.Random(5)
    size = struct.calcsize(layout)
    special_values = [
        struct.pack(layout, float(name)) for name in ("0", "-0", "inf", "-inf", "nan")
    ]
    values = [
        *special_values,
        (1).to_bytes(size),
        *(rng.randbytes(size) for _ in range(2000)),
    ]
    expected = [plain(struct.unpack(layout, value)[0]) for value in values]
    assert list(
        map(repr, evaluate(wire.decode_ieee_float("v"), values, "binary"))
    ) == list(map(repr, expected))


def test_parses_only_valid_timestamps_in_supported_formats(evaluate):
    expected = {
        "2024-03-01T10:00:00.123456789+05:30": "2024-03-01 04:30:00.123456",
        "20240301T100000-05": "2024-03-01 15:00:00",
        "2024/03/01 +0800 CST": "2024-02-29 16:00:00",
        "2024-10-06 02:15:00": "2024-10-06 02:15:00",
        "01/Mar/2024:10:00:00.5 -0030": "2024-03-01 10:30:00.500000",
        "01/03/2024--10:00:00": "2024-03-01 10:00:00",
        "31 Dec 69 23:59 EST": "1969-12-31 23:59:00",
        "Sunday, 01-Jan-68 00:00:00 GMT": "2068-01-01 00:00:00",
        "Mon Mar  1 10:00:00 +0100 2024": "2024-03-01 09:00:00",
        "Fri, 01 May 2024 10:00:00 GMT": "2024-05-01 10:00:00",
    }
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "0000-01-01",
    ]
    unsupported = [
        None,
        "",
        "2024-03/01",
        "2024-03-01\n",
        "2024-03-01T10:00:00",
        "Mar  1 10:00:00",
        "1709251200",
        "２０２４-03-01",
    ]
    timestamps = [
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        for timestamp in expected.values()
    ]
    parsed = evaluate(
        times.parse_any_timestamp("v"), [*expected, *out_of_range, *unsupported]
    )
    assert parsed == timestamps + [None] * len(out_of_range + unsupported)


def test_timestamps_format_as_utc_during_session_time_zone_dst_gap(evaluate):
    timestamps = [
        datetime(2024, 10, 6, 2, 15, 7, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    formatted = array(
        times.format_utc_timestamp("v"),
        times.hour_key("v"),
        times.strftime("v", "%y/%m%%%d"),
        times.to_utc_date("v").cast("string"),
    )
    assert evaluate(formatted, timestamps, "timestamp") == [
        ("2024-10-06 02:15:07", "2024100602", "24/10%06", "2024-10-06"),
        ("1969-12-31 23:59:59", "1969123123", "69/12%31", "1969-12-31"),
    ]
    with pytest.raises(SettingError):
        times.strftime("v", "%Q")
