"""Decode binary values in network byte order.

Packet layouts have dozens of fields, so these helpers compose as SQL strings: each takes a SQL expression
for a binary value and returns SQL for `selectExpr` or `expr`. Values of invalid length decode to null.
"""

from collections.abc import Iterable

# The first longest run of two or more zero groups in an IPv6 address whose groups are wrapped in colons.
_LONGEST_ZERO_RUN = r"\A(.*?)((?::0(?=:)){2,}+)(?!.*\2:0:)"
_MAPPED_IPV4_PREFIX = "X'00000000000000000000FFFF'"
_YEAR_10000_MICROS = 253_402_300_800_000_000


def field(content: str, offset: int | str, size: int | str) -> str:
    """Extract `size` bytes starting at the zero-based `offset`."""
    return f"substring({content}, {offset} + 1, {size})"


def decode_unsigned(content: str, data_type: str = "bigint") -> str:
    """Decode an unsigned integer that is known to fit in `data_type`."""
    return f"cast(conv(hex({content}), 16, 10) AS {data_type})"


def try_decode_unsigned(content: str, data_type: str = "decimal(20,0)") -> str:
    """Decode an unsigned integer of one to eight bytes, returning null if it overflows `data_type`."""
    return f"if(length({content}) BETWEEN 1 AND 8, try_cast(conv(hex({content}), 16, 10) AS {data_type}), NULL)"


def signed(content: str) -> str:
    """Decode a two's complement integer of one to eight bytes."""
    left_aligned = f"cast(conv(rpad(hex({content}), 16, '0'), 16, -10) AS bigint)"
    return f"if(length({content}) BETWEEN 1 AND 8, shiftright({left_aligned}, 64 - 8 * length({content})), NULL)"


def decode_ieee_float(content: str) -> str:
    """Decode a four- or eight-byte IEEE 754 float as a double."""
    bits = signed(content)
    return f"CASE length({content}) WHEN 4 THEN {_float_from_bits(bits, 8, 23)} WHEN 8 THEN {_float_from_bits(bits, 11, 52)} END"


def _float_from_bits(bits: str, exponent_bits: int, fraction_bits: int) -> str:
    max_exponent = 2**exponent_bits - 1
    scale = max_exponent // 2 + fraction_bits
    exponent = f"(shiftright({bits}, {fraction_bits}) & {max_exponent})"
    fraction = f"({bits} & {2**fraction_bits - 1})"
    return f"""if({bits} < 0, -1D, 1D) * CASE {exponent}
        WHEN {max_exponent} THEN if({fraction} = 0, double('Infinity'), double('NaN'))
        WHEN 0 THEN {fraction} * pow(2, {1 - scale})
        ELSE ({fraction} + {2**fraction_bits}) * pow(2, {exponent} - {scale}) END"""


def format_mac(content: str) -> str:
    """Format a MAC address as colon-separated lowercase hex pairs."""
    return f"regexp_replace(lower(hex({content})), '..(?=.)', '$0:')"


def format_ipv4(number: str) -> str:
    """Format an integer IPv4 address in dotted-decimal notation."""
    return _join_octets(
        f"string(shiftright({number}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )


def _join_octets(octets: Iterable[str]) -> str:
    return "concat(" + ", '.', ".join(octets) + ")"


def format_ip(content: str, mapped_prefix: str = "::ffff:") -> str:
    """Format a 4-byte address as dotted-decimal IPv4, or a 16-byte address as RFC 5952 IPv6.

    An IPv4-mapped address is formatted as `mapped_prefix` followed by dotted decimal.
    """
    ipv4 = _join_octets(
        f"conv(hex(substring({content}, {position}, 1)), 16, 10)"
        for position in range(-4, 0)
    )
    groups = f"concat(':', regexp_replace(lower(hex({content})), '000(.)|00(..)|0(...)|(....)', '$1$2$3$4:'))"
    compressed = f"regexp_replace({groups}, r'{_LONGEST_ZERO_RUN}', '$1:')"
    ipv6 = f"regexp_replace({compressed}, '^:(?!:)|(?<!:):$', '')"
    return f"""CASE
        WHEN length({content}) = 4 THEN {ipv4}
        WHEN length({content}) <> 16 THEN NULL
        WHEN startswith({content}, {_MAPPED_IPV4_PREFIX}) THEN concat('{mapped_prefix}', {ipv4})
        ELSE {ipv6} END"""


def micros_to_timestamp(micros: str) -> str:
    """Convert epoch microseconds to a timestamp, returning null beyond the year 9999."""
    return f"timestamp_micros(nullif(least({micros}, {_YEAR_10000_MICROS}), {_YEAR_10000_MICROS}))"
