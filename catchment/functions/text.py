"""String helpers shared by all jobs: whitespace, addresses, regexes, UTF-8 and escapes."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    btrim,
    decode,
    encode,
    ifnull,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

from catchment.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps bytes to characters one-to-one, so string functions can slice and search binary values.
BYTE_CHARSET = "ISO-8859-1"

# The well-formed UTF-8 byte sequences of RFC 3629.
_UTF8_SEQUENCE = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)

_ESCAPE = r"\\u\p{XDigit}{4}"
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPED_TEXT_TOKEN = (
    rf"(?:{_SURROGATE_PAIR}|(?!{_SURROGATE}){_ESCAPE})++|{_SURROGATE}|\\|[^\\]++"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or whitespace-only. Never returns null."""
    return ifnull(ltrim(text, lit(WHITE_SPACE)), lit("")) == ""


def byte_size(value: ColumnOrName) -> Column:
    """Return the length of a string or binary value in bytes, or 0 for null."""
    return ifnull(octet_length(value), lit(0)).cast("bigint")


def extract_host(address: ColumnOrName) -> Column:
    """Extract the host from an `ip:port` address."""
    return substring_index(address, ":", 1)


def matches(text: ColumnOrName, regex: str) -> Column:
    """Check whether a user-supplied regex occurs in `text`. Only LF terminates a line, and `(?i)` is Unicode-aware."""
    if re.fullmatch(r"(?:[\w :=|-]|\\\.)+", regex):
        # Most rules are alternations of literals, for which substring search is ten times faster than a regex.
        return reduce(
            or_, map(as_column(text).contains, regex.replace("\\", "").split("|"))
        )
    return rlike(text, lit(f"(?du){regex}"))


def glob_to_regex(glob: str) -> str:
    """Convert a glob with `*`, `?`, `[a-z]`, `[^a]` and backslash escapes to a regex matching the entire key."""

    def translate(token: str) -> str:
        if token in ("*", "?"):
            return ".*" if token == "*" else "."
        if len(token) > 2:
            return "[" + re.sub(r"([\[&\\])", r"\\\1", token[1:-1]) + "]"
        return re.escape(token[-1])

    return (
        r"(?s)\A"
        + "".join(map(translate, re.findall(r"(?s)\\.|\[\^?+[^\]]+\]|.", glob)))
        + r"\z"
    )


def encode_base64(content: ColumnOrName) -> Column:
    """Encode as padded standard base64 without line breaks."""
    return replace(base64(content), lit("\r\n"), lit(""))


def try_decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(content).cast("string"))


def decode_utf8_lossy(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each byte that is not part of a valid sequence with U+FFFD."""
    invalid_byte_regex = rf"(?s)\G((?:{_UTF8_SEQUENCE})*+)."
    repaired = regexp_replace(
        decode(content, BYTE_CHARSET), invalid_byte_regex, "$1\xef\xbf\xbd"
    )
    return ifnull(
        try_decode_utf8(content), encode(repaired, BYTE_CHARSET).cast("string")
    )


def unescape_unicode(text: ColumnOrName) -> Column:
    r"""Decode `\uXXXX` escapes in a single pass, then `&lt;` and `&gt;`. Unpaired surrogates become U+FFFD."""

    def decode_token(token: Column) -> Column:
        code_units = unhex(replace(token, lit("\\u"), lit("")))
        return (
            when(~token.startswith("\\u"), token)
            .when(token.rlike(rf"\A{_SURROGATE}\z"), "\ufffd")
            .otherwise(decode(code_units, "UTF-16BE"))
        )

    unescaped = array_join(
        transform(regexp_extract_all(text, lit(_ESCAPED_TEXT_TOKEN), 0), decode_token),
        "",
    )
    return replace(replace(unescaped, lit("&lt;"), lit("<")), lit("&gt;"), lit(">"))


def count_unicode_escapes(text: ColumnOrName) -> Column:
    """Count the Unicode escapes that `unescape_unicode` decodes. A surrogate pair counts as two."""
    return regexp_count(text, lit(_ESCAPE))
