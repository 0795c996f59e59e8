"""JSON serialization and strict parsing."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    length,
    lit,
    replace,
    substring,
    to_json,
    when,
)

from catchment.functions.columns import ColumnOrName, bind_once

# Write null fields, keep microsecond precision, and lift the string length limit when parsing.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
}

_STRICT_OPTIONS = {
    **JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# (Spark output, replacement) pairs. A raw NUL, which never occurs in JSON, is a placeholder for escaped backslashes.
_ESCAPE_REPLACEMENTS = (
    ("\\\\", "\0"),
    ("\\b", "\\u0008"),
    ("\\f", "\\u000c"),
    *(
        (f"\\u{code:04X}", f"\\u{code:04x}")
        for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))
    ),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
    ("\0", "\\\\"),
)
_ESCAPE_MARKERS = ("\\b", "\\f", "\\u00", "\u2028", "\u2029")


def to_compact_json(value: ColumnOrName) -> Column:
    """Serialize a struct, map or array as compact, single-line JSON.

    Markup and non-ASCII characters are left unescaped. Control characters other than tab, line feed
    and carriage return, and the separators U+2028 and U+2029, use lowercase six-character Unicode escapes.
    """
    text = to_json(value, JSON_OPTIONS)
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), _ESCAPE_REPLACEMENTS, text
    )
    return when(reduce(or_, map(text.contains, _ESCAPE_MARKERS)), normalized).otherwise(
        text
    )


def to_json_string(text: ColumnOrName) -> Column:
    """Encode text as a quoted JSON string literal."""
    return bind_once(
        to_json(array(text)),
        lambda json_array: substring(json_array, 2, length(json_array) - 2),
    )


def parse_json_string(text: ColumnOrName) -> Column:
    """Decode a JSON string literal."""
    return get(
        from_json(concat(lit("["), text, lit("]")), "array<string>", JSON_OPTIONS), 0
    )


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of `fields`. Return null for any other input.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with a sentinel second element, and the result must have exactly two elements.
    """
    parsed = from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<struct<{fields}>>",
        _STRICT_OPTIONS,
    )
    return get(parsed, when(array_size(parsed) == 2, 0))
